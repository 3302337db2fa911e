"""Jobs that fit a model on an 80% training split and then score all documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.llm.language import fit_language_model, identify_language
from crewmart.llm.quality import fit_quality_scorer
from crewmart.llm.tables import held_out, read_table, read_texts, read_training_labels

# Minimum quality score for a document to be accepted.
ACCEPT_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on ``labels``.

    ``predicted`` is 1 when the score is at least 0.3.
    """
    documents = read_texts(spark, data_dir)
    score = fit_quality_scorer(
        documents, read_training_labels(spark, data_dir), accept_at=ACCEPT_THRESHOLD
    )
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text and flag ambiguous predictions."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit_language_model(documents.filter(~held_out()))
    return documents.withColumn("found", identify_language("text", model)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        "found.score",
        "found.runner_up",
        "found.ambiguous",
    )
