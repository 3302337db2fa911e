"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra columns with arbitrary names. Every
stage returns an empty DataFrame for empty input, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.llm.decontamination import remove_benchmark_passages
from crewmart.llm.frames import run_stages, unique_column_name
from crewmart.llm.jobs.scoring import ACCEPT_THRESHOLD
from crewmart.llm.packing import pack_documents, with_checksums
from crewmart.llm.quality import fit_quality_scorer
from crewmart.llm.repeats import remove_repeats
from crewmart.llm.simhash import drop_near_duplicates
from crewmart.llm.tables import default_tokenizer_file, read_table, read_training_labels


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the acceptance threshold.

    Null text is scored as an empty string, and identical texts are kept or dropped together.
    """
    score = fit_quality_scorer(
        docs, read_training_labels(spark, sf_dir), accept_at=ACCEPT_THRESHOLD
    )
    return docs.filter(score >= ACCEPT_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each SimHash cluster.

    Duplicate rows collapse to one row. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 35 words, including those in duplicate rows."""
    result_col = unique_column_name(docs, "cut")
    return _apply_cleaned_texts(
        remove_repeats(docs, window_words=35, output=result_col), result_col
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 10-word n-gram found in a benchmark item. Duplicate rows get the same result."""
    result_col = unique_column_name(docs, "cut")
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    return _apply_cleaned_texts(
        remove_benchmark_passages(docs, benchmark, 10, output=result_col), result_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their IDs.

    Null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return with_checksums(
        pack_documents(docs, default_tokenizer_file(), 1024, end_id=0)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each reads the previous stage's Parquet output."""
    return run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


def _apply_cleaned_texts(annotated_df: DataFrame, result_col: str) -> DataFrame:
    """Replace each text with its cleaned version and drop documents with every word removed.

    Documents with nothing removed, including those with null or empty text, are unchanged.
    """
    result = F.col(result_col)
    is_unchanged = result["n_removed"] == 0
    column_updates = {"text": result["text"]}
    if "n_chars" in annotated_df.columns:
        column_updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(result["text"])
        )
    retained_df = annotated_df.filter(
        is_unchanged | (result["n_removed"] < result["n_words"])
    )
    return retained_df.withColumns(column_updates).drop(result_col)
