"""Parse, merge and profile the schemaless JSON documents that hold employee metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions import documents
from crewmart.functions.fields import nullify_tokens_sql
from crewmart.functions.numbers import safe_divide
from crewmart.operators.joins import join_summary
from crewmart.operators.ranking import last_per_key
from crewmart.sources.records import JSON_NULL_TOKENS
from crewmart.storage.scratch import materialize


def parse_documents(raw_documents: DataFrame) -> DataFrame:
    """Extract the known keys of each landed employee document into typed columns."""
    document = F.col("document")
    parsed = raw_documents.withColumn("document", F.parse_json("document")).select(
        "file_path",
        F.col("position").alias("element_index"),
        "employee_id",
        documents.get_text(document, "employeeName").alias("employee_name"),
        documents.get_text_array(document, "skills").alias("skills"),
        documents.get_text_array(document, "certifications").alias("certifications"),
        documents.get_text_array(document, "languages").alias("languages"),
        documents.get_integer(document, "yearsExperience").alias("years_experience"),
        documents.get_boolean(document, "remoteEligible").alias("remote_eligible"),
    )
    employee_name = F.expr(nullify_tokens_sql("employee_name", JSON_NULL_TOKENS))
    return parsed.withColumn("employee_name", employee_name)


def get_latest_documents(raw_documents: DataFrame) -> DataFrame:
    """Return the latest document per employee id, ordered by file path, then position in file."""
    keyed_documents = raw_documents.filter(F.col("employee_id").isNotNull()).select(
        "employee_id",
        F.col("file_path").alias("new_path"),
        F.col("position").alias("new_index"),
        F.col("document").alias("new_document"),
    )
    return last_per_key(
        keyed_documents, "employee_id", F.struct("new_path", "new_index")
    )


def with_documents(employee: DataFrame, latest_documents: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_documents`` into ``employee``, returning only matched rows.

    ``source_path`` and ``source_index`` on ``employee`` identify the source of a row's document. It
    is replaced only by a document from a later position, so file arrival order does not matter.
    ``is_changed`` flags the rows whose document was replaced.
    """

    def build_sort_key(path_col: str, index_col: str) -> Column:
        return F.struct(F.col(path_col).alias("path"), F.col(index_col).alias("index"))

    # Nulls sort first within a struct, so any document counts as newer for a row with no source.
    is_newer = build_sort_key("new_path", "new_index") > build_sort_key(
        "source_path", "source_index"
    )
    replacements = {
        "employee_metadata": "new_document",
        "source_path": "new_path",
        "source_index": "new_index",
    }
    update_exprs = {
        old: F.when(is_newer, F.col(new)).otherwise(F.col(old))
        for old, new in replacements.items()
    }
    joined = join_summary(employee, latest_documents, ["employee_id"])
    merged = joined.withColumns(update_exprs | {"is_changed": is_newer})
    return merged.select(*employee.columns, "is_changed")


def document_lineage(employee: DataFrame) -> DataFrame:
    """Return each employee row's document and its source, years of experience and skill count."""
    document = F.col("document")
    return employee.withColumn(
        "document", documents.parse_document("employee_metadata")
    ).select(
        "employee_id",
        "employee_name",
        "source_path",
        "source_index",
        documents.get_integer(document, "yearsExperience").alias("years_experience"),
        F.array_size(documents.get_text_array(document, "skills"))
        .cast("bigint")
        .alias("skill_count"),
        "employee_metadata",
    )


def metadata_profile(employee: DataFrame) -> DataFrame:
    """Return skills, certifications and years of experience for each employee with a document."""
    document = F.col("document")
    return (
        employee.filter(F.col("employee_metadata").isNotNull())
        .withColumn("document", documents.parse_document("employee_metadata"))
        .select(
            "employee_id",
            "employee_name",
            documents.get_text_array(document, "skills").alias("skills"),
            documents.get_text_array(document, "certifications").alias(
                "certifications"
            ),
            documents.get_integer(document, "yearsExperience").alias("experience"),
        )
    )


def profile_json_keys(employee: DataFrame) -> DataFrame:
    """Count documents per top-level key and JSON type, ignoring documents that are not objects."""
    entries = F.map_entries(
        documents.object_to_map(documents.parse_document("employee_metadata"))
    )
    # Append a null sentinel entry to each object to count the objects in the same pass.
    entry = F.explode(
        F.array_append(entries, F.lit(None).cast("struct<key:string,value:variant>"))
    )
    counts = (
        employee.select(entry.alias("entry"))
        .groupBy(
            F.col("entry.key").alias("json_key"),
            documents.json_type(F.col("entry.value")).alias("json_type"),
        )
        .agg(F.count("*").alias("document_count"))
    )
    counts = materialize(counts, "census")
    object_count = counts.filter(F.col("json_key").isNull()).select("document_count")
    return counts.filter(F.col("json_key").isNotNull()).withColumn(
        "document_share", safe_divide(F.col("document_count"), object_count.scalar())
    )
