"""Reports on duplicate content and benchmark contamination in the documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.llm.decontamination import remove_benchmark_passages
from crewmart.llm.repeats import remove_repeats
from crewmart.llm.simhash import near_duplicate_groups
from crewmart.llm.tables import read_table, read_texts

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group.

    Uses 4-word shingles and a maximum Hamming distance of 4.
    """
    groups = near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as part of duplicated 35-word passages.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeats(read_texts(spark, data_dir), window_words=35)
    normalized_text = F.trim(
        F.regexp_replace("repeats.text", _IRREGULAR_WHITESPACE, " ")
    )
    return deduplicated.select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
        F.size("repeats.spans").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-word match with a benchmark item.

    ``items_sha256`` is the digest of the matched item IDs, sorted as strings and comma-joined.
    """
    benchmark = read_table(spark, data_dir, "benchmark", "item_id", "text")
    decontaminated = remove_benchmark_passages(
        read_texts(spark, data_dir), benchmark, window_words=10
    )
    return decontaminated.select(
        "doc_id",
        "leaks.n_words",
        F.col("leaks.n_removed").alias("n_hit"),
        F.size("leaks.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.item_ids", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_removed") > 0).alias("contaminated"),
        F.size("leaks.spans").alias("n_spans"),
    )
