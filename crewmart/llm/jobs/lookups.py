"""Jobs for license detection and nearest-neighbour search over embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.llm.licenses import known_licenses, scan_licenses
from crewmart.llm.neighbours import build_index, search, filter_valid_vectors
from crewmart.llm.tables import read_table, read_texts


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document against known licenses and detect the licenses declared in its lines."""
    return scan_licenses(read_texts(spark, data_dir), known_licenses(spark))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by cosine similarity for embeddings whose ID is divisible by 50."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter(F.col("id") % 50 == 0), k=5)
