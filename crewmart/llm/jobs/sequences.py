"""Pack documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from crewmart.llm.packing import pack_documents, with_checksums
from crewmart.llm.tables import default_tokenizer_file, read_texts


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 1024-token sequences."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    chunks = pack_documents(read_texts(spark, data_dir), tokenizer_file, 1024, end_id=0)
    return with_checksums(chunks).drop("token_ids")
