"""Pack tokenised documents into training sequences with little padding.

Documents are randomly assigned to groups of a few megabytes, and each group is tokenised and
packed independently. This needs a single shuffle of the text, which is smaller than its token ids.
Random grouping also mixes the sources and distributes duplicate texts across all tasks, even when
they share an id.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slices_by_size,
)
from crewmart.llm.frames import (
    checkpoint_to_scratch,
    share,
    shuffle_partitions,
    use_small_batches,
)
from crewmart.llm.tokens import CachingEncoder

ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)

# A sequence id holds the group number in its high bits and a counter in this many low bits.
_SEQUENCE_BITS = 32

# Per-document overhead added to the text size, so that empty documents count towards group size.
_DOCUMENT_BYTES = 64


class TournamentTree:
    """Track the free space of ``bins`` bins. Each inner node stores the maximum of its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room. Return the bin and the item's offset in it."""
        free, node = self._free, 1
        while node < self._first_leaf:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and offset of each item. Items of equal size are placed in input order."""
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [tree.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences using first-fit decreasing.

    Each document is encoded with ``tokenizer_file``, a ``tokenizers`` definition on the submitting
    machine, and terminated with ``end_id``. Only documents longer than a sequence are split, into
    full-length pieces and a remainder. Larger groups reduce padding but need more memory. The
    result depends on the rows and the ``seed``, not on input partitioning or order.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` (contiguous
    from 0) and ``token_ids`` (little-endian unsigned 32-bit). Other input columns are ignored.

    A null or empty text yields only ``end_id``, and long texts are never truncated. Duplicate rows
    are each packed, and null ids are preserved. Pieces of equal length are placed in the seeded
    random order. Empty input produces no pieces.
    """
    if min(sequence_length, group_bytes) < 1:
        raise ValueError("sequence_length and group_bytes must be at least 1")
    use_small_batches(documents.sparkSession)
    encoder = share(CachingEncoder(Path(tokenizer_file).read_text("utf-8")))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = 0
        for group in _iter_group_batches(batches, 2 * group_bytes):
            next_sequence = max(
                next_sequence, group["group"][0].as_py() << _SEQUENCE_BITS
            )
            ids, offsets = encoder.value.encode(group["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            pieces = _pack_group(
                group["doc_id"], ids, doc_tokens, sequence_length, next_sequence
            )
            next_sequence = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield pieces

    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    return _shuffle_into_groups(texts, group_bytes, seed).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each piece's token ids, after the ``length`` column."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Each row has ``sequence_id``, the ``doc_ids`` and ``lengths`` of its pieces in order,
    ``n_tokens`` and ``token_ids``. Token ids are padded to ``sequence_length`` unless the token
    count is a power of two.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        ordered.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_pad = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_pad))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "n_tokens",
        F.concat(token_ids, padding).alias("token_ids"),
    )


def _shuffle_into_groups(texts: DataFrame, group_bytes: int, seed: int) -> DataFrame:
    """Assign each row a ``group`` from a seeded content hash, then repartition and sort by it."""
    texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    size = F.sum(F.octet_length("text").cast("long") + _DOCUMENT_BYTES).alias("bytes")
    hash_stats = texts.groupBy("draw").agg(F.count("*").alias("copies"), size)
    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > group_bytes)
    total_bytes, has_skew = hash_stats.agg(F.sum("bytes"), F.bool_or(is_skewed)).first()
    if has_skew:
        skewed_keys = checkpoint_to_scratch(
            hash_stats.filter(is_skewed).select("draw"), "crowded"
        )
        salted = _salt_duplicate_rows(texts.join(skewed_keys, "draw", "left_semi"))
        texts = texts.join(skewed_keys, "draw", "left_anti").unionByName(salted)

    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    return (
        texts.withColumn("group", F.pmod("draw", F.lit(n_groups)).cast("int"))
        .repartitionById(min(n_groups, shuffle_partitions(texts.sparkSession)), "group")
        .sortWithinPartitions("group", "draw")
    )


def _salt_duplicate_rows(duplicates: DataFrame) -> DataFrame:
    """Salt the hash of duplicate rows deterministically, so task retries give the same result.

    Duplicates are counted and then regenerated with an index each, in chunks spread across tasks.
    """
    last_index = F.col("count") - 1
    chunk_size = F.ceil(F.sqrt("count"))
    salts = F.sequence("chunk", F.least(F.col("chunk") + chunk_size - 1, last_index))
    return (
        duplicates.groupBy("draw", "doc_id", "text")
        .count()
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), last_index, chunk_size)))
        .repartition(shuffle_partitions(duplicates.sparkSession), "draw", "chunk")
        .withColumn("number", F.explode(salts))
        .select("doc_id", "text", F.xxhash64("draw", "number").alias("draw"))
    )


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input by ``group``, splitting groups that far exceed the target size."""

    def concat_and_split(
        group_batches: Sequence[pa.RecordBatch],
    ) -> list[pa.RecordBatch]:
        rows = pa.concat_batches(group_batches)
        max_rows = max_bytes // _DOCUMENT_BYTES + 1
        return [
            rows[part] for part in slices_by_size(rows["text"], max_bytes, max_rows)
        ]

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start, size in zip(*find_runs(batch["group"].to_numpy())):
            if pending and pending[0]["group"][0] != batch["group"][start]:
                yield pending.pop()
            *full_batches, remainder = concat_and_split(
                [*pending, batch.slice(start, size)]
            )
            yield from full_batches
            pending = [remainder]
    yield from pending


def _pack_group(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_tokens: np.ndarray,
    capacity: int,
    first_sequence: int,
) -> pa.RecordBatch:
    """Split the documents of one group into pieces and bin-pack them into sequences."""
    piece_counts = -(-doc_tokens // capacity)
    rows = segment_ids(piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[rows] - starts, capacity)
    sequences, offsets = first_fit_decreasing(lengths, capacity)
    id_bytes = ids.astype("<u4", copy=False).view(np.uint8)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            "sequence_id": sequences + first_sequence,
            "offset": offsets.copy(),
            "token_ids": binary_array(
                id_bytes, sizes_to_offsets(lengths) * ID_BYTES
            ).cast(pa.binary()),
        }
    )
