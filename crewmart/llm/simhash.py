"""Cluster near-duplicate documents using SimHash with pigeonring filtering.

Each fingerprint is split into ``m`` segments arranged in a ring. If two fingerprints are within
Hamming distance ``d``, there is a starting segment from which every chain of ``l`` consecutive
segments differs in at most ``l * d / m`` bits (Qin and Xiao, "Pigeonring", 2018). With
``m = d + 1``, the first segment matches exactly and each additional segment allows one more
differing bit, which can affect only one half-segment. The half-segments that must match form the
bucket key for the shuffle. Larger corpora use longer chains to keep buckets small. Within a bucket,
per-chain distance thresholds prune candidates before the full Hamming distance is computed.

Fingerprints are deduplicated first. Oversized buckets are split into tiles that are compared in
separate tasks, and each task emits only a spanning forest of its matches rather than all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.llm.arrays import sizes_to_offsets, segment_ids, find_runs
from crewmart.llm.frames import (
    JOIN_KEY_COLUMNS,
    document_key,
    checkpoint_to_scratch,
    shuffle_partitions,
    make_text_udf,
)
from crewmart.llm.hashing import xxh64
from crewmart.llm.words import WHITESPACE, Words, build_translation_table
from crewmart.operators.components import find_connected_components

BITS = 64

_WORD_RULE = build_translation_table(WHITESPACE, lower_case=True)
_SHINGLE_SEED = 42
_CELL_KEY_COLUMNS = ["table", "bucket", "low_tile", "high_tile"]
_LINKS_PER_BATCH = 1 << 18

# Each extra segment in a bucket's chain triples the shuffle, so it only pays off above this size.
_BUCKET_ROWS = 1024
_BUCKET_CHAINS = (2, 3, 4)


@dataclass(frozen=True)
class Ring:
    """Pigeonring segment layout for matching fingerprints within ``max_distance`` bits.

    Bucket keys use chains of ``bucket_chain`` segments. All chain lengths find the same matches.
    """

    max_distance: int
    bucket_chain: int = 2

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // 2 or self.bucket_chain < 1:
            raise ValueError(
                "max_distance must lie between 0 and 31, and bucket_chain above 0"
            )

    @classmethod
    def for_corpus(cls, max_distance: int, num_fingerprints: int) -> "Ring":
        """Choose the shortest chain that keeps buckets small for the distinct fingerprint count."""
        *rings, finest = (cls(max_distance, length) for length in _BUCKET_CHAINS)
        return next(
            (ring for ring in rings if num_fingerprints <= ring.capacity), finest
        )

    @property
    def capacity(self) -> float:
        """Number of random fingerprints at which buckets reach their target size."""
        return _BUCKET_ROWS * 2 ** np.bitwise_count(self.bucket_masks()).mean()

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain_masks(self, length: int) -> np.ndarray:
        """Return the bitmask of the ``length``-segment chain starting at each segment."""
        starts = range(0, 2 * self.segments, 2)
        return np.array(
            [self._halves(*range(i, i + 2 * length)) for i in starts], np.uint64
        )

    def bucket_masks(self) -> np.ndarray:
        """Return a bitmask per possible set of matching half-segments, ordered by chain start.

        The thresholds place the n-th differing bit at least n segments after the chain start.
        """
        length = min(self.bucket_chain, self.segments)
        halves = range(2 * length)
        patterns = [
            set(halves) - set(mismatched)
            for mismatched in combinations(halves, length - 1)
            if all(half // 2 >= n for n, half in enumerate(mismatched, 1))
        ]
        starts = range(0, 2 * self.segments, 2)
        masks = [
            self._halves(*(i + half for half in equal))
            for i in starts
            for equal in patterns
        ]
        return np.array(masks, np.uint64)

    def _halves(self, *indices: int) -> int:
        """Return the bitmask of the given half-segments. Indices wrap around the ring."""
        num_halves = 2 * self.segments
        selected = {index % num_halves for index in indices}
        return sum(
            1 << bit for bit in range(BITS) if bit * num_halves // BITS in selected
        )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle is joined
    with single spaces and hashed with XXH64 (seed 42); a text shorter than ``shingle_words`` is a
    single shingle. A bit is set if it is set in more than half of the hashes. Null texts and texts
    with no words return 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def simhash(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, _WORD_RULE)
        data, offsets = words.single_spaced()
        shingle_counts, starts, sizes = words.windows(shingle_words)
        hashes = xxh64(
            data, offsets[starts], offsets[starts + sizes] - 1, _SHINGLE_SEED
        )
        majority = 2 * _count_set_bits(hashes, shingle_counts) > shingle_counts[:, None]
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )

    return make_text_udf(simhash, "long")(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the minimum ID in the connected component. ``tile_rows`` only limits the work per task.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows are preserved. A row with a null ID still connects other rows and gets their
    minimum ID, or null if there is none. Other columns are ignored, and empty input returns no
    rows.
    """
    fingerprints = checkpoint_to_scratch(
        _compute_fingerprints(documents, shingle_words, id_column, text_column),
        "prints",
    )
    representatives = _find_cluster_representatives(
        fingerprints, max_distance, tile_rows
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 8192,
) -> DataFrame:
    """Keep one unmodified row from each cluster found by ``near_duplicate_groups``.

    The row with the smallest ID is kept, with null IDs ordered last. Ties on both ID and text are
    broken arbitrarily. Null and empty texts belong to the same cluster.
    """
    fingerprints = checkpoint_to_scratch(
        _compute_fingerprints(documents, shingle_words, id_column, text_column),
        "prints",
    )
    representatives = _find_cluster_representatives(
        fingerprints, max_distance, tile_rows
    ).filter("leads")
    row_number = F.row_number().over(
        Window.partitionBy(*JOIN_KEY_COLUMNS).orderBy(*JOIN_KEY_COLUMNS)
    )
    return (
        documents.select(
            *document_key(id_column, text_column), F.struct("*").alias("row")
        )
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .join(
            representatives.select("leader.*").select(*JOIN_KEY_COLUMNS),
            JOIN_KEY_COLUMNS,
        )
        .select("row.*")
    )


def fingerprint_links(
    fingerprints: DataFrame, ring: Ring, tile_rows: int = 8192
) -> DataFrame:
    """Return edges (``one``, ``other``) that span each cluster of distinct fingerprints."""
    if tile_rows < 1:
        raise ValueError("tile_rows must be at least 1")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(cells, ring) for cells in _align_batches_to_cells(batches)
        )

    return (
        _assign_bucket_cells(fingerprints, ring, tile_rows)
        .repartition(shuffle_partitions(fingerprints.sparkSession), *_CELL_KEY_COLUMNS)
        .sortWithinPartitions("bucket", "table", "low_tile", "high_tile", "tile")
        .mapInArrow(find_edges, "one long, other long")
    )


def _count_set_bits(hashes: np.ndarray, hash_counts: np.ndarray) -> np.ndarray:
    """Count, per text and bit position, the hashes that have that bit set.

    Each uint64 holds eight one-byte counters, so hashes are summed in blocks of at most 255.
    """
    block_counts = -(-hash_counts // 255)
    block_offsets = sizes_to_offsets(block_counts)
    rows = segment_ids(block_counts)
    starts = sizes_to_offsets(hash_counts)[rows] + 255 * (
        np.arange(len(rows)) - block_offsets[rows]
    )
    low_bit_mask = np.uint64(0x0101010101010101)
    sums = [np.add.reduceat((hashes >> bit) & low_bit_mask, starts) for bit in range(8)]
    block_sums = np.stack(
        [lane.astype("<u8").view(np.uint8) for lane in sums], 1
    ).reshape(-1, BITS)
    prefix_sums = np.vstack(
        [np.zeros(BITS, np.int64), np.cumsum(block_sums, 0, np.int64)]
    )
    return np.diff(prefix_sums[block_offsets], axis=0)


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        *document_key(id_column, text_column),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its cluster's representative document (``leader``).

    ``leads`` is true for the representative's own fingerprint.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *JOIN_KEY_COLUMNS
    )
    distinct = checkpoint_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "distinct",
    )
    edges = fingerprint_links(
        distinct, Ring.for_corpus(max_distance, distinct.count()), tile_rows
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = distinct.join(roots, "fingerprint", "left")
    clustered = checkpoint_to_scratch(
        clustered.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    representatives = checkpoint_to_scratch(
        clustered.groupBy("root").agg(F.min("own").alias("leader")), "firsts"
    )
    is_representative = (F.col("own") == F.col("leader")).alias("leads")
    return checkpoint_to_scratch(
        clustered.join(representatives, "root").select(
            "fingerprint", "leader", is_representative
        ),
        "leaders",
    )


def _assign_bucket_cells(
    fingerprints: DataFrame, ring: Ring, tile_rows: int
) -> DataFrame:
    """Assign fingerprints to buckets, splitting oversized buckets into tiles.

    A cell is a pair of tiles in a bucket. Each row is replicated to every cell containing its tile.
    """
    masks = ring.bucket_masks().view(np.int64).tolist()
    buckets = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = fingerprints.select(
        "fingerprint", F.posexplode(buckets).alias("table", "bucket")
    )
    sizes = entries.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    oversized_buckets = checkpoint_to_scratch(
        sizes.filter(F.col("tiles") > 1), "crowded"
    )

    num_tiles = F.coalesce("tiles", F.lit(1)).cast("int")
    return (
        entries.join(oversized_buckets, ["table", "bucket"], "left")
        .withColumn("tile", F.pmod(F.hash("fingerprint"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("low_tile", F.least("tile", "partner"))
        .withColumn("high_tile", F.greatest("tile", "partner"))
        .select(*_CELL_KEY_COLUMNS, "tile", "fingerprint")
    )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell crosses a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts, _ = find_runs(
            *(combined[name].to_numpy() for name in _CELL_KEY_COLUMNS)
        )
        if starts[-1]:
            yield combined[: starts[-1]]
        pending = [combined[starts[-1] :]]
    yield from pending


def _spanning_forest(cells: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Connect each fingerprint to the minimum fingerprint of its component within these cells."""
    values, node_ids = np.unique(cells["fingerprint"].to_numpy(), return_inverse=True)
    roots = np.arange(len(values))
    pending, num_pending = [], 0
    for left, right in _find_similar_pairs(cells, ring):
        edges = np.stack([roots[node_ids[left]], roots[node_ids[right]]])
        pending.append(edges[:, edges[0] != edges[1]])
        num_pending += pending[-1].shape[1]
        if num_pending >= _LINKS_PER_BATCH:
            roots = _union_components(roots, np.hstack(pending))
            pending = []
            num_pending = 0
    if pending:
        roots = _union_components(roots, np.hstack(pending))
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {"one": values[non_roots], "other": values[roots[non_roots]]}
    )


def _find_similar_pairs(
    cells: pa.RecordBatch, ring: Ring
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of matching pairs, checking one candidate per row in each iteration."""
    columns = {name: cells[name].to_numpy() for name in cells.schema.names}
    values = columns["fingerprint"].view(np.uint64)
    chain_start = columns["table"] * ring.segments // len(ring.bucket_masks())
    chains = [
        (ring.chain_masks(size), ring.budget(size)) for size in range(2, ring.segments)
    ]

    def get_run_ends(*names: str) -> np.ndarray:
        starts, sizes = find_runs(*(columns[name] for name in names))
        return np.repeat(starts + sizes, sizes)

    # Candidates are the subsequent rows in a single-tile cell, or the higher tile's rows otherwise.
    rows = np.arange(len(values))
    is_single_tile = columns["low_tile"] == columns["high_tile"]
    candidates = np.where(
        is_single_tile, rows + 1, get_run_ends(*_CELL_KEY_COLUMNS, "tile")
    )
    cell_ends = get_run_ends(*_CELL_KEY_COLUMNS)
    while (active := candidates < cell_ends).any():
        if not active.all():
            rows = rows[active]
            candidates = candidates[active]
            cell_ends = cell_ends[active]
        left = rows
        right = candidates
        diff_bits = values[rows] ^ values[candidates]
        for masks, limit in chains:
            passed = np.flatnonzero(
                np.bitwise_count(diff_bits & masks[chain_start[left]]) <= limit
            )
            left = left[passed]
            right = right[passed]
            diff_bits = diff_bits[passed]
        is_match = np.bitwise_count(diff_bits) <= ring.max_distance
        if is_match.any():
            yield left[is_match], right[is_match]
        candidates = candidates + 1


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components joined by ``edges``, compressing all paths to the minimum node."""
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots
