"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

Unit vectors are randomly rotated, which spreads every distance evenly over the dimensions, and
assigned to the inverted list of their nearest centroid. Each list is stored in row blocks, which
are split into column blocks. After each column block, a hypothesis test on the partial distance
prunes candidates that cannot be among a query's nearest (Gao and Long, "ADSampling", 2023).

Lists and queries are joined in blocks of bounded size, so a skewed list is spread over many tasks.
Each query probes its nearest lists first, and uses the resulting distance bound to prune the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.llm.arrays import concat_ranges, find_runs
from crewmart.llm.frames import (
    arrow_schema,
    checkpoint_to_scratch,
    share,
    shuffle_partitions,
    use_small_batches,
)

MAX_LISTS = 4096

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_BATCH = 256
_PAIRS_PER_BATCH = 8192
_KMEANS_ITERATIONS = 8

# The first pass scans one in this many of a query's lists to get a distance bound for the rest.
_FIRST_PASS_RATIO = 16

# Upper bound on the rounding error of single-precision squared distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """Coarse quantiser: the rotation matrix and each list's unit centroid in rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalize(vectors) @ self.rotation).astype(np.float32)

    def lists_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(
            -self.rotate(vectors) @ self.centroids.T, axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index.

    ``blocks`` has one row per block: ``list``, ``block``, ``ids``, ``vectors`` and ``columns``.
    """

    quantiser: Quantiser
    blocks: DataFrame
    list_sizes: np.ndarray
    block_rows: int
    column_block: int

    @property
    def dimensions(self) -> int:
        return len(self.quantiser.rotation)


def filter_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and ``vector`` of the rows that are valid for search.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite component. Other columns are ignored.
    """
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0))


def build_index(
    vectors: DataFrame,
    max_sample_values: int = 1 << 22,
    block_rows: int = 1024,
    column_block: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index the distinct rows from ``filter_valid_vectors`` that have the most common dimension.

    The number of lists is about the square root of the row count. Centroids are fitted to a sample
    of at most 64 vectors per list and ``max_sample_values`` components in total.
    """
    use_small_batches(vectors.sparkSession)
    length_counts_df = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)

    num_lists = min(math.isqrt(num_vectors), MAX_LISTS)
    sample_size = min(64 * num_lists, max(max_sample_values // dimensions, 1))
    sample_key = F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5
    downsampled_df = vectors.filter(sample_key <= 2 * sample_size / max(num_vectors, 1))
    sample = (
        downsampled_df.orderBy(sample_key)
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    quantiser = _fit_quantiser(_to_matrix(sample, dimensions), num_lists, seed)
    shared_quantiser = share(quantiser)

    @F.arrow_udf("int")
    def find_nearest_list(column: pa.Array) -> pa.Array:
        chunks = _split_into_chunks(
            shared_quantiser.value.rotate(_to_matrix(column, dimensions)),
            _ROWS_PER_BATCH,
        )
        list_ids = [
            (chunk @ shared_quantiser.value.centroids.T).argmax(axis=1)
            for chunk in chunks
        ]
        return pa.array(np.concatenate(list_ids), pa.int32())

    @F.arrow_udf("array<binary>")
    def encode_column_blocks(column: pa.Array) -> pa.Array:
        rotated_blocks = (
            shared_quantiser.value.rotate(_to_matrix(block.values, dimensions))
            for block in column
        )
        encoded = [
            [chunk.T.tobytes() for chunk in _split_into_chunks(rows.T, column_block)]
            for rows in rotated_blocks
        ]
        return pa.array(encoded, pa.list_(pa.binary()))

    assigned_df = checkpoint_to_scratch(
        vectors.distinct().withColumn("list", find_nearest_list("vector")), "filed"
    )
    list_sizes = _list_sizes(assigned_df, len(quantiser.centroids))
    blocks_df = (
        assigned_df.groupBy(
            "list", _block_number(list_sizes, block_rows).alias("block")
        )
        .agg(F.array_sort(F.collect_list(F.struct("id", "vector"))).alias("rows"))
        .selectExpr("list", "block", "rows.id AS ids", "rows.vector AS vectors")
        .withColumn("columns", encode_column_blocks("vectors"))
    )
    return VectorIndex(
        quantiser,
        checkpoint_to_scratch(blocks_df, "index"),
        list_sizes,
        block_rows,
        column_block,
    )


def exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search for a small in-memory table of ``queries`` (``id``, ``vector``).

    The result has the same columns as ``search``, plus the ``list`` of each neighbour.
    """
    dimensions = index.dimensions
    vectors = _l2_normalize(_to_matrix(queries["vector"].combine_chunks(), dimensions))
    shared_queries = share((queries["id"].to_numpy(), vectors))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = shared_queries.value
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            list_ids = np.repeat(batch["list"].to_numpy(), batch["ids"].value_lengths())
            scores = (
                query_vectors
                @ _l2_normalize(_to_matrix(batch["vectors"].flatten(), dimensions)).T
            )
            scores[query_ids[:, None] == ids] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            row_idx = top_k.ravel()
            match_columns = [
                query_ids[query_idx],
                ids[row_idx],
                scores[query_idx, row_idx],
                list_ids[row_idx],
            ]
            yield pa.record_batch(
                match_columns, ["query_id", "vec_id", "score", "list"]
            )

    matches_df = index.blocks.select("list", "ids", "vectors").mapInArrow(
        scan_partition, f"{_MATCH_SCHEMA}, list int"
    )
    return _top_k_matches(matches_df.filter(F.col("query_id") != F.col("vec_id")), k)


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    max_queries: int = 256,
) -> int:
    """Estimate how many lists to probe to reach ``recall``, using a deterministic query sample."""
    queries = queries.filter(F.size("vector") == index.dimensions)
    sample = queries.orderBy(F.xxhash64("id")).limit(max_queries).toArrow()
    ground_truth = (
        exact_neighbours(index, sample, k).select("query_id", "list").collect()
    )
    if not ground_truth:
        return 1
    vectors = _to_matrix(sample["vector"].combine_chunks(), index.dimensions)
    list_ranks = np.argsort(index.quantiser.lists_by_nearness(vectors), axis=1)
    ranks_by_query = dict(zip(sample["id"].to_pylist(), list_ranks))
    required_probes = [
        ranks_by_query[query_id][list_id] + 1 for query_id, list_id in ground_truth
    ]
    return int(np.quantile(required_probes, recall, method="higher"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    probes: int | None = None,
    significance: float = 3.5,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of ``queries`` from ``filter_valid_vectors``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity
    of the original vectors in double precision. Ties go to the smaller id. A query never matches
    its own id, and returns all other rows if there are fewer than ``k``.

    Each query scans its ``probes`` nearest lists, or more if they hold too few rows. The default
    comes from ``probes_for_recall``. A candidate is pruned when its partial distance is more than
    ``significance`` standard deviations above that expected for the k-th nearest neighbour.

    Queries whose dimension differs from the index are dropped. Queries are deduplicated by id,
    keeping the greatest vector. Empty ``queries`` or an empty index returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_df = queries.filter(F.size("vector") == index.dimensions)
    queries = checkpoint_to_scratch(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector")), "queries"
    )
    probes = probes or probes_for_recall(index, queries, k)

    queries = checkpoint_to_scratch(
        queries.withColumn("lists", _probed_lists(index, probes, k)), "probes"
    )
    first_pass_probes = math.ceil(probes / _FIRST_PASS_RATIO)

    first_pass_columns = {
        "lists": F.slice("lists", 1, first_pass_probes),
        "bound": F.lit(math.inf),
    }
    first_pass_df = _scan_lists(
        index, queries.withColumns(first_pass_columns), k, significance
    )
    first_pass_df = checkpoint_to_scratch(_top_k_matches(first_pass_df, k), "near")

    kth_score_df = first_pass_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), "score"
    )
    second_pass_columns = {
        "lists": F.slice("lists", first_pass_probes + 1, MAX_LISTS),
        "bound": F.coalesce(2 - 2 * F.col("score"), F.lit(math.inf)),
    }
    queries = checkpoint_to_scratch(
        queries.join(kth_score_df, "id", "left").withColumns(second_pass_columns),
        "bounds",
    )
    second_pass_df = _scan_lists(index, queries, k, significance)
    return _top_k_matches(second_pass_df.union(first_pass_df.drop("rank")), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def adaptive_scan(
    queries: np.ndarray,
    bounds: np.ndarray,
    column_blocks: list[np.ndarray],
    significance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and squared distance of pairs that pass every pruning test.

    Under a random rotation, the first ``d`` of ``D`` dimensions account for ``d / D`` of a squared
    distance on average, and the square root of that fraction has a relative standard deviation of
    about ``sqrt((D - d) / (2 D d))``. The test runs after each column block and is exact after the
    last one.
    """
    dimensions = queries.shape[1]

    def compute_thresholds(scanned_dims: int) -> np.ndarray:
        margin = 1 + significance * math.sqrt(
            (dimensions - scanned_dims) / (2 * dimensions * scanned_dims)
        )
        return (
            bounds * scanned_dims / dimensions * margin**2 + _ROUNDING_TOLERANCE
        ).astype(np.float32)

    first_block, scanned_dims = column_blocks[0], column_blocks[0].shape[1]
    query_prefix = queries[:, :scanned_dims]
    distances = (
        (query_prefix**2).sum(axis=1)[:, None]
        + (first_block**2).sum(axis=1)
        - 2 * query_prefix @ first_block.T
    )
    query_idx, row_idx = np.nonzero(
        distances <= compute_thresholds(scanned_dims)[:, None]
    )
    distances = distances[query_idx, row_idx]
    for block in column_blocks[1:]:
        query_slice = np.ascontiguousarray(
            queries[:, scanned_dims : scanned_dims + block.shape[1]]
        )
        diffs = query_slice.take(query_idx, axis=0) - block.take(row_idx, axis=0)
        distances += np.einsum("ij,ij->i", diffs, diffs)
        scanned_dims += block.shape[1]
        candidate_idx = np.flatnonzero(
            distances <= compute_thresholds(scanned_dims)[query_idx]
        )
        query_idx = query_idx[candidate_idx]
        row_idx = row_idx[candidate_idx]
        distances = distances[candidate_idx]
    return query_idx, row_idx, distances


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length. Scaling by a power of two first is exact and prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_quantiser(sample: np.ndarray, num_lists: int, seed: int) -> Quantiser:
    """Generate a random rotation and run spherical k-means on an already shuffled sample."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2)
    )
    points = (_l2_normalize(sample) @ rotation if len(sample) else rotation[:1]).astype(
        np.float32
    )
    centroids = np.unique(points[: max(num_lists, 1)], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        # Give each centroid a small weight in its own cluster so that no cluster ends up empty.
        sums = 1e-3 * centroids
        for chunk in _split_into_chunks(points, _ROWS_PER_BATCH):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = _l2_normalize(sums)
    return Quantiser(rotation, centroids)


def _list_sizes(df: DataFrame, num_lists: int) -> np.ndarray:
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in df.groupBy("list").count().collect():
        sizes[list_id] = size
    return sizes


def _block_count(list_sizes: np.ndarray, block_rows: int) -> Column:
    """Return the number of blocks in the row's ``list``."""
    counts = np.maximum(-(-list_sizes // block_rows), 1).tolist()
    return F.from_json(F.lit(str(counts)), "array<int>")[F.col("list")]


def _block_number(list_sizes: np.ndarray, block_rows: int) -> Column:
    return F.pmod(F.hash("id", "vector"), _block_count(list_sizes, block_rows))


def _explode_block_numbers(list_sizes: np.ndarray, block_rows: int) -> Column:
    return F.explode(F.sequence(F.lit(0), _block_count(list_sizes, block_rows) - 1))


def _probed_lists(index: VectorIndex, probes: int, k: int) -> Column:
    """Return the ids of the lists to probe for ``vector``, nearest first."""
    shared_quantiser = share(index.quantiser)
    list_sizes = index.list_sizes
    dimensions = index.dimensions

    @F.arrow_udf("array<int>")
    def select_probe_lists(column: pa.Array) -> pa.Array:
        probe_lists = []
        for chunk in _split_into_chunks(
            _to_matrix(column, dimensions), _ROWS_PER_BATCH
        ):
            for list_ids in shared_quantiser.value.lists_by_nearness(chunk):
                required_probes = max(
                    probes, np.searchsorted(np.cumsum(list_sizes[list_ids]), k + 1) + 1
                )
                probe_lists.append(list_ids[:required_probes].astype(np.int32))
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return select_probe_lists("vector")


def _scan_lists(
    index: VectorIndex, queries: DataFrame, k: int, significance: float
) -> DataFrame:
    """Cogroup each block of a list with each group of queries probing it, and scan for matches."""
    probes_df = queries.select(
        "id", "vector", "bound", F.explode("lists").alias("list")
    )
    query_counts = _list_sizes(probes_df, len(index.list_sizes))
    probes_df = probes_df.withColumn(
        "party", _block_number(query_counts, index.block_rows)
    )
    probes_df = probes_df.withColumn(
        "block", _explode_block_numbers(index.list_sizes, index.block_rows)
    )
    blocks_df = index.blocks.withColumn(
        "party", _explode_block_numbers(query_counts, index.block_rows)
    )
    shared_quantiser = share(index.quantiser)
    schema = arrow_schema(_MATCH_SCHEMA)

    def scan_cogroup(block: pa.Table, query_group: pa.Table) -> pa.Table:
        rows = block.to_struct_array() if len(block) else []
        match_batches = (
            _scan_block(row, query_group, shared_quantiser.value, k, significance)
            for row in rows
        )
        return pa.Table.from_batches(chain(*match_batches), schema)

    keys = ["list", "block", "party"]
    num_partitions = shuffle_partitions(queries.sparkSession)
    blocks_df, probes_df = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (blocks_df, probes_df)
    )
    return blocks_df.cogroup(probes_df).applyInArrow(scan_cogroup, _MATCH_SCHEMA)


def _scan_block(
    block: pa.StructScalar,
    query_group: pa.Table,
    quantiser: Quantiser,
    k: int,
    significance: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest rows in one block that are within its distance bound."""
    dimensions = len(quantiser.rotation)
    ids = block["ids"].values.to_numpy()
    vectors = _l2_normalize(_to_matrix(block["vectors"].values, dimensions))
    column_blocks = [
        np.frombuffer(raw, "f4").reshape(len(ids), -1)
        for raw in block["columns"].as_py()
    ]
    for batch in query_group.select(["id", "vector", "bound"]).to_batches(
        _ROWS_PER_BATCH
    ):
        query_ids, query_vectors, bounds = batch.columns
        query_ids, query_vectors = query_ids.to_numpy(), _to_matrix(
            query_vectors, dimensions
        )
        rotated, query_vectors = quantiser.rotate(query_vectors), _l2_normalize(
            query_vectors
        )
        query_idx, row_idx, pair_distances = adaptive_scan(
            rotated, bounds.to_numpy(), column_blocks, significance
        )

        # Compute exact scores only for rows that may be in a query's top k for this block.
        distances = np.full((len(query_ids), max(len(ids), k)), np.nan, np.float32)
        distances[query_idx, row_idx] = np.where(
            query_ids[query_idx] == ids[row_idx], np.nan, pair_distances
        )
        kth_distances = np.nan_to_num(
            np.partition(distances, k - 1, axis=1)[:, k - 1 : k], nan=np.inf
        )
        query_idx, row_idx = np.nonzero(
            distances <= kth_distances + _ROUNDING_TOLERANCE
        )
        pairs = zip(
            _split_into_chunks(query_idx, _PAIRS_PER_BATCH),
            _split_into_chunks(row_idx, _PAIRS_PER_BATCH),
        )
        scores = np.concatenate(
            [(query_vectors[q] * vectors[r]).sum(axis=1) for q, r in pairs]
        )

        order = np.lexsort((ids[row_idx], -scores, query_idx))
        run_starts, run_lengths = find_runs(query_idx)
        top_k = order[concat_ranges(run_starts, np.minimum(run_lengths, k))]
        match_columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(match_columns, ["query_id", "vec_id", "score"])


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
