"""Identify languages with error-correcting output codes.

Each language has a codeword, and each bit of the code has its own binary classifier over hashed
character n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a
codeword is the logistic loss of all classifiers, each weighted by its accuracy on that language.
The nearest codeword is the prediction, and a close runner-up marks the text as ambiguous.

The classifiers are trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): in each
epoch, tasks run stochastic gradient descent on their shards and Spark averages the weights.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.llm.arrays import sizes_to_offsets, find_runs
from crewmart.llm.frames import (
    checkpoint_to_scratch,
    share,
    struct_array,
    make_text_udf,
    use_small_batches,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 20

# In the character table, a letter maps to its lowercase code point with this bit set.
_LETTER_FLAG = 1 << 24
_SEPARATOR = ord(" ")

_SHARD_DOCUMENTS = 2500
_LEARNING_RATE = 0.5
_EXCERPT_CHARS = (12, 40, 150)


class _NGrams(NamedTuple):
    """L2-normalised features in CSR layout: text ``t`` spans ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    has_letter: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Parameters of the language classifier.

    ``code`` and ``reliability`` have one row per language; ``weights`` has one per n-gram bucket.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    characters: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each classifier's log odds per text, and whether each text contains a letter."""
        features = _extract_ngram_features(_decode_texts(texts), self.characters)
        bit_margins = [
            np.add.reduceat(
                bit_weights.take(features.buckets) * features.values,
                features.offsets[:-1],
            )
            for bit_weights in np.ascontiguousarray(self.weights.T)
        ]
        return np.column_stack(bit_margins).astype(np.float64), features.has_letter

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted loss of each text against each codeword. The weights average 1."""
        loss_weights = self.reliability / self.reliability.mean(axis=1, keepdims=True)
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        return (
            pos_loss @ (loss_weights * (self.code > 0)).T
            + neg_loss @ (loss_weights * (self.code < 0)).T
        )


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Generate a code matrix with one row of +1 and -1 values per language.

    For up to six languages, the code is exhaustive, with one bit per binary split. Larger codes
    use 10 log2(n) balanced random bits, from the candidate with the largest minimum Hamming
    distance.
    """
    if num_languages <= 6:
        splits = [(1, *rest) for rest in product((-1, 1), repeat=num_languages - 1)]
        return np.array(splits[:-1] or splits, np.float32).T
    rng = np.random.default_rng(seed)
    signs = np.resize(np.float32([1, -1]), num_languages)
    bits = np.tile(signs[:, None], math.ceil(10 * math.log2(num_languages)))
    candidates = (rng.permuted(bits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit_language_model(
    examples: DataFrame,
    max_per_language: int = 5000,
    epochs: int = 2,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on a seeded sample of at most ``max_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model predicts
    only ``und``.
    """
    spark = examples.sparkSession
    use_small_batches(spark)
    languages, sample_df = _sample_per_language(
        examples, max_per_language, seed, text_column, language_column
    )
    code = generate_codewords(max(len(languages), 1), seed)
    weights = np.zeros((_NUM_BUCKETS, code.shape[1]), np.float32)
    model = LanguageModel(
        languages or [UNDETERMINED], code, abs(code), weights, _character_table()
    )
    if len(languages) < 2:
        return model
    num_shards = math.ceil(sample_df.count() / _SHARD_DOCUMENTS)
    for epoch in range(epochs):
        model = replace(
            model, weights=_train_epoch(sample_df, model, num_shards, (seed, epoch))
        )
    return replace(model, reliability=_estimate_bit_reliability(sample_df, model))


def identify_language(
    text: Column | str, model: LanguageModel, ambiguity_threshold: float = 0.9
) -> Column:
    """Classify a text, returning a struct of ``language``, ``score``, ``runner_up`` and ``ambiguous``.

    ``score`` is the predicted language's softmax probability over the negative distances, each
    divided by the code's minimum Hamming distance. A text is ``ambiguous`` if the prediction has
    less than ``ambiguity_threshold`` of the combined probability of the top two languages.

    A text that is null or has no letters is ``und`` with score 0, and ambiguous. Ties go to the
    language that sorts first. Predictions depend only on the text, so equal texts get equal
    results.
    """
    shared_model = share(model)
    code_similarities = (model.code @ model.code.T)[np.triu_indices(len(model.code), 1)]
    num_bits = model.code.shape[1]
    min_hamming_distance = max(
        (num_bits - code_similarities.max(initial=-num_bits)) / 2, 1
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        margins, has_letter = shared_model.value.margins(texts)
        distances = shared_model.value.distances(margins) / min_hamming_distance
        distances = np.column_stack([distances, np.full(len(texts), np.inf)])
        best_idx, runner_up_idx = np.argsort(distances, axis=1, kind="stable")[:, :2].T
        odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
        pairwise_confidence = 1 / (1 + odds[np.arange(len(texts)), runner_up_idx])
        labels = np.array([*shared_model.value.languages, None], object)
        return struct_array(
            {
                "language": pa.array(
                    np.where(has_letter, labels[best_idx], UNDETERMINED), pa.string()
                ),
                "score": np.where(has_letter, 1 / odds.sum(axis=1), 0.0),
                "runner_up": pa.array(
                    np.where(has_letter, labels[runner_up_idx], None), pa.string()
                ),
                "ambiguous": ~has_letter | (pairwise_confidence < ambiguity_threshold),
            }
        )

    result_schema = (
        "struct<language: string, score: double, runner_up: string, ambiguous: boolean>"
    )
    return make_text_udf(predict_batch, result_schema)(text)


def _character_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters, keeps marks and maps the rest to spaces."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if character.isalpha():
            table[ord(character)] = ord(character.lower()[0]) | _LETTER_FLAG
        elif unicodedata.category(character).startswith("M"):
            table[ord(character)] = ord(character)
    return table


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def _extract_ngram_features(texts: list[str], char_table: np.ndarray) -> _NGrams:
    """Compute the square root of each hashed n-gram's relative frequency in each text.

    Texts are padded with spaces so that no n-gram crosses into the next text.
    """
    padded = [f" {text}{' ' * _MAX_NGRAM_LENGTH}" for text in texts]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    offsets = sizes_to_offsets(sizes)
    symbols = char_table.take(np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"))
    has_letter = np.maximum.reduceat(symbols, offsets[:-1]) >= _LETTER_FLAG

    # Assign n-grams that start in the trailing padding to a sentinel row, which is dropped.
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
    row_ids[offsets[1:, None] - np.arange(1, _MAX_NGRAM_LENGTH + 1)] = len(texts)
    batch_counts = [
        _count_ngrams(row_ids[start : start + _CHARS_PER_BATCH], symbols[start:])
        for start in range(0, len(symbols), _CHARS_PER_BATCH)
    ]
    keys, counts = map(np.concatenate, zip(*batch_counts))
    if len(batch_counts) > 1:
        keys, inverse_idx = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_idx, counts)

    row_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    totals = np.repeat(
        _MAX_NGRAM_LENGTH * (sizes - _MAX_NGRAM_LENGTH), np.diff(row_offsets)
    )
    values = np.sqrt(counts[: row_offsets[-1]] / totals, dtype=np.float32)
    return _NGrams(
        row_offsets,
        (keys[: row_offsets[-1]] % _NUM_BUCKETS).astype(np.int64),
        values,
        has_letter,
    )


def _count_ngrams(
    row_ids: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams starting in the first ``len(row_ids)`` symbols by packed (row, bucket) key."""
    symbols = np.resize(
        symbols[: len(row_ids) + _MAX_NGRAM_LENGTH], len(row_ids) + _MAX_NGRAM_LENGTH
    )
    keys = np.empty((_MAX_NGRAM_LENGTH, len(row_ids)), np.uint32)
    hashes = np.zeros_like(row_ids)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ symbols[offset:][: len(row_ids)]
        ) * _HASH_FACTOR
        keys[offset] = (row_ids << _BUCKET_BITS) | (hashes >> (32 - _BUCKET_BITS))
    keys = np.sort(keys, axis=None)
    run_starts, counts = find_runs(keys)
    return keys[run_starts], counts


def _sample_per_language(
    examples: DataFrame, limit: int, seed: int, text_column: str, language_column: str
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a checkpointed sample of ``language`` index and ``text``."""
    valid_df = examples.select(
        F.col(language_column).cast("string").alias("name"),
        F.col(text_column).alias("text"),
        F.xxhash64(F.lit(seed), text_column).alias("draw"),
    ).filter(F.col("name").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = valid_df.groupBy("name").agg(F.approx_count_distinct("draw"))
    counts = sorted(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")

    # Downsample each language first so that the shuffle is roughly the size of the sample. Then
    # enforce the limit per stratum, which keeps each language spread over many tasks.
    fractions = [
        (name, idx, limit / max(count, 1)) for idx, (name, count) in enumerate(counts)
    ]
    fractions = valid_df.sparkSession.createDataFrame(
        fractions, "name string, language int, share double"
    )
    num_strata = math.ceil(limit / 100)
    stratum_window = Window.partitionBy(
        "language", F.pmod("draw", F.lit(num_strata))
    ).orderBy("draw")
    sample_df = (
        valid_df.join(F.broadcast(fractions), "name")
        .filter(F.col("draw") / 2.0**64 + 0.5 <= F.col("share"))
        .dropDuplicates(["language", "draw"])
        .withColumn("place", F.row_number().over(stratum_window))
        .filter(F.col("place") <= limit // num_strata)
    )
    return [name for name, _ in counts], checkpoint_to_scratch(
        sample_df.select("language", "text"), "sample"
    )


def _train_epoch(
    sample_df: DataFrame, model: LanguageModel, num_shards: int, seed: tuple[int, int]
) -> np.ndarray:
    """Run AdaGrad on every bit's logistic loss per shard, then average the weights across shards."""
    shared_model = share(model)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = shared_model.value
        weights = base_model.weights.copy()
        grad_sq_sums = np.full_like(base_model.weights, 1e-3)
        rng = np.random.default_rng(seed)
        for batch in batches:
            for text, language in zip(
                _decode_texts(batch["text"]), batch["language"].to_pylist()
            ):
                # Augment with short excerpts so the classifiers learn the features short texts need.
                starts = rng.integers(
                    np.maximum(len(text) - np.array(_EXCERPT_CHARS), 1)
                )
                excerpts = [
                    text[start : start + size]
                    for start, size in zip(starts, _EXCERPT_CHARS)
                ]
                features = _extract_ngram_features(
                    [text, *excerpts], base_model.characters
                )
                targets = base_model.code[language]
                for row_slice in map(
                    slice, features.offsets[:-1], features.offsets[1:]
                ):
                    buckets = features.buckets[row_slice]
                    values = features.values[row_slice]
                    active_weights = weights.take(buckets, axis=0)
                    error_probs = np.exp(
                        -np.logaddexp(0, targets * (values @ active_weights))
                    )
                    neg_grad = np.outer(values, targets * error_probs)
                    grad_sq_sums[buckets] = active_sq_sums = (
                        grad_sq_sums.take(buckets, axis=0) + neg_grad**2
                    )
                    weights[buckets] = (
                        active_weights
                        + _LEARNING_RATE * neg_grad / np.sqrt(active_sq_sums)
                    )
        deltas = (weights - base_model.weights).ravel()
        changed_idx = np.flatnonzero(deltas)
        yield pa.record_batch({"cell": changed_idx, "moved": deltas[changed_idx]})

    shuffle_key = F.xxhash64(*map(F.lit, seed), "text", "language")
    mean_deltas = (
        sample_df.repartitionById(
            num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
        )
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(train_shard, "cell long, moved float")
        .groupBy("cell")
        .agg((F.sum("moved") / num_shards).alias("moved"))
        .toArrow()
    )
    weights = model.weights.copy()
    weights.ravel()[mean_deltas["cell"].to_numpy()] += mean_deltas["moved"].to_numpy()
    shared_model.unpersist()
    return weights


def _estimate_bit_reliability(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit classifier's accuracy per language, with add-one smoothing."""
    shared_model = share(model)

    def check_bit_predictions(texts: pa.Array, languages: pa.Array) -> pa.Array:
        margins, _ = shared_model.value.margins(texts)
        is_correct = margins * shared_model.value.code[languages.to_numpy()] > 0
        return pa.array(list(is_correct), pa.list_(pa.bool_()))

    is_correct = make_text_udf(check_bit_predictions, "array<boolean>")(
        "text", "language"
    )
    accuracy_df = (
        sample_df.select("language", F.posexplode(is_correct).alias("bit", "right"))
        .groupBy("language", "bit")
        .agg((F.count_if("right") + 1) / (F.count("*") + 2))
    )
    reliability = np.full(model.code.shape, 0.5)
    for language, bit, accuracy in accuracy_df.collect():
        reliability[language, bit] = accuracy
    shared_model.unpersist()
    return reliability
