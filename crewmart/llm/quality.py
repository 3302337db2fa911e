"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's *strength* is linear in features of its text. The probability that one document is
preferred to another is the logistic function of the difference of their strengths, so the weights
are fitted by logistic loss on the feature differences of preference pairs.

The fit uses a bounded sample of pairs. The quantile is computed over all documents, from a
histogram of their strengths whose size does not depend on the corpus.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.llm.arrays import segment_ids, run_start_mask, to_utf8_buffer
from crewmart.llm.frames import checkpoint_to_scratch, make_text_udf
from crewmart.llm.hashing import hash_pairs
from crewmart.llm.words import WHITESPACE, Words, build_translation_table

_WORD_RULE = build_translation_table(WHITESPACE, lower_case=True)

# Byte classes whose relative frequencies are features. Unlisted bytes form one additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
]
_BYTE_CLASS_TABLE = bytes(
    next(
        (index for index, members in enumerate(_BYTE_CLASSES) if code in members),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128

# Histogram resolution (bins per unit of strength) and range (maximum absolute strength).
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 64


@dataclass(frozen=True)
class QualityRanker:
    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength of the full text, or 0 if it is null or empty."""
        weights = self.weights

        def text_strength(texts: pa.Array) -> pa.Array:
            return pa.array((extract_text_features(texts) * weights).sum(axis=1))

        return make_text_udf(text_strength, "double")(text)


class QualityThreshold(NamedTuple):
    """The minimum accepted strength and the fraction of the corpus below it."""

    strength: float
    quantile: float


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return per-text relative frequencies of byte classes, word lengths, hashed words and repeats.

    Frequencies are square-root scaled so that common letters do not dominate rare punctuation.
    """
    raw, offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(raw.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    words = Words.split(texts, _WORD_RULE)
    word_hashes = words.hashes()
    rows = segment_ids(words.counts)
    lengths = np.minimum(words.ends - words.starts, _WORD_LENGTHS)
    previous_hashes = np.where(run_start_mask(rows), 0, np.roll(word_hashes, 1))

    def compute_frequencies(
        values: np.ndarray, n_bins: int, sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(texts)) * n_bins, sizes) + values
        counts = np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )
        return counts / np.maximum(sizes, 1)[:, None]

    def compute_repeat_ratio(values: np.ndarray) -> np.ndarray:
        return compute_frequencies(~run_start_mask(rows, values), 2, words.counts)[
            :, 1:
        ]

    def sort_within_texts(values: np.ndarray) -> np.ndarray:
        return np.sort((rows << 40) | (values >> 24).view(np.int64))

    features = [
        compute_frequencies(byte_classes, len(_BYTE_CLASSES) + 1, np.diff(offsets)),
        compute_frequencies(lengths - 1, _WORD_LENGTHS, words.counts),
        compute_frequencies(
            (word_hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, words.counts
        ),
        compute_repeat_ratio(word_hashes),
        compute_repeat_ratio(sort_within_texts(word_hashes)),
        compute_repeat_ratio(
            sort_within_texts(hash_pairs(previous_hashes, word_hashes))
        ),
    ]
    return np.sqrt(np.hstack(features))


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 5000, opponents: int = 4, seed: int = 0
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from ``doc_id`` and a ``quality`` label of 1 or 0.

    At most ``max_per_label`` documents are sampled per label, and each is paired with at least
    ``opponents`` documents of the other label. Other labels, null labels and null ids are ignored.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.filter(F.col("quality") == quality).select(
            F.col("doc_id").cast("long")
        )
        shuffled = ids.dropna().orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        return shuffled.limit(max_per_label).toArrow()["doc_id"].to_numpy()

    good_ids, bad_ids = sample_ids(1), sample_ids(0)
    n_samples = (
        max(len(good_ids), len(bad_ids)) if len(good_ids) and len(bad_ids) else 0
    )
    rng = np.random.default_rng(seed)
    losers = [rng.permutation(np.resize(bad_ids, n_samples)) for _ in range(opponents)]
    pairs = {
        "winner_id": np.tile(np.resize(good_ids, n_samples), opponents),
        "loser_id": np.hstack(losers),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityRanker:
    """Fit the ranker on at most ``max_pairs`` preference pairs (``winner_id``, ``loser_id``).

    Pairs that reference an unknown document are ignored, and documents are deduplicated by id.
    Without pairs, all weights are 0. ``penalty`` is the L2 (ridge) coefficient on the mean loss.
    """
    pair_cols = [F.col(name).cast("long") for name in ("winner_id", "loser_id")]
    pairs = (
        preferences.select(*pair_cols)
        .dropna()
        .orderBy(F.xxhash64(*pair_cols))
        .limit(max_pairs)
    )
    pair_docs = np.stack([column.to_numpy() for column in pairs.toArrow().columns])
    ids, pair_docs = np.unique(pair_docs, return_inverse=True)

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(extract_text_features(texts).astype(np.float32)),
            pa.list_(pa.float32()),
        )

    sampled_ids = documents.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    examples = (
        documents.select(
            F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
        )
        .join(F.broadcast(sampled_ids), "doc_id")
        .select(
            "doc_id",
            make_text_udf(extract_feature_lists, "array<float>")("text").alias(
                "features"
            ),
        )
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    n_features = extract_text_features(pa.array([""])).shape[1]
    features = np.zeros((len(ids), n_features))
    found = np.zeros(len(ids), bool)
    rows = np.searchsorted(ids, examples["doc_id"].to_numpy())
    features[rows] = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    found[rows] = True
    winners, losers = pair_docs.reshape(2, -1)[
        :, found[pair_docs.reshape(2, -1)].all(axis=0)
    ]
    return QualityRanker(
        _minimise_pair_loss(features[winners] - features[losers], penalty)
    )


def fit_quantile_threshold(
    strengths: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    accept_at: float = 0.3,
) -> QualityThreshold:
    """Compute a quantile threshold over all ``strengths`` (``doc_id``, ``strength``).

    If ``quantile`` is omitted, it is chosen to minimise the misclassification cost on ``labels``:
    accepting a bad document costs ``accept_at`` and rejecting a good one costs ``1 - accept_at``.
    The threshold is the midpoint of its gap between non-empty histogram bins. Documents that tie
    across a given quantile are all accepted.
    """
    limit = F.lit(_MAX_STRENGTH)
    bin_ = F.floor(
        F.greatest(-limit, F.least(limit, "strength")) * _BINS_PER_UNIT
    ).alias("bin")
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = [
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    ]
    histogram = (
        strengths.join(doc_labels, "doc_id", "left")
        .groupBy(bin_)
        .agg(*counts)
        .collect()
    )
    if not histogram:
        return QualityThreshold(0.0, 0.0)
    bins, *totals = np.array(sorted(histogram)).T
    # Gap i runs from ``gap_starts[i]`` to ``gap_ends[i]`` and has the first i bins below it.
    cum_total, cum_good, cum_bad = (np.append(0, np.cumsum(total)) for total in totals)
    gap_starts = np.append(bins[0] - 2 * _BINS_PER_UNIT, bins + 1) / _BINS_PER_UNIT
    gap_ends = np.append(bins, bins[-1] + 2 * _BINS_PER_UNIT) / _BINS_PER_UNIT
    midpoints = (gap_starts + gap_ends) / 2

    if quantile is None:
        cost = (1 - accept_at) * cum_good + accept_at * (cum_bad[-1] - cum_bad)
        best_gaps = (
            np.flatnonzero(cost <= cost.min() + 1e-9) if cum_bad[-1] else np.array([0])
        )
        centre = (gap_starts[best_gaps[0]] + gap_ends[best_gaps[-1]]) / 2
        gap = best_gaps[np.abs(midpoints[best_gaps] - centre).argmin()]
    else:
        gap = np.searchsorted(cum_total, quantile * cum_total[-1], "right") - 1
    return QualityThreshold(
        float(midpoints[gap]), float(cum_total[gap] / cum_total[-1])
    )


def fit_quality_scorer(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    accept_at: float = 0.3,
    max_per_label: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Column:
    """Fit a ranker on ``labels`` and return a column scoring ``text_column`` between 0 and 1.

    The score increases with strength and equals ``accept_at`` at the threshold that
    ``fit_quantile_threshold`` finds for ``documents``. It depends only on the text, so identical
    texts tie and other columns cannot conflict. Null is scored as empty text, and long texts are
    not truncated. If no document is labelled bad, or the inputs are empty, every document is
    accepted.
    """
    if not 0 < accept_at < 1 or not 0 <= (quantile or 0) <= 1:
        raise ValueError("accept_at must lie inside (0, 1), and quantile in [0, 1]")
    doc_id = F.col(id_column).alias("doc_id")
    labels = labels.select("doc_id", "quality").join(
        documents.select(doc_id), "doc_id", "semi"
    )
    labels = checkpoint_to_scratch(labels, "labels")
    pairs = preferences_from_labels(labels, max_per_label)
    ranker = fit_ranker(documents, pairs, id_column=id_column, text_column=text_column)
    strength = ranker.strength(text_column)
    strengths = documents.select(doc_id, strength.alias("strength"))
    threshold = fit_quantile_threshold(strengths, labels, quantile, accept_at)
    return 1 / (1 + F.exp(threshold.strength - strength) * (1 / accept_at - 1))


def _minimise_pair_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the L2-regularised pairwise logistic loss by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty * weights @ weights / 2
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(50 if n_pairs else 0):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - differences.T @ misrank_prob / n_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian + penalty * np.eye(n_features), gradient)
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
