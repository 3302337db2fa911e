"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_duplicate_ngrams(texts: list[str | None], width: int) -> list[list[str]]:
    """Return each text's words that are not covered by an n-gram duplicated in the corpus."""
    tokenized_texts = [split_words(text) for text in texts]
    counts = Counter(
        ngram for words in tokenized_texts for ngram in word_ngrams(words, width)
    )
    deduplicated = []
    for words in tokenized_texts:
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(word_ngrams(words, width)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + width] = True
        deduplicated.append(
            [
                word
                for word, is_duplicate in zip(words, duplicate_mask)
                if not is_duplicate
            ]
        )
    return deduplicated


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def leaks(
    texts: list[str | None], items: list[tuple], width: int
) -> list[tuple[set, list[str]]]:
    """Return each text's word positions covered by benchmark n-grams, and the matching item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in word_ngrams(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    matches = []
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        matches.append(
            (
                matched_positions,
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return matches


def simhash(text: str | None, width: int = 4) -> int:
    words = split_words(ascii_lower(text))
    shingles = word_ngrams(words, min(width, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(values), -1)
    for start in range(len(values)):
        stack = [start] if labels[start] < 0 else []
        while stack:
            neighbour_mask = (
                np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            ) & (labels < 0)
            labels[neighbour_mask] = start
            stack.extend(np.flatnonzero(neighbour_mask))
    return labels.tolist()


def find_nearest_neighbours(
    vectors: dict[int, np.ndarray], query_ids, k: int
) -> dict[int, list[tuple[int, float]]]:
    """Return the ids and cosine similarities of each query's ``k`` nearest vectors, excluding itself."""
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()), np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        scores = unit_vectors @ unit_vectors[ids == query_id][0]
        top_indices = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        neighbours[query_id] = list(zip(ids[top_indices].tolist(), scores[top_indices]))
    return neighbours
