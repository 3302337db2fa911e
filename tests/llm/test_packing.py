from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewmart.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from crewmart.llm.tokens import CachingEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r 　\x85\x1c",
    "  ",
    "the",
    "'s",
    "é",
    "字",
    "1",
    "<|endoftext|>",
    *".!'<|",
]


def unpack_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_file):
    tokenizer_json = Path(tokenizer_file).with_name(request.param).read_text("utf-8")
    return CachingEncoder(tokenizer_json, cached_words=50), Tokenizer.from_str(
        tokenizer_json
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@example(["ends with a gap\n\n", "next"])
def test_caching_encoder_matches_tokenizer(encoders, texts):
    caching_encoder, tokenizer = encoders
    token_ids, offsets = caching_encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_idx = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item_idx] <= 20
        )
        expected[item_idx] = bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += sizes[item_idx]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


def test_packs_every_token_exactly_once_with_high_fill_rate(spark, tokenizer_file):
    texts = [generate_random_text(i, i % 60) for i in range(600)] + [
        generate_random_text(0, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    options = {"sequence_length": 64, "end_id": 7, "group_bytes": 60_000}
    packed_df = pack_documents(documents(spark, texts), tokenizer_file, **options)
    pieces = sorted(packed_df.collect())

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)

    tokens_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(tokens_by_sequence[piece.sequence_id])
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.token_ids)
    assert max(map(len, tokens_by_sequence.values())) == 64
    assert sum(map(len, expected)) > 0.99 * 64 * len(tokens_by_sequence)
    assert len({sequence_id >> 32 for sequence_id in tokens_by_sequence}) > 3

    for sequence in assemble_sequences(packed_df, 64, pad_id=9).collect():
        token_ids = tokens_by_sequence.pop(sequence.sequence_id)
        padding = [] if len(token_ids).bit_count() == 1 else [9] * (64 - len(token_ids))
        assert unpack_token_ids(sequence.token_ids) == token_ids + padding
    assert not tokens_by_sequence

    reordered_df = documents(
        spark, texts[::-1], ids=range(len(texts))[::-1]
    ).repartition(5)
    assert (
        sorted(pack_documents(reordered_df, tokenizer_file, **options).collect())
        == pieces
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, tokenizer_file):
    input_df = with_conflicting_columns(
        documents(spark, ["a b c"] * 200, ids=[1] * 199 + [None])
    )
    pieces = pack_documents(
        input_df, tokenizer_file, sequence_length=8, group_bytes=1000
    ).collect()
    assert [piece.doc_id for piece in pieces].count(1) == 199
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces})
        == len(pieces)
        == 200
    )


@pytest.mark.parametrize("shared_id", [7, None])
def test_distributes_heavily_duplicated_row_across_all_groups(
    spark, tokenizer_file, shared_id
):
    texts = [generate_random_text(seed, 10) for seed in range(2000)] + [
        generate_random_text("again", 10)
    ] * 1001
    doc_ids = [*range(10, 2010), *[shared_id] * 1001]
    input_df = documents(spark, texts, doc_ids)
    pieces = pack_documents(input_df, tokenizer_file, group_bytes=40_000).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(doc_ids)

    duplicate_counts = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.doc_id == shared_id
    )
    assert duplicate_counts.keys() == {piece.sequence_id >> 32 for piece in pieces}
    assert len(duplicate_counts) > 5 and max(duplicate_counts.values()) < 2 * min(
        duplicate_counts.values()
    )
    repartitioned_pieces = pack_documents(
        input_df.repartition(5), tokenizer_file, group_bytes=40_000
    ).collect()
    assert sorted(repartitioned_pieces, key=str) == sorted(pieces, key=str)


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).collect() == []
