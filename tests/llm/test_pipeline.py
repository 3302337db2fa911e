"""End-to-end tests on a synthetic corpus with low-quality text, duplicates and benchmark leaks."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, generate_random_text, with_conflicting_columns

CLEAN_DOCS = {doc_id: generate_random_text(doc_id, 60 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_random_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(60, 80)
}
LONG = generate_random_text("long", 40_000)
SHARED = generate_random_text("shared", 55)
LEAKED = generate_random_text("leak", 20)
INJECTED_DOCS = {
    100: LONG,
    101: f"{LONG} more",
    102: CLEAN_DOCS[5],
    103: f"{generate_random_text(103, 90)} {SHARED}",
    104: f"{SHARED} {generate_random_text(104, 90)}",
    105: f"{generate_random_text(105, 90)} {LEAKED} {generate_random_text(106, 9)}",
    106: LEAKED,
}
EXPECTED_DOCS = CLEAN_DOCS | {
    100: LONG,
    103: f"{generate_random_text(103, 90)} ",
    104: generate_random_text(104, 90),
    105: f"{generate_random_text(105, 90)} {generate_random_text(106, 9)}",
}


def with_all_columns(df):
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(0, 80, 2)]
    tables = {
        "documents": with_all_columns(
            documents(spark, list(texts.values()), list(texts))
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, LEAKED.title())], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_output_sequences_decode_to_expected_clean_text(
    spark, data_dir, tokenizer_file
):
    tokens_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == EXPECTED_DOCS


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [CLEAN_DOCS[1], CLEAN_DOCS[1], LEAKED, f"own {LEAKED}"]),
        (
            "near_duplicates",
            [CLEAN_DOCS[1], LOW_QUALITY_DOCS[62], LEAKED, f"own {LEAKED}"],
        ),
        ("repeated_passages", [LOW_QUALITY_DOCS[62], LEAKED, f"own {LEAKED}"]),
        (
            "benchmark_passages",
            [CLEAN_DOCS[1], CLEAN_DOCS[1], LOW_QUALITY_DOCS[62], "own "],
        ),
    ],
)
def test_stage_preserves_schema_and_handles_edge_cases(spark, data_dir, name, expected):
    texts = [
        CLEAN_DOCS[1],
        CLEAN_DOCS[1],
        LOW_QUALITY_DOCS[62],
        LEAKED,
        f"own {LEAKED}",
        None,
        "",
    ]
    input_df = with_all_columns(documents(spark, texts, [2, 2, 62, 4, None, 200, 201]))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert sorted(row.text for row in rows if row.text) == sorted(expected)
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in rows if row.text != ""
    )
    assert {row[3:] for row in rows} == {input_df.first()[3:]}
    allowed_empty_counts = {"quality": (0, 2), "near_duplicates": (1,)}.get(name, (2,))
    assert sum(not row.text for row in rows) in allowed_empty_counts


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, data_dir, tokenizer_file, stage):
    assert (
        stage(spark, with_all_columns(documents(spark, [])), data_dir).collect() == []
    )
