"""Test the corpus jobs on sample data against reference SQL, brute force or held-out labels."""

import zlib
from statistics import fmean

import numpy as np
import pytest
from tokenizers import Tokenizer

from crewmart.llm.jobs import cleaning, lookups, scoring, sequences
from crewmart.llm.sql import load_sql
from tests.llm.brute_force import find_components, find_nearest_neighbours, simhash
from tests.llm.corpora import run_duckdb_query, read_table_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )


def assert_scores_every_document(rows, texts):
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1


@pytest.mark.parametrize(
    "job", [cleaning.repeated_passages, cleaning.benchmark_contamination]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected = run_duckdb_query(
        load_sql(job.__name__), sample_dir, "documents", "benchmark"
    )
    assert any(row[2] for row in expected)
    assert_same_rows(job(spark, sample_dir).collect(), expected)


def test_simhash_groups(spark, sample_dir, texts):
    doc_ids = list(texts)
    fingerprints = list(map(simhash, texts.values()))
    component_ids = [doc_ids[root] for root in find_components(fingerprints, 4)]
    expected = list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert_same_rows(cleaning.simhash_groups(spark, sample_dir).collect(), expected)


def test_packed_pieces(spark, sample_dir, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    ]
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = sequences.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_quality_accuracy_on_held_out_labels(spark, sample_dir, texts):
    rows = scoring.quality_scores(spark, sample_dir).collect()
    assert_scores_every_document(rows, texts)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    expected = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    eval_rows = [row for row in rows if row.held_out and row.doc_id in expected]
    assert fmean(row.predicted == expected[row.doc_id] for row in eval_rows) > 0.97


def test_language_accuracy_on_held_out_documents(spark, sample_dir, texts):
    rows = scoring.document_languages(spark, sample_dir).collect()
    assert_scores_every_document(rows, texts)
    expected = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    assert (
        fmean(row.lang_pred == expected[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_nearest_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    expected = find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    rows = lookups.nearest_embeddings(spark, sample_dir).collect()
    assert len(rows) == 5 * len(expected)
    assert fmean(row.vec_id in dict(expected[row.query_id]) for row in rows) >= 0.9


def test_license_notices(spark, sample_dir, texts):
    rows = lookups.document_licenses(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    notice = "Released under the MIT License."
    expected = {
        doc_id for doc_id, text in texts.items() if notice in (text or "").split("\n")
    }
    assert expected and {row.doc_id for row in rows if "MIT" in row.notices} == expected
