"""Tests for the built-in corpus queries and the pipeline, using the provided datasets and synthetic cases."""

from __future__ import annotations

import hashlib
import html
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from branchbook.llm import queries
from branchbook.llm.pieces import get_tokenizer_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture
def folder(delivered):
    return f"{delivered}/sf0.001"


def table(folder, name, *columns):
    return collect_rows(
        pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "name", ["embedding_near_dedup", "benchmark_decontamination", "minhash_near_dedup"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM read_parquet('{folder}/{view}.parquet')"
            )
        expected = pa.table(connection.sql(getattr(queries, f"{name.upper()}_SQL")))
    actual = getattr(queries, name)(spark, folder).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))


def test_token_queries_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY))
    expected_store_rows = []
    expected_digests = []
    offset = 0
    for doc_id, text in sorted(table(folder, "documents", "doc_id", "text")):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed, decoded = np.array([*ids, 1], "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected_store_rows.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed)))
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (packed[:-4], decoded.encode())
                ),
            )
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.wavelet_token_store(spark, folder), expected_store_rows)
    assert_rows_equal(queries.streaming_bpe(spark, folder), expected_digests)


def test_quality_classifier_accuracy_on_held_out_documents(spark, delivered):
    labels = dict(table(f"{delivered}/sf0.01", "labels", "doc_id", "quality"))
    rows = queries.quality_classifier(spark, f"{delivered}/sf0.01").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97


def test_html_main_text_extracts_full_article(spark, folder):
    expected = []
    for page_id, url, page_html in table(folder, "pages", "page_id", "url", "html"):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.html_main_text(spark, folder), expected)


def write_corpus(spark, folder, documents, labels, benchmark):
    documents_df = create_df(spark, documents).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'mine' AS score", "7 AS n_lines"
    )
    with_conflicting_columns(documents_df).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, benchmark, "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = {doc_id: " ".join(generate_words(rng, 120)) for doc_id in range(100)}
    low_quality_docs = {
        doc_id: "!! ".join(generate_words(rng, 80)).upper()
        for doc_id in range(100, 140)
    }
    benchmark_text = " ".join(generate_words(rng, 12))
    unique_texts = [" ".join(generate_words(rng, 120)) for _ in range(3)]
    injected_docs = {
        200: f"{unique_texts[0]}\n{clean_docs[1]}",
        201: clean_docs[2],
        202: re.sub(r"((?:\S+ ){29}\S+) ", "\\1\n", clean_docs[3]),
        203: f"{unique_texts[1]} {benchmark_text}",
        None: unique_texts[2],
    }
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(135)]
    documents = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        (0, clean_docs[0]),
        (300, None),
        (301, ""),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents, labels, [(1, benchmark_text)])
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY))
    retained_docs = [
        *clean_docs.items(),
        (0, clean_docs[0]),
        (200, unique_texts[0]),
        (None, unique_texts[2]),
    ]
    expected = [
        (
            doc_id,
            text,
            len(text),
            "mine",
            7,
            tokenizer.encode(text, add_special_tokens=False).ids,
        )
        for doc_id, text in retained_docs
    ]
    assert_rows_equal(
        result_df.where("n_tokens > 0").select(
            "doc_id", "text", "n_chars", "score", "n_lines", "token_ids"
        ),
        expected,
    )
    assert_conflicting_columns_preserved(result_df)


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
