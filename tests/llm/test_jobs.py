"""Test the corpus jobs on sample data, against reference SQL where possible and ground truth otherwise."""

from __future__ import annotations

import html
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from starflow.llm import jobs
from tests.support import row_multiset


@pytest.fixture(scope="module")
def sample(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def test_language_accuracy_on_held_out_documents(spark, data_dir, sample):
    true_labels = dict(sample.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = jobs.identify_languages(spark, data_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_toxicity_f1_on_held_out_documents_without_label_leakage(
    spark, data_dir, sample, tmp_path
):
    scores_df = jobs.score_toxicity(spark, data_dir)
    true_labels = dict(sample.sql("SELECT doc_id, toxic FROM labels").fetchall())
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in scores_df.filter("held_out").collect()
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )

    jobs.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = jobs.read_table(spark, data_dir, "labels").join(scores_df, "doc_id")
    flipped_df = labels_df.select(
        "doc_id", F.expr("IF(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert row_multiset(jobs.score_toxicity(spark, str(tmp_path))) == row_multiset(
        scores_df
    )


def test_extracted_text_matches_article_element(spark, data_dir, sample):
    def extract_article_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = sample.sql("SELECT page_id, html FROM pages").fetchall()
    expected = Counter((page_id, extract_article_text(page)) for page_id, page in pages)
    assert (
        row_multiset(jobs.extract_page_texts(spark, data_dir), "page_id", "text")
        == expected
    )


def test_license_scan_matches_keyword_search(spark, data_dir, sample):
    expected = sample.sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    )
    licensed_df = jobs.scan_licenses(spark, data_dir).filter("license IS NOT NULL")
    assert row_multiset(licensed_df, "doc_id") == Counter(expected.fetchall())


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir, sample):
    expected = sample.sql(
        """SELECT q.vec_id, v.vec_id FROM embeddings q JOIN embeddings v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0
        QUALIFY rank() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding, v.embedding) DESC) <= 20"""
    ).fetchall()
    actual = row_multiset(jobs.nearest_vectors(spark, data_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.9 * len(
        expected
    )
