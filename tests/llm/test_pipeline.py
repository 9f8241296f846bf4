"""End-to-end corpus pipeline tests. The insults and the token in these documents are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from starflow.storage.scratch import materialize
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import arrow_table, row_multiset

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def write_tables(folder, **rows_by_table) -> str:
    for name, columns in TABLES.items():
        table = arrow_table(
            columns, [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = random_text("original", 200)
    question = random_text("question", 20)
    texts = {
        1: f"{original} you worthless idiot",
        2: original,
        3: f"{original} again",
        4: f"{random_text(4, 50)} {question.upper()}",
        5: f"{random_text(5, 50)} token = '{'ab12' * 10}'",
        6: None,
        7: "",
        8: random_text("long", 50_000, "bgklmnpq"),
        None: random_text("nameless", 50),
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    folder = write_tables(
        tmp_path,
        documents=rows + rows[:2],
        labels=[(1, 1), (2, 0)],
        benchmark=[(1, question)],
    )

    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage_input, docs = docs, materialize(stage(spark, docs, folder))
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in (
                row_multiset(stage_input, "doc_id") - row_multiset(docs, "doc_id")
            ).elements()
        )
    assert list(dropped_ids.values()) == [[1, 1], [2, 3], [4], [], [6, 7]]

    texts[5] = f"{random_text(5, 50)} token = '<SECRET>'"
    expected = Counter(
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in (2, 5, 8, None)
    )
    assert row_multiset(docs, "doc_id", "text", "n_chars") == expected


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mix_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (
        mix_df.columns == [*TABLES["documents"], "epoch", "position", "weight"]
        and mix_df.isEmpty()
    )
