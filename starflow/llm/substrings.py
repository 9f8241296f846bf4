"""Substring deduplication: keep each long passage only in the first document that contains it."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import rowwise_arrow_udf
from starflow.llm.fingerprints import (
    BASES,
    repeated_hashes,
    rolling_hashes,
    word_hashes,
)
from starflow.llm.frames import (
    join_lookup,
    merge_intervals,
    prefilter_by_id,
    with_struct_fields,
    workspace,
)
from starflow.storage.scratch import materialize

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the word ``spans`` duplicated from documents with smaller IDs, for each ``doc_id`` that has any.

    Each sliding window of ``window`` words gets two Rabin-Karp hashes, which are counted across the corpus.
    A document's duplicate windows are merged into maximal spans (zero-based, end-exclusive).

    Two windows match if one hash maps to the same bucket and the other is equal in all 64 bits. Buckets
    have a fixed size, so the false positive probability per window is below 2^-42 for any corpus size.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    duplicates = repeated_hashes(
        docs, partial(_window_fingerprints, width=window)
    ).filter("later")
    windows = duplicates.select(
        "doc_id", F.col("place").alias("start"), (F.col("place") + window).alias("end")
    )
    with workspace(docs.sparkSession):
        return materialize(merge_intervals(windows, ["doc_id"]))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the ``removed`` spans and the deduplicated ``kept_text`` to every row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if a window
    containing it also occurs in the original text of a document with a smaller ID. The remaining words
    are joined with single spaces.

    Null text has no words. Texts shorter than the window, repeats within a document and rows with a null
    ID are not deduplicated. Rows that share an ID count as one document: they are not deduplicated against
    each other, and the same word positions are removed from each. Texts are never truncated, and empty
    input yields empty output.
    """
    passages = repeated_passages(docs, window)
    candidate_docs, unaffected_docs = prefilter_by_id(docs, passages)
    joined, match_col = join_lookup(
        candidate_docs, passages, {"doc_id": F.col("doc_id")}, "left"
    )
    result_struct = rowwise_arrow_udf(_remove_spans, _RESULT_SCHEMA)(
        F.col("text").cast("binary"), F.col(match_col)["spans"]
    )
    return with_struct_fields(
        joined.union(unaffected_docs.withColumn(match_col, F.lit(None))), result_struct
    ).drop(match_col)


def _window_fingerprints(
    text: bytes, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashed_words = word_hashes(text)
    hashes, bucket_hashes = (
        rolling_hashes(hashed_words, width, base) for base in BASES
    )
    return hashes, bucket_hashes, np.arange(len(hashes), dtype=np.int32)


def _remove_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[int, int, list[dict], bytes]:
    words, spans = (text or b"").split(), spans or []
    kept_words, cursor = [], 0
    for span in spans:
        kept_words += words[cursor : span["start"]]
        cursor = span["end"]
    kept_words += words[cursor:]
    return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)
