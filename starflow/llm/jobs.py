"""Jobs that run the corpus operators on the tables in a data directory, with standard settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
Where an operator returns text or lists, its job reports their SHA-256 digest for easy comparison between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.decontamination import find_benchmark_overlap
from starflow.llm.html_text import extract_main_text
from starflow.llm.jaccard import jaccard_join
from starflow.llm.language import fit_language_model
from starflow.llm.licenses import find_licenses
from starflow.llm.mixing import mix_sources
from starflow.llm.neighbours import nearest_neighbours
from starflow.llm.secret_scan import find_secrets
from starflow.llm.substrings import remove_repeated_passages
from starflow.llm.toxicity import fit_toxicity_model


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that selects the documents in ``fold``, based on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _digest(array_col: Column) -> Column:
    return F.sha2(F.array_join(array_col, ","), 256)


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and summarise the result."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix that rebalances the sources, upsampling each at most four times."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using 4-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).drop("n_rows")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and report the matching passages."""
    scanned_docs = find_licenses(read_table(spark, data_dir, "documents"))
    return scanned_docs.select(
        "doc_id", "license", "similarity", "licenses", "findings"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings, using every twentieth ``vec_id`` as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document. The counts and the digest cover only the fixed-format kinds."""

    def format_spans(*kinds: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind.isin(*kinds))
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    fixed_format_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_format_kinds
        ),
        _digest(format_spans(*fixed_format_kinds)).alias("base_sha256"),
        F.array_join(format_spans(*fixed_format_kinds, "novel"), ",").alias("spans"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the documents from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
