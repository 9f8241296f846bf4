"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the previous stage's output and the data directory holding its auxiliary tables. All
stages except the last preserve the input columns. Handling of nulls, duplicate rows and empty input
follows the underlying operator; a document with no words passes every filter but is never sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.decontamination import drop_contaminated
from starflow.llm.jaccard import drop_near_duplicates
from starflow.llm.jobs import read_table
from starflow.llm.mixing import mix_sources
from starflow.llm.secret_scan import redact_secrets
from starflow.llm.toxicity import fit_toxicity_model
from starflow.storage.scratch import CheckpointScope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and ``labels``, then drop the documents it flags."""
    return fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance sources, using the remaining token count as the budget, and add each sample's position."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    checkpoint = CheckpointScope()
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint(stage(spark, docs, sf_dir))
        checkpoint.release(previous_docs)
    return docs
