"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "?!", "\x00", "😀 ÉCOLE\xa0naïve\u2028x"]

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """_fields _match _copy _salt block count doc epoch hash label lang_pred license lot n_words place score
    SECRETS size spans start tokens weight words a.b""".split()


def words(seed: object, count: int, alphabet: str = "abdegiklmnoprtuv") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    seed: object, num_words: int, alphabet: str = "abdegiklmnoprtuv"
) -> str:
    return " ".join(words(seed, num_words, alphabet))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", list(rows))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("extra"), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )
