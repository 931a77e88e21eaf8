"""Synthetic text and DataFrame builders for the corpus tests."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirevault.operators.frames import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "words",
    "lines",
    "host",
    "removed",
    "hits",
    "logits",
    "place",
    "_input0",
    "a.b",
)


def words(num_words: int, seed, alphabet: str = ascii_lowercase) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def make_text(num_words: int, seed, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(num_words, seed, alphabet))


def table(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)


def documents(spark: SparkSession, rows, extra_ddl: str = "") -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, any extra columns and ``CONFLICTING_COLUMNS``."""
    docs_df = table(
        spark, ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_ddl])), rows
    )
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_keeps_other_columns(rows) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"own"}
