"""Small test corpora and shared helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirestrata.llm.queries import TABLES
from hirestrata.sources.inputs import input_path, create_small_dataframe
from hirestrata.sql_twins import load_sql

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row address size group copy rate copies position before text_sha256 keep_id score host at a.b".split()
SYLLABLES = "ba ne ki lo mu ra te su vo pa de gi".split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word + "." * (rng.random() < 0.1) for word in generate_words(rng, num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.execute(
                f"CREATE VIEW {view} AS SELECT * FROM '{input_path(data_dir, view)}'"
            )
        return connection.sql(load_sql(query_name)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
