"""The landing zone: search API responses stored as JSON Lines, partitioned by extraction run.

Each line holds one response's raw body and its request metadata. This keeps company names out of file paths,
prevents a malformed body from corrupting other records, and keeps large files splittable across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestrata.functions.values import with_column_computed_once
from hirestrata.schemas import PAGE_SCHEMA, TEXT, build_schema

# The default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_pages(df: DataFrame, path: str) -> None:
    """Append responses to the landing zone at `path`."""
    df.select(*PAGE_SCHEMA.names).write.mode("append").options(
        **_WRITE_OPTIONS
    ).partitionBy("run_id").json(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses in the landing zone. Filtering on `run_id` prunes the other runs' files.

    Corrupt lines and lines missing request metadata are kept, with the raw text in `body` and the source file
    path in `damaged_in`.
    """
    return _parse_responses(spark.read.text(path, recursiveFileLookup=True))


def stream_landing(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the landing zone as a stream. `options` are passed to the file source."""
    return _parse_responses(
        spark.readStream.options(**options).text(path, recursiveFileLookup=True)
    )


def _parse_responses(df: DataFrame) -> DataFrame:
    response = F.from_json(
        "value",
        build_schema(PAGE_SCHEMA, flaw=TEXT),
        {"columnNameOfCorruptRecord": "flaw"},
    )
    df = with_column_computed_once(
        df.filter("value != ''").select("*", "_metadata.file_path"), "line", response
    )
    has_request = " AND ".join(
        f"line.{name} IS NOT NULL"
        for name in ("company_name_searched", "page_no", "fetched_at")
    )
    return df.withColumn(
        "sound", F.expr(f"line.flaw IS NULL AND {has_request}")
    ).selectExpr(
        "try_cast(regexp_extract(file_path, 'run_id=(-?[0-9]+)/[^/]+$') AS long) AS run_id",
        *(
            f"IF(sound, line.{name}, NULL) AS {name}"
            for name in PAGE_SCHEMA.names
            if name not in ("run_id", "body")
        ),
        "IF(sound, line.body, value) AS body",
        "IF(sound, NULL, file_path) AS damaged_in",
    )
