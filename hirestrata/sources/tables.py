"""Parquet tables with atomic writes: data is written first and then published to the Spark catalog.

Every write goes to a new numbered directory and is committed with a small manifest of the table's contents. The table
is exposed as a view over one of two regular partitioned tables. New partitions are added to the active backing table
in a single statement. Any other change is staged in the inactive one, and the view is then switched to it. A failed
write is therefore never visible, even on an object store, and a job can read the same partitions it overwrites.

A table supports one writer at a time, and that writer must reopen the table after an error.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hirestrata.functions.text import to_sql_literal
from hirestrata.schemas import TEXT, build_schema, require_schema
from hirestrata.session import unless_set
from hirestrata.sources.files import HadoopFileSystem

LOAD_ID = "load_id"

# The values of a table's partition columns, in order.
Partition = tuple[str | None, ...]
# Job-defined metadata, such as row counts, keyed by load ID.
LoadMetadata = Mapping[str, Mapping[str, object]]

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SAFE_VALUE_PATTERN = re.compile(r"[A-Za-z0-9_.+-]+")
# Concurrent writers (one per partition, up to this limit) let a task write without buffering and sorting its rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "32"
# Use zstd to save space: postings are mostly text, and files from failed or overwritten writes remain until cleanup.
_WRITE_DEFAULTS = {"spark.sql.parquet.compression.codec": "zstd"}


class LoadConflictError(ValueError):
    """Raised when a committed load ID is reused for different input, which would otherwise be lost."""

    def __init__(self, table: Table, load_id: str):
        super().__init__(
            f"{table.name} already has a load {load_id!r} of other input. Give this one a new name."
        )


class PartitionInfo(NamedTuple):
    """A partition's location and, if the table has a timestamp column, its row count and min/max timestamps."""

    location: str
    rows: int = 0
    first: str | None = None
    last: str | None = None
    adopted: bool = False


def isin_null_safe(column: str, values: Iterable[str | None]) -> Column:
    """Build an `isin`-style partition filter in which None matches the null partition."""
    return F.expr(_build_partition_filter([column], [(value,) for value in values]))


def with_origin(parquet_df: DataFrame) -> DataFrame:
    """Add `origin` to rows read from Parquet: a stable row ID that distinguishes even exact duplicates."""
    file_hash = F.xxhash64("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return parquet_df.withColumn(
        "origin", F.struct(file_hash.alias("file"), row_index.alias("row"))
    )


def compute_fingerprint(rows: DataFrame) -> list:
    """Return the row count and a checksum that is independent of row and column order."""
    columns = ", ".join(map(_quote_identifier, sorted(rows.columns)))
    return list(
        rows.selectExpr(
            "count(*)", f"string(sum(CAST(xxhash64({columns}) AS decimal(19))))"
        ).first()
    )


class Table:
    """The table `namespace.name` stored in `folder`. Opening it creates anything missing and overwrites no data.

    Partition columns are strings. To support appends, the first one must be `LOAD_ID`. If `stamp` names a timestamp
    column, its min/max is tracked per partition, since Spark cannot skip Parquet files on a TIMESTAMP_NTZ filter.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._stamp = stamp
        self.name = name
        self.folder = self._files.absolute(folder)
        self.partition_by = tuple(partition_by)
        self._declared = self._schema = build_schema(
            schema, **dict.fromkeys(self.partition_by, TEXT)
        )
        self._stored: dict[Partition, PartitionInfo] = {}
        self._notes: LoadMetadata = {}
        self._write = ""
        self._last_number: int | None = None
        self._side: str | None = None
        # Directories written by this instance, mapped to the time each was replaced.
        self._own_folders: dict[str, float] = {}
        self._open()

    def __repr__(self) -> str:
        return f"Table({self.name} in {self.folder})"

    def read(self, origin: bool = False) -> DataFrame:
        """Read all rows, with declared columns first, then any added by schema evolution. See `with_origin`."""
        if not origin:
            return self._spark.table(self.name)
        sources = self._sources(self._side).items()
        dfs = (
            with_origin(self._spark.table(source)).selectExpr(*columns, "origin")
            for source, columns in sources
        )
        return reduce(DataFrame.union, dfs)

    def partitions(self) -> list[Partition]:
        """Return the non-empty partitions."""
        return list(self._stored)

    def location(self, partition: Partition = ()) -> str:
        """Return the current location of a partition, or of the whole table if it is unpartitioned."""
        info = self._stored[partition]
        return info.location if info.adopted else f"{self.folder}/{info.location}"

    def loads(self) -> set[str]:
        """Return the IDs of all committed loads, including those whose rows have since been overwritten."""
        return set(self._notes)

    def note(self, load_id: str) -> Mapping[str, object]:
        """Return the metadata of a committed load."""
        return self._notes[load_id]

    def row_count(self) -> int:
        """Return the row count from partition statistics, without reading files. Requires a `stamp` column."""
        return sum(info.rows for info in self._stored.values())

    def last_stamp(self) -> datetime | None:
        """Return the maximum timestamp from partition statistics, without reading files."""
        timestamps = [
            datetime.fromisoformat(info.last)
            for info in self._stored.values()
            if info.last
        ]
        return max(timestamps, default=None)

    def stamped_between(
        self, start: datetime, end: datetime = datetime.max
    ) -> list[Partition]:
        """Return the partitions whose timestamp range overlaps `start` to `end`, inclusive."""
        with_stats = ((key, info) for key, info in self._stored.items() if info.last)
        return [
            key
            for key, info in with_stats
            if info.last >= str(start) and info.first <= str(end)
        ]

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return self.read().filter(F.col(LOAD_ID) == load_id)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing or scanning any other files."""
        return self.read().filter(
            _build_partition_filter(self.partition_by, list(partitions))
        )

    def data_files(self) -> DataFrame:
        """Return the partition values, `file_path` and `file_size` of each non-empty file written to the table."""
        df = self._spark.table(f"{self.name}_{self._side}")
        return df.select(
            *self.partition_by, "_metadata.file_path", "_metadata.file_size"
        ).distinct()

    def stream_folders(self) -> DataFrame:
        """Return a stream with one `folder` row per Parquet directory added by a commit, including past commits."""
        self._files.make_folder(f"{self.folder}/manifests")
        manifests = self._spark.readStream.schema("added array<string>").json(
            f"{self.folder}/manifests"
        )
        return manifests.select(F.explode("added").alias("folder"))

    def append(
        self,
        rows: DataFrame,
        load_id: str,
        *,
        rebalance: bool = True,
        **metadata: object,
    ) -> None:
        """Atomically append `rows` as one load. A retry is a no-op; different rows raise `LoadConflictError`."""
        if _validate_partition_value(load_id) not in self._notes:
            self.replace_partitions(
                rows.withColumn(LOAD_ID, F.lit(load_id)),
                (),
                rebalance,
                {load_id: metadata},
            )
        elif compute_fingerprint(rows) != compute_fingerprint(
            self.read_load(load_id).select(*map(_quote_identifier, rows.columns))
        ):
            raise LoadConflictError(self, load_id)

    def adopt(self, path: str, load_id: str) -> None:
        """Register existing Parquet files in place as a load. Registering the same path again is a no-op."""
        path = self._files.absolute(path)
        if any(info.location == path for info in self._stored.values()):
            return
        if _validate_partition_value(load_id) in self._notes:
            raise LoadConflictError(self, load_id)
        df = require_schema(
            self._spark.read.parquet(path).withColumn(LOAD_ID, F.lit(load_id)),
            self._declared,
        )
        partition_info = PartitionInfo(
            path, *self._measure(df).get((load_id,), ()), adopted=True
        )
        self._commit(
            self._next_write(),
            {(load_id,): partition_info},
            [],
            {load_id: {}},
            self._schema,
        )

    def widen(self, rows: DataFrame) -> None:
        """Evolve the schema to include any new columns in `rows`. They are null for existing rows."""
        schema = self._widened(rows)
        if schema != self._schema:
            self._commit(self._next_write(), {}, [], {}, schema)

    def replace_all(
        self, rows: DataFrame, rebalance: bool = True, notes: LoadMetadata | None = None
    ) -> None:
        """Overwrite the whole table with `rows`."""
        self.replace_partitions(rows, self.partitions(), rebalance, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        also_empty: Iterable[Partition] = (),
        rebalance: bool = True,
        notes: LoadMetadata | None = None,
    ) -> list[Partition]:
        """Atomically overwrite the partitions present in `rows` or listed in `also_empty`, and return them all.

        The loads in `notes` are recorded in the same commit. Rebalancing costs a shuffle but evens out file sizes:
        it splits a large partition across many tasks and coalesces a small one into a single file.
        """
        schema = self._widened(rows)
        write_id = self._next_write()
        missing_fields = [
            field
            for field in schema
            if field.name not in {*rows.columns, *self._declared.names}
        ]
        rows = rows.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )
        require_schema(rows, schema)
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        # Leave this default set: a write in another thread fails if it is planned with it but executed without it.
        if rows.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
            rows.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        with unless_set(rows.sparkSession, _WRITE_DEFAULTS):
            rows.write.partitionBy(*self.partition_by).parquet(
                f"{self.folder}/{write_id}"
            )
        written = self._written_by(write_id)
        truncated = list(also_empty)
        self._own_folders |= {info.location: float("inf") for info in written.values()}
        self._commit(write_id, written, truncated, notes or {}, schema)
        return list(dict.fromkeys([*written, *truncated]))

    def release_replaced(self, retention_seconds: float) -> None:
        """Delete directories written by this instance that were replaced at least `retention_seconds` ago.

        Retention should exceed the longest read. Directories from earlier runs are never deleted; see `unused_folders`.
        """
        expired = [
            folder
            for folder, replaced_at in self._own_folders.items()
            if replaced_at + retention_seconds <= time.monotonic()
        ]
        for folder in expired:
            self._files.remove_own_folder(f"{self.folder}/{folder}")
            del self._own_folders[folder]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by failed writes and overwrites. They are safe to delete once no job is running."""
        active_paths = {info.location for info in self._stored.values()}
        active_writes = {location.split("/")[0] for location in active_paths}
        partition_paths = self._files.find(self.folder, self._pattern("write-*"))
        candidate_paths = [
            path for path in partition_paths if path.split("/")[0] in active_writes
        ]
        orphaned_paths = (
            {*self._files.find(self.folder, "write-*"), *candidate_paths}
            - active_paths
            - active_writes
        )
        return [f"{self.folder}/{path}" for path in sorted(orphaned_paths)]

    def _open(self) -> None:
        """Load the latest manifest and publish it if the catalog is stale.

        The catalog is usually current, but lags if it is not persistent or a job failed between commit and publish.
        """
        latest = self._files.last(f"{self.folder}/manifests", "write-*.json")
        if latest:
            manifest = json.loads(
                self._files.read_text(f"{self.folder}/manifests/{latest}")
            )
            self._write, self._notes = latest.removesuffix(".json"), manifest["loads"]
            self._schema = StructType.fromJson(manifest["schema"])
            self._stored = {
                tuple(key): PartitionInfo(*info) for key, info in manifest["partitions"]
            }
        elif self._files.last(self.folder, "write-*") and not self._files.last(
            self.folder, "empty"
        ):
            raise ValueError(
                f"{self.folder} was written without manifests. Adopt its rows into a new lakehouse."
            )
        properties = {}
        if self._spark.catalog.tableExists(self.name):
            properties = dict(
                self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if properties.get("folder") != self.folder:
                raise ValueError(
                    f"The catalog already has a table {self.name} that is not stored in {self.folder}."
                )
            view_ddl = self._spark.sql(f"SHOW CREATE TABLE {self.name}").collect()[0][0]
            self._side = "b" if f"FROM {self.name}_b" in view_ddl else "a"
        else:
            namespace = self.name.rpartition(".")[0]
            namespace_folder = self.folder.rpartition("/")[0]
            self._files.make_folder(f"{self.folder}/empty")
            self._spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {to_sql_literal(namespace_folder)}"
            )
        if properties.get("published") != self._write:
            self._turn_view()

    def _widened(self, rows: DataFrame) -> StructType:
        return build_schema(
            self._schema,
            **{
                f.name: f.dataType
                for f in rows.schema
                if f.name not in self._schema.names
            },
        )

    def _next_write(self) -> str:
        if self._last_number is None:
            latest = max(self._write, self._files.last(self.folder, "write-*"))
            self._last_number = int(latest.removeprefix("write-") or 0)
        self._last_number += 1
        return f"write-{self._last_number:09d}"

    def _pattern(self, write_id: str) -> str:
        return "/".join([write_id, *(f"{column}=*" for column in self.partition_by)])

    def _written_by(self, write_id: str) -> dict[Partition, PartitionInfo]:
        paths = {
            _parse_partition_path(path): path
            for path in self._files.find(self.folder, self._pattern(write_id))
        }
        df = (
            self._spark.read.schema(self._declared).parquet(f"{self.folder}/{write_id}")
            if self._stamp
            else None
        )
        stats = self._measure(df) if self._stamp and paths else {}
        return {
            key: PartitionInfo(path, *stats.get(key, ())) for key, path in paths.items()
        }

    def _measure(self, rows: DataFrame) -> dict[Partition, tuple]:
        """Compute the row count and min/max timestamps of each partition."""
        stats = (
            rows.groupBy(*self.partition_by)
            .agg(F.count("*"), F.min(self._stamp), F.max(self._stamp))
            .collect()
        )
        return {
            tuple(key): (count, min_ts and str(min_ts), max_ts and str(max_ts))
            for *key, count, min_ts, max_ts in stats
        }

    def _commit(
        self,
        write_id: str,
        added: dict[Partition, PartitionInfo],
        truncated: list[Partition],
        notes: LoadMetadata,
        schema: StructType,
    ) -> None:
        """Write the manifest, which is the commit point, and then publish the change to the catalog."""
        if (
            self._files.last(f"{self.folder}/manifests", "write-*.json").removesuffix(
                ".json"
            )
            != self._write
        ):
            raise RuntimeError(
                f"Another job has written to {self.name} since it was opened. Open it anew."
            )
        replaced = self._stored.keys() & {*added, *truncated}
        partitions = {
            key: info for key, info in self._stored.items() if key not in replaced
        } | added
        notes = {**self._notes, **notes}
        folders = [
            info.location if info.adopted else f"{self.folder}/{info.location}"
            for info in added.values()
        ]
        manifest = {
            "added": folders,
            "schema": schema.jsonValue(),
            "partitions": list(partitions.items()),
            "loads": notes,
        }
        self._files.write_text(
            f"{self.folder}/manifests", f"{write_id}.json", json.dumps(manifest)
        )

        is_append_only = self.partition_by and not replaced and schema == self._schema
        replaced_folders = self._own_folders.keys() & {
            self._stored[key].location for key in replaced
        }
        self._write, self._stored, self._notes, self._schema = (
            write_id,
            partitions,
            notes,
            schema,
        )
        if is_append_only and not any(info.adopted for info in added.values()):
            self._publish(self._add_partitions(self._side, added))
        else:
            self._turn_view()
        self._own_folders |= dict.fromkeys(replaced_folders, time.monotonic())

    def _turn_view(self) -> None:
        """Register all partitions in the inactive backing table and switch the view to it. Only metadata changes."""
        suffix = "b" if self._side == "a" else "a"
        location = self.location() if () in self._stored else f"{self.folder}/empty"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}_{suffix}")
        self._declare(f"{self.name}_{suffix}", self._schema, location, partition_clause)
        for statement in self._add_partitions(suffix, self._stored):
            self._spark.sql(statement)
        for source, partition in self._adopted().items():
            fields = (field for field in self._declared if field.name != LOAD_ID)
            self._declare(source, fields, self.location(partition))
        sources = self._sources(suffix).items()
        query = " UNION ALL ".join(
            f"SELECT {', '.join(columns)} FROM {source}" for source, columns in sources
        )
        if self._side:
            self._publish([f"ALTER VIEW {self.name} AS {query}"])
        else:
            self._spark.sql(
                f"CREATE VIEW {self.name} TBLPROPERTIES ({self._properties()}) AS {query}"
            )
        self._side = suffix

    def _publish(self, statements: list[str]) -> None:
        """Run the single statement, if any, that exposes the write to readers, and mark the write as published."""
        for statement in [
            *statements,
            f"ALTER VIEW {self.name} SET TBLPROPERTIES ({self._properties()})",
        ]:
            self._spark.sql(statement)

    def _properties(self) -> str:
        return f"folder = {to_sql_literal(self.folder)}, published = {to_sql_literal(self._write)}"

    def _declare(
        self,
        name: str,
        fields: Iterable[StructField],
        location: str,
        partition_clause: str = "",
    ) -> None:
        columns = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in fields
        )
        storage_clause = (
            f"USING parquet {partition_clause} LOCATION {to_sql_literal(location)}"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) {storage_clause}"
        )

    def _add_partitions(
        self, suffix: str, partitions: Mapping[Partition, PartitionInfo]
    ) -> list[str]:
        def build_clause(partition: Partition) -> str:
            spec = (
                f"{name} = {to_sql_literal(value or _HIVE_DEFAULT_PARTITION)}"
                for name, value in zip(self.partition_by, partition)
            )
            return f"PARTITION ({', '.join(spec)}) LOCATION {to_sql_literal(self.location(partition))}"

        clauses = [
            build_clause(key)
            for key, info in partitions.items()
            if key and not info.adopted
        ]
        return (
            [f"ALTER TABLE {self.name}_{suffix} ADD IF NOT EXISTS {' '.join(clauses)}"]
            if clauses
            else []
        )

    def _adopted(self) -> dict[str, Partition]:
        """Map catalog table names to adopted loads. Each needs a table, as a partition cannot point to a single file."""
        adopted = [key for key, info in self._stored.items() if info.adopted]
        return {
            f"{self.name}_adopted_{index}": key
            for index, key in enumerate(adopted, start=1)
        }

    def _sources(self, suffix: str) -> dict[str, list[str]]:
        """Map each of the view's backing tables to the select expressions that project it onto the table schema."""
        sources = {
            f"{self.name}_{suffix}": [
                _quote_identifier(name) for name in self._schema.names
            ]
        }
        for source, (load_id,) in self._adopted().items():
            exprs = {name: _quote_identifier(name) for name in self._declared.names} | {
                LOAD_ID: to_sql_literal(load_id)
            }
            sources[source] = [
                f"{exprs.get(name, 'NULL')} AS {_quote_identifier(name)}"
                for name in self._schema.names
            ]
        return sources


def _build_partition_filter(columns: Sequence[str], partitions: list[Partition]) -> str:
    """Build a predicate matching exactly these partitions, using bare columns to allow metastore pushdown."""
    subpartitions_by_value: dict[str | None, set[Partition]] = {}
    for first, *rest in partitions:
        subpartitions_by_value.setdefault(first, set()).add(tuple(rest))
    values_by_condition: dict[str, list[str | None]] = {}
    for first, rest in subpartitions_by_value.items():
        values_by_condition.setdefault(
            _build_partition_filter(columns[1:], list(rest)) if columns[1:] else "true",
            [],
        ).append(first)
    clauses = []
    for condition, values in values_by_condition.items():
        in_list = ", ".join(
            to_sql_literal(value) for value in sorted(set(values) - {None})
        )
        predicates = [f"{columns[0]} IN ({in_list})"] * bool(in_list) + [
            f"{columns[0]} IS NULL"
        ] * (None in values)
        clauses.append(f"({' OR '.join(predicates)}) AND ({condition})")
    return " OR ".join(clauses) or "false"


def _validate_partition_value(value: str) -> str:
    if not _SAFE_VALUE_PATTERN.fullmatch(value):
        raise ValueError(
            f"{value!r} names a folder, so it may hold only ASCII letters, digits and _ . + -"
        )
    return value


def _parse_partition_path(path: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/")[1:])
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else value for value in values
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
