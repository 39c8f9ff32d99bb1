"""Access to the Bronze, Silver and Gold tables under one root directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hirestrata import schemas
from hirestrata.scratch import create_scratch_dir
from hirestrata.sources.files import HadoopFileSystem
from hirestrata.sources.tables import LOAD_ID, Table

DEFAULT_NAME = "hiring"
LAYERS = ("bronze", "silver", "gold")


class Lakehouse:
    """Tables stored in `root`/<layer>/<table> and registered in the catalog as `name`_<layer>.<table>."""

    def __init__(self, spark: SparkSession, root: str, name: str = DEFAULT_NAME):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"{name!r} cannot start a namespace; use lower-case letters, digits and underscores."
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create a lakehouse in the shared scratch directory. Its files are deleted on application exit."""
        return cls(
            spark,
            create_scratch_dir(spark, "lakehouse"),
            f"trial_{uuid.uuid4().hex[:12]}",
        )

    def reopened(self) -> Lakehouse:
        """Return a new instance of this lakehouse with no cached table state. Use it to resume after a job failure."""
        return Lakehouse(self.spark, self.root, self.name)

    @property
    def bronze(self) -> Table:
        """Append-only table of raw postings."""
        return self.table(
            "bronze", "postings", schemas.BRONZE_SCHEMA, [LOAD_ID], stamp="extracted_at"
        )

    @property
    def silver(self) -> Table:
        """Cleaned and labelled postings, partitioned by load ID and posting month."""
        return self.table(
            "silver",
            "postings",
            schemas.STORED_SILVER_SCHEMA,
            [LOAD_ID, "year_month"],
            stamp="extracted_at",
        )

    @property
    def gold(self) -> Table:
        """Tech hiring per company, domain and month. Publishing overwrites entire month partitions."""
        return self.table(
            "gold", "company_tech_mix", schemas.GOLD_SCHEMA, ["year_month"]
        )

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
    ) -> Table:
        """Open a table in `layer`, creating it and its namespace on first use."""
        full_name = f"{self.name}_{layer}.{name}"
        if full_name not in self._tables:
            location = f"{self.root}/{layer}/{name}"
            table_cls = self._table_type(layer)
            self._tables[full_name] = table_cls(
                self.spark, full_name, location, schema, partition_by, stamp
            )
        return self._tables[full_name]

    def has_table(self, layer: str, name: str) -> bool:
        """Return whether the table has been created under this root directory."""
        return bool(
            HadoopFileSystem(self.spark, self.root).find(f"{self.root}/{layer}", name)
        )

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored with the tables because neither is usable without the other."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _table_type(self, layer: str) -> type[Table]:
        return Table
