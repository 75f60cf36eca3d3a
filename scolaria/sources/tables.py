"""A folder of versioned tables with all-or-nothing publishing.

Each build writes its tables under ``<root>/versions/<version>/<table>``. When
every table is written (and audited), one row naming the version is appended to
the ``<root>/_published`` log. Readers resolve the newest logged version, so
they see either the previous complete set or the new one, never a mix. A
stopped build leaves only an unlogged version folder that no reader looks at;
restarting with the same version name skips the tables already committed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scolaria.storage import completed, note_write, read_written, write_then_read


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict = {}

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    def new_version(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def is_written(self, version: str, table: str) -> bool:
        return completed(self.spark, self.path(version, table))

    def write(
        self,
        version: str,
        table: str,
        df: DataFrame,
        partition_by: Iterable[str] = (),
        resume: bool = True,
    ) -> DataFrame:
        """Write one table of a version (skipped if it already committed) and read it back."""
        p = self.path(version, table)
        if resume and self.is_written(version, table):
            return self.read_version(version, table)
        partition_by = list(partition_by)
        if partition_by:
            # Without rows such a table has no file at all, so its schema is kept beside it.
            self._row(F.lit(df.schema.json()).alias("schema")).write.mode("overwrite").text(f"{p}_schema")
        out = write_then_read(df, p, partition_by)
        note_write(self.spark, p)
        self._schemas[(version, table)] = df.schema
        return out

    def read_version(self, version: str, table: str) -> DataFrame:
        """A committed table. An empty table has no data file to infer its
        schema from; it is read with the schema it was written with (kept in
        memory during a build, beside the table, and in the publish log)."""
        return read_written(self.spark, self.path(version, table), self.schema_of(version, table))

    def schema_of(self, version: str, table: str) -> StructType | None:
        """The schema a table was written with; None where its files alone tell it."""
        known = self._schemas.get((version, table)) or self._logged_schema(version, table)
        beside = f"{self.path(version, table)}_schema"
        if known is None and completed(self.spark, beside):
            known = StructType.fromJson(json.loads(self.spark.read.text(beside).first()[0]))
        return known

    def _logged_schema(self, version: str, table: str):
        if not completed(self.spark, self.log_path):
            return None
        log = self.spark.read.parquet(self.log_path)
        if "schemas" not in log.columns:
            return None
        row = log.where(F.col("version") == version).select(F.col("schemas")[table]).first()
        return None if row is None or row[0] is None else StructType.fromJson(json.loads(row[0]))

    def _row(self, *values: Column) -> DataFrame:
        """A table of one row, made where Spark runs."""
        return self.spark.range(0, 1, 1, 1).select(*values)

    def publish(self, version: str, tables: Iterable[str]) -> None:
        """Make a fully written version current, in one append to the log."""
        names = sorted(tables)
        schemas = {t: self._schemas[(version, t)].json() for t in names if (version, t) in self._schemas}
        log = self._row(
            F.lit(version).alias("version"),
            F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("published_at"),
            F.array(*map(F.lit, names)).cast("array<string>").alias("tables"),
            F.create_map(*[F.lit(x) for pair in schemas.items() for x in pair]).cast("map<string,string>").alias("schemas"),
        )
        log.write.mode("append").parquet(self.log_path)

    def current_version(self) -> str | None:
        if not completed(self.spark, self.log_path):
            return None
        last = (
            self.spark.read.parquet(self.log_path)
            .orderBy(F.col("published_at").desc(), F.col("version").desc())
            .select("version")
            .first()
        )
        return None if last is None else last["version"]

    def is_published(self, version: str) -> bool:
        if not completed(self.spark, self.log_path):
            return False
        return self.spark.read.parquet(self.log_path).where(F.col("version") == version).count() > 0

    def read(self, table: str) -> DataFrame:
        """A table of the current published version."""
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"nothing is published under {self.root}")
        return self.read_version(v, table)
