"""Named tables in a folder of Parquet files or in Spark's catalog.

Tables are addressed as ``schema.table`` (or a bare name) and live at
``<root>/<schema>/<table>``. Writing a name replaces its earlier contents, the
way ``CREATE OR REPLACE TABLE ... AS`` does: each write goes to a new version
folder, and readers take the newest complete one, which carries the marker that
Spark leaves when all files are in place. So a failed or unfinished write leaves the
table as it was, nothing in the folder is ever deleted, and old versions stay
until their owner removes them. A root of the form
``catalog:<namespace>`` keeps them as catalog tables ``<namespace>.<name>``
instead, and makes their schema if there is none. A table must never be replaced by
a plan that reads it: write derived records under a new name or root instead.

Independent tables are written by concurrent Spark jobs from a small pool of
driver threads, so many small tables do not leave the cluster idle between
jobs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str

    def catalog_name(self, name: str) -> str | None:
        """The table's name in Spark's catalog, if the store is kept there."""
        return f"{self.root.removeprefix('catalog:')}.{name}" if self.root.startswith("catalog:") else None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def replace(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write ``df`` as table ``name``, replacing whatever the name held."""
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        listed = self.catalog_name(name)
        if listed:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {listed.rpartition('.')[0]}")
            writer.mode("overwrite").saveAsTable(listed)
        else:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
                f"{self.path(name)}/version={time.time_ns():020d}-{uuid.uuid4().hex}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several independent tables at once."""
        with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
            for done in [pool.submit(self.replace, df, name) for name, df in tables.items()]:
                done.result()

    def versions(self, name: str) -> list[str]:
        """Folders of the complete versions of a table kept in files, oldest first."""
        context = self.spark.sparkContext
        done = context._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/version=*/_SUCCESS")
        found = done.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(done) or []
        return sorted(status.getPath().getParent().toString() for status in found)

    def holds(self, name: str) -> bool:
        """Whether the table was ever written."""
        listed = self.catalog_name(name)
        return self.spark.catalog.tableExists(listed) if listed else bool(self.versions(name))

    def read(self, name: str) -> DataFrame:
        listed = self.catalog_name(name)
        if listed:
            return self.spark.table(listed)
        complete = self.versions(name)
        if not complete:
            raise LookupError(f"table {name} was not written in {self.root}")
        return self.spark.read.parquet(complete[-1])

    def within(self, name: str) -> TableStore:
        """A store of its own below this one."""
        return TableStore(self.spark, f"{self.root}{'.' if self.root.startswith('catalog:') else '/'}{name}")

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def row_counts(self, names) -> list[tuple[str, int]]:
        """(name, rows) for each table, counted concurrently from file footers."""
        names = list(names)
        with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
            return list(zip(names, pool.map(self.row_count, names)))
