"""A folder-backed warehouse: three namespaces of Parquet tables and serving views.

Layout below ``root``: ``raw/``, ``analytics/`` and ``dashboard/`` hold one
folder per table, and each replacement of a table is a new version folder
inside it (``v=<utc time>-<id>``).  A version is written completely, then the
catalog table is pointed at it, so a job that fails half-way (a lost
executor, a bad record) leaves readers on the previous complete version.
Serving views are plain ``CREATE OR REPLACE VIEW`` statements over the
tables, so they follow each repointing.  The view definitions are also kept
in ``dashboard/_views`` so ``Warehouse.open`` can register the latest table
versions and the views again in a new session: Spark's built-in catalog
lives only as long as its session.  Old versions are kept; retention is left
to the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelgap import schemas

NAMESPACES = ("raw", "analytics", "dashboard")

RAW_TABLES = {
    "catalog": schemas.RAW_CATALOG,
    "trending": schemas.RAW_TRENDING,
    "genres": schemas.RAW_GENRES,
}

# Serving views and the saved models they expose.
SERVING_VIEWS = {
    "catalog_facts": "fact_catalog",
    "trending_snapshot": "fact_trending",
    "genre_gap_analysis": "genre_gap",
    "kpis_daily": "daily_kpis",
    "dim_genre": "dim_genre",
    "dim_title": "dim_title",
}


class Warehouse:
    """Tables and views under one root folder, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """The warehouse saved below ``root``, with all its tables and serving views ready to query."""
        warehouse = cls(spark, root, prefix)
        warehouse.attach()
        return warehouse

    def namespace(self, ns: str) -> str:
        return f"{self.prefix}{ns}"

    def path(self, ns: str, table: str) -> str:
        return f"{self.root}/{ns}/{table}"

    def create_namespaces(self) -> None:
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(ns)}")

    def create_raw_tables(self) -> None:
        """Create the namespaces, and each raw table that does not exist yet, empty."""
        self.create_namespaces()
        for name, schema in RAW_TABLES.items():
            self.register("raw", name)
            if not self.exists("raw", name):
                self.save(self.spark.createDataFrame([], schema), "raw", name)

    def exists(self, ns: str, table: str) -> bool:
        return self._registered(ns, table) or bool(self._versions(ns, table))

    def _registered(self, ns: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(ns)}.{table}")

    def _versions(self, ns: str, table: str) -> list[str]:
        """Complete version folders of a table, oldest first."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(self.path(ns, table))
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return []
        done = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(name)
        return [f"{self.path(ns, table)}/{name}" for name in sorted(done)]

    def _location(self, ns: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.namespace(ns)}.{table}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def _point(self, ns: str, table: str, path: str) -> None:
        name = f"{self.namespace(ns)}.{table}"
        columns = lambda df: [(f.name, f.dataType) for f in df.schema]
        if self._registered(ns, table):
            if columns(self.spark.table(name)) == columns(self.spark.read.parquet(path)):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            else:
                # only the catalog entry goes: the files of an external table stay
                self.spark.sql(f"DROP TABLE {name}")
        if not self._registered(ns, table):
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    def register(self, ns: str, table: str) -> None:
        """Register a table at its latest complete version, if it is not registered yet."""
        versions = self._versions(ns, table)
        if versions and not self._registered(ns, table):
            self._point(ns, table, versions[-1])

    def save(self, df: DataFrame, ns: str, table: str) -> DataFrame:
        """Replace a table with ``df``: write a new version, then point the table at it."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        path = f"{self.path(ns, table)}/v={stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._point(ns, table, path)
        return self.table(ns, table)

    def append(self, df: DataFrame, ns: str, table: str) -> DataFrame:
        """Append ``df`` to the table's current version (the job commits its files at once)."""
        if not self._registered(ns, table):
            self.register(ns, table)
        if not self._registered(ns, table):
            return self.save(df, ns, table)
        df.write.mode("append").parquet(self._location(ns, table))
        self.spark.sql(f"REFRESH TABLE {self.namespace(ns)}.{table}")
        return self.table(ns, table)

    def stored(self, ns: str, table: str) -> DataFrame | None:
        """The table as it stands, or None when nothing was ever saved to it."""
        self.create_namespaces()
        self.register(ns, table)
        return self.table(ns, table) if self._registered(ns, table) else None

    def table(self, ns: str, table: str) -> DataFrame:
        return self.spark.table(f"{self.namespace(ns)}.{table}")

    def publish_views(self, views: dict[str, str] = SERVING_VIEWS) -> DataFrame:
        """Create or replace each serving view over its saved model; one row per view."""
        self.create_namespaces()
        rows = []
        for view, model in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace('dashboard')}.{view} AS "
                           f"SELECT * FROM {self.namespace('analytics')}.{model}")
            count = self.spark.table(f"{self.namespace('dashboard')}.{view}").count()
            rows.append((view, model, count))
        self._write_view_manifest(views)
        return self.spark.createDataFrame(rows, "view_name string, source_model string, row_count bigint")

    def _write_view_manifest(self, views: dict[str, str]) -> None:
        rows = sorted(views.items())
        (self.spark.createDataFrame(rows, "view_name string, source_model string")
         .coalesce(1).write.mode("overwrite").json(self.path("dashboard", "_views")))

    def _children(self, path: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory())

    def attach(self) -> None:
        """Register every saved table (latest complete version) and recorded view in the session."""
        self.create_namespaces()
        for ns in NAMESPACES:
            for table in self._children(f"{self.root}/{ns}"):
                if not table.startswith(("_", ".")):
                    self.register(ns, table)
        if "_views" in self._children(f"{self.root}/dashboard"):
            manifest = self.spark.read.schema("view_name string, source_model string").json(
                self.path("dashboard", "_views"))
            for row in manifest.collect():
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace('dashboard')}.{row[0]} AS "
                               f"SELECT * FROM {self.namespace('analytics')}.{row[1]}")
