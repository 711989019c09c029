"""A warehouse of versioned Parquet tables under one root folder.

Every replace writes the new contents to a fresh version folder, and only
after Spark has committed that write does it record the version in the
warehouse manifest and point the catalog table at it. A failed or stopped
write therefore never touches what readers see: they keep the previous
version until the new one is complete. Reruns write a new version, so rows
are never doubled.

Layout::

    {root}/{layer}/{table}/v{millis}-{id}/   one folder per committed version
    {root}/manifest/                       JSON rows: layer, table, location, rows, committed_at
    {root}/ops/{table}/                    append-only operational tables (load log)
    {root}/catalog/{layer}/                the layers' own folders, which hold none of these tables

A table can also grow by parts: each is a folder of its own, written whole and
then recorded with the version that it extends, once per part name. The next
replace starts without parts, so a full reload also folds them in.

Old versions are kept (they make rollback possible) until the storage's
retention policy removes them. Where data has to be gone for good,
:meth:`Warehouse.remove_old_versions` deletes the versions of the same run
and names the older ones.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LAYERS = ("bronze", "silver", "gold")

MANIFEST_SCHEMA = (
    "layer string, table_name string, location string, rows bigint, committed_at timestamp, partition_by string, "
    "part string, extends string"
)


# Location that the manifest gives for a dropped table.
DROPPED = ""


class Warehouse:
    """Versioned tables of one warehouse, registered as ``{prefix}{layer}.{table}``."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = catalog_prefix
        self._current: dict[tuple[str, str], str] = {}
        # Folders of the parts that extend a version, and the names of all parts that a table ever took.
        self._parts: dict[str, dict[str, str]] = {}
        self._taken: dict[tuple[str, str], set[str]] = {}
        # Versions stored in folders per value of a column.
        self._partitioned: set[str] = set()
        self._manifest_loaded = False
        # Folders that this object has written.
        self._written: set[str] = set()

    # -- catalog -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def create_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Create missing layer namespaces and register committed tables."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/catalog/{layer}'")
        for (layer, table), location in self._committed().items():
            if layer in layers:
                self._register(layer, table, location)

    def drop_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Drop the layers from the catalog; one that holds tables or views of others stays."""
        for layer in layers:
            name = self.database(layer)
            if not self.spark.catalog.databaseExists(name) or any(not t.isTemporary for t in self.spark.catalog.listTables(name)):
                continue
            # A dropped database takes its folder along, so it first gets one that no one has used.
            self.spark.sql(f"ALTER DATABASE {name} SET LOCATION '{self.root}/catalog/dropped-{uuid.uuid4().hex}'")
            self.spark.sql(f"DROP DATABASE {name}")

    def _register(self, layer: str, table: str, location: str) -> None:
        name = self.qualified(layer, table)
        partitioned = location in self._partitioned
        parts = self._parts.get(location)
        as_view = partitioned or bool(parts)
        if self.spark.catalog.tableExists(name) and self._is_view(name) != as_view:
            self._unregister(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/catalog/{layer}'")
        if partitioned:
            # A partitioned version is published as a view over its folder:
            # partitions are discovered from the folder at read time (so
            # filters on the partition column prune folders), and replacing
            # the view is a single catalog change.
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")
        elif parts:
            columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(location).columns)
            selects = [f"SELECT {columns} FROM parquet.`{folder}`" for folder in [location, *parts.values()]]
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects)}")
        elif self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.getTable(name).tableType == "VIEW"

    def _unregister(self, name: str) -> None:
        self.spark.sql(f"DROP {'VIEW' if self._is_view(name) else 'TABLE'} {name}")

    # -- manifest ------------------------------------------------------------
    def _manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _committed(self) -> dict[tuple[str, str], str]:
        if not self._manifest_loaded:
            # Appending no rows creates the manifest folder when it is missing,
            # so reading it never fails on a new warehouse.
            self.spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").json(self._manifest_path())
            try:
                manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path())
                parts = manifest.filter("part IS NOT NULL").orderBy("committed_at").collect()
                rows = (
                    manifest.filter("part IS NULL")
                    .groupBy("layer", "table_name")
                    .agg(F.max(F.struct("committed_at", "location", "partition_by")).alias("newest"))
                    .select("layer", "table_name", "newest.*")
                    .collect()
                )
            except AnalysisException:
                parts, rows = [], []
            for r in parts:
                self._parts.setdefault(r["extends"], {})[r["part"]] = r["location"]
                self._taken.setdefault((r["layer"], r["table_name"]), set()).add(r["part"])
            for r in rows:
                if r["location"] != DROPPED:
                    self._current.setdefault((r["layer"], r["table_name"]), r["location"])
                if r["partition_by"]:
                    self._partitioned.add(r["location"])
            self._manifest_loaded = True
        return dict(self._current)

    def location(self, layer: str, table: str) -> str | None:
        """Folder of the newest committed version, or None."""
        return self._committed().get((layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.location(layer, table) is not None

    def _record(self, layer: str, table: str, location: str, rows: int, partition_by: Sequence[str] = (), **part: str) -> None:
        entry = {
            "layer": layer,
            "table_name": table,
            "location": location,
            "rows": rows,
            "committed_at": dt.datetime.now(dt.timezone.utc),
            "partition_by": ",".join(partition_by),
            **part,
        }
        row = self.spark.range(1, numPartitions=1).select(*[F.lit(value).alias(name) for name, value in entry.items()])
        row.write.mode("append").json(self._manifest_path())

    def tables(self) -> list[tuple[str, str]]:
        """Layer and name of every table that has a committed version."""
        return sorted(self._committed())

    def drop(self, layer: str, table: str) -> None:
        """Take a table out of the warehouse and the catalog; its stored versions stay on storage."""
        self._committed()
        self._record(layer, table, DROPPED, 0)
        self._current.pop((layer, table), None)
        self.unpublish(layer, table)

    def unpublish(self, layer: str, table: str) -> None:
        """Take a table or view out of the catalog, if it is there."""
        name = self.qualified(layer, table)
        if self.spark.catalog.tableExists(name):
            self._unregister(name)

    def remove_old_versions(self, layer: str, table: str) -> list[str]:
        """Delete the stored versions and parts that the table no longer uses; returns those that are left.

        Only folders that this object has written are deleted. Those of earlier runs are left to the
        storage's retention policy.
        """
        current = self.location(layer, table)
        used = {DROPPED, current, *self._parts.get(current, {}).values()}
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path())
        stored = manifest.filter((F.col("layer") == layer) & (F.col("table_name") == table)).select("location").distinct()
        old, left = [r.location for r in stored.collect() if r.location not in used], []
        for folder in sorted(old):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if folder in self._written:
                files.delete(path, True)
            elif files.exists(path):
                left.append(folder)
        return left

    # -- reads and writes ----------------------------------------------------
    def table(self, layer: str, table: str) -> DataFrame:
        location = self.location(layer, table)
        if location is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        version = self.spark.read.parquet(location)
        parts = self._parts.get(location)
        if not parts:
            return version
        return version.unionByName(self.spark.read.schema(version.schema).parquet(*parts.values()))

    def has_part(self, layer: str, table: str, part: str) -> bool:
        """Whether the table ever took the part, also when a later replace has folded it in."""
        self._committed()
        return part in self._taken.get((layer, table), ())

    def parts(self, layer: str, table: str) -> dict[str, DataFrame]:
        """The parts that extend the current version by name, with any columns that they have beside the table's."""
        folders = self._parts.get(self.location(layer, table), {})
        return {name: self.spark.read.parquet(folder) for name, folder in folders.items()}

    def fold(self, layer: str, table: str, parts: Sequence[str]) -> None:
        """Note that the current version already holds the rows of ``parts``, so that they are not added again."""
        for part in parts:
            if not self.has_part(layer, table, part):
                self._record(layer, table, "", 0, part=part, extends="")
                self._taken.setdefault((layer, table), set()).add(part)

    def extend(self, layer: str, table: str, df: DataFrame, part: str) -> None:
        """Add the rows of ``df`` to the table under the name ``part``; does nothing if it has taken that part.

        ``df`` may hold more columns than the table; only :meth:`parts` shows them.
        """
        if self.has_part(layer, table, part):
            return
        if not self.exists(layer, table):
            self.replace(layer, table, df.limit(0))
        self._write_part(layer, table, df, part)

    def revise(self, layer: str, table: str, df: DataFrame, part: str) -> None:
        """Store the rows of ``df`` in place of those of ``part``, one of the parts that extend the current version."""
        if part not in self._parts.get(self.location(layer, table), {}):
            raise KeyError(f"{part} does not extend the current version of {layer}.{table}")
        self._write_part(layer, table, df, part)

    def _write_part(self, layer: str, table: str, df: DataFrame, part: str) -> None:
        version = self.location(layer, table)
        folder = f"{self.root}/{layer}/{table}/p{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        self._written.add(folder)
        df.write.mode("errorifexists").parquet(folder)
        self._record(layer, table, folder, 0, part=part, extends=version)
        self._parts.setdefault(version, {})[part] = folder
        self._taken.setdefault((layer, table), set()).add(part)
        self._register(layer, table, version)

    def replace(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        register: bool = True,
        accept: Callable[[], None] | None = None,
    ) -> int:
        """Write ``df`` as the new version of ``layer.table``; returns rows written.

        ``accept`` is called after the write and before the switch; if it
        raises, the table keeps its current version.

        The row count is taken by an observation on the write itself, so the
        data is read once.
        """
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        location = f"{self.root}/{layer}/{table}/{version}"
        obs = Observation(f"rows_{layer}_{table}_{version[-8:]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(location)
        writer.parquet(location)
        rows = int(obs.get["rows"])
        if accept is not None:
            accept()
        self._committed()
        self._record(layer, table, location, rows, partition_by)
        self._current[(layer, table)] = location
        if partition_by:
            self._partitioned.add(location)
        if register:
            self._register(layer, table, location)
        return rows

    def recreate_tables(self, layer: str, schemas: dict) -> None:
        """Replace every table of ``layer`` with an empty one of its schema.

        The empty tables are new versions like any other, so this is as
        atomic as a load and leaves earlier versions on storage.
        """
        for table, schema in schemas.items():
            self.replace(layer, table, self.spark.createDataFrame([], schema))

    def append_ops(self, table: str, df: DataFrame) -> None:
        """Append rows to an operational table such as the load log."""
        df.write.mode("append").parquet(f"{self.root}/ops/{table}")

    def has_ops(self, table: str) -> bool:
        """Whether anything was ever appended to the operational table."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/ops/{table}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def ops(self, table: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/ops/{table}")


def publish_view(df: DataFrame, name: str) -> None:
    """Make ``df`` queryable by ``name`` in this session (replacing an older view)."""
    df.createOrReplaceTempView(name)
