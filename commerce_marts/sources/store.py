"""Publishing models: session views and versioned mart tables.

A mart table lives in ``<root>/<layer>/<name>/<version>/``.  Each write goes
to a fresh version folder, and a version becomes visible only once Spark's
commit protocol has written its ``_SUCCESS`` marker, so a reader sees either
the previous complete content or the new complete content, never a partly
written table.  Readers take the version committed last.  Older versions are
left in place (they may be in use by running readers); ``MartStore.superseded``
lists those that can go.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def new_version(run_id: str | None = None) -> str:
    """A version name that never repeats, tagged with its run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{run_id or stamp}-{stamp}-{uuid.uuid4().hex[:8]}"


def _stamp(version: str) -> str:
    """When a version was begun, whatever its run is called."""
    return version.rsplit("-", 2)[-2] if version.count("-") >= 2 else version


def default_root(spark: SparkSession) -> str:
    """Mart folder under the session's warehouse directory.

    Unless it is set, that directory lies on the driver's own machine.  A cluster
    can't share it, so there it is an error.
    """
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("set spark.sql.warehouse.dir to a folder shared by all executors, or name the store's root")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/commerce_marts"


class FileSystem:
    """Minimal Hadoop file-system access, so that any cluster store works."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path_cls(path)))

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files under a folder."""
        return self.fs.getContentSummary(self._path_cls(path)).getLength()

    def changed_at(self, path: str) -> int:
        return self.fs.getFileStatus(self._path_cls(path)).getModificationTime()

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self.fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(p) if s.isDirectory())


class MartStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self._fs = FileSystem(spark, self.root)

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def complete_versions(self, layer: str, name: str) -> list[str]:
        """Complete versions in the order in which they were committed."""
        base = self.location(layer, name)
        complete = [v for v in self._fs.children(base)
                    if not v.startswith(("_", ".")) and self._fs.exists(f"{base}/{v}/{SUCCESS_MARKER}")]
        return sorted(complete, key=lambda v: (self._fs.changed_at(f"{base}/{v}/{SUCCESS_MARKER}"), _stamp(v)))

    def current_version(self, layer: str, name: str) -> str | None:
        versions = self.complete_versions(layer, name)
        return versions[-1] if versions else None

    def version_of_run(self, layer: str, name: str, run_id: str) -> str | None:
        """The newest complete version written by the run ``run_id``, if any."""
        versions = [v for v in self.complete_versions(layer, name) if v.startswith(f"{run_id}-")]
        return versions[-1] if versions else None

    def write(self, df: DataFrame, layer: str, name: str, run_id: str | None = None,
              partition_by: list[str] | None = None, version: str | None = None) -> str:
        """Write ``df`` as a new version of the table and return the version."""
        version = version or new_version(run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location(layer, name)}/{version}")
        return version

    def read(self, layer: str, name: str, version: str | None = None, schema=None) -> DataFrame:
        """The newest complete version of a table (or the one named)."""
        version = version or self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"no complete version of {layer}.{name} under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.location(layer, name)}/{version}")

    def read_all(self, layer: str, name: str, versions: list[str] | None = None) -> DataFrame:
        """All complete versions together (or those named), for a table whose versions each hold a part of its rows."""
        versions = versions or self.complete_versions(layer, name)
        if not versions:
            raise FileNotFoundError(f"no complete version of {layer}.{name} under {self.root}")
        return self.spark.read.option("mergeSchema", True).parquet(*[f"{self.location(layer, name)}/{v}" for v in versions])

    def superseded(self, layer: str, name: str, before: _dt.datetime) -> list[str]:
        """Folders of versions that a newer one replaced earlier than ``before``.

        A query keeps the version it started on, so once all queries begun by then
        have ended, nothing reads these folders any more.  They are listed, not
        removed: only whoever runs the store knows what else may need them.  Never
        use this for a table whose versions are parts of one whole.
        """
        versions = self.complete_versions(layer, name)
        base = self.location(layer, name)
        limit = before.timestamp() * 1000
        return [f"{base}/{old}" for old, newer in pairwise(versions) if self._fs.changed_at(f"{base}/{newer}/{SUCCESS_MARKER}") < limit]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(store: MartStore, df: DataFrame, name: str, layer: str = "marts",
                  run_id: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a mart table with ``df`` and return the table as stored."""
    version = store.write(df, layer, name, run_id=run_id, partition_by=partition_by)
    return store.read(layer, name, version, schema=df.schema)
