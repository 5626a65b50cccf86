"""Session-level helpers: lineage cuts, run stamps and the table store.

Nothing here changes session settings.  Lineage is cut with
`DataFrame.checkpoint` only when the cluster names a reliable checkpoint
folder (`spark.checkpoint.dir` or `SparkContext.setCheckpointDir`).
"""

from __future__ import annotations

import atexit
import contextlib
import datetime as _dt
import uuid
from collections.abc import Iterator

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder configured for this cluster, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


#: What this process has stored between stages: folders it made, and frames it cached.
_folders: list[str] = []
_cached: list[DataFrame] = []


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name for data between stages, in the checkpoint folder or else the warehouse.

    `release_scratch` removes it, at the latest when the process ends.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/costlens-{label}-{uuid.uuid4().hex}"
    _folders.append(path)
    return path


def release_scratch(spark: SparkSession) -> None:
    """Remove the folders and caches that this process made between stages; frames that read them end here."""
    _release(spark, 0, 0)


def _release(spark: SparkSession, folders: int, cached: int) -> None:
    """Remove all but the first so many folders and caches."""
    while len(_cached) > cached:
        _cached.pop().unpersist()
    while len(_folders) > folders:
        fs, jpath = _fs(spark, _folders.pop())
        fs.delete(jpath, True)


@contextlib.contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove what is stored between stages inside the block as soon as the block ends; no frame that reads it may leave."""
    folders, cached = len(_folders), len(_cached)
    try:
        yield
    finally:
        _release(spark, folders, cached)


@atexit.register
def _release_at_exit() -> None:
    spark = SparkSession.getActiveSession() if SparkContext._active_spark_context else None
    if spark is not None:
        with contextlib.suppress(Exception):  # the session may be ending too
            release_scratch(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that later stages read more than once.

    With a checkpoint folder the frame is written there once as a Parquet
    table (columnar and compressed, much cheaper than serialized rows) and
    read back, so a lost executor re-reads it instead of recomputing every
    upstream shuffle, and later plans start from a scan.  Without one the
    frame is only cached (lost blocks are recomputed from the plan).
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        _cached.append(df.persist())
        return df
    target = scratch_path(spark, "stage")
    df.write.mode("error").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def run_stamp(triggered_on: str | _dt.datetime | None = None) -> str:
    """The run's triggered_on time as 'yyyy-MM-dd HH:mm:ss', by default the present time in UTC."""
    if isinstance(triggered_on, str):
        triggered_on = _dt.datetime.fromisoformat(triggered_on.replace("T", " "))
    time = triggered_on or _dt.datetime.now(_dt.timezone.utc)
    if time.tzinfo is not None:
        time = time.astimezone(_dt.timezone.utc)
    return time.strftime("%Y-%m-%d %H:%M:%S")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def fresh_root(spark: SparkSession, label: str = "run") -> str:
    """A new, empty folder under the warehouse for one run's tables."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{base}/costlens-{label}-{stamp}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned Parquet tables under one root folder.

    Each write goes to a new `<root>/<name>/v=<stamp>` folder; a table is its
    newest committed version (one with Spark's `_SUCCESS` marker).  A job can
    therefore read a table and replace it in the same run without rewriting
    the files it is reading.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def _versions(self, name: str) -> list[str]:
        fs, jpath = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v="):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                    out.append(p.toString())
        return sorted(out)

    def names(self, folder: str) -> list[str]:
        """Names of the tables in a folder of the store, sorted."""
        fs, jpath = _fs(self.spark, f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def location(self, name: str) -> str | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def read(self, name: str) -> DataFrame:
        loc = self.location(name)
        if loc is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(loc)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> str:
        """Write a new version; 'append' adds files to the current one if its columns are the same."""
        if mode not in ("overwrite", "append", "ignore", "error", "errorifexists"):
            raise ValueError(f"unknown write mode {mode!r}")
        current = self.location(name)
        if current is not None:
            if mode == "ignore":
                return current
            if mode in ("error", "errorifexists"):
                raise FileExistsError(f"table {name!r} already exists")
            if mode == "append":
                rows = self.spark.read.parquet(current)
                if rows.dtypes == df.select(*[c for c in rows.columns if c in df.columns]).dtypes and len(
                        rows.columns) == len(df.columns) and not partition_by:
                    df.select(*rows.columns).write.mode("append").parquet(current)
                    return current
                df = rows.unionByName(df, allowMissingColumns=True)
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        target = f"{self.root}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target
