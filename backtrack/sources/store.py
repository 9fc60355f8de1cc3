"""Versioned ledger snapshots.

Parquet has no row-level update, so every import, review, resolution or prune writes a
complete new version of the ledger next to the previous ones. A version counts only once
its commit marker exists; the marker is written after every table of the version, so a
job that dies halfway leaves an uncommitted folder that the next attempt overwrites.
Readers always take the newest committed version and never see a half-written one, and a
writer never writes into the version it reads from.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

MARKER = "_committed"
MARKER_SCHEMA = "version INT, tables ARRAY<STRING>, batch_id BIGINT, step STRING"
REPORTS = "reports"


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session without one
    gets a private temporary folder, so tests and single-machine runs work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="backtrack-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the work root and return it read back.

    This cuts the lineage (a lost executor recomputes from the written files, not from
    the source tables) and, unlike an RDD checkpoint, computes the input only once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like :func:`materialize` whose tables last until the block ends.

    The folder is a new one made here, and it alone is deleted. Nothing that leaves the
    block may still read from these tables.
    """
    folder = new_run_dir(spark, label)

    def write(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield write
    finally:
        fs, path, _ = _fs(spark, folder)
        fs.delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


class LedgerStore:
    """A folder of numbered ledger versions ``v00001``, ``v00002``, ..."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_dir(self, n: int) -> str:
        return f"{self.root}/v{n:05d}"

    def committed_versions(self) -> list[int]:
        fs, path, jvm = _fs(self.spark, self.root)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
                if fs.exists(marker):
                    out.append(int(name[1:]))
        return sorted(out)

    def latest(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def write(self, tables: dict[str, DataFrame], batch_id: int | None = None, step: str | None = None,
              reports: dict[str, DataFrame] | None = None) -> int:
        """Write all tables as the next version and commit it; returns the version.

        ``batch_id`` records which streaming micro-batch produced the version, so a batch
        replayed after a restart can see that it was already committed. ``step`` names the
        step of a longer job that the version completes. ``reports`` tell what the job
        rejected or removed; they lie beside the tables and are no part of the ledger.
        """
        n = (self.latest() or 0) + 1
        vdir = self._version_dir(n)
        frames = {**tables, **{f"{REPORTS}/{name}": df for name, df in (reports or {}).items()}}
        # Small tables side by side; each write is a job of its own.
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda x: x[1].write.mode("overwrite").parquet(f"{vdir}/{x[0]}"), frames.items()))
        # Renamed when complete: a marker folder exists as soon as its write begins.
        self.spark.createDataFrame([(n, sorted(tables), batch_id, step)], MARKER_SCHEMA).coalesce(1).write.mode(
            "overwrite").json(f"{vdir}/_marker")
        fs, marker, jvm = _fs(self.spark, f"{vdir}/_marker")
        if not fs.rename(marker, jvm.org.apache.hadoop.fs.Path(f"{vdir}/{MARKER}")):
            raise OSError(f"could not commit {vdir}")
        return n

    def _marker(self) -> Row | None:
        n = self.latest()
        return None if n is None else self.spark.read.schema(MARKER_SCHEMA).json(f"{self._version_dir(n)}/{MARKER}").first()

    def last_step(self) -> str | None:
        """The step that the newest version completes, if any."""
        row = self._marker()
        return None if row is None else row.step

    def last_batch_id(self) -> int | None:
        """The streaming batch that wrote the newest version, if any."""
        row = self._marker()
        return None if row is None else row.batch_id

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read one table of a committed version (the newest by default)."""
        n = self.latest() if version is None else version
        if n is None or n not in self.committed_versions():
            raise FileNotFoundError(f"no committed ledger version in {self.root}")
        return self.spark.read.parquet(f"{self._version_dir(n)}/{name}")

    def report(self, name: str) -> DataFrame:
        """What the job of the newest version reported beside the ledger."""
        return self.read(f"{REPORTS}/{name}")
