"""Versioned Parquet tables under one output folder.

A job that replaces a table writes the new contents to a fresh folder and only
then records the folder in the table's commit log.  Readers follow the newest
committed version, so they see either the old or the new table, never a
partial one, and a failed job leaves the last good version in place.  Tables
written inside ``together()`` become current by one commit, all or none.

Layout under ``<root>/``::

    <table>/data-<token>/              the Parquet files of one version, or of one appended part
    <table>/commit-log/<token>.<kind>  an empty marker per commit; kind is replace or append
    run-log/<token>.<run>              an empty marker per run; it commits every table's data-<run>

Tokens sort in commit order (nanosecond wall clock, then a random suffix).  The
markers are created and listed through the Hadoop file system of the path, so a
commit costs no Spark job; a marker is first written under a temporary name and
then renamed.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

OUTPUT_DIR_CONF = "spark.fleetlens.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or where the session checkpoints to.

    A session on this machine alone gets a fresh temporary folder if it has none; on a cluster that is an error.
    """
    context = spark.sparkContext
    if not (folder := spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()):
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps and retries don't repeat its work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.fleetlens.outputDir``, or else a folder ``fleetlens`` in the shared one."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    return explicit.rstrip("/") if explicit else posixpath.join(shared_dir(spark), "fleetlens")


def _token() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self._run: str | None = None
        self._finished: list[str] = []

    @contextmanager
    def together(self) -> Iterator[str]:
        """Commit all tables that are written inside at the end, in one step; after an error none of them. Gives the run's name.

        Inside, read what was written by the folders that ``write`` returns. A run within a run is part of the outer one.
        """
        if self._run:
            yield self._run
            return
        self._run = _token()
        try:
            yield self._run
            self._mark(posixpath.join(self.root, "run-log"), f"{_token()}.{self._run}")
            self._finished.append(self._run)
        finally:
            self._run = None

    def runs(self) -> list[str]:
        """Committed runs, the oldest first."""
        return [name.partition(".")[2] for name in sorted(self._names(posixpath.join(self.root, "run-log")))]

    def run_paths(self, names: Sequence[str]) -> dict[str, str] | None:
        """Folders of the given tables as the newest run that wrote all of them left them, or None."""
        for run in reversed(self.runs()):
            if all(f"data-{run}" in self._names(self._table_dir(name)) for name in names):
                return {name: self.run_path(run, name) for name in names}
        return None

    def run_path(self, run: str, name: str) -> str:
        """Folder of a table as a run wrote it."""
        return posixpath.join(self._table_dir(name), f"data-{run}")

    def keep_runs(self, n: int) -> None:
        """Remove the data of all but the last ``n`` runs that this object committed; other runs are never touched."""
        self.remove_runs(self._finished[:-n])

    def remove_runs(self, runs: Sequence[str]) -> None:
        """Remove the data of the given runs, which this object must have committed."""
        if unknown := set(runs) - set(self._finished):
            raise ValueError(f"not committed here: {sorted(unknown)}")
        self._finished = [run for run in self._finished if run not in runs]
        log = posixpath.join(self.root, "run-log")
        for run in runs:
            for marker in self._names(log):
                if marker.endswith(f".{run}"):
                    self._delete(posixpath.join(log, marker))
            for table in self._names(self.root):
                if f"data-{run}" in self._names(self._table_dir(table)):
                    self._delete(posixpath.join(self._table_dir(table), f"data-{run}"))

    def _delete(self, path: str) -> None:
        system, place = self._hadoop(path)
        system.delete(place, True)

    def _names(self, folder: str) -> list[str]:
        """Names in a folder, without hidden ones; none if it doesn't exist."""
        system, place = self._hadoop(folder)
        if not system.exists(place):
            return []
        return [name for status in system.listStatus(place) if not (name := status.getPath().getName()).startswith(".")]

    def _mark(self, log_dir: str, name: str) -> None:
        """Create an empty marker file; it appears at once under its final name."""
        system, folder = self._hadoop(log_dir)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        system.mkdirs(folder)
        hidden = path(folder, f".tmp-{name}")
        system.create(hidden, False).close()
        if not system.rename(hidden, path(folder, name)):
            raise OSError(f"could not commit {name} in {log_dir}")

    def _table_dir(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def _hadoop(self, path: str):
        """File system and Hadoop path of ``path``."""
        context = self.spark.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(context._jsc.hadoopConfiguration()), place

    def _log_dir(self, name: str) -> str:
        return posixpath.join(self._table_dir(name), "commit-log")

    def _commit(self, name: str, token: str, kind: str) -> None:
        self._mark(self._log_dir(name), f"{token}.{kind}")

    def _new_path(self, name: str) -> tuple[str, str]:
        token = _token()
        return token, posixpath.join(self._table_dir(name), f"data-{token}")

    def _replace(self, name: str, writer: DataFrameWriter, file_format: str) -> str:
        token, path = (self._run, posixpath.join(self._table_dir(name), f"data-{self._run}")) if self._run else self._new_path(name)
        writer.mode("errorifexists").format(file_format).save(path)
        if not self._run:
            self._commit(name, token, "replace")
        return path

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of table ``name`` and commit it; returns its folder."""
        return self._replace(name, df.write.partitionBy(*partition_by) if partition_by else df.write, "parquet")

    def append(self, name: str, df: DataFrame, batch: int | None = None) -> str:
        """Add ``df`` to table ``name`` as a committed part; earlier parts are left untouched.

        A batch with a number is added once: if it has been committed before, nothing is written.
        """
        kind = "append" if batch is None else f"append-{batch}"
        if batch is not None:
            for marker in self._names(self._log_dir(name)):
                if marker.endswith(f".{kind}"):
                    return posixpath.join(self._table_dir(name), f"data-{marker.partition('.')[0]}")
        token, path = self._new_path(name)
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, token, kind)
        return path

    def write_text(self, name: str, df: DataFrame, rows_per_file: int = 1_000_000) -> str:
        """Write a one-column string DataFrame as text files, as the next committed version."""
        return self._replace(name, df.write.option("maxRecordsPerFile", rows_per_file), "text")

    def _commits(self, name: str) -> list[tuple[str, str, str]]:
        """Time, data folder and kind of every commit of a table, those of runs included."""
        own = [marker.partition(".")[::2] for marker in self._names(self._log_dir(name))]
        found = [(token, token, kind) for token, kind in own]
        if runs := self._names(posixpath.join(self.root, "run-log")):
            there = set(self._names(self._table_dir(name)))
            found += [(at, run, "replace") for at, run in (marker.partition(".")[::2] for marker in runs) if f"data-{run}" in there]
        return [(at, posixpath.join(self._table_dir(name), f"data-{token}"), kind) for at, token, kind in found]

    def _live_paths(self, name: str) -> list[str]:
        live: list[str] = []
        for _, path, kind in sorted(self._commits(name)):
            live = [path] if kind == "replace" else live + [path]
        return live

    def latest_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None if the table has none."""
        live = self._live_paths(name)
        return live[-1] if live else None

    def read(self, name: str) -> DataFrame:
        """The committed contents: the last replacing version plus every part appended after it."""
        live = self._live_paths(name)
        if not live:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*live)

    def exists(self, name: str) -> bool:
        return bool(self._live_paths(name))


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at a written Parquet folder, replacing what it pointed at.

    Only catalog metadata changes, so readers by name switch from the old
    contents to the new in one step.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
