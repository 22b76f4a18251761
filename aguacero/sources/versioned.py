"""Parquet tables with a commit log, for restartable and repeatable loads.

A table is a folder ``<root>/`` holding one sub-folder per run
(``version=<run id>/``) and a commit log ``_commits/`` (a small Parquet table
of run id, year and commit time). A run replaces the whole table, replaces
some years, or adds rows; what earlier runs wrote and it left alone stays
where it is. A run that goes year by year records each year, so a restart with
the same run id writes only the years not yet recorded. A run counts once its
final record is there. Readers only see finished runs, never a half-written
table. Old versions stay on disk, so running readers can finish.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.sources.text_files import path_exists

COMMITS = "_commits"
# year values of a run's final record: what the run did to the table
WHOLE, YEARS, ADDED = -1, -2, -3
# years that are written at the same time; one alone leaves most of a cluster idle
WRITERS = 8


class LoadInterrupted(RuntimeError):
    """Raised by a load told to stop after a number of years (used to exercise restarts)."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _log(self, run_id: str | None = None) -> list:
        path = os.path.join(self.root, COMMITS)
        if not path_exists(self.spark, path):
            return []
        log = self.spark.read.parquet(path)
        return (log if run_id is None else log.where(F.col("run_id") == run_id)).collect()

    def version_path(self, run_id: str) -> str:
        return os.path.join(self.root, f"version={run_id}")

    def _current(self) -> dict[int | str, str]:
        """The folders that make up the table now, by year or by run."""
        log, parts = self._log(), {}
        for run in sorted((r for r in log if r.year < 0), key=lambda r: r.committed_at):
            path = self.version_path(run.run_id)
            if run.year == WHOLE:
                parts = {run.run_id: path}
            elif run.year == ADDED:
                parts[run.run_id] = path
            else:
                parts |= {r.year: f"{path}/year={r.year}" for r in log if r.run_id == run.run_id and r.year >= 0}
        return parts

    def is_committed(self, run_id: str) -> bool:
        return any(r.year < 0 for r in self._log(run_id))

    def committed_years(self, run_id: str) -> set[int]:
        return {r.year for r in self._log(run_id) if r.year >= 0}

    def last_finished(self) -> dt.datetime | None:
        """When the last finished run ended."""
        return max((r.committed_at for r in self._log() if r.year < 0), default=None)

    def parts_written_since(self, when: dt.datetime) -> set[int | str]:
        """What runs ended after ``when`` wrote: the years they replaced, or the ids of runs that added rows."""
        log = self._log()
        runs = {r.run_id for r in log if r.year < 0 and r.committed_at > when}
        return {r.year if r.year >= 0 else r.run_id for r in log if r.run_id in runs and r.year != YEARS}

    def _record(self, run_id: str, *years: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(run_id, int(y), now) for y in years]
        (self.spark.createDataFrame(rows, "run_id string, year int, committed_at timestamp")
         .coalesce(1).write.mode("append").parquet(os.path.join(self.root, COMMITS)))

    def read(self, only: Iterable[int | str] | None = None) -> DataFrame | None:
        """The table as finished runs left it, or ``only`` these years or added runs; None when there is nothing."""
        parts = self._current()
        paths = list(parts.values()) if only is None else [parts[p] for p in only if p in parts]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("version", "year")

    def write_whole(self, run_id: str, df: DataFrame) -> None:
        """Replace the table by ``df``; nothing happens if the run is finished."""
        self._write(run_id, df, WHOLE)

    def add(self, run_id: str, df: DataFrame) -> None:
        """Add the rows of ``df``, leaving the others where they are; nothing happens if the run is finished."""
        self._write(run_id, df, ADDED)

    def _write(self, run_id: str, df: DataFrame, kind: int) -> None:
        if not self.is_committed(run_id):
            df.write.mode("overwrite").parquet(self.version_path(run_id))
            self._record(run_id, kind)

    def write_years(self, run_id: str, years: Iterable[int], df: DataFrame) -> None:
        """Replace the given years by the rows of ``df`` (with a column ``year``) in one job; the other years stay."""
        if not self.is_committed(run_id):
            (df.hint("rebalance", "year").write.mode("overwrite").partitionBy("year")
             .parquet(self.version_path(run_id)))
            self._record(run_id, *years, YEARS)

    def write_by_year(self, run_id: str, years: Iterable[int],
                      rows_of_year: Callable[[int], DataFrame],
                      stop_after: int | None = None) -> None:
        """Replace each of the given years on its own, skipping those already recorded; the other years stay.

        ``rows_of_year(y)`` gives the complete rows of year ``y``. Several years are
        written at once, and each is recorded when it is complete. With
        ``stop_after``, the load raises LoadInterrupted after writing that
        many years in this call.
        """
        if self.is_committed(run_id):
            return

        def write(y: int) -> int:
            rows_of_year(y).write.mode("overwrite").parquet(f"{self.version_path(run_id)}/year={y}")
            return y

        left = sorted(set(years) - self.committed_years(run_id))
        with ThreadPoolExecutor(WRITERS) as writers:
            for y in writers.map(write, left[:stop_after]):
                self._record(run_id, y)
        if stop_after is not None and stop_after < len(left):
            raise LoadInterrupted(f"stopped after {stop_after} years")
        self._record(run_id, YEARS)
