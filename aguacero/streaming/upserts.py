"""Structured Streaming versions of the incremental loads.

Each stream reads raw rows as they land and, in ``foreachBatch``, merges the
micro-batch into a curated table stored as Parquet and partitioned by a date
column, rewriting only the partitions the batch touches (dynamic partition
overwrite). Every merge picks one row per key with an associative rule, a
``max`` over a struct, so the result after all rows have arrived does not
depend on arrival order or batch sizes, and replaying a micro-batch after a
restart (Spark re-runs the last uncommitted batch) changes nothing. The
streaming checkpoint records which input files were consumed.

* daily: per (base, fecha), the row with the greatest ``landed_at`` wins;
  rows of the previously stored table have no landing time and lose to any
  raw row, which is the whole-row replacement of the batch load.
* forecasts: per (elaborado, fecha, municipio), a stored row always wins;
  among new rows the greatest row wins, as in the batch insert-if-absent.
  The latest-forecast table is recomputed for the forecast dates a batch
  touches, from all forecast rows of those dates.
* documents: shredded rows are merged into the raw forecast landing tree by
  key and each document is archived once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.operators import cleaning, documents, forecast
from aguacero.session import cut_lineage
from aguacero.sources import landing
from aguacero.sources.text_files import path_exists

ORDER = "__landed"
STORED = "__stored"


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the first write of the table at ``path`` ended; Spark marks a folder when it has written all of it."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def _session(batch: DataFrame) -> SparkSession:
    """The session of a micro-batch, told to fit the tasks to the rows; streams turn that off, which leaves many tiny files."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", True)
    return batch.sparkSession


def _overwrite_partitions(df: DataFrame, path: str, part: str) -> None:
    """Replace the partitions that ``df`` holds; it may read them, as they are replaced once all is written."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def _best_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` columns, then by the other columns."""
    others = [c for c in columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("__b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"__b.{c}").alias(c) for c in order + others])


# --- daily ----------------------------------------------------------------

def init_daily_table(stored: DataFrame, path: str) -> None:
    """Write the stored curated daily table as the starting state, partitioned by year.

    What a first write that was cut off left there is replaced.
    """
    if _is_complete(stored.sparkSession, path):
        return
    start = stored.select(*sc.DAILY_COLUMNS).withColumn(ORDER, F.lit(None).cast("timestamp")) \
        .withColumn("year", F.year("fecha"))
    start.write.mode("overwrite").partitionBy("year").parquet(path)


def merge_daily_batch(batch: DataFrame, path: str, years: list[int] | None) -> None:
    """Clean one micro-batch of raw daily rows and merge it into the table at ``path``."""
    spark = _session(batch)
    rows = cleaning.clean_daily_rows(batch, years).withColumnRenamed("landed_at", ORDER)
    touched = [r.year for r in rows.select(F.year("fecha").alias("year")).distinct().collect()]
    if not touched:
        return
    current = spark.read.parquet(path).where(F.col("year").isin(touched))
    both = current.select(*sc.DAILY_COLUMNS, ORDER).unionByName(rows.select(*sc.DAILY_COLUMNS, ORDER))
    merged = _best_per_key(both, ["base", "fecha"], [ORDER], sc.DAILY_COLUMNS) \
        .withColumn("year", F.year("fecha"))
    _overwrite_partitions(merged, path, "year")


def stream_daily_upsert(source: DataFrame, stored: DataFrame, table_path: str, checkpoint: str,
                        years: list[int] | None = None) -> DataFrame:
    """Run the daily upsert stream until the available input is consumed; returns the curated table."""
    init_daily_table(stored, table_path)
    query = (source.writeStream
             .foreachBatch(lambda df, _: merge_daily_batch(df, table_path, years))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_daily_table(source.sparkSession, table_path)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*sc.DAILY_COLUMNS)


# --- forecasts ------------------------------------------------------------

def init_forecast_tables(stored: DataFrame, forecast_path: str, latest_path: str) -> None:
    """Write both tables as the stored forecasts give them, each unless an earlier run did."""
    start = stored.select(*sc.FORECAST_COLUMNS).withColumn(STORED, F.lit(True))
    for rows, path in ((start, forecast_path), (forecast.latest_forecast(stored), latest_path)):
        if not _is_complete(stored.sparkSession, path):
            rows.write.mode("overwrite").partitionBy("fecha").parquet(path)


def merge_forecast_batch(batch: DataFrame, forecast_path: str, latest_path: str,
                         cutoff: dt.datetime | None) -> None:
    spark = _session(batch)
    rows = cut_lineage(cleaning.clean_forecast_rows(batch, cutoff).withColumn(STORED, F.lit(False)))
    if rows.isEmpty():
        return
    dates = [r.fecha for r in rows.select("fecha").distinct().collect()]
    current = spark.read.parquet(forecast_path).where(F.col("fecha").isin(dates))
    both = current.select(*sc.FORECAST_COLUMNS, STORED).unionByName(rows.select(*sc.FORECAST_COLUMNS, STORED))
    merged = cut_lineage(_best_per_key(both, sc.FORECAST_KEY, [STORED], sc.FORECAST_COLUMNS))
    _overwrite_partitions(merged, forecast_path, "fecha")
    _overwrite_partitions(cut_lineage(forecast.latest_forecast(merged)), latest_path, "fecha")


def stream_latest_forecast(source: DataFrame, stored: DataFrame, work: str, checkpoint: str,
                           cutoff: dt.datetime | None) -> DataFrame:
    """Run the forecast stream until the available input is consumed; returns the latest-forecast table."""
    forecast_path, latest_path = os.path.join(work, "forecast"), os.path.join(work, "latest")
    init_forecast_tables(stored, forecast_path, latest_path)
    query = (source.writeStream
             .foreachBatch(lambda df, _: merge_forecast_batch(df, forecast_path, latest_path, cutoff))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return source.sparkSession.read.parquet(latest_path).select(*forecast.LATEST_COLUMNS)


# --- documents ------------------------------------------------------------

def land_document_batch(batch: DataFrame, root: str) -> None:
    docs = cut_lineage(batch)
    if docs.isEmpty():
        return
    landing.land_documents(docs, root)


def stream_forecast_documents(source: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Shred and land documents as they arrive; returns the landed raw forecast rows."""
    query = (source.writeStream
             .foreachBatch(lambda df, _: land_document_batch(df, root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    landed = landing.read_landed_forecasts(source.sparkSession, os.path.join(root, "rows"))
    if landed is None:
        return source.sparkSession.createDataFrame([], landing.FORECAST_TEXT).select(*documents.ROW_COLUMNS)
    return landed.select(*documents.ROW_COLUMNS)
