"""The end-to-end update run, runs of chosen feeds, and the restartable daily load.

A warehouse is a folder of tables with commit logs (``sources.versioned``). A run
reads what earlier runs left as its stored input and writes only what changes:
the years an observation batch touches, and forecast rows with new keys. Every
merge is idempotent, so running again on the same inputs gives the same tables.
A stopped run continues when started again with its id.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.operators import cleaning, forecast, incremental, merge, rollups
from aguacero.plans import jobs
from aguacero.session import staged
from aguacero.sources import landing
from aguacero.sources.tables import Tables
from aguacero.sources.text_files import path_exists
from aguacero.sources.versioned import VersionedTable

DATASETS = ["stations", "daily", "monthly", "province_daily", "province_weekly", "forecast",
            "latest_forecast"]
OBSERVATION_DATASETS = {"daily", "monthly", "province_daily", "province_weekly"}
FEEDS = ["daily", "monthly", "forecast"]
MUNICIPALITY_LENGTH = 5


def _year_rows(df: DataFrame, y: int) -> DataFrame:
    """Rows of calendar year ``y``, as a range on ``fecha`` that Parquet statistics can prune."""
    return df.where((F.col("fecha") >= F.lit(dt.date(y, 1, 1))) & (F.col("fecha") <= F.lit(dt.date(y, 12, 31))))


def load_by_year(stored: DataFrame, batch: DataFrame, table: VersionedTable, run_id: str) -> None:
    """Upsert a staged batch into ``table`` by station and date, rewriting only the years it touches.

    A table without any finished run starts from all rows of ``stored``.
    """
    if table.is_committed(run_id):
        return
    years = batch.select(F.year("fecha").alias("year"))
    if table.read() is None:
        years = years.union(stored.select(F.year("fecha")))
    touched = [r.year for r in years.distinct().collect()]
    earlier = stored if table.read() is None else table.read(touched)
    rows = batch if earlier is None else merge.upsert(earlier.select(*stored.columns), batch, ["base", "fecha"])
    table.write_years(run_id, touched, rows.withColumn("year", F.year("fecha")))


def restart_daily_load(spark: SparkSession, data_dir: str, table_root: str, run_id: str = "daily",
                       stop_after: int | None = None, as_of: dt.date = jobs.AS_OF) -> DataFrame:
    """The daily load year by year: rerunning it finishes whatever years an earlier attempt left.

    The cleaned batch is written beside the table, by year. If an earlier attempt
    completed it, the rerun goes on with it, so all years come from one batch.
    """
    stored = Tables(spark, data_dir).daily_loaded.select(*sc.DAILY_COLUMNS)
    table = VersionedTable(spark, table_root)
    if not table.is_committed(run_id):
        folder = os.path.join(table_root, f"_batch-{run_id}")
        if not path_exists(spark, os.path.join(folder, "_SUCCESS")):
            batch = jobs.daily_batch(spark, data_dir, as_of).withColumn("year", F.year("fecha"))
            batch.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(folder)
        staged = spark.read.schema(stored.withColumn("year", F.year("fecha")).schema).parquet(folder)
        years = staged.select("year").union(stored.select(F.year("fecha"))).distinct().collect()
        table.write_by_year(
            run_id, [r.year for r in years],
            lambda y: merge.upsert(_year_rows(stored, y), staged.where(F.col("year") == y), ["base", "fecha"]),
            stop_after)
    loaded = table.read()
    return stored if loaded is None else loaded.select(*stored.columns)


class Warehouse:
    """The tables of a warehouse folder during one run, and the steps that fill them."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, run_id: str | None, as_of: dt.date,
                 stations: DataFrame | None = None):
        self.spark, self.data_dir, self.as_of = spark, data_dir, as_of
        self.run_id = run_id or uuid.uuid4().hex
        self.input = Tables(spark, data_dir)
        self.raw: dict[str, DataFrame] | None = None  # landed files to load, all their years, in place of the raw tables
        self.tables = {n: VersionedTable(spark, os.path.join(root, n))
                       for n in [*DATASETS, "newest_values", "province_members", "violations", "refused_rows", "station_quarantine", "forecast_conversion"]}
        self.before = {
            "stations": spark.createDataFrame([], sc.STATIONS) if stations is None else stations,
            "daily": self.input.daily_loaded.select(*sc.DAILY_COLUMNS),
            "monthly": spark.createDataFrame([], sc.MONTHLY),
            "forecast": self.input.forecast_loaded.select(*sc.FORECAST_COLUMNS),
        }

    def stored(self, name: str) -> DataFrame | None:
        """What earlier runs left of ``name``; before the first of them, what older loads left."""
        rows = self.tables[name].read()
        return self.before.get(name) if rows is None else rows

    def count(self, name: str) -> int:
        rows = self.stored(name)
        return 0 if rows is None else rows.count()

    def merge_stations(self) -> None:
        """Stations that left the inventory stay; those without a known province are set aside."""
        loaded = jobs.load_stations(self.spark, self.data_dir)
        self.tables["station_quarantine"].write_whole(self.run_id, jobs.station_quarantine(self.spark, self.data_dir))
        self.tables["stations"].write_whole(self.run_id, merge.upsert(self.stored("stations"), loaded, ["id"]))

    def observations(self, feed: str) -> DataFrame:
        """The staged daily or monthly batch of this run."""
        if self.raw:
            clean = cleaning.clean_monthly if feed == "monthly" else lambda rows: cleaning.clean_daily(rows, comma=False)
            return staged(clean(self.raw[feed]))
        stored = None if feed == "monthly" and self.tables[feed].read() is None else self.stored(feed)
        years = jobs._reload_year_list(self.spark, stored, self.as_of)
        if feed == "daily":
            return staged(cleaning.clean_daily(self.input.daily_raw, years))
        return staged(cleaning.clean_monthly(self.input.monthly_raw, years))

    def forecasts(self) -> DataFrame:
        """The cleaned forecast rows of this run, those already stored included."""
        return cleaning.clean_forecast_rows(self.raw_forecasts(), jobs.forecast_cutoff(self.stored("forecast")))

    def raw_forecasts(self) -> DataFrame:
        return self.raw["forecast"] if self.raw else self.input.forecast_raw

    def load(self, feed: str, batch: DataFrame) -> None:
        """Merge a batch into its table: whole rows replace stored observations, stored forecasts stay."""
        table, stored = self.tables[feed], self.stored(feed)
        if feed != "forecast":
            load_by_year(stored, batch, table, self.run_id)
            return
        self.tables["forecast_conversion"].write_whole(self.run_id, cleaning.forecast_conversion_report(
            self.raw_forecasts(), jobs.forecast_cutoff(stored)))
        new = jobs.new_forecasts(stored, self.raw_forecasts())
        table.add(self.run_id, new if table.read() is not None else stored.unionByName(new))

    def load_checked(self, feeds: Sequence[str]) -> dict[str, tuple[str, int]]:
        """Load ``feeds`` in order, each only if its whole batch keeps the rules: (status, violations) by feed.

        The first refusal ends the loading. The keys at fault stay in the table ``refused_rows``.
        """
        status: dict[str, tuple[str, int]] = {}
        for feed in feeds:
            if any(s == "refused" for s, _ in status.values()):
                status[feed] = ("not run", 0)
                continue
            batch = self.forecasts() if feed == "forecast" else self.observations(feed)
            part = f"{self.run_id}-{feed}"
            self.tables["refused_rows"].add(part, _refused_rows(feed, batch, self.stored("stations")))
            faults = self.spark.read.parquet(self.tables["refused_rows"].version_path(part)).count()
            if not faults:
                self.load(feed, batch)
            status[feed] = ("refused" if faults else "written", faults)
        return status

    def years_to_refresh(self, members: DataFrame) -> set[int] | None:
        """The years whose observations changed since the province tables were written; None for all.

        All count as well if a station is new or moved to another province: its earlier days then count there.
        """
        table = self.tables["province_members"]
        known = table.read()
        if known is None or not (known.subtract(members).isEmpty() and members.subtract(known).isEmpty()):
            return None
        written = table.last_finished()
        return set().union(*(self.tables[n].parts_written_since(written) for n in ("daily", "monthly")))

    def refresh_provinces(self) -> None:
        """Recompute the province-days of the years that changed, and the weeks from all province-days."""
        stations = self.stored("stations")
        members = stations.select("id", "provincia")
        years = self.years_to_refresh(members)
        daily, monthly = self.stored("daily"), self.stored("monthly")
        if years is not None:
            daily, monthly = (self.tables[n].read(years) or rows.limit(0) for n, rows in
                              (("daily", daily), ("monthly", monthly)))
        days = rollups.province_daily(rollups.province_daily_stats(daily, stations),
                                      rollups.province_monthly_stats(monthly, stations))
        if years is not None:
            days = self.stored("province_daily").where(~F.year("fecha").isin(years)).unionByName(days)
        self.tables["province_daily"].write_whole(self.run_id, days)
        self.tables["province_weekly"].write_whole(self.run_id, rollups.province_weekly(self.stored("province_daily")))
        # written last: a run that stops before here leaves its years to the next one
        self.tables["province_members"].write_whole(self.run_id, members)

    def refresh_latest_forecast(self) -> None:
        """Merge the forecast rows added since the last refresh into the newest values, and serve these."""
        table = self.tables["newest_values"]
        known = table.read()
        if known is None:
            newest = forecast.newest_values(self.stored("forecast"))
        else:
            added = self.tables["forecast"].read(self.tables["forecast"].parts_written_since(table.last_finished()))
            newest = known if added is None else forecast.newest_values(added, known)
        table.write_whole(self.run_id, newest)
        self.tables["latest_forecast"].write_whole(self.run_id, forecast.latest_of(table.read()))


def run_update(spark: SparkSession, data_dir: str, warehouse: str, run_id: str | None = None,
               as_of: dt.date = jobs.AS_OF, run_start: dt.datetime = jobs.RUN_START) -> DataFrame:
    """Load stations, observations and forecasts and refresh the serving tables, in order.

    Observation work is skipped when no history file changed since ``run_start``. The
    table ``violations`` reports the rows that break a rule before any is written.
    Returns (dataset, rows, status) per dataset. A stopped run continues under its
    ``run_id``; a finished one raises ValueError.
    """
    w = Warehouse(spark, data_dir, warehouse, run_id, as_of)
    if w.tables["latest_forecast"].is_committed(w.run_id):
        raise ValueError(f"run {w.run_id} is finished; a further run needs an id of its own")
    w.merge_stations()
    changed = not incremental.changed_partitions(w.input.landed_files, run_start).isEmpty()
    batches = {f: w.observations(f) if changed else w.before[f].limit(0) for f in ("daily", "monthly")}
    batches["forecast"] = w.forecasts()
    w.tables["violations"].write_whole(w.run_id, merge.constraint_violations(
        w.stored("stations"), jobs.station_tables(spark, data_dir)[1], w.input.station_inventory, *batches.values()))
    if changed:
        w.load("daily", batches["daily"])
        w.load("monthly", batches["monthly"])
        w.refresh_provinces()
    w.load("forecast", batches["forecast"])
    w.refresh_latest_forecast()
    serving_views(spark, warehouse)
    rows = [(n, w.count(n), "skipped" if n in OBSERVATION_DATASETS and not changed else "written") for n in DATASETS]
    return spark.createDataFrame(rows, "dataset string, rows bigint, status string")


def _refused_rows(feed: str, batch: DataFrame, stations: DataFrame) -> DataFrame:
    """(dataset, key) of the batch rows that break a rule: unknown stations, overlong municipality codes."""
    if feed == "forecast":
        bad, key = batch.where(F.length("municipio") > MUNICIPALITY_LENGTH), sc.FORECAST_KEY
    else:
        bad, key = batch.join(stations.select(F.col("id").alias("base")), "base", "left_anti"), ["base", "fecha"]
    return bad.select(F.lit(feed).alias("dataset"), F.to_json(F.struct(*key)).alias("key")).distinct()


def run_chosen_feeds(spark: SparkSession, data_dir: str, warehouse: str, feeds: Sequence[str] = ("daily", "forecast"),
                     run_id: str | None = None, as_of: dt.date = jobs.AS_OF,
                     stations: DataFrame | None = None) -> DataFrame:
    """Load the chosen feeds in order, each only if its whole batch keeps the rules.

    The first refusal ends the run; the keys at fault are in the table
    ``refused_rows``. ``stations`` are those of older loads. Returns (dataset, status,
    violations, rows).
    """
    if not feeds or set(feeds) - set(FEEDS):
        raise ValueError(f"choose feeds from {FEEDS}, not {list(feeds)}")
    w = Warehouse(spark, data_dir, warehouse, run_id, as_of, stations)
    status = dict.fromkeys(["stations", *FEEDS], ("not chosen", 0))
    if set(feeds) & {"daily", "monthly"}:
        w.merge_stations()
        status["stations"] = ("written", 0)
    status |= w.load_checked([f for f in FEEDS if f in feeds])
    if "written" in (status["daily"][0], status["monthly"][0]):
        w.refresh_provinces()
    if status["forecast"][0] == "written":
        w.refresh_latest_forecast()
    rows = [(n, s, faults, w.count(n)) for n, (s, faults) in status.items()]
    return spark.createDataFrame(rows, "dataset string, status string, violations bigint, rows bigint")


def run_from_downloads(spark: SparkSession, data_dir: str, warehouse: str, run_id: str | None = None) -> DataFrame:
    """Land what was downloaded, load every table from the landed files, and refresh what is served.

    Files go to ``landing`` in the warehouse folder: one per station-year, forecast rows
    by issue and province, each document once, and a report of the malformed ones. A
    batch with a row that breaks a rule is refused whole and ends the loading; tables
    written before stay, the others keep their rows. Returns the weekly province table
    of what then is stored. A further run on the same downloads changes nothing.
    """
    w = Warehouse(spark, data_dir, warehouse, run_id, jobs.AS_OF)
    t, root = w.input, os.path.join(warehouse, "landing")
    found = [jobs.downloaded_stations(p, t.provinces) for p in (t.backfill_payloads, t.payloads)]
    w.tables["stations"].write_whole(w.run_id, merge.upsert(w.stored("stations"), merge.upsert(*found, ["id"]), ["id"]))
    jobs.land_history(t.backfill_payloads.unionByName(t.payloads), root)
    landing.land_documents(t.forecast_downloads.unionByName(t.forecast_xml), root)
    w.raw = {"daily": landing.scan_history_files(spark, os.path.join(root, "DIA"), landing.DAILY_TEXT),
             "monthly": landing.scan_history_files(spark, os.path.join(root, "MES"), landing.MONTHLY_TEXT),
             "forecast": landing.read_landed_forecasts(spark, os.path.join(root, "rows"))}
    status = w.load_checked(FEEDS)
    w.refresh_provinces()
    if status["forecast"][0] == "written":
        w.refresh_latest_forecast()
    return w.stored("province_weekly")


def serving_views(spark: SparkSession, warehouse: str) -> None:
    """Register the view ``province_forecast`` and the function ``province_outlook(as_of)`` over the latest forecasts."""
    latest = VersionedTable(spark, os.path.join(warehouse, "latest_forecast")).read()
    forecast.define_outlook(forecast.province_forecast(latest))
