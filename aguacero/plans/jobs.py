"""The jobs users run, each over a folder of tables (``<name>.parquet`` per table).

Every job takes the SparkSession and the data folder and returns a lazy
DataFrame; nothing here collects data rows to the driver. Only load-state
scalars (reload years, the latest stored issue date) are read on the driver to
build partition filters, which is what lets Spark prune the raw layer.

Dates such as ``as_of`` are parameters; no job reads the clock.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.operators import (
    climate, cleaning, documents, extract, forecast, incremental, learning, merge, quality, refresh,
    rollups,
    spatial,
    stations as st,
    verification,
)
from aguacero.session import cut_lineage, new_work_dir, staged
from aguacero.sources import landing, text_files
from aguacero.sources.tables import Tables, is_folder
from aguacero.streaming import monitoring, upserts

# the date of the current run; the jobs treat it as "today"
AS_OF = dt.date(2027, 1, 10)
# the instant the current landing run started (UTC)
RUN_START = dt.datetime(2027, 1, 8, tzinfo=dt.timezone.utc)
# the start of the seven-day province outlook
OUTLOOK_FROM = dt.date(2026, 12, 28)
# how far away stations may be that fill a gap in another's record
GAP_RADIUS_KM = 100.0


class EmptyInventory(RuntimeError):
    """The station inventory has no rows; nothing downstream can be trusted."""


# --- stations -------------------------------------------------------------

def station_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(stations, quarantine) from the station inventory; fails on an empty inventory."""
    t = Tables(spark, data_dir)
    inventory = t.station_inventory
    if inventory.isEmpty():
        raise EmptyInventory("the station inventory has no rows")
    return st.clean_stations(inventory, t.provinces)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated stations: decimal coordinates and province codes; unresolved ones quarantined."""
    return station_tables(spark, data_dir)[0]


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inventory rows whose province cannot be resolved, as the feed sent them."""
    rows = station_tables(spark, data_dir)[1].withColumnsRenamed({"id": "indicativo", "raw_provincia": "provincia"})
    return rows.select("indicativo", "provincia", "nombre", "indsinop", "latitud", "longitud", "altitud").distinct()


def merge_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations of an earlier run with those of the inventory merged in by id.

    Stations that left the inventory, or whose province it no longer gives, stay as they were.
    """
    t = Tables(spark, data_dir)
    return merge.upsert(downloaded_stations(t.backfill_payloads, t.provinces), load_stations(spark, data_dir), ["id"])


def canonical_province_name(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.canonical_province_names(t.station_inventory, t.provinces)


def unknown_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.unknown_province_names(t.station_inventory, t.provinces)


# --- load state and reload years ------------------------------------------

def years_to_reload(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """(table_name, year) the next load reads again: the daily table and the (unstored) monthly one."""
    t = Tables(spark, data_dir)
    stored = t.daily_loaded.select(F.year("fecha").alias("year"))
    daily = incremental.years_to_reload(spark, stored, as_of).select(
        F.lit("daily").alias("table_name"), "year")
    monthly = incremental.years_to_reload(spark, None, as_of).select(
        F.lit("monthly").alias("table_name"), "year")
    return daily.unionByName(monthly)


def _reload_year_list(spark: SparkSession, stored: DataFrame | None, as_of: dt.date) -> list[int]:
    years_df = incremental.years_to_reload(
        spark, None if stored is None else stored.select(F.year("fecha").alias("year")), as_of)
    return sorted(r.year for r in years_df.collect())


def load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return incremental.load_state(t.daily_loaded, t.forecast_loaded)


# --- daily ----------------------------------------------------------------

def daily_batch_rows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cleaned daily rows of the reload years, before one row per key is chosen."""
    t = Tables(spark, data_dir)
    years = _reload_year_list(spark, t.daily_loaded, as_of)
    return cleaning.clean_daily_rows(t.daily_raw, years)


def daily_batch(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The cleaned daily batch: one row per (base, fecha), latest landing winning."""
    rows = daily_batch_rows(spark, data_dir, as_of)
    return cleaning.latest_per_key(rows, ["base", "fecha"], "landed_at", sc.DAILY_COLUMNS)


def load_daily_rows(stored: DataFrame, rows: DataFrame, years: list[int]) -> DataFrame:
    """The curated daily table from the stored one and cleaned raw rows of the reload ``years``.

    Choosing the latest landing per key and replacing stored rows happen in
    one aggregation: stored rows of the reload years join the raw rows with no
    landing time, so any raw row of a key outranks them, and the greatest
    (landed_at, values) wins. Stored rows of other years are not shuffled; those
    whose key the batch holds all the same (a file may hold days of the years
    beside its own) are left out, as the batch row replaces them. The result has
    the columns of ``rows`` but for the landing time.
    """
    in_years = F.year("fecha").isin(years)
    columns = [c for c in rows.columns if c != "landed_at"]
    s = stored.select(*columns)
    touched = s.where(in_years).withColumn("landed_at", F.lit(None).cast("timestamp"))
    merged = cleaning.latest_per_key(touched.unionByName(rows), ["base", "fecha"], "landed_at", columns)
    replaced = rows.where(~in_years).select("base", "fecha").distinct()
    return s.where(~in_years).join(replaced, ["base", "fecha"], "left_anti").select(*s.columns).unionByName(merged)


def load_daily_observations(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                            measures: Sequence[str] = sc.DAILY_MEASURES,
                            days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The curated daily table after upserting the cleaned batch into the stored one.

    Jobs that need a few ``measures``, or the days from ``days[0]`` to ``days[1]``
    only, say so: the others are neither parsed nor shuffled. If raw rows of a key
    landed at the same time, the greatest one by those measures counts.
    """
    t = Tables(spark, data_dir)
    years, stored, raw = _reload_year_list(spark, t.daily_loaded, as_of), t.daily_loaded, t.daily_raw
    if days:
        stored = stored.where(F.col("fecha").between(*days))
        # valid dates are ISO text, so the scan can skip by their order
        raw = raw.where(F.col("fecha").between(*(d.isoformat() for d in days)))
    return load_daily_rows(stored, cleaning.clean_daily_rows(raw, years, measures=measures), years)


def daily_batch_changes(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.batch_changes(daily_batch(spark, data_dir, as_of), t.daily_loaded, ["base", "fecha"])


def daily_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days the raw feed delivered in more than one distinct cleaned version (all years)."""
    return quality.versions(cleaning.clean_daily_rows(Tables(spark, data_dir).daily_raw))


# --- monthly --------------------------------------------------------------

def load_monthly_observations(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The curated monthly table; nothing is stored yet, so it is the cleaned batch."""
    t = Tables(spark, data_dir)
    years = _reload_year_list(spark, None, as_of)
    return cleaning.clean_monthly(t.monthly_raw, years)


# --- forecasts ------------------------------------------------------------

def forecast_cutoff(stored: DataFrame) -> dt.datetime | None:
    latest = stored.agg(F.to_date(F.max("elaborado")).alias("d")).first()["d"]
    return cleaning.issue_cutoff(latest)


def forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cleaning.clean_forecast_rows(t.forecast_raw, forecast_cutoff(t.forecast_loaded))


def add_forecasts(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """``stored`` with the usable rows of ``raw`` whose (elaborado, fecha, municipio) it lacks."""
    return stored.unionByName(new_forecasts(stored, raw))


def new_forecasts(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """The cleaned rows of the latest raw issues whose key ``stored`` lacks."""
    cutoff = forecast_cutoff(stored)
    recent = stored if cutoff is None else stored.where(F.col("elaborado") > F.lit(cutoff).cast("timestamp_ntz"))
    batch = cleaning.clean_forecast_rows(raw, cutoff)
    return merge.new_keys(recent, batch, sc.FORECAST_KEY).select(*stored.columns)


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts plus the batch rows with new (elaborado, fecha, municipio) keys."""
    t = Tables(spark, data_dir)
    return add_forecasts(t.forecast_loaded.select(*sc.FORECAST_COLUMNS), t.forecast_raw)


def forecast_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, the non-numeric values of the batch that became null."""
    t = Tables(spark, data_dir)
    return cleaning.forecast_conversion_report(t.forecast_raw, forecast_cutoff(t.forecast_loaded))


# --- serving tables -------------------------------------------------------

def province_daily_stats(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rollups.province_daily_stats(load_daily_observations(spark, data_dir, as_of, rollups.DAILY_MEASURES),
                                        load_stations(spark, data_dir))


def province_monthly_stats(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rollups.province_monthly_stats(load_monthly_observations(spark, data_dir, as_of),
                                          load_stations(spark, data_dir))


def province_daily(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    stations = load_stations(spark, data_dir)
    d = rollups.province_daily_stats(load_daily_observations(spark, data_dir, as_of, rollups.DAILY_MEASURES), stations)
    m = rollups.province_monthly_stats(load_monthly_observations(spark, data_dir, as_of), stations)
    return rollups.province_daily(d, m)


def province_weekly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rollups.province_weekly(province_daily(spark, data_dir, as_of))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.latest_forecast(load_forecasts(spark, data_dir))


def province_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.province_forecast(latest_forecast(spark, data_dir))


def province_outlook(spark: SparkSession, data_dir: str, as_of: dt.date = OUTLOOK_FROM) -> DataFrame:
    return forecast.province_outlook(province_forecast(spark, data_dir), as_of)


def outlook_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province outlook as it stood on each past day, to judge it by what was known then."""
    return forecast.outlook_archive(load_forecasts(spark, data_dir))


# --- checks ---------------------------------------------------------------

def constraint_violations(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    stations, quarantine = station_tables(spark, data_dir)
    return merge.constraint_violations(
        stations, quarantine, t.station_inventory,
        load_daily_observations(spark, data_dir, as_of),
        load_monthly_observations(spark, data_dir, as_of),
        load_forecasts(spark, data_dir))


# --- landing-area planning ------------------------------------------------

def missing_station_years(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    ids = t.station_inventory.select(F.col("indicativo").alias("base"))
    return incremental.missing_station_years(ids, t.landed_files, as_of)


def plan_history_requests(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return incremental.plan_history_requests(missing_station_years(spark, data_dir, as_of), as_of)


def changed_partitions(spark: SparkSession, data_dir: str, run_start: dt.datetime = RUN_START) -> DataFrame:
    return incremental.changed_partitions(Tables(spark, data_dir).landed_files, run_start)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.file_inventory(Tables(spark, data_dir).landed_files)


# --- climate analytics ----------------------------------------------------

def station_coverage(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.station_coverage(load_daily_observations(spark, data_dir, as_of, ["tmax", "prec"]))


def monthly_daily_rain_check(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.monthly_daily_rain_check(load_daily_observations(spark, data_dir, as_of, ["prec"]),
                                            load_monthly_observations(spark, data_dir, as_of))


def heat_wave_runs(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                   threshold: float = climate.HEAT_THRESHOLD,
                   min_days: int = climate.HEAT_MIN_DAYS) -> DataFrame:
    return climate.heat_wave_runs(load_daily_observations(spark, data_dir, as_of, ["tmax"]), threshold, min_days)


def dry_spells(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.dry_spells(load_daily_observations(spark, data_dir, as_of, ["prec"]))


def daily_climatology(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.daily_climatology(load_daily_observations(spark, data_dir, as_of, ["tmax", "tmin", "tmed"]))


def temperature_anomaly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.temperature_anomaly(province_daily(spark, data_dir, as_of))


def province_records(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.province_records(province_daily(spark, data_dir, as_of))


def temperature_trend(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How fast each province has warmed or cooled over the whole record."""
    daily = load_daily_observations(spark, data_dir, as_of, climate.TEMPERATURES)
    return climate.temperature_trend(rollups.with_province(daily, load_stations(spark, data_dir)))


def suspect_temperatures(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, radius_km: float = GAP_RADIUS_KM,
                         limit: float = climate.SUSPECT_LIMIT) -> DataFrame:
    """Temperatures that disagree with the stations within ``radius_km`` far more than usual, for quality control."""
    return climate.suspect_temperatures(load_daily_observations(spark, data_dir, as_of, climate.TEMPERATURES),
                                        station_neighbours(spark, data_dir, radius_km), limit)


def regional_heat_waves(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, radius_km: float = 50.0) -> DataFrame:
    """Heat waves as regional events: hot runs of stations within ``radius_km`` that overlap in time."""
    return climate.regional_heat_waves(cut_lineage(heat_wave_runs(spark, data_dir, as_of)), station_neighbours(spark, data_dir, radius_km))


def latest_observation(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.latest_observation(load_daily_observations(spark, data_dir, as_of), as_of)


def rolling_7day_rain(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.rolling_7day_rain(load_daily_observations(spark, data_dir, as_of, ["prec"]))


def approx_province_tmax_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    daily = rollups.with_province(load_daily_observations(spark, data_dir, as_of, ["tmax"]),
                                  load_stations(spark, data_dir))
    return climate.approx_province_tmax_quantiles(daily)


def approx_rain_percentiles(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return climate.approx_rain_percentiles(load_daily_observations(spark, data_dir, as_of, ["prec"]))


def provisional_months(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly summaries from daily rows where the monthly feed has not delivered the month."""
    return climate.provisional_months(load_daily_observations(spark, data_dir, as_of, ["prec", "tmax", "tmed", "tmin"]),
                                      load_monthly_observations(spark, data_dir, as_of))


def drought_index(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How dry or wet each three-month period was against the same months of other years."""
    return climate.drought_index(load_monthly_observations(spark, data_dir, as_of))


def fill_station_gaps(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                      radius_km: float = GAP_RADIUS_KM) -> DataFrame:
    """Missing daily maximum temperatures estimated from the stations within ``radius_km``."""
    return climate.fill_station_gaps(load_daily_observations(spark, data_dir, as_of, ["tmax"]),
                                     station_neighbours(spark, data_dir, radius_km))


def station_neighbours(spark: SparkSession, data_dir: str,
                       radius_km: float = spatial.NEIGHBOUR_RADIUS_KM) -> DataFrame:
    return spatial.station_neighbours(load_stations(spark, data_dir), radius_km)


# --- feed quality ---------------------------------------------------------

def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_quality_report(Tables(spark, data_dir).daily_raw)


def audit_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-years in which the stored daily table and the raw layer disagree, and by how many days."""
    t = Tables(spark, data_dir)
    return quality.audit_daily_table(t.daily_loaded, cleaning.clean_daily_rows(t.daily_raw))


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.stamp_provenance(t.daily_raw, t.monthly_raw)


def forecast_issue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.forecast_issue_completeness(Tables(spark, data_dir).forecast_raw)


def approx_distinct_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.approx_distinct_municipalities(Tables(spark, data_dir).forecast_raw)


# --- forecast skill -------------------------------------------------------

def _forecast_days(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date] | None:
    """The first and last day that any forecast row, stored or raw, is for."""
    t = Tables(spark, data_dir)
    days = t.forecast_loaded.select("fecha").unionByName(t.forecast_raw.select(F.try_to_date("fecha").alias("fecha")))
    first, last = days.agg(F.min("fecha"), F.max("fecha")).first()
    return first and (first, last)


def forecast_verification(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Forecast against observed province maxima; observations of days without a forecast are not read."""
    daily = load_daily_observations(spark, data_dir, as_of, ["tmax"], _forecast_days(spark, data_dir))
    observed = rollups.with_province(daily, load_stations(spark, data_dir)).groupBy("provincia", "fecha").agg(
        F.max("tmax").alias("tmax"))
    return verification.forecast_verification(load_forecasts(spark, data_dir), observed)


def rain_forecast_reliability(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How far forecast rain chances can be trusted, by lead time and class of chance."""
    daily = load_daily_observations(spark, data_dir, as_of, ["prec"], _forecast_days(spark, data_dir))
    return verification.rain_forecast_reliability(load_forecasts(spark, data_dir), rollups.with_province(daily, load_stations(spark, data_dir)))


def province_timeline(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One daily series per province, past and coming days together."""
    return verification.province_timeline(province_daily_stats(spark, data_dir, as_of), province_forecast(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.forecast_revisions(load_forecasts(spark, data_dir))


def forecast_bias_correction(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                             split: dt.date = verification.BIAS_SPLIT) -> DataFrame:
    return verification.forecast_bias_correction(forecast_verification(spark, data_dir, as_of), split)


# --- downloaded responses -------------------------------------------------

def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.classify_responses(Tables(spark, data_dir).payloads)


def extract_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated stations from the downloaded inventory; fails when it is missing or empty."""
    t = Tables(spark, data_dir)
    return downloaded_stations(t.payloads, t.provinces)


def downloaded_stations(payloads: DataFrame, provinces: DataFrame) -> DataFrame:
    """Curated stations from the latest inventory among downloaded responses."""
    rows = extract.station_inventory_rows(payloads)
    if rows.isEmpty():
        raise extract.MissingInventory("no station inventory among the downloaded responses")
    return st.clean_stations(rows, provinces)[0]


def extract_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_daily(Tables(spark, data_dir).payloads)


def extract_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_monthly(Tables(spark, data_dir).payloads)


def extract_province_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_province_ids(Tables(spark, data_dir).payloads)


def extract_municipality_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_municipality_ids(Tables(spark, data_dir).payloads)


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.flatten_payloads(Tables(spark, data_dir).payloads)


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.discover_schema(Tables(spark, data_dir).payloads)


# --- landing --------------------------------------------------------------

def land_history(payloads: DataFrame, root: str) -> DataFrame:
    """Land the daily and monthly history answered in ``payloads``; returns the station-year manifest.

    Files go to ``DIA/`` and ``MES/`` under ``root``, one per station-year. The answers
    are parsed once, for the manifest and both feeds.
    """
    requests = cut_lineage(extract.history_requests(payloads))
    records = staged(extract.history_records(payloads, requests))
    manifest = cut_lineage(extract.manifest_of(requests, records))
    for feed, rows in (("DIA", extract.daily_rows(records)), ("MES", extract.monthly_rows(records))):
        landing.write_history_files(rows, manifest.where(F.col("feed") == feed), root, feed)
    return manifest.select("feed", "base", "year", "rows", "marker")


def land_station_history(spark: SparkSession, data_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land this run's history answers under ``landing_root`` (a fresh folder when None)."""
    return land_history(Tables(spark, data_dir).payloads, landing_root or new_work_dir(spark, "landing"))


def load_landed_history(spark: SparkSession, data_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the history of a backfill, then load the landed files into the curated daily table.

    Every landed year counts, also those already stored; failed or empty requests
    leave the stored rows as they are.
    """
    t = Tables(spark, data_dir)
    root = landing_root or new_work_dir(spark, "landing")
    land_history(t.backfill_payloads, root)
    landed = landing.scan_history_files(spark, os.path.join(root, "DIA"), landing.DAILY_TEXT)
    batch = cleaning.clean_daily(landed, comma=False)
    return merge.upsert(t.daily_loaded.select(*sc.DAILY_COLUMNS), batch, ["base", "fecha"])


def land_forecast_documents(spark: SparkSession, data_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land this run's forecast documents under ``landing_root`` (a fresh folder when None)."""
    return landing.land_documents(Tables(spark, data_dir).forecast_xml, landing_root or new_work_dir(spark, "forecast-landing"))


def load_landed_forecasts(spark: SparkSession, data_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the downloaded forecast documents, then load the landed files into the curated forecast table."""
    t = Tables(spark, data_dir)
    root = landing_root or new_work_dir(spark, "forecast-landing")
    landing.land_documents(t.forecast_downloads.unionByName(t.forecast_xml), root)
    landed = landing.read_landed_forecasts(spark, os.path.join(root, "rows"))
    return add_forecasts(t.forecast_loaded.select(*sc.FORECAST_COLUMNS), landed)


def malformed_forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast documents of this run and earlier ones that give no forecast day, to fetch them again."""
    t = Tables(spark, data_dir)
    return documents.malformed_documents(t.forecast_xml.unionByName(t.forecast_downloads))


# --- files ----------------------------------------------------------------

def export_csv(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
               out_dir: str | None = None) -> DataFrame:
    """Export province_weekly as CSV with a header; returns the files read back by header name."""
    weekly = province_weekly(spark, data_dir, as_of)
    path = out_dir or new_work_dir(spark, "province-weekly-csv")
    text_files.export_csv(weekly, path)
    return text_files.load_csv(spark, path, weekly.schema)


# --- streams --------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name``, a file or a folder of files, read as a stream.

    All files that came since the last checkpoint are one micro-batch. A merge rewrites
    the partitions that its batch touches, so merging file by file would rewrite the
    table once for each file.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_daily_upsert(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                        work: str | None = None) -> DataFrame:
    """Stream the raw daily feed into the curated daily table; returns the table once caught up."""
    t = Tables(spark, data_dir)
    work = work or new_work_dir(spark, "daily-stream")
    years = _reload_year_list(spark, t.daily_loaded, as_of)
    return upserts.stream_daily_upsert(_stream_of(spark, data_dir, "daily_raw"), t.daily_loaded,
                                       os.path.join(work, "daily"), os.path.join(work, "checkpoint"),
                                       years)


def stream_latest_forecast(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream raw forecasts into the forecast and latest-forecast tables; returns the latter."""
    t = Tables(spark, data_dir)
    work = work or new_work_dir(spark, "forecast-stream")
    stored = t.forecast_loaded.select(*sc.FORECAST_COLUMNS)
    return upserts.stream_latest_forecast(_stream_of(spark, data_dir, "forecast_raw"), stored, work,
                                          os.path.join(work, "checkpoint"), forecast_cutoff(stored))


def stream_forecast_documents(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream forecast documents into the raw forecast landing tree; returns the landed rows."""
    work = work or new_work_dir(spark, "document-stream")
    return upserts.stream_forecast_documents(_stream_of(spark, data_dir, "forecast_xml"),
                                             os.path.join(work, "landing"),
                                             os.path.join(work, "checkpoint"))


def stream_response_outcomes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Count streamed API responses per outcome and ten-minute window; returns the final counts."""
    work = work or new_work_dir(spark, "response-stream")
    return monitoring.stream_response_outcomes(_stream_of(spark, data_dir, "payloads"),
                                               os.path.join(work, "counts"),
                                               os.path.join(work, "checkpoint"))


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per ten minutes over the responses of this run and of the backfill, as one batch."""
    t = Tables(spark, data_dir)
    return monitoring.outcome_counts(t.payloads.unionByName(t.backfill_payloads))


# --- pipeline -------------------------------------------------------------

def run_update(spark: SparkSession, data_dir: str, warehouse: str | None = None,
               run_id: str | None = None) -> DataFrame:
    """The end-to-end update into a warehouse folder (a fresh one when None)."""
    from aguacero.plans import pipeline
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    return pipeline.run_update(spark, data_dir, warehouse, run_id)


def run_chosen_feeds(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                     feeds: Sequence[str] = ("daily", "forecast")) -> DataFrame:
    """Load the chosen feeds, each only if its batch keeps the rules; stations continue those of the backfill."""
    from aguacero.plans import pipeline
    t = Tables(spark, data_dir)
    return pipeline.run_chosen_feeds(spark, data_dir, warehouse or new_work_dir(spark, "warehouse"), feeds,
                                     stations=downloaded_stations(t.backfill_payloads, t.provinces))


def run_from_downloads(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole run from downloaded responses and documents to the weekly province table."""
    from aguacero.plans import pipeline
    return pipeline.run_from_downloads(spark, data_dir, warehouse or new_work_dir(spark, "warehouse"))


def restart_daily_load(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The daily load stopped after some of its years and restarted; equals the uninterrupted load."""
    from aguacero.plans import pipeline
    from aguacero.sources.versioned import LoadInterrupted
    root = table_root or new_work_dir(spark, "daily-restart")
    try:
        pipeline.restart_daily_load(spark, data_dir, root, stop_after=3)
    except LoadInterrupted:
        pass
    return pipeline.restart_daily_load(spark, data_dir, root)


def refreshed_province_tables(spark: SparkSession, data_dir: str,
                              as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """(province_daily, province_weekly) refreshed from their pre-load versions after the loads."""
    t = Tables(spark, data_dir)
    stations = load_stations(spark, data_dir)
    # only what the province tables are made of is compared and kept
    old_daily = t.daily_loaded.select("base", "fecha", *rollups.DAILY_MEASURES)
    old_pdaily = rollups.province_daily(rollups.province_daily_stats(old_daily, stations),
                                        rollups.province_monthly_stats(
                                            load_monthly_observations(spark, data_dir, as_of).limit(0),
                                            stations))
    old_weekly = rollups.province_weekly(old_pdaily)
    old_pdaily, old_weekly = cut_lineage(old_pdaily), cut_lineage(old_weekly)
    # all measures decide which of several rows of a day counts, so they are dropped only afterwards
    new_daily = cut_lineage(load_daily_observations(spark, data_dir, as_of).select(*old_daily.columns))
    new_monthly = cut_lineage(load_monthly_observations(spark, data_dir, as_of).select("base", "fecha", *rollups.MONTHLY_AVG))
    # the reload years, and those of days that lie in a file of another year
    years = {*_reload_year_list(spark, old_daily, as_of),
             *(r.year for r in daily_batch_rows(spark, data_dir, as_of).select(F.year("fecha").alias("year")).distinct().collect())}
    touched = cut_lineage(refresh.touched_province_days(old_daily, new_daily, None, new_monthly, stations, years))
    pdaily = cut_lineage(refresh.refresh_province_daily(old_pdaily, touched, new_daily, new_monthly,
                                                        stations))
    return pdaily, refresh.refresh_province_weekly(old_weekly, touched, pdaily)


def refresh_touched_weeks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """province_weekly after refreshing only the weeks whose province-days changed in the load."""
    return refreshed_province_tables(spark, data_dir, as_of)[1]


# --- models ---------------------------------------------------------------

def station_climate_clusters(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                             k: int = learning.CLIMATE_TYPES) -> DataFrame:
    return learning.station_climate_clusters(load_monthly_observations(spark, data_dir, as_of), k)


def rain_day_classifier(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                        split: dt.date = learning.RAIN_SPLIT) -> DataFrame:
    measures = [c for c in learning.RAIN_FEATURES if c in sc.DAILY_MEASURES]
    return learning.rain_day_classifier(load_daily_observations(spark, data_dir, as_of, [*measures, "prec"]),
                                        load_monthly_observations(spark, data_dir, as_of), split)
