"""Incremental planning: open years, reload years, landing gaps and history requests.

Every function works on tables. Expansions are over the calendar range of the
feed (at most one row per station, feed and year), never a product of two
data tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_YEAR = 1972  # the history feeds hold nothing earlier
FEEDS = ["DIA", "MES"]
LANDING_ROOT = "raw/meteo"
# raw/meteo/<feed>/base=<id>/year=<y>/data.json.gz (data) or .../year=<y>.txt.gz (empty-year marker)
HISTORY_FILE = r"^raw/meteo/([^/]+)/base=([^/]+)/year=([0-9]+)(/data\.json\.gz|\.txt\.gz)$"
DATA_FILE = r"^raw/meteo/([^/]+)/base=([^/]+)/year=([0-9]+)/data\.json\.gz$"


def open_years(as_of: dt.date) -> list[int]:
    """Years still subject to revision: the current one, plus the previous one until March."""
    years = [as_of.year]
    if as_of.month <= 3:
        years.insert(0, as_of.year - 1)
    return years


def years_to_reload(spark: SparkSession, stored_years: DataFrame | None, as_of: dt.date,
                    first_year: int = FIRST_YEAR) -> DataFrame:
    """``year`` rows: years in [first_year, as_of.year] with no stored row, plus open years.

    ``stored_years`` holds one column ``year`` (the years of the stored rows);
    None means nothing is stored.
    """
    all_years = spark.range(first_year, as_of.year + 1).select(F.col("id").cast("int").alias("year"))
    if stored_years is None:
        missing = all_years
    else:
        missing = all_years.join(stored_years.select(F.col("year").cast("int")).distinct(),
                                 "year", "left_anti")
    opened = spark.createDataFrame([(y,) for y in open_years(as_of)], "year int")
    return missing.unionByName(opened).distinct()


def landed_history_files(landed_files: DataFrame) -> DataFrame:
    """(feed, base, year, kind, modified) of data files and empty-year markers in the listing."""
    p = F.col("path")
    return landed_files.where(p.rlike(HISTORY_FILE)).select(
        F.regexp_extract(p, HISTORY_FILE, 1).alias("feed"),
        F.regexp_extract(p, HISTORY_FILE, 2).alias("base"),
        F.regexp_extract(p, HISTORY_FILE, 3).cast("int").alias("year"),
        F.when(F.regexp_extract(p, HISTORY_FILE, 4) == ".txt.gz", "marker").otherwise("data").alias("kind"),
        F.col("modified"),
    )


def missing_station_years(station_ids: DataFrame, landed_files: DataFrame, as_of: dt.date,
                          feeds: list[str] = FEEDS, first_year: int = FIRST_YEAR) -> DataFrame:
    """(feed, base, year) not landed as data or marker, plus every open year."""
    opened = open_years(as_of)
    candidates = (station_ids.select(F.col("base")).where(F.col("base").isNotNull()).distinct()
                  .select(F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"), "base",
                          F.explode(F.sequence(F.lit(first_year), F.lit(as_of.year))).alias("year")))
    covered = (landed_history_files(landed_files).select("feed", "base", "year")
               .distinct().withColumn("__landed", F.lit(True)))
    joined = candidates.join(covered, ["feed", "base", "year"], "left")
    return (joined.where(F.col("__landed").isNull() | F.col("year").isin(opened))
            .select("feed", "base", F.col("year").cast("int")))


# leap years in [a, b], by counting multiples of 4, 100 and 400
_LEAPS = ("(({b} div 4) - ({b} div 100) + ({b} div 400))"
          " - ((({a}) - 1) div 4 - (({a}) - 1) div 100 + (({a}) - 1) div 400)")


def plan_history_requests(gaps: DataFrame, as_of: dt.date, window_years: int = 5) -> DataFrame:
    """(feed, base, ini, fin) requests covering every gap exactly once.

    MES: one single-year request per gap. DIA: per station in year order, a
    request starts at the first uncovered gap y and ends at min(y + 4, current
    year), one year earlier when that span holds two leap days; gaps inside it
    are covered. The per-station fold runs over the station's sorted gap years,
    at most one per calendar year.
    """
    cur = as_of.year
    span = window_years - 1
    fin = f"least(y + {span}, {cur})"
    fin_adj = f"({fin}) - CASE WHEN {_LEAPS.format(a='y', b=fin)} >= 2 THEN 1 ELSE 0 END"
    fold = f"""
      aggregate(sort_array(years), cast(array() as array<struct<ini:int,fin:int>>),
        (acc, y) -> CASE
          WHEN size(acc) > 0 AND y <= element_at(acc, -1).fin THEN acc
          ELSE concat(acc, array(named_struct('ini', y, 'fin', {fin_adj})))
        END)
    """
    valid = gaps.where((F.col("year") >= FIRST_YEAR) & (F.col("year") <= cur))
    daily = (valid.where(F.col("feed") == "DIA").groupBy("feed", "base")
             .agg(F.collect_set(F.col("year").cast("int")).alias("years"))
             .select("feed", "base", F.explode(F.expr(fold)).alias("r"))
             .select("feed", "base", F.col("r.ini").alias("ini"), F.col("r.fin").alias("fin")))
    monthly = (valid.where(F.col("feed") == "MES")
               .select("feed", "base", F.col("year").cast("int").alias("ini"),
                       F.col("year").cast("int").alias("fin")).distinct())
    return daily.unionByName(monthly)


def changed_partitions(landed_files: DataFrame, run_start: dt.datetime) -> DataFrame:
    """(feed, base, year) whose data file was modified at or after ``run_start``."""
    files = landed_history_files(landed_files)
    return (files.where((F.col("kind") == "data") & (F.col("modified") >= F.lit(run_start)))
            .select("feed", "base", "year").distinct())


def file_inventory(landed_files: DataFrame) -> DataFrame:
    """Typed rows of the landing listing: feed, kind, station, year and forecast partition."""
    p = F.col("path")

    def grab(pattern: str) -> F.Column:
        v = F.regexp_extract(p, pattern, 1)
        return F.when(v != "", v)

    kind = (F.when(p.rlike(r"/year=[^/]*/data\.json\.gz$"), "data")
            .when(p.rlike(r"/year=[^/]*\.txt\.gz$"), "marker")
            .when(p.endswith(".xml.gz"), "document")
            .otherwise("other"))
    return landed_files.select(
        "path",
        grab(r"^raw/meteo/([^/]+)").alias("feed"),
        kind.alias("kind"),
        grab(r"(?:^|/)base=([^/]+)").alias("base"),
        grab(r"(?:^|/)year=([^/]+?)(?:\.txt\.gz)?(?:/|$)").try_cast("int").alias("year"),
        grab(r"(?:^|/)elaborado=([^/]+)").alias("elaborado"),
        grab(r"(?:^|/)provincia=([^/]+)").alias("provincia"),
        F.when(p.endswith(".xml.gz"), grab(r"([^/]+)\.xml\.gz$")).alias("municipio"),
        F.col("length").cast("bigint"),
    )


def load_state(daily: DataFrame | None, forecast: DataFrame | None) -> DataFrame:
    """Row counts, loaded years and latest loaded issue date of the stored tables."""
    parts = []
    if daily is not None:
        parts.append(daily.agg(
            F.lit("daily").alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set(F.year("fecha"))).alias("years"),
            F.lit(None).cast("date").alias("latest_issue")))
    if forecast is not None:
        parts.append(forecast.agg(
            F.lit("forecast").alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set(F.year("elaborado"))).alias("years"),
            F.to_date(F.max("elaborado")).alias("latest_issue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("bigint"),
                      F.coalesce(F.col("years"), F.array().cast("array<int>")).cast("array<int>").alias("years"),
                      "latest_issue")
