"""Incremental refresh of the province-day and weekly tables after a load.

Only province-days whose input changed are recomputed: days where a station
row of the province was added or changed, and days of months whose monthly
province values changed. The weeks holding those days are then recomputed
from the refreshed province-day table; every other row is kept as it was.
Province-days and weeks left without input disappear. All steps are key
joins (semi and anti) between the old tables and the touched keys; the
touched keys are deduplicated before they are joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.operators import rollups

WEEK_KEY = ["provincia", "anio", "semana"]


def changed_keys(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose rows were added, removed, changed or repeated more or less often between ``old`` and ``new``."""
    columns = new.columns
    both = old.select(*columns, F.lit(-1).alias("__n")).unionByName(new.select(*columns, F.lit(1).alias("__n")))
    return both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0").select(*key).distinct()


def touched_province_days(old_daily: DataFrame, new_daily: DataFrame, old_monthly: DataFrame | None,
                          new_monthly: DataFrame, stations: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """(provincia, fecha) whose inputs changed.

    If a load changed daily rows of some ``years`` only, give them: days of other years are not compared.
    """
    st = stations.select(F.col("id").alias("base"), "provincia")
    loaded = F.lit(years is None)
    for y in years or ():  # as ranges, which the statistics of Parquet files can prune
        loaded = loaded | F.col("fecha").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
    days = (changed_keys(old_daily.where(loaded), new_daily.where(loaded), ["base", "fecha"]).join(st, "base", "inner")
            .select("provincia", "fecha"))
    if old_monthly is None:
        old_monthly = new_monthly.limit(0)
    months = (changed_keys(old_monthly, new_monthly, ["base", "fecha"]).join(st, "base", "inner")
              .select("provincia", F.col("fecha").alias("__month")).distinct())
    month_days = (rollups.with_province(new_daily.select("base", "fecha"), stations)
                  .withColumn("__month", F.trunc("fecha", "month"))
                  .join(months, ["provincia", "__month"], "left_semi").select("provincia", "fecha"))
    return days.unionByName(month_days).distinct()


def refresh_province_daily(old_pdaily: DataFrame, touched: DataFrame, new_daily: DataFrame,
                           new_monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """Old province-days outside ``touched`` plus touched days recomputed from the new inputs."""
    fresh_daily = rollups.province_daily_stats(new_daily, stations, touched)
    fresh = rollups.province_daily(fresh_daily, rollups.province_monthly_stats(new_monthly, stations))
    kept = old_pdaily.join(touched, ["provincia", "fecha"], "left_anti")
    return kept.unionByName(fresh.select(*kept.columns))


def refresh_province_weekly(old_weekly: DataFrame, touched: DataFrame, pdaily: DataFrame) -> DataFrame:
    """Old weeks without a touched day plus touched weeks recomputed from the refreshed days."""
    weeks = touched.select("provincia", *rollups.iso_week_columns()).select(*WEEK_KEY).distinct()
    days = pdaily.select("*", *rollups.iso_week_columns()).join(weeks, WEEK_KEY, "left_semi") \
        .drop("anio", "semana", "lunes")
    fresh = rollups.province_weekly(days)
    kept = old_weekly.join(weeks, WEEK_KEY, "left_anti")
    return kept.unionByName(fresh.select(*kept.columns))
