"""Station observations rolled up to province and day, month and ISO week.

Each level aggregates the level below, so weekly means are means of daily
province values, never of station rows. Both the daily and the monthly sides
are aggregated before they meet, which keeps the cross-grain join between two
small per-province tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.session import join_small

DAILY_AVG = ["prec", "tmed", "velmedia"]
DAILY_MAX = ["presmax", "racha", "sol", "tmax"]
DAILY_MIN = ["presmin", "tmin"]
# what the province-day values are made of
DAILY_MEASURES = DAILY_AVG + DAILY_MAX + DAILY_MIN
MONTHLY_AVG = ["e", "hr", "q_mar"]

PROVINCE_DAILY_COLUMNS = [
    "provincia", "fecha", "e", "hr", "prec", "presmax", "presmin", "q_mar", "racha", "sol",
    "tmax", "tmed", "tmin", "velmedia",
]
WEEKLY_AVG = ["e", "hr", "prec", "q_mar", "sol", "tmed", "velmedia"]
WEEKLY_MAX = ["presmax", "racha", "tmax"]
WEEKLY_MIN = ["presmin", "tmin"]
WEEKLY_DEV = ["tmed", "tmax", "tmin"]
PROVINCE_WEEKLY_COLUMNS = [
    "provincia", "anio", "semana", "lunes", "e", "hr", "prec", "presmax", "presmin", "q_mar",
    "racha", "sol", "tmax", "tmed", "tmin", "velmedia", "tmed_desviacion", "tmax_desviacion",
    "tmin_desviacion",
]


def with_province(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation rows joined to the station whose id equals their base (inner)."""
    st = stations.select(F.col("id").alias("base"), "provincia")
    return join_small(observations, st, "base", "inner")


def province_daily_stats(daily: DataFrame, stations: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One row per (provincia, fecha): means, maxima and minima over the province's stations.

    With ``only``, just the province-days it lists.
    """
    joined = with_province(daily, stations)
    if only is not None:
        joined = joined.join(only, ["provincia", "fecha"], "left_semi")
    aggs = ([F.avg(c).cast("double").alias(c) for c in DAILY_AVG]
            + [F.max(c).alias(c) for c in DAILY_MAX]
            + [F.min(c).alias(c) for c in DAILY_MIN])
    return joined.groupBy("provincia", "fecha").agg(*aggs)


def province_monthly_stats(monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per (provincia, month start): mean e, hr and q_mar over the stations."""
    joined = with_province(monthly, stations)
    return joined.groupBy("provincia", "fecha").agg(
        *[F.avg(c).cast("double").alias(c) for c in MONTHLY_AVG])


def province_daily(daily_stats: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    """Daily province rows with their month's e, hr and q_mar attached (left join)."""
    d = daily_stats.withColumn("__month", F.trunc("fecha", "month"))
    m = monthly_stats.select(F.col("provincia"), F.col("fecha").alias("__month"),
                             *[F.col(c) for c in MONTHLY_AVG])
    # both sides are aggregates of at most one row per province and day or month
    return d.join(m, ["provincia", "__month"], "left").select(*PROVINCE_DAILY_COLUMNS)


def iso_week_columns(date_col: str = "fecha") -> list:
    d = F.col(date_col)
    return [
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("anio"),
        F.weekofyear(d).cast("int").alias("semana"),
        F.trunc(d, "week").alias("lunes"),
    ]


def province_weekly(pdaily: DataFrame) -> DataFrame:
    """One row per province and ISO week over the province-day values."""
    df = pdaily.select("*", *iso_week_columns())
    aggs = ([F.avg(c).cast("double").alias(c) for c in WEEKLY_AVG]
            + [F.max(c).alias(c) for c in WEEKLY_MAX]
            + [F.min(c).alias(c) for c in WEEKLY_MIN]
            + [F.stddev_pop(c).alias(f"{c}_desviacion") for c in WEEKLY_DEV])
    return df.groupBy("provincia", "anio", "semana", "lunes").agg(*aggs).select(*PROVINCE_WEEKLY_COLUMNS)
