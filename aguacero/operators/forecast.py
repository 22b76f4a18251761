"""Forecast reconciliation and province forecast views.

``latest_forecast`` takes, for each measure separately, the value of the
newest issue that provided it. It is a single hash aggregation per
(municipio, fecha) using ``max_by`` with the ordering masked to the rows where
the measure is present, so it needs no sort, no window and no join, and its
result does not depend on row order or partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero import schemas as sc

LATEST_COLUMNS = ["provincia", "municipio", "fecha"] + sc.FORECAST_MEASURES
PROVINCE_AVG = ["prob_precipitacion", "viento_velocidad"]
PROVINCE_MAX = ["temperatura_maxima", "humedad_relativa_maxima", "sens_termica_maxima",
                "racha_max", "uv_max", "cota_nieve_prov"]
PROVINCE_MIN = ["temperatura_minima", "humedad_relativa_minima", "sens_termica_minima"]
PROVINCE_FORECAST_COLUMNS = [
    "provincia", "fecha", "prob_precipitacion", "viento_velocidad", "temperatura_maxima",
    "temperatura_minima", "humedad_relativa_maxima", "humedad_relativa_minima",
    "sens_termica_maxima", "sens_termica_minima", "racha_max", "uv_max", "cota_nieve_prov",
]
OUTLOOK_DAYS = 7
OUTLOOK_COLUMNS = [c for c in PROVINCE_FORECAST_COLUMNS if c != "fecha"] + ["tmin_desviacion"]


def latest_forecast(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (municipio, fecha); each measure from the newest issue that has it.

    Columns named in ``by`` keep groups of rows apart and come first.
    """
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("elaborado"))).alias(c)
        for c in sc.FORECAST_MEASURES
    ]
    out = forecast.groupBy(*by, "municipio", "fecha").agg(*aggs)
    return out.select(*by, F.substring("municipio", 1, 2).alias("provincia"), "municipio", "fecha",
                      *sc.FORECAST_MEASURES)


def newest_values(forecast: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per (municipio, fecha) with each measure as (issued, value), from the newest issue that has it.

    ``known`` is an earlier result, to which ``forecast`` adds further issues, older
    ones too; the issues behind it are not read again.
    """
    issued = F.col("elaborado")
    pairs = [F.when(F.col(c).isNotNull() & issued.isNotNull(), F.struct(issued.alias("issued"), F.col(c).alias("value"))).alias(c)
             for c in sc.FORECAST_MEASURES]
    rows = forecast.select("municipio", "fecha", *pairs)
    return (rows if known is None else known.unionByName(rows)).groupBy("municipio", "fecha").agg(*(F.max(c).alias(c) for c in sc.FORECAST_MEASURES))


def latest_of(newest: DataFrame) -> DataFrame:
    """The latest forecast, from ``newest_values``."""
    return newest.select(F.substring("municipio", 1, 2).alias("provincia"), "municipio", "fecha",
                         *(F.col(f"{c}.value").alias(c) for c in sc.FORECAST_MEASURES))


# how the values of several municipalities, or days, become one
PROVINCE_VALUES = [f"{how}({c}) AS {c}" for how, columns in (("avg", PROVINCE_AVG), ("max", PROVINCE_MAX), ("min", PROVINCE_MIN))
                   for c in columns]
OUTLOOK_VALUES = [*PROVINCE_VALUES, "stddev_pop(temperatura_minima) AS tmin_desviacion"]


def province_forecast(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest municipal forecasts rolled up to (provincia, fecha); sky state is not carried."""
    return latest.groupBy(*by, "provincia", "fecha").agg(*map(F.expr, PROVINCE_VALUES)).select(*by, *PROVINCE_FORECAST_COLUMNS)


def _outlook(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return days.groupBy(*by, "provincia").agg(*map(F.expr, OUTLOOK_VALUES)).select(*by, *OUTLOOK_COLUMNS)


def province_outlook(pforecast: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Seven days from ``as_of`` per province, with the spread of daily minima."""
    start = F.lit(as_of)
    return _outlook(pforecast.where((F.col("fecha") >= start) & (F.col("fecha") < F.date_add(start, OUTLOOK_DAYS))))


def define_outlook(days: DataFrame) -> None:
    """Define the SQL function ``province_outlook(as_of)`` over province forecasts, and the view that it reads.

    One definition answers for every date: ``SELECT * FROM province_outlook(DATE'2027-01-01')``.
    """
    days.createOrReplaceTempView("province_forecast")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in province_outlook(days, dt.date(1970, 1, 1)).schema)
    days.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION province_outlook(as_of DATE) RETURNS TABLE ({fields}) RETURN
        SELECT {", ".join(OUTLOOK_COLUMNS)} FROM (
            SELECT provincia, {", ".join(OUTLOOK_VALUES)}
            FROM province_forecast WHERE fecha >= as_of AND fecha < date_add(as_of, {OUTLOOK_DAYS}) GROUP BY provincia)""")


def outlook_archive(forecast: DataFrame) -> DataFrame:
    """The outlook of every day from the first issue to the last, from the issues known on that day.

    A forecast row counts in the outlooks from its issue day to its forecast date, at
    most seven, so each row is copied to those days only and never to all days.
    """
    issued, last_issue = F.to_date("elaborado"), forecast.agg(F.to_date(F.max("elaborado"))).scalar()
    first_day = F.greatest(issued, F.date_sub("fecha", OUTLOOK_DAYS - 1))
    last_day = F.least("fecha", last_issue)
    known = (forecast.withColumns({"__first": first_day, "__last": last_day}).where("__first <= __last")
             .withColumn("as_of", F.explode(F.sequence("__first", "__last"))))
    by = ["as_of"]
    return _outlook(province_forecast(latest_forecast(known, by), by), by)
