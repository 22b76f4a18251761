"""Forecast skill: forecasts against observations, issue-to-issue revisions and a linear correction.

A forecast's lead is its date minus the date it was issued, so one (province,
date) is scored once per lead. All steps are group-bys on small keys; the
observation side is the province-day table, already one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aguacero.operators.climate import WET_DAY_MM

# forecasts for dates before this train the correction; later ones test it
BIAS_SPLIT = dt.date(2026, 12, 1)
# relative standard deviation of the distinct-count sketch
DISTINCT_RSD = 0.01


def forecast_province(c: str = "municipio"):
    return F.substring(F.col(c), 1, 2)


def forecast_verification(forecast: DataFrame, pdaily: DataFrame) -> DataFrame:
    """Mean issue maximum of forecast tmax per (provincia, fecha, lead) against the observed tmax."""
    issue_max = (forecast.where(F.col("temperatura_maxima").isNotNull())
                 .groupBy("elaborado", forecast_province().alias("provincia"), "fecha")
                 .agg(F.max("temperatura_maxima").alias("issue_max")))
    by_lead = (issue_max
               .withColumn("lead", F.datediff(F.col("fecha"), F.to_date("elaborado")).cast("int"))
               .groupBy("provincia", "fecha", "lead")
               .agg(F.avg("issue_max").alias("forecast_tmax"), F.count(F.lit(1)).alias("issues")))
    observed = (pdaily.where(F.col("tmax").isNotNull())
                .select("provincia", "fecha", F.col("tmax").alias("observed_tmax")))
    return (by_lead.join(observed, ["provincia", "fecha"], "inner")
            .select("provincia", "fecha", "lead", "forecast_tmax", "observed_tmax",
                    (F.col("forecast_tmax") - F.col("observed_tmax")).alias("error"), "issues"))


def forecast_revisions(forecast: DataFrame) -> DataFrame:
    """Per (municipio, fecha): issues with a tmax forecast, first and last value, largest step.

    A lag window over the issues of one municipality and date (a few per day
    of horizon) gives the steps; the following group-by reuses the window's
    partitioning, so there is one shuffle.
    """
    rows = forecast.where(F.col("temperatura_maxima").isNotNull()) \
        .select("municipio", "fecha", "elaborado", "temperatura_maxima")
    w = Window.partitionBy("municipio", "fecha").orderBy("elaborado")
    step = F.abs(F.col("temperatura_maxima") - F.lag("temperatura_maxima").over(w))
    return (rows.withColumn("__step", step)
            .groupBy("municipio", "fecha")
            .agg(F.count(F.lit(1)).alias("issues"),
                 F.min_by("temperatura_maxima", "elaborado").alias("first_value"),
                 F.max_by("temperatura_maxima", "elaborado").alias("last_value"),
                 F.max("__step").cast("int").alias("max_step")))


def approx_distinct_municipalities(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct municipalities per (provincia, elaborado) of the raw feed."""
    return raw.groupBy("provincia", "elaborado").agg(
        F.approx_count_distinct("municipio", rsd).alias("municipalities"))


def forecast_bias_correction(verification: DataFrame, split: dt.date = BIAS_SPLIT) -> DataFrame:
    """Least-squares ``observed = a + b * forecast`` per (provincia, lead), scored after ``split``.

    Fit and errors come from counts, means and (co)variances of the days before
    and after the split, so one aggregation with a map-side partial step reads the
    input once.
    """
    x, y = F.col("forecast_tmax"), F.col("observed_tmax")
    parts = {"train": F.col("fecha") < F.lit(split), "test": F.col("fecha") >= F.lit(split)}
    stats = []
    for name, days in parts.items():
        px, py = F.when(days, x), F.when(days, y)
        stats += [F.count_if(days).alias(f"n_{name}"), F.avg(px).alias(f"x_{name}"), F.avg(py).alias(f"y_{name}"),
                  F.var_pop(px).alias(f"xx_{name}"), F.covar_pop(px, py).alias(f"xy_{name}"),
                  F.var_pop(py).alias(f"yy_{name}")]
    varies = F.max(F.when(parts["train"], x)) > F.min(F.when(parts["train"], x))
    fit = (verification.groupBy("provincia", "lead").agg(*stats, varies.alias("varies"))
           .where((F.col("n_train") >= 3) & F.col("varies"))
           .withColumn("b", F.col("xy_train") / F.col("xx_train"))
           .withColumn("a", F.col("y_train") - F.col("b") * F.col("x_train")))

    def rmse(a: Column, b: Column) -> Column:
        """Root mean square of ``a + b * forecast - observed`` after the split."""
        spread = b * b * F.col("xx_test") - 2 * b * F.col("xy_test") + F.col("yy_test")
        mean = a + b * F.col("x_test") - F.col("y_test")
        return F.when(F.col("n_test") > 0, F.sqrt(mean * mean + F.greatest(spread, F.lit(0.0))))

    return fit.select("provincia", "lead", "a", "b", "n_train", "n_test",
                      rmse(F.lit(0.0), F.lit(1.0)).alias("rmse_raw"),
                      rmse(F.col("a"), F.col("b")).alias("rmse_fit"))


def rain_forecast_reliability(forecast: DataFrame, daily_with_province: DataFrame) -> DataFrame:
    """Forecast rain chances against the share of the province that then had rain, by lead and ten-point class.

    Both sides are one row per province and day, or issue, before they meet.
    """
    chances = (forecast.groupBy("elaborado", forecast_province().alias("provincia"), "fecha")
               .agg(F.avg("prob_precipitacion").alias("chance")).where("chance is not null"))
    outcomes = (daily_with_province.where("prec is not null").groupBy("provincia", "fecha")
                .agg(F.avg(F.when(F.col("prec") >= WET_DAY_MM, 100.0).otherwise(0.0)).alias("outcome")))
    lowest = F.least(F.greatest(F.floor(F.col("chance") / 10) * 10, F.lit(0)), F.lit(90)).cast("int")
    return (chances.join(outcomes, ["provincia", "fecha"])
            .groupBy(F.datediff("fecha", F.to_date("elaborado")).alias("lead"), lowest.alias("prob_from"))
            .agg(F.count("*").alias("forecasts"), F.avg("chance").alias("mean_prob"), F.avg("outcome").alias("rain_pct")))


def province_timeline(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """One daily series per province: what was observed, and where it is missing what was forecast.

    ``from_forecast`` names the measures that the forecast supplied.
    """
    filled = {"racha": "racha_max", "tmax": "temperatura_maxima", "tmin": "temperatura_minima", "velmedia": "viento_velocidad"}
    days = observed.select("provincia", "fecha", "prec", *filled).join(
        forecast.select("provincia", "fecha", "prob_precipitacion", *filled.values()), ["provincia", "fecha"], "full_outer")
    supplied = F.array(*(F.when(F.col(own).isNull() & F.col(other).isNotNull(), own) for own, other in filled.items()))
    values = {own: F.coalesce(F.col(own), F.col(other).cast("double")).alias(own) for own, other in filled.items()}
    return days.select("provincia", "fecha", *(values[c] for c in ("tmax", "tmin", "velmedia", "racha")), "prec", "prob_precipitacion",
                       F.array_compact(supplied).alias("from_forecast"))
