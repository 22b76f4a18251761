"""Cleaning of raw feed rows into typed curated rows.

Every function here is a narrow transformation (filters and projections), so
the cleaning of a table runs inside one whole-stage-codegen span per scan and
never shuffles. One-row-per-key selection is separate (``latest_per_key``) so
that reports can look at the cleaned rows before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.functions.numbers import NUMBER_PATTERN, is_present, number_text, text_to_double, text_to_whole, to_double, to_whole
from aguacero.functions.observations import decode_precipitation_text, encode_hour_text, hour_text

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_PATTERN = r"^([0-9]{4})-([0-9]{1,2})$"
ISSUE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# forecast sentinel for a missing value
NO_DATA = "nodato"


def any_of(conditions: Iterable[Column]) -> Column:
    out = None
    for c in conditions:
        out = c if out is None else (out | c)
    return out if out is not None else F.lit(False)


def parse_day(c: Column) -> Column:
    """``YYYY-MM-DD`` text as a date; other shapes and impossible dates give null."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_month(c: Column) -> Column:
    """``YYYY-MM`` or ``YYYY-M`` (month 1 to 12) as the first day of the month, else null."""
    y = F.regexp_extract(c, MONTH_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(c, MONTH_PATTERN, 2).try_cast("int")
    return F.when(c.rlike(MONTH_PATTERN) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def parse_issue_time(c: Column) -> Column:
    """Zoneless ISO issue time as a wall-clock ``timestamp_ntz``."""
    return F.when(c.rlike(ISSUE_PATTERN), c.try_cast("timestamp_ntz"))


# --- daily ----------------------------------------------------------------

def daily_text(c: str, comma: bool = True) -> Column:
    """A raw daily measure in the form that ``daily_measure`` reads."""
    return hour_text(F.col(c)) if c in sc.DAILY_HOURS else number_text(F.col(c), comma)


def daily_measure(c: str) -> Column:
    """A typed daily measure from its ``daily_text``."""
    if c == "dir":
        return text_to_whole(F.col(c))
    if c in sc.DAILY_HOURS:
        return encode_hour_text(F.col(c))
    return decode_precipitation_text(F.col(c)) if c == "prec" else text_to_double(F.col(c))


def clean_daily_rows(raw: DataFrame, years: Iterable[int] | None = None, comma: bool = True,
                     measures: Iterable[str] = sc.DAILY_MEASURES) -> DataFrame:
    """Typed daily rows with ``landed_at``, before one row per key is chosen.

    Keeps rows whose ``year`` partition is in ``years`` (all when None), whose
    ``fecha`` is a valid ``YYYY-MM-DD`` date and with at least one of the 15
    measures neither null nor blank (``Acum`` counts as present, although it
    decodes to null). Numbers have a decimal comma as the feed sends them; landed
    files hold plain numbers (``comma`` false). Only ``measures`` are parsed and returned.
    """
    df = raw
    if years is not None:
        df = df.where(F.col("year").isin([str(y) for y in years]))
    fecha = parse_day(F.col("fecha"))
    # null text is not unequal to "", so this asks for text that is there
    df = df.where(F.col("base").isNotNull() & fecha.isNotNull() & any_of(F.trim(F.col(c)) != "" for c in sc.DAILY_MEASURES))
    # two steps: each text is normalised once, and each step's generated code is small enough to be compiled
    texts = df.select("base", fecha.alias("fecha"), *[daily_text(c, comma).alias(c) for c in measures], "landed_at")
    return texts.select("base", "fecha", *[daily_measure(c).alias(c) for c in measures], "landed_at")


def latest_per_key(df: DataFrame, key: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Exact copies collapse; rows tied on ``order`` resolve to the greatest row,
    so the choice is deterministic. Rows are dealt by key before they are sorted
    for it, so no task sorts all rows of a large scan split.
    """
    others = [c for c in columns if c not in key]
    best = F.max(F.struct(F.col(order).alias("__order"), *[F.col(c) for c in others])).alias("__best")
    return df.repartition(*key).groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in others])


def clean_daily(raw: DataFrame, years: Iterable[int] | None = None, comma: bool = True) -> DataFrame:
    """Cleaned daily batch: one row per (base, fecha), the latest landing winning."""
    rows = clean_daily_rows(raw, years, comma)
    return latest_per_key(rows, ["base", "fecha"], "landed_at", sc.DAILY_COLUMNS)


# --- monthly --------------------------------------------------------------

def clean_monthly_rows(raw: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Typed monthly rows with ``landed_at``; annual (month 13) rows and bad dates dropped."""
    df = raw
    if years is not None:
        df = df.where(F.col("year").isin([str(y) for y in years]))
    fecha = parse_month(F.col("fecha"))
    df = df.where(F.col("base").isNotNull() & fecha.isNotNull()
                  & any_of(is_present(F.col(c)) for c in sc.MONTHLY_MEASURES))
    measures = [
        (to_whole(F.col(c)) if c in sc.MONTHLY_INT else to_double(F.col(c))).alias(c)
        for c in sc.MONTHLY_MEASURES
    ]
    return df.select(F.col("base"), fecha.alias("fecha"), *measures, F.col("landed_at"))


def clean_monthly(raw: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Cleaned monthly batch: one row per (base, month), the latest landing winning."""
    rows = clean_monthly_rows(raw, years)
    return latest_per_key(rows, ["base", "fecha"], "landed_at", sc.MONTHLY_COLUMNS)


# --- forecasts ------------------------------------------------------------

def _forecast_text(c: str) -> Column:
    s = F.trim(F.col(c))
    return F.when(s != NO_DATA, s)


def forecast_measure(c: str, dtype) -> Column:
    """A forecast measure: ``nodato`` and non-numbers null; wind km/h to m/s, 4 decimals."""
    s = _forecast_text(c)
    if c in sc.FORECAST_WIND:
        dec = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(30,10)"))
        return F.round(dec * 10 / 36, 4).cast("double")
    if dtype.typeName() == "integer":
        return to_whole(s)
    return to_double(s)


def issue_cutoff(latest_issue_date: dt.date | None) -> dt.datetime | None:
    """Issues strictly after midnight of (latest stored issue date - 10 days) are reloaded."""
    if latest_issue_date is None:
        return None
    return dt.datetime.combine(latest_issue_date - dt.timedelta(days=10), dt.time())


def usable_forecast_rows(raw: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Raw rows of the issues after ``cutoff`` that have a key and a measure, with the issue as ``__issue``.

    Issue times are ISO text, so their order is that of the text; comparing the
    text lets the scan skip older issues, and no time zone plays a part.
    """
    df = raw if cutoff is None else raw.where(F.col("elaborado") > cutoff.isoformat())
    df = df.withColumn("__issue", parse_issue_time(F.col("elaborado")))
    fecha = F.try_to_date(F.col("fecha"))
    return df.where(
        F.col("municipio").isNotNull() & F.col("fecha").isNotNull()
        & F.col("__issue").isNotNull() & fecha.isNotNull()
        & any_of(_forecast_text(c).isNotNull() for c in sc.FORECAST_MEASURES)
    )


def clean_forecast_rows(raw: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Typed forecast rows of the issues after ``cutoff`` (all when None)."""
    return usable_forecast_rows(raw, cutoff).select(
        F.col("__issue").alias("elaborado"), F.try_to_date(F.col("fecha")).alias("fecha"), F.col("municipio"),
        *[forecast_measure(c, t).alias(c) for c, t in sc.FORECAST_MEASURE_TYPES],
    )


def forecast_conversion_report(raw: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """How many values per measure of the loaded rows were text other than ``nodato`` and became null."""
    df = usable_forecast_rows(raw.distinct(), cutoff)
    counts = []
    for c, t in sc.FORECAST_MEASURE_TYPES:
        s = _forecast_text(c)
        bad = s.isNotNull() & forecast_measure(c, t).isNull()
        counts.append(F.sum(bad.cast("long")).alias(c))
    wide = df.agg(*counts)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.coalesce(F.col(c), F.lit(0)).alias("non_numeric"))
        for c in sc.FORECAST_MEASURES
    ])).alias("r")).select("r.*")
