"""Station and province climate analytics over the curated daily table.

The curated daily table holds at most one row per (station, day), so every
per-station window below is bounded by the calendar (about 366 rows per year
of history), never by how much data a run lands. Windows are partitioned by
station and ordered by day; Spark hash-partitions by station, so one station's
history sits in one task while different stations spread over the cluster.
Runs of consecutive days use the gaps-and-islands rule: within a run, the day
number minus the row's rank among the qualifying days is constant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.operators.components import components
from aguacero.session import cut_lineage, join_small

# hot-day threshold (degrees C) and minimum run length of a heat wave
HEAT_THRESHOLD = 32.0
HEAT_MIN_DAYS = 3
# a wet day has at least this much rain (mm); the 0.09 trace value is not wet
WET_DAY_MM = 0.1
TEMPERATURES = ["tmax", "tmed", "tmin"]
# how many standard deviations a temperature may be off what its neighbours suggest
SUSPECT_LIMIT = 4.0
DAYS_IN_TEN_YEARS = 3652.5
# years in which a task compares stations with their neighbours; more need fewer copies of the lists of neighbours, but leave fewer tasks
YEARS_TOGETHER = 3
# relative rank error allowed in approximate quantiles, as 1 / accuracy
QUANTILE_ACCURACY = 10_000


def _day_number(c: str = "fecha"):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def station_coverage(daily: DataFrame) -> DataFrame:
    """Per (base, calendar year): days reported, days with tmax and prec, and share of the year."""
    y = F.year("fecha")
    out = daily.groupBy("base", y.cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("tmax").alias("tmax_days"),
        F.count("prec").alias("prec_days"),
    )
    year_len = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                          F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return out.select("base", "year", "days", "tmax_days", "prec_days",
                      (F.col("days") / year_len).cast("double").alias("share"))


def monthly_daily_rain_check(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly rain total against the sum of the month's daily rain, per station-month.

    Both sides are reduced to one row per (station, month) before they meet,
    so the join is between two aggregates of the same size order.
    """
    sums = (daily.where(F.col("prec").isNotNull())
            .groupBy("base", F.trunc("fecha", "month").alias("fecha"))
            .agg(F.sum("prec").alias("daily_sum"), F.count(F.lit(1)).alias("days")))
    months = monthly.where(F.col("p_mes").isNotNull()).select("base", "fecha", "p_mes")
    return (months.join(sums, ["base", "fecha"], "inner")
            .select("base", "fecha", "p_mes", "daily_sum", "days",
                    (F.col("p_mes") - F.col("daily_sum")).alias("diff")))


def _islands(days: DataFrame, partition: list[str]) -> DataFrame:
    """Adds ``__run``: equal for consecutive calendar days within ``partition``."""
    w = Window.partitionBy(*partition).orderBy("fecha")
    return days.withColumn("__run", _day_number() - F.row_number().over(w))


def heat_wave_runs(daily: DataFrame, threshold: float = HEAT_THRESHOLD,
                   min_days: int = HEAT_MIN_DAYS) -> DataFrame:
    """Every run of at least ``min_days`` consecutive days with tmax >= threshold, per station."""
    hot = daily.where(F.col("tmax") >= F.lit(threshold)).select("base", "fecha", "tmax")
    runs = (_islands(hot, ["base"]).groupBy("base", "__run")
            .agg(F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").alias("peak_tmax")))
    return runs.where(F.col("days") >= min_days).select(
        "base", "first_day", "last_day", "days", "peak_tmax")


def dry_spells(daily: DataFrame) -> DataFrame:
    """The longest run of rain-free days (prec exactly 0) per station and calendar year.

    Ties between spells of the same length go to the earliest one.
    """
    dry = (daily.where(F.col("prec") == 0)
           .select("base", F.year("fecha").cast("int").alias("year"), "fecha"))
    spells = (_islands(dry, ["base", "year"]).groupBy("base", "year", "__run")
              .agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("fecha").alias("start")))
    best = spells.groupBy("base", "year").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("start"))).alias("b"))
    return best.select("base", "year", (-F.col("b.neg")).cast("int").alias("longest"),
                       F.col("b.start").alias("first_day"))


def daily_climatology(daily: DataFrame) -> DataFrame:
    """Per station and calendar (month, day): mean tmax, tmin and tmed over all years."""
    return daily.groupBy(
        "base", F.month("fecha").cast("int").alias("month"),
        F.dayofmonth("fecha").cast("int").alias("day"),
    ).agg(
        F.avg("tmax").alias("tmax_mean"), F.avg("tmin").alias("tmin_mean"),
        F.avg("tmed").alias("tmed_mean"), F.count(F.lit(1)).alias("years"),
    )


def temperature_anomaly(pdaily: DataFrame) -> DataFrame:
    """Each province-day's mean temperature against its calendar-day normal over all years.

    The normal is a window average over (provincia, month, day), which holds
    one row per year of history.
    """
    rows = pdaily.where(F.col("tmed").isNotNull()).select("provincia", "fecha", "tmed")
    w = Window.partitionBy("provincia", F.month("fecha"), F.dayofmonth("fecha"))
    normal = F.avg("tmed").over(w)
    return (rows.withColumn("normal", normal)
            .select("provincia", "fecha", "tmed", "normal",
                    (F.col("tmed") - F.col("normal")).alias("anomaly")))


def province_records(pdaily: DataFrame) -> DataFrame:
    """Record high tmax and low tmin per province, each with the earliest day it was set."""
    hi = F.min(F.when(F.col("tmax").isNotNull(),
                      F.struct((-F.col("tmax")).alias("v"), F.col("fecha").alias("d"))))
    lo = F.min(F.when(F.col("tmin").isNotNull(),
                      F.struct(F.col("tmin").alias("v"), F.col("fecha").alias("d"))))
    out = (pdaily.where(F.col("tmax").isNotNull() | F.col("tmin").isNotNull())
           .groupBy("provincia").agg(hi.alias("hi"), lo.alias("lo")))
    return out.select("provincia", (-F.col("hi.v")).alias("max_tmax"), F.col("hi.d").alias("max_tmax_fecha"),
                      F.col("lo.v").alias("min_tmin"), F.col("lo.d").alias("min_tmin_fecha"))


def latest_observation(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Each station's most recent day with any measure, its temperatures and rain, and its age."""
    any_measure = None
    for c in sc.DAILY_MEASURES:
        any_measure = F.col(c).isNotNull() if any_measure is None else any_measure | F.col(c).isNotNull()
    last = (daily.where(any_measure).groupBy("base")
            .agg(F.max(F.struct("fecha", "tmax", "tmin", "tmed", "prec")).alias("r")))
    return last.select("base", "r.fecha", "r.tmax", "r.tmin", "r.tmed", "r.prec",
                       F.datediff(F.lit(as_of), F.col("r.fecha")).cast("int").alias("age_days"))


def rolling_7day_rain(daily: DataFrame) -> DataFrame:
    """Rain summed over each day and the six before it, per station; missing days add nothing.

    A range window over the day number, so gaps in the record shorten the
    window instead of shifting it.
    """
    w = Window.partitionBy("base").orderBy(_day_number()).rangeBetween(-6, 0)
    return daily.select(
        "base", "fecha",
        F.sum("prec").over(w).alias("prec_7d"),
        F.count("prec").over(w).cast("int").alias("days_7d"),
    )


def approx_province_tmax_quantiles(daily_with_province: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate tmax deciles and median per (provincia, calendar month).

    ``percentile_approx`` keeps a mergeable sketch per group, built map-side,
    so a province holding a large share of the rows is summarised in every
    task before the shuffle instead of being gathered in one.
    """
    q = F.percentile_approx("tmax", [0.1, 0.5, 0.9], accuracy)
    out = (daily_with_province.where(F.col("tmax").isNotNull())
           .groupBy("provincia", F.month("fecha").cast("int").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return out.select("provincia", "month", "n", F.col("q")[0].alias("q10"),
                      F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


def approx_rain_percentiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wet-day rain per station."""
    q = F.percentile_approx("prec", [0.5, 0.9, 0.99], accuracy)
    out = (daily.where(F.col("prec") >= WET_DAY_MM).groupBy("base")
           .agg(F.count(F.lit(1)).alias("n_wet"), q.alias("q")))
    return out.select("base", "n_wet", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# --- completing the record ------------------------------------------------

def _days_with(condition) -> F.Column:
    """The number of rows that meet ``condition``; null when its measure never had a value."""
    return F.sum(condition.cast("int")).cast("int")


def provisional_months(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly summaries from daily rows for the station-months that ``monthly`` lacks."""
    months = daily.groupBy("base", F.trunc("fecha", "month").alias("fecha")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("prec").alias("p_mes"),
        F.avg("tmax").alias("tm_max"), F.avg("tmed").alias("tm_mes"), F.avg("tmin").alias("tm_min"),
        F.min("tmax").alias("ti_max"), F.max("tmin").alias("ts_min"),
        _days_with(F.col("prec") >= 0.1).alias("np_001"), _days_with(F.col("prec") >= 1).alias("np_010"),
        _days_with(F.col("prec") >= 10).alias("np_100"), _days_with(F.col("prec") >= 30).alias("np_300"),
        _days_with(F.col("tmin") <= 0).alias("nt_00"), _days_with(F.col("tmax") >= 30).alias("nt_30"))
    return months.join(monthly.select("base", "fecha"), ["base", "fecha"], "left_anti")


def drought_index(monthly: DataFrame) -> DataFrame:
    """Rain of each three-month period in standard deviations from its normal for that calendar month.

    Only periods whose three months all have a rain total count, also towards the normal.
    """
    last_three = Window.partitionBy("base").orderBy("month").rangeBetween(-2, 0)
    periods = (monthly.where(F.col("p_mes").isNotNull())
               .select("base", "fecha", "p_mes", (F.year("fecha") * 12 + F.month("fecha")).alias("month"))
               .select("base", "fecha", F.count("p_mes").over(last_three).alias("months"),
                       F.round(F.sum("p_mes").over(last_three), 1).alias("rain_3m"))
               .where(F.col("months") == 3))
    same_month = Window.partitionBy("base", F.month("fecha"))
    rain = F.col("rain_3m")
    varies = F.max(rain).over(same_month) > F.min(rain).over(same_month)
    index = (rain - F.avg(rain).over(same_month)) / F.stddev_pop(rain).over(same_month)
    return periods.select("base", "fecha", "rain_3m", F.avg(rain).over(same_month).alias("normal_3m"),
                          F.count(rain).over(same_month).alias("years"), F.when(varies, index).alias("drought_index"))


def _neighbour_lists(pairs: DataFrame) -> DataFrame:
    """Each station of ``pairs`` (id_a, id_b) as base, its ``number`` and the numbers of all stations ``near`` it.

    The latter are one text with commas, as Spark is slow in passing arrays to Python in batches.
    """
    sides = F.array(F.struct(F.col("id_a").alias("base"), F.col("id_b").alias("neighbour")),
                    F.struct(F.col("id_b").alias("base"), F.col("id_a").alias("neighbour")))
    links = cut_lineage(pairs.select(F.explode(sides).alias("p")).select("p.*"))
    numbers = cut_lineage(links.agg(F.sort_array(F.collect_set("base")).alias("ids")).select(F.posexplode("ids").alias("number", "base")))
    near = links.join(numbers.select(F.col("base").alias("neighbour"), F.col("number").alias("other")), "neighbour")
    text = F.array_join(F.sort_array(F.collect_list("other")).cast("array<string>"), ",")
    return near.groupBy("base").agg(text.alias("near")).join(numbers, "base")


def _quarters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``quarter`` as one table, from batches in the order of quarters."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        quarter = batch["quarter"].cast(pa.int32()).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(quarter)) + 1), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[0]["quarter"][0] != batch["quarter"][int(start)]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _expected(daily: DataFrame, pairs: DataFrame, measures: list[str]) -> DataFrame:
    """(base, fecha, measures) of the stations in ``pairs``, and what their neighbours suggest.

    ``<measure>_expected`` is the station's normal for the calendar month plus the average
    departure of the neighbours from theirs that day; ``<measure>_near`` counts these neighbours.
    All rows of some years meet in one task, which adds up neighbours as arrays, a quarter
    of a year at a time. So each row is shuffled as it is, however many neighbours its
    station has, and the list of these travels once for all these years.
    """
    month = Window.partitionBy("base", F.month("fecha"))
    first = F.row_number().over(Window.partitionBy("base", "span").orderBy("fecha")) == 1
    rows = (daily.repartition("base")
            .select("base", "fecha", F.floor(F.year("fecha") / YEARS_TOGETHER).alias("span"), F.trunc("fecha", "quarter").alias("quarter"), *measures,
                    *(F.avg(c).over(month).alias(f"{c}_normal") for c in measures))
            .withColumn("first", first).join(_neighbour_lists(pairs), "base")
            # the first row of each station brings the list
            .withColumn("near", F.when(F.col("first"), F.col("near"))).drop("first"))

    def compare(block: pa.Table, lists: dict[int, np.ndarray]) -> pa.Table:
        number, day = block["number"].to_numpy(), block["fecha"].cast(pa.int32()).to_numpy()
        day = day - day.min()
        place = np.full(number.max() + 1, -1)
        present = np.unique(number)
        place[present] = np.arange(len(present))
        station, days = place[number], day.max() + 1
        # by station: sums of departures and counts of values, for each measure and day
        seen = np.zeros((len(present), 2 * len(measures), days))
        for i, c in enumerate(measures):
            known = block[c].is_valid().to_numpy()
            departure = block[c].to_numpy()[known] - block[f"{c}_normal"].to_numpy()[known]
            np.add.at(seen, (station[known], 2 * i, day[known]), departure)
            np.add.at(seen, (station[known], 2 * i + 1, day[known]), 1)
        around = np.zeros_like(seen)
        for own, name in enumerate(present):
            others = lists[name]
            others = place[others[others < len(place)]]
            around[own] = seen[others[others >= 0]].sum(axis=0)
        out = block.select(["base", "fecha", *measures])
        for i, c in enumerate(measures):
            total, count = around[station, 2 * i, day], around[station, 2 * i + 1, day]
            none = (count == 0) | ~block[f"{c}_normal"].is_valid().to_numpy()
            expected = block[f"{c}_normal"].to_numpy() + total / np.maximum(count, 1)
            out = out.append_column(f"{c}_expected", pa.array(expected, mask=none)).append_column(f"{c}_near", pa.array(count.astype("int64")))
        return out

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span, lists = None, {}
        for block in _quarters(batches):
            if block["span"][0] != span:
                span, lists = block["span"][0], {}
            brings = block["near"].is_valid()
            for name, near in zip(block["number"].filter(brings).to_pylist(), block["near"].filter(brings).to_pylist(), strict=True):
                lists[name] = np.fromstring(near, np.int32, sep=",")
            yield from compare(block.drop_columns("near"), lists).to_batches(max_chunksize=100_000)

    values = ", ".join(f"{c} double" for c in measures)
    added = ", ".join(f"{c}_expected double, {c}_near long" for c in measures)
    return (rows.repartition("span").sortWithinPartitions("quarter")
            .mapInArrow(compare_all, f"base string, fecha date, {values}, {added}"))


def fill_station_gaps(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """Estimated maximum temperature for the days a station lacks, from its neighbours' departures that day.

    ``pairs`` holds the neighbouring stations (id_a, id_b), each pair once.
    """
    seen = daily.where(F.col("tmax").isNotNull()).select("base", "fecha", "tmax").repartition("base")
    following = F.lead("fecha").over(Window.partitionBy("base").orderBy("fecha"))
    # each value with the days up to the next one, which lack theirs
    days = F.sequence("fecha", F.greatest("fecha", F.date_sub(following, 1)))
    whole = (seen.select("base", "tmax", days.alias("days")).select("base", "tmax", F.posexplode("days").alias("gap", "fecha"))
             .select("base", "fecha", F.when(F.col("gap") == 0, F.col("tmax")).alias("tmax")))
    return (_expected(whole, pairs, ["tmax"]).where("tmax is null and tmax_expected is not null")
            .select("base", "fecha", F.col("tmax_expected").alias("estimate"), F.col("tmax_near").alias("neighbours")))


def suspect_temperatures(daily: DataFrame, pairs: DataFrame, limit: float = SUSPECT_LIMIT) -> DataFrame:
    """Temperatures that are further off what their neighbours suggest than is usual for their station.

    A value is expected to depart from its station's monthly normal as the values of the
    neighbours do that day. The three measures are compared with the neighbours at once, and
    are judged apart.
    """
    station = Window.partitionBy("base")

    def judged(c: str) -> F.Column:
        off = F.col(c) - F.col(f"{c}_expected")
        # equal departures differ from their mean by rounding errors only
        suspect = F.abs(off - F.avg(off).over(station)) > F.greatest(limit * F.stddev_pop(off).over(station), F.lit(1e-9))
        return F.when(suspect, F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"), F.col(f"{c}_expected").alias("expected"),
                                        F.col(f"{c}_near").alias("neighbours")))

    found = _expected(daily, pairs, TEMPERATURES).select("base", "fecha", F.array(*map(judged, TEMPERATURES)).alias("found"))
    return found.select("base", "fecha", F.explode("found").alias("m")).where("m is not null").select("base", "fecha", "m.*")


def temperature_trend(daily_with_province: DataFrame) -> DataFrame:
    """Change of each province's temperatures in degrees per ten years.

    One slope fits all values of a province, while each station has its own level for
    each calendar day. So only values of one station on the same day of different years
    are compared, and neither seasons and gaps nor stations that come and go count.
    """
    day = F.datediff("fecha", F.lit("2000-01-01").cast("date")).cast("double")
    levels = daily_with_province.groupBy("provincia", "base", F.month("fecha"), F.dayofmonth("fecha")).agg(
        F.count("*").alias("days"), *(F.regr_sxy(c, day).alias(f"{c}_xy") for c in TEMPERATURES), *(F.regr_sxx(c, day).alias(f"{c}_xx") for c in TEMPERATURES))
    slopes = [F.when(F.sum(f"{c}_xx") > 0, F.sum(f"{c}_xy") / F.sum(f"{c}_xx") * DAYS_IN_TEN_YEARS).alias(f"{c}_trend") for c in TEMPERATURES]
    return levels.groupBy("provincia").agg(*slopes, F.sum("days").alias("days"))


def regional_heat_waves(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hot runs of neighbouring stations that share a day, joined into events, also through further runs.

    Runs meet by station and month, so a pair of stations never compares its whole
    histories. The least run of an event, by first day and station, names it.
    """
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month"))
    by_month = runs.select(F.struct("first_day", "base").alias("run"), "last_day", F.explode(months).alias("month"))
    left = join_small(by_month.select(F.col("run").alias("a"), F.col("last_day").alias("a_last"), "month", F.col("run.base").alias("id_a")),
                      pairs.select("id_a", "id_b"), "id_a")
    right = by_month.select(F.col("run").alias("b"), F.col("last_day").alias("b_last"), "month", F.col("run.base").alias("id_b"))
    links = left.join(right, ["id_b", "month"]).where("a.first_day <= b_last and b.first_day <= a_last").select("a", "b")
    events = components(links).select(F.col("node").alias("run"), "root")
    joined = runs.withColumn("run", F.struct("first_day", "base")).join(events, "run", "left").withColumn("root", F.coalesce("root", "run"))
    return joined.groupBy("root").agg(
        F.max("last_day").alias("last_day"), F.count_distinct("base").alias("stations"), F.count("*").alias("runs"),
        F.sum("days").alias("station_days"), F.max("peak_tmax").alias("peak_tmax")).select(
        "root.first_day", "root.base", "last_day", "stations", "runs", "station_days", "peak_tmax")
