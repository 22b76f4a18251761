"""Runs, spells, rolling sums and approximate aggregates over small daily tables built here."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.operators import climate, spatial, verification
from aguacero.plans import jobs
from aguacero.functions.geo import haversine_km

D0 = dt.date(2020, 12, 29)


def daily(spark, rows):
    """Curated daily rows from (base, day offset, tmax, prec); other measures null."""
    full = []
    for base, off, tmax, prec in rows:
        rec = {c: None for c in sc.DAILY_COLUMNS}
        rec.update(base=base, fecha=D0 + dt.timedelta(days=off), tmax=tmax, prec=prec)
        full.append(tuple(rec[c] for c in sc.DAILY_COLUMNS))
    return spark.createDataFrame(full, sc.DAILY)


def test_heat_waves_cross_years_and_break_on_gaps(spark):
    df = daily(spark, [
        ("A", 0, 33.0, None), ("A", 1, 32.0, None), ("A", 2, 35.5, None), ("A", 3, 36.0, None),  # crosses new year
        ("A", 4, 31.9, None), ("A", 5, 40.0, None), ("A", 6, 40.0, None),  # only two days
        ("A", 8, 33.0, None), ("A", 9, None, None), ("A", 10, 33.0, None),
        ("B", 0, 33.0, None), ("B", 1, 33.0, None), ("B", 3, 33.0, None),  # missing day breaks it
    ])
    got = [(r.base, r.first_day, r.last_day, r.days, r.peak_tmax) for r in climate.heat_wave_runs(df).collect()]
    assert got == [("A", D0, D0 + dt.timedelta(days=3), 4, 36.0)]


def test_dry_spells_within_years(spark):
    df = daily(spark, [
        ("A", 0, None, 0.0), ("A", 1, None, 0.0), ("A", 2, None, 0.0), ("A", 3, None, 0.0),
        ("A", 4, None, 0.09), ("A", 5, None, 0.0), ("A", 6, None, 0.0),
        ("A", 8, None, 0.0), ("A", 9, None, 0.0),
    ])
    got = {(r.year, r.longest, r.first_day) for r in climate.dry_spells(df).collect()}
    # 2020: Dec 29-31 (3 days); 2021: Jan 1 alone, Jan 3-4, Jan 6-7: earliest of the two-day spells
    assert got == {(2020, 3, D0), (2021, 2, D0 + dt.timedelta(days=5))}


def test_rolling_rain_skips_missing_days(spark):
    df = daily(spark, [("A", 0, None, 1.0), ("A", 3, None, None), ("A", 6, None, 2.0), ("A", 7, None, 0.5),
                       ("A", 20, None, None)])
    got = {(r.fecha - D0).days: (r.prec_7d, r.days_7d) for r in climate.rolling_7day_rain(df).collect()}
    assert got == {0: (1.0, 1), 3: (1.0, 1), 6: (3.0, 2), 7: (2.5, 2), 20: (None, 0)}


def _rank_ok(values, q, got, tol=0.01):
    """True when ``got`` is one of the values with a rank within tol * n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    out = jobs.approx_rain_percentiles(spark, sf_dir).collect()
    d = jobs.load_daily_observations(spark, sf_dir).where(F.col("prec") >= 0.1)
    values = {}
    for r in d.select("base", "prec").collect():
        values.setdefault(r.base, []).append(r.prec)
    assert out
    for r in out:
        v = values[r.base]
        assert r.n_wet == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, q, got), (r.base, q, got)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/forecast_raw.parquet")
    exact = {(r.provincia, r.elaborado): r.n for r in
             raw.groupBy("provincia", "elaborado").agg(F.countDistinct("municipio").alias("n")).collect()}
    for r in verification.approx_distinct_municipalities(raw).collect():
        e = exact[(r.provincia, r.elaborado)]
        assert abs(r.municipalities - e) <= 0.05 * e, (r, e)


def test_neighbours_match_brute_force(spark):
    pts = [("A", 40.0, -3.0), ("B", 40.1, -3.1), ("C", 40.0, -2.75), ("D", 41.0, -3.0), ("E", 40.0, -3.0),
           ("F", 89.95, 10.0), ("G", 89.95, -170.0), ("H", 0.0, 179.9), ("I", 0.0, -179.95), ("J", None, 1.0)]
    st = spark.createDataFrame(pts, "id string, latitud double, longitud double")
    got = {(r.id_a, r.id_b) for r in spatial.station_neighbours(st, 25.0).collect()}
    cross = st.alias("a").crossJoin(st.alias("b")).where(F.col("a.id") < F.col("b.id"))
    want = {(r[0], r[1]) for r in cross.select(
        "a.id", "b.id", haversine_km(F.col("a.latitud"), F.col("a.longitud"), F.col("b.latitud"),
                                     F.col("b.longitud")).alias("d")).where(F.col("d") <= 25.0).collect()}
    assert got == want
    assert ("F", "G") in got and ("H", "I") in got and ("A", "E") in got


def test_regional_heat_waves_join_runs_through_others(spark):
    def run(base, first, last, peak):
        return base, D0 + dt.timedelta(days=first), D0 + dt.timedelta(days=last), last - first + 1, peak

    runs = [run("A", 0, 3, 33.0), run("B", 3, 40, 35.0), run("C", 39, 45, 39.0), run("A", 20, 25, 36.0),  # one event
            run("D", 0, 50, 41.0),  # no neighbour
            run("B", 60, 62, 34.0), run("A", 63, 66, 34.0), run("C", 61, 61, 34.0)]  # A begins the day after B ends
    table = spark.createDataFrame(runs, "base string, first_day date, last_day date, days int, peak_tmax double")
    pairs = spark.createDataFrame([("A", "B", 10.0), ("B", "C", 10.0)], "id_a string, id_b string, distance_km double")
    day = [D0 + dt.timedelta(days=n) for n in range(70)]
    assert {tuple(r) for r in climate.regional_heat_waves(table, pairs).collect()} == {
        (day[0], "A", day[45], 3, 4, 4 + 38 + 7 + 6, 39.0), (day[0], "D", day[50], 1, 1, 51, 41.0),
        (day[60], "B", day[62], 2, 2, 4, 34.0), (day[63], "A", day[66], 1, 1, 4, 34.0)}
    assert climate.regional_heat_waves(table, pairs.limit(0)).count() == len(runs)
    assert climate.regional_heat_waves(table.limit(0), pairs).count() == 0


def test_regional_heat_waves_match_all_pairs_of_runs(spark, sf_dir):
    warm, pairs = jobs.heat_wave_runs(spark, sf_dir, threshold=24.0).cache(), jobs.station_neighbours(spark, sf_dir, 300.0)
    runs = sorted(warm.collect(), key=lambda r: (r.first_day, r.base))
    near = {frozenset((r.id_a, r.id_b)) for r in pairs.collect()}
    event = list(range(len(runs)))
    for i, a in enumerate(runs):
        for j in range(i):
            b = runs[j]
            if event[i] != event[j] and frozenset((a.base, b.base)) in near and a.first_day <= b.last_day and b.first_day <= a.last_day:
                old, new = max(event[i], event[j]), min(event[i], event[j])
                event = [new if e == old else e for e in event]
    found = {(r.first_day, r.base): r.runs for r in climate.regional_heat_waves(warm, pairs).collect()}
    assert found == {(runs[e].first_day, runs[e].base): event.count(e) for e in set(event)}
    assert max(found.values()) > 1


def test_a_shifted_station_changes_no_trend_and_flags_the_same_days(spark, sf_dir):
    rows, pairs = jobs.load_daily_observations(spark, sf_dir, measures=climate.TEMPERATURES), jobs.station_neighbours(spark, sf_dir, 300.0)
    rows = rows.where("fecha >= '2015-01-01'").withColumn("provincia", F.lit("28"))
    first = rows.agg(F.min("base")).first()[0]
    warmer = rows.withColumns({c: F.when(F.col("base") == first, F.col(c) + 7).otherwise(F.col(c)) for c in climate.TEMPERATURES})
    rising = rows.withColumns({c: F.col(c) + 0.1 * F.datediff("fecha", F.lit("2015-01-01")) / 365.25 for c in climate.TEMPERATURES})
    trend, same, more = (climate.temperature_trend(d).first() for d in (rows, warmer, rising))
    assert math.isclose(trend.tmax_trend, same.tmax_trend, abs_tol=1e-6) and math.isclose(trend.tmin_trend + 1, more.tmin_trend, abs_tol=1e-6)
    flagged = [{tuple(r) for r in climate.suspect_temperatures(d, pairs, 3.0).select("base", "fecha", "measure").collect()} for d in (rows, warmer)]
    assert flagged[0] == flagged[1] != set()


def test_rows_are_not_multiplied_by_the_neighbours_of_their_station(spark):
    # 40 made-up stations, all near each other
    days = spark.range(40 * 60).selectExpr("cast(id % 40 as string) base", "date_add(date'2026-01-01', cast(id / 40 as int)) fecha",
                                           "cast(id % 7 as double) tmax", "cast(id % 5 as double) tmed", "cast(id % 3 as double) tmin")
    ids = spark.range(40).selectExpr("cast(id as string) id")
    pairs = ids.toDF("id_a").join(ids.toDF("id_b"), F.col("id_a") < F.col("id_b"))
    gaps = days.where("fecha != '2026-01-15' or base != '3'")
    for found in (climate.suspect_temperatures(days, pairs, 0.5), climate.fill_station_gaps(gaps, pairs)):
        joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
        assert joins and not any("fecha" in line for line in joins)
    assert [(r.base, r.neighbours) for r in found.collect()] == [("3", 39)]


def test_lists_of_neighbours_travel_once_for_several_years(spark):
    # made-up values of three stations on the first of each month; c is no neighbour of a
    months = spark.sql("select explode(sequence(date'2014-11-01', date'2019-02-01', interval 1 month)) fecha")
    rows = months.crossJoin(spark.createDataFrame([("a", 10.0), ("b", 20.0), ("c", 30.0)], "base string, level double")) \
        .select("base", "fecha", (F.col("level") + F.year("fecha") % 10).alias("tmax"))
    missing = ["2014-12-01", "2015-01-01", "2016-12-01", "2017-01-01", "2018-04-01"]
    pairs = spark.createDataFrame([("a", "b"), ("b", "c")], "id_a string, id_b string")
    found = climate.fill_station_gaps(rows.where((F.col("base") != "a") | ~F.col("fecha").isin(missing)), pairs)
    assert "hashpartitioning(quarter" not in found._jdf.queryExecution().executedPlan().toString()
    filled = {str(r.fecha): (r.estimate, r.neighbours) for r in found.where("base = 'a' and day(fecha) = 1").collect()}

    def normal(base: str, month: int) -> float:
        values = [r.tmax for r in values_of if r.base == base and r.fecha.month == month and not (base == "a" and str(r.fecha) in missing)]
        return sum(values) / len(values)

    values_of = rows.collect()
    tmax = {(r.base, str(r.fecha)): r.tmax for r in values_of}
    assert sorted(filled) == missing
    for day, (estimate, neighbours) in filled.items():
        month = int(day[5:7])
        assert neighbours == 1 and math.isclose(estimate, normal("a", month) + tmax["b", day] - normal("b", month))
