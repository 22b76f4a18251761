"""Province weeks, latest forecasts and outlooks on worked examples; refreshes against a full computation."""

from __future__ import annotations

import datetime as dt

from aguacero import schemas as sc
from aguacero.operators import forecast, refresh, rollups
from pyspark.sql import functions as F

from compare import spark_rows


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark, schema, *rows: dict):
    """A table of ``schema`` from rows that name only what they set."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def stations(spark, **provinces):
    return table(spark, sc.STATIONS, *({"id": i, "provincia": p} for i, p in provinces.items()))


def daily(spark, *rows):
    return table(spark, sc.DAILY, *({"base": b, "fecha": day(d), "tmed": t, "tmax": t} for b, d, t in rows))


def province_tables(days, months, places):
    pdaily = rollups.province_daily(rollups.province_daily_stats(days, places),
                                    rollups.province_monthly_stats(months, places))
    return pdaily, rollups.province_weekly(pdaily)


def test_weeks_cross_the_year_and_average_province_days(spark):
    days = daily(spark, ("A", "2020-12-31", 10.0), ("B", "2020-12-31", 20.0), ("A", "2021-01-01", 5.0),
                 ("A", "2021-01-04", 1.0), ("elsewhere", "2021-01-04", 40.0))
    months = table(spark, sc.MONTHLY, {"base": "A", "fecha": day("2020-12-01"), "hr": 60})
    pdaily, weekly = province_tables(days, months, stations(spark, A="28", B="28"))
    assert {r.fecha.isoformat(): (r.tmed, r.hr) for r in pdaily.collect()} == {
        "2020-12-31": (15.0, 60.0), "2021-01-01": (5.0, None), "2021-01-04": (1.0, None)}
    got = {(r.anio, r.semana): (r.lunes, r.tmed, r.tmax, r.hr, r.tmed_desviacion) for r in weekly.collect()}
    # the mean of 15 and 5, not of the three station values
    assert got == {(2020, 53): (day("2020-12-28"), 10.0, 20.0, 60.0, 5.0),
                   (2021, 1): (day("2021-01-04"), 1.0, 1.0, None, 0.0)}


def test_latest_forecast_mixes_issues_by_measure(spark):
    def issue(d, **measures):
        return {"elaborado": dt.datetime.fromisoformat(d), "fecha": day("2024-01-22"), "municipio": "28079"} | measures

    rows = table(spark, sc.FORECAST, issue("2024-01-21", temperatura_maxima=12),
                 issue("2024-01-20", temperatura_maxima=10, temperatura_minima=2, racha_max=10.0))
    [r] = forecast.latest_forecast(rows).collect()
    assert (r.provincia, r.temperatura_maxima, r.temperatura_minima, r.racha_max, r.uv_max) == ("28", 12, 2, 10.0, None)


def test_outlook_covers_seven_days_from_its_date(spark):
    def ahead(d, high, low, gust):
        return {"elaborado": dt.datetime(2024, 1, 21), "fecha": day(d), "municipio": "28079",
                "temperatura_maxima": high, "temperatura_minima": low, "racha_max": gust}

    rows = table(spark, sc.FORECAST, ahead("2024-01-22", 12, 0, 10.0), ahead("2024-01-27", 14, 4, 5.0),
                 ahead("2024-01-28", 30, -9, 50.0))
    by_province = forecast.province_forecast(forecast.latest_forecast(rows))
    [r] = forecast.province_outlook(by_province, day("2024-01-21")).collect()
    assert (r.temperatura_maxima, r.temperatura_minima, r.racha_max, r.tmin_desviacion) == (14, 0, 10.0, 2.0)


def test_refresh_follows_changed_added_and_deleted_days_and_months(spark):
    places = stations(spark, A="28", B="28", C="15")
    old = daily(spark, ("A", "2020-12-31", 1.0), ("B", "2020-12-31", 2.0), ("C", "2020-06-01", 3.0),
                ("C", "2020-06-09", 4.0), ("A", "2019-03-01", 5.0))
    new = daily(spark, ("A", "2020-12-31", 9.0), ("B", "2020-12-31", 2.0), ("B", "2021-01-02", 7.0),
                ("C", "2020-06-09", 4.0), ("A", "2019-03-01", 5.0))
    old_months = table(spark, sc.MONTHLY, {"base": "A", "fecha": day("2019-03-01"), "hr": 50})
    new_months = table(spark, sc.MONTHLY, {"base": "A", "fecha": day("2019-03-01"), "hr": 70})
    pdaily, weekly = province_tables(old, old_months, places)
    touched = refresh.touched_province_days(old, new, old_months, new_months, places)
    assert {(r.provincia, r.fecha.isoformat()) for r in touched.collect()} == {
        ("28", "2020-12-31"), ("28", "2021-01-02"), ("15", "2020-06-01"), ("28", "2019-03-01")}
    # a mark on the old rows shows which of them were kept
    marked = pdaily.withColumn("sol", F.lit(-1.0))
    days = refresh.refresh_province_daily(marked, touched, new, new_months, places)
    assert [r.fecha.isoformat() for r in days.where("sol = -1").collect()] == ["2020-06-09"]
    days = refresh.refresh_province_daily(pdaily, touched, new, new_months, places)
    want_days, want_weeks = province_tables(new, new_months, places)
    assert spark_rows(days) == spark_rows(want_days)
    assert spark_rows(refresh.refresh_province_weekly(weekly, touched, days)) == spark_rows(want_weeks)


def test_only_loaded_years_are_compared_and_repeated_rows_count(spark):
    places, months = stations(spark, A="28", B="15"), table(spark, sc.MONTHLY)
    old = daily(spark, ("A", "2019-05-01", 1.0), ("A", "2020-05-01", 2.0), ("B", "2020-05-01", None),
                ("B", "2020-05-02", 3.0), ("B", "2020-05-02", 3.0))
    new = daily(spark, ("A", "2019-05-01", 9.0), ("A", "2020-05-01", 2.0), ("B", "2020-05-01", 4.0), ("B", "2020-05-02", 3.0))
    loaded = {("15", day("2020-05-01")), ("15", day("2020-05-02"))}
    for years, want in ((None, loaded | {("28", day("2019-05-01"))}), ({2020, 2021}, loaded), ((), set())):
        assert set(refresh.touched_province_days(old, new, None, months, places, years).collect()) == want
