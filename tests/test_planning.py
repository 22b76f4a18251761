"""Load state, landing gaps, history requests and batch checks on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from aguacero import schemas as sc
from aguacero.operators import incremental, merge
from aguacero.operators import stations as st

AS_OF = dt.date(2021, 2, 1)
UTC = dt.timezone.utc


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_open_years_close_in_april():
    assert incremental.open_years(dt.date(2021, 3, 31)) == [2020, 2021]
    assert incremental.open_years(dt.date(2021, 4, 1)) == [2021]


def test_years_without_any_stored_row_are_reloaded(spark):
    stored = spark.createDataFrame([(y,) for y in range(1972, 2022) if y not in (1980, 2003)], "year int")
    assert rows(incremental.years_to_reload(spark, stored, AS_OF)) == [(1980,), (2003,), (2020,), (2021,)]
    assert incremental.years_to_reload(spark, None, AS_OF).count() == 50


def test_load_state_of_full_and_empty_tables(spark):
    daily = spark.createDataFrame([("A", dt.date(2020, 5, 1)), ("A", dt.date(2018, 5, 1)), ("B", dt.date(2018, 5, 1))],
                                  "base string, fecha date")
    issues = "elaborado timestamp_ntz"
    forecast = spark.createDataFrame([(dt.datetime(2021, 1, 2, 19),), (dt.datetime(2020, 12, 31, 7),)], issues)
    assert rows(incremental.load_state(daily, forecast)) == [
        ("daily", 3, [2018, 2020], None), ("forecast", 2, [2020, 2021], dt.date(2021, 1, 2))]
    assert rows(incremental.load_state(daily.limit(0), spark.createDataFrame([], issues))) == [
        ("daily", 0, [], None), ("forecast", 0, [], None)]


LANDED = [
    ("raw/meteo/DIA/base=0076/year=2019/data.json.gz", dt.datetime(2021, 2, 1, tzinfo=UTC)),
    ("raw/meteo/DIA/base=0076/year=2018/data.json.gz", dt.datetime(2021, 1, 31, 23, 59, tzinfo=UTC)),
    ("raw/meteo/DIA/base=0076/year=2017.txt.gz", dt.datetime(2021, 2, 1, tzinfo=UTC)),
    ("raw/meteo/DIA/base=0076/year=2021/data.json.gz", dt.datetime(2021, 2, 1, 3, tzinfo=UTC)),
    ("raw/meteo/PREDICCION/elaborado=2021-01-31T07:00:00/provincia=01/01001.xml.gz", dt.datetime(2021, 2, 1, tzinfo=UTC)),
    ("raw/meteo/README", dt.datetime(2021, 2, 1, tzinfo=UTC)),
]


def landed(spark):
    return spark.createDataFrame([(p, 7, m) for p, m in LANDED], "path string, length long, modified timestamp")


def test_file_inventory_reads_every_kind_of_path(spark):
    assert {r.path: tuple(r)[1:] for r in incremental.file_inventory(landed(spark)).collect()} == {
        LANDED[0][0]: ("DIA", "data", "0076", 2019, None, None, None, 7),
        LANDED[1][0]: ("DIA", "data", "0076", 2018, None, None, None, 7),
        LANDED[2][0]: ("DIA", "marker", "0076", 2017, None, None, None, 7),
        LANDED[3][0]: ("DIA", "data", "0076", 2021, None, None, None, 7),
        LANDED[4][0]: ("PREDICCION", "document", None, None, "2021-01-31T07:00:00", "01", "01001", 7),
        LANDED[5][0]: ("README", "other", None, None, None, None, None, 7),
    }


def test_only_data_files_of_this_run_are_changes(spark):
    changed = incremental.changed_partitions(landed(spark), dt.datetime(2021, 2, 1, tzinfo=UTC))
    assert rows(changed) == [("DIA", "0076", 2019), ("DIA", "0076", 2021)]


def test_missing_years_are_those_without_file_or_marker_and_the_open_ones(spark):
    ids = spark.createDataFrame([("0076",), ("0076",), (None,), ("76",)], "base string")
    gaps = incremental.missing_station_years(ids, landed(spark), AS_OF)
    got = {(r.feed, r.base, r.year) for r in gaps.collect()}
    years = set(range(1972, 2022))
    assert gaps.count() == len(got)
    assert {y for f, b, y in got if (f, b) == ("DIA", "0076")} == years - {2017, 2018, 2019}
    assert {y for f, b, y in got if (f, b) == ("MES", "0076")} == years
    assert {y for f, b, y in got if b == "76" and f == "DIA"} == years


def test_requests_cover_every_gap_once(spark):
    gaps = [("DIA", "A", y) for y in (1972, 1975, 1976, 2019)] + [("DIA", "B", 1973), ("DIA", "B", 1978)]
    gaps += [("MES", "A", 1972), ("MES", "A", 1973)]
    plan = incremental.plan_history_requests(spark.createDataFrame(gaps, "feed string, base string, year int"), AS_OF)
    # 1972 to 1976 and 1976 to 1980 would hold two leap years each
    assert rows(plan) == [("DIA", "A", 1972, 1975), ("DIA", "A", 1976, 1979), ("DIA", "A", 2019, 2021),
                          ("DIA", "B", 1973, 1977), ("DIA", "B", 1978, 1982),
                          ("MES", "A", 1972, 1972), ("MES", "A", 1973, 1973)]


def test_batch_keys_are_updates_or_inserts(spark):
    key = "base string, fecha date"
    stored = spark.createDataFrame([("A", dt.date(2020, 1, 1)), ("A", dt.date(2020, 1, 2))], key)
    batch = spark.createDataFrame([("A", dt.date(2020, 1, 2)), ("B", dt.date(2020, 1, 2))], key)
    assert rows(merge.batch_changes(batch, stored, ["base", "fecha"])) == [
        ("A", dt.date(2020, 1, 2), "update"), ("B", dt.date(2020, 1, 2), "insert")]


def provinces(spark):
    return spark.createDataFrame([("15", "A CORUÑA", ["CORUÑA", "LA CORUÑA"]), ("28", "MADRID", None)],
                                 "code string, name string, aliases array<string>")


def inventory(spark, *stations):
    """Inventory rows from (id, province) pairs, all else equal."""
    return spark.createDataFrame([(i, p, "X", None, "400000N", "030000W", "10") for i, p in stations], sc.STATION_RAW)


def test_province_names_are_renamed_only_on_an_exact_match(spark):
    raw = inventory(spark, ("1", " LA CORUÑA "), ("2", "la coruña"), ("3", "MADRID"), ("4", "Atlantis "), ("5", None))
    assert dict(rows(st.canonical_province_names(raw, provinces(spark)))) == {
        " LA CORUÑA ": "A CORUÑA", "la coruña": "la coruña", "MADRID": "MADRID", "Atlantis ": "Atlantis"}


def test_unknown_names_keep_their_spelling_and_count_stations(spark):
    raw = inventory(spark, ("1", "Atlantis "), ("1", "Atlantis "), ("2", "Atlantis "), ("3", None), ("4", "la coruña"))
    assert rows(st.unknown_province_names(raw, provinces(spark))) == [("Atlantis ", 2), (None, 1)]


def test_violations_name_the_rule_and_the_key(spark):
    raw = inventory(spark, ("1", "MADRID"), ("1", "A CORUÑA"), ("2", "Atlantis"), ("3", "MADRID"), ("3", "MADRID"))
    stations, quarantine = st.clean_stations(raw, provinces(spark))
    seen = spark.createDataFrame([("1",), ("2",), ("2",), ("3",)], "base string")
    towns = spark.createDataFrame([("28079",), ("2807",), ("2807",), ("28o79",)], "municipio string")
    found = merge.constraint_violations(stations, quarantine, raw, seen, seen.where("base = '2'").limit(1), towns)
    assert rows(found) == [
        ("daily", "unknown_station", "2", 2), ("forecast", "bad_municipality", "2807", 2),
        ("forecast", "bad_municipality", "28o79", 1), ("monthly", "unknown_station", "2", 1),
        ("stations", "duplicate_key", "1", 2), ("stations", "unknown_province", "2", 1)]
