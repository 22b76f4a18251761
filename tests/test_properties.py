"""Properties: the latest forecast ignores row order and partitioning; upserts are idempotent.

Forecast rows are generated by Hypothesis for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aguacero import schemas as sc
from aguacero.operators import forecast, merge

ISSUES = [dt.datetime(2027, 1, 1, 7), dt.datetime(2027, 1, 1, 19), dt.datetime(2027, 1, 2, 7)]
rows_strategy = st.lists(
    st.tuples(st.sampled_from(ISSUES), st.sampled_from(["28001", "28002", "01004"]),
              st.sampled_from([dt.date(2027, 1, 2), dt.date(2027, 1, 3)]),
              st.one_of(st.none(), st.integers(-5, 40)), st.one_of(st.none(), st.integers(0, 100))),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1], r[2]))


def frame(spark, rows, parts):
    full = []
    for e, m, f, tmax, prob in rows:
        rec = {c: None for c in sc.FORECAST_COLUMNS}
        rec.update(elaborado=e, municipio=m, fecha=f, temperatura_maxima=tmax, prob_precipitacion=prob)
        full.append(tuple(rec[c] for c in sc.FORECAST_COLUMNS))
    return spark.createDataFrame(full, sc.FORECAST).repartition(parts)


def brute_force(rows):
    out = {}
    for m, f in {(r[1], r[2]) for r in rows}:
        group = sorted((r for r in rows if (r[1], r[2]) == (m, f)), key=lambda r: r[0])
        tmax = [r[3] for r in group if r[3] is not None]
        prob = [r[4] for r in group if r[4] is not None]
        out[(m, f)] = (tmax[-1] if tmax else None, prob[-1] if prob else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_latest_forecast_matches_brute_force(spark, rows, parts):
    got = {(r.municipio, r.fecha): (r.temperatura_maxima, r.prob_precipitacion)
           for r in forecast.latest_forecast(frame(spark, rows, parts)).collect()}
    assert got == brute_force(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, batch=rows_strategy)
def test_upsert_is_idempotent(spark, rows, batch):
    key = sc.FORECAST_KEY
    stored, b = frame(spark, rows, 2), frame(spark, batch, 3)
    once = merge.upsert(stored, b, key)
    twice = merge.upsert(once, b, key)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
