"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant is one self-contained query over the tables registered as views
under their own names. The tests run them in DuckDB and compare the Spark jobs
with them; they are a second, independent statement of the same rules, not
part of the Spark execution path.
"""

from __future__ import annotations

from aguacero import schemas as sc

NUM = r"'^-?[0-9]+(\.[0-9]+)?$'"
WHOLE = r"'^-?[0-9]+(\.0+)?$'"


def _comma(x: str) -> str:
    return f"replace(replace(trim({x}), '.', ''), ',', '.')"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {NUM}) THEN CAST({expr} AS DOUBLE) END"


def _whole(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {WHOLE}) "
            f"THEN TRY_CAST(regexp_replace({expr}, '\\.0+$', '') AS INTEGER) END")


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}) <> '')"


def _hour(x: str) -> str:
    h = f"replace(trim({x}), ':', '.')"
    return f"CASE WHEN lower(trim({x})) = 'varias' THEN -1.0 ELSE {_num(h)} END"


def _daily_measures() -> str:
    cols = [f"{_whole(_comma('dir'))} AS dir"]
    cols += [f"{_hour(c)} AS {c}" for c in sc.DAILY_HOURS]
    cols.append(f"CASE WHEN trim(prec) = 'Ip' THEN 0.09 WHEN trim(prec) = 'Acum' THEN NULL "
                f"ELSE {_num(_comma('prec'))} END AS prec")
    cols += [f"{_num(_comma(c))} AS {c}" for c in sc.DAILY_PLAIN]
    return ",\n    ".join(cols)


def _order_desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


DAILY_MEASURE_LIST = ", ".join(sc.DAILY_MEASURES)

# reload years of the daily table for a run on 2027-01-10 (open years 2026 and 2027)
_DAILY_RELOAD = """
daily_reload AS (
  SELECT y AS year FROM range(1972, 2028) t(y)
  WHERE y NOT IN (SELECT DISTINCT year(fecha) FROM daily_loaded)
  UNION SELECT 2026 UNION SELECT 2027
)"""

def _daily_rows_cte(name: str, reload_years_only: bool) -> str:
    years = "TRY_CAST(year AS INTEGER) IN (SELECT year FROM daily_reload)\n    AND " if reload_years_only else ""
    return f"""
{name} AS (
  SELECT base, CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) AS fecha,
    {_daily_measures()},
    landed_at
  FROM daily_raw
  WHERE {years}base IS NOT NULL
    AND regexp_matches(fecha, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL
    AND ({' OR '.join(_present(c) for c in sc.DAILY_MEASURES)})
)"""


_DAILY_ROWS = _daily_rows_cte("daily_rows", True)

_DAILY_BATCH = f"""
daily_batch AS (
  SELECT base, fecha, {DAILY_MEASURE_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY base, fecha
      ORDER BY landed_at DESC, {_order_desc(sc.DAILY_MEASURES)}) AS rn
    FROM daily_rows) WHERE rn = 1
)"""

_DAILY = f"""
daily AS (
  SELECT base, fecha, {DAILY_MEASURE_LIST} FROM daily_loaded s
  WHERE NOT EXISTS (SELECT 1 FROM daily_batch b WHERE b.base = s.base AND b.fecha = s.fecha)
  UNION ALL
  SELECT base, fecha, {DAILY_MEASURE_LIST} FROM daily_batch
)"""

DAILY_CTES = ",".join([_DAILY_RELOAD, _DAILY_ROWS, _DAILY_BATCH, _DAILY])

_STATION_FIELDS = ["provincia", "nombre", "indsinop", "latitud", "longitud", "altitud"]


def _norm(x: str) -> str:
    return f"trim(split_part(translate(upper(trim({x})), 'ÁÉÍÓÚ', 'AEIOU'), '/', 1))"


def _dms(x: str) -> str:
    pat = "'^([0-9]{2})([0-9]{2})([0-9]{2})([NSEW])$'"
    v = (f"(CAST(regexp_extract({x}, {pat}, 1) AS DOUBLE) + CAST(regexp_extract({x}, {pat}, 2) AS DOUBLE) / 60.0"
         f" + CAST(regexp_extract({x}, {pat}, 3) AS DOUBLE) / 3600.0)")
    return (f"CASE WHEN regexp_matches({x}, {pat}) THEN "
            f"CASE WHEN regexp_extract({x}, {pat}, 4) IN ('S', 'W') THEN -{v} ELSE {v} END END")


STATION_CTES = f"""
lookup AS (
  SELECT DISTINCT {_norm('s')} AS norm_name, code
  FROM (SELECT code, unnest(list_concat([name], aliases)) AS s FROM provinces)
),
inv AS (
  SELECT i.*, l.code FROM station_inventory i
  LEFT JOIN lookup l ON l.norm_name = {_norm('i.provincia')}
  WHERE i.indicativo IS NOT NULL AND ({' OR '.join(_present('i.' + c) for c in _STATION_FIELDS)})
),
station_rows AS (
  SELECT DISTINCT indicativo AS id, code AS provincia, nombre, indsinop,
    {_dms('latitud')} AS latitud, {_dms('longitud')} AS longitud,
    {_num('trim(altitud)')} AS altitud
  FROM inv WHERE code IS NOT NULL
),
stations AS (
  SELECT id, provincia, nombre, indsinop, latitud, longitud, altitud FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      {_order_desc(['provincia', 'nombre', 'indsinop', 'latitud', 'longitud', 'altitud'])}) AS rn
    FROM station_rows) WHERE rn = 1
)"""


def _monthly_measure(c: str) -> str:
    if c in sc.MONTHLY_INT:
        return f"{_whole('trim(' + c + ')')} AS {c}"
    return f"{_num('trim(' + c + ')')} AS {c}"


MONTHLY_MEASURE_LIST = ", ".join(sc.MONTHLY_MEASURES)
_MONTH_PAT = "'^([0-9]{4})-([0-9]{1,2})$'"

MONTHLY_CTES = f"""
monthly_rows AS (
  SELECT base,
    make_date(CAST(regexp_extract(fecha, {_MONTH_PAT}, 1) AS INTEGER),
              CAST(regexp_extract(fecha, {_MONTH_PAT}, 2) AS INTEGER), 1) AS fecha,
    {", ".join(_monthly_measure(c) for c in sc.MONTHLY_MEASURES)},
    landed_at
  FROM monthly_raw
  WHERE base IS NOT NULL AND TRY_CAST(year AS INTEGER) BETWEEN 1972 AND 2027
    AND regexp_matches(fecha, {_MONTH_PAT})
    AND CAST(regexp_extract(fecha, {_MONTH_PAT}, 2) AS INTEGER) BETWEEN 1 AND 12
    AND ({' OR '.join(_present(c) for c in sc.MONTHLY_MEASURES)})
),
monthly AS (
  SELECT base, fecha, {MONTHLY_MEASURE_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY base, fecha
      ORDER BY landed_at DESC, {_order_desc(sc.MONTHLY_MEASURES)}) AS rn
    FROM monthly_rows) WHERE rn = 1
)"""


def _fc_text(c: str) -> str:
    return f"CASE WHEN trim({c}) <> 'nodato' THEN trim({c}) END"


def _fc_measure(c: str, t) -> str:
    s = _fc_text(c)
    if c in sc.FORECAST_WIND:
        return f"round(({_num(s)}) * 10 / 36, 4) AS {c}"
    if t.typeName() == "integer":
        return f"{_whole(s)} AS {c}"
    return f"{_num(s)} AS {c}"


FORECAST_MEASURE_LIST = ", ".join(sc.FORECAST_MEASURES)

FORECAST_CTES = f"""
cutoff AS (
  SELECT CAST(CAST(max(elaborado) AS DATE) - INTERVAL 10 DAY AS TIMESTAMP) AS t FROM forecast_loaded
),
fc_rows AS (
  SELECT CAST(strptime(elaborado, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS elaborado,
    CAST(fecha AS DATE) AS fecha, municipio,
    {", ".join(_fc_measure(c, t) for c, t in sc.FORECAST_MEASURE_TYPES)}
  FROM forecast_raw
  WHERE municipio IS NOT NULL AND fecha IS NOT NULL
    AND ({' OR '.join(f'({_fc_text(c)}) IS NOT NULL' for c in sc.FORECAST_MEASURES)})
    AND ((SELECT t FROM cutoff) IS NULL
      OR CAST(strptime(elaborado, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) > (SELECT t FROM cutoff))
),
fc_batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY elaborado, fecha, municipio
      ORDER BY {_order_desc(sc.FORECAST_MEASURES)}) AS rn FROM fc_rows) WHERE rn = 1
),
fc AS (
  SELECT elaborado, fecha, municipio, {FORECAST_MEASURE_LIST} FROM forecast_loaded
  UNION ALL
  SELECT b.elaborado, b.fecha, b.municipio, {", ".join('b.' + c for c in sc.FORECAST_MEASURES)}
  FROM fc_batch b
  WHERE NOT EXISTS (SELECT 1 FROM forecast_loaded s
    WHERE s.elaborado = b.elaborado AND s.fecha = b.fecha AND s.municipio = b.municipio)
)"""

LATEST_CTE = f"""
latest AS (
  SELECT substr(municipio, 1, 2) AS provincia, municipio, fecha,
    {", ".join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN elaborado END) AS {c}" for c in sc.FORECAST_MEASURES)}
  FROM fc GROUP BY municipio, fecha
)"""

PROVINCE_FORECAST_CTE = """
pforecast AS (
  SELECT provincia, fecha,
    avg(prob_precipitacion) AS prob_precipitacion, avg(viento_velocidad) AS viento_velocidad,
    max(temperatura_maxima) AS temperatura_maxima, min(temperatura_minima) AS temperatura_minima,
    max(humedad_relativa_maxima) AS humedad_relativa_maxima,
    min(humedad_relativa_minima) AS humedad_relativa_minima,
    max(sens_termica_maxima) AS sens_termica_maxima, min(sens_termica_minima) AS sens_termica_minima,
    max(racha_max) AS racha_max, max(uv_max) AS uv_max, max(cota_nieve_prov) AS cota_nieve_prov
  FROM latest GROUP BY provincia, fecha
)"""

PROVINCE_DAILY_CTES = """
pds AS (
  SELECT s.provincia, d.fecha,
    avg(d.prec) AS prec, avg(d.tmed) AS tmed, avg(d.velmedia) AS velmedia,
    max(d.presmax) AS presmax, max(d.racha) AS racha, max(d.sol) AS sol, max(d.tmax) AS tmax,
    min(d.presmin) AS presmin, min(d.tmin) AS tmin
  FROM daily d JOIN stations s ON s.id = d.base GROUP BY s.provincia, d.fecha
),
pms AS (
  SELECT s.provincia, m.fecha, avg(m.e) AS e, avg(m.hr) AS hr, avg(m.q_mar) AS q_mar
  FROM monthly m JOIN stations s ON s.id = m.base GROUP BY s.provincia, m.fecha
),
pdaily AS (
  SELECT d.provincia, d.fecha, m.e, m.hr, d.prec, d.presmax, d.presmin, m.q_mar, d.racha, d.sol,
    d.tmax, d.tmed, d.tmin, d.velmedia
  FROM pds d LEFT JOIN pms m ON m.provincia = d.provincia AND m.fecha = date_trunc('month', d.fecha)
)"""

PROVINCE_WEEKLY_CTE = """
pweekly AS (
  SELECT provincia, CAST(isoyear(fecha) AS INTEGER) AS anio, CAST(weekofyear(fecha) AS INTEGER) AS semana,
    CAST(date_trunc('week', fecha) AS DATE) AS lunes,
    avg(e) AS e, avg(hr) AS hr, avg(prec) AS prec, max(presmax) AS presmax, min(presmin) AS presmin,
    avg(q_mar) AS q_mar, max(racha) AS racha, avg(sol) AS sol, max(tmax) AS tmax, avg(tmed) AS tmed,
    min(tmin) AS tmin, avg(velmedia) AS velmedia,
    stddev_pop(tmed) AS tmed_desviacion, stddev_pop(tmax) AS tmax_desviacion,
    stddev_pop(tmin) AS tmin_desviacion
  FROM pdaily GROUP BY provincia, isoyear(fecha), weekofyear(fecha), date_trunc('week', fecha)
)"""

_OBS = ",".join([DAILY_CTES, STATION_CTES, MONTHLY_CTES, PROVINCE_DAILY_CTES])

LOAD_STATIONS_SQL = f"WITH {STATION_CTES}\nSELECT * FROM stations"
LOAD_DAILY_OBSERVATIONS_SQL = f"WITH {DAILY_CTES}\nSELECT * FROM daily"
LOAD_MONTHLY_OBSERVATIONS_SQL = f"WITH {MONTHLY_CTES}\nSELECT * FROM monthly"
LOAD_FORECASTS_SQL = f"WITH {FORECAST_CTES}\nSELECT * FROM fc"
LATEST_FORECAST_SQL = f"WITH {FORECAST_CTES},{LATEST_CTE}\nSELECT * FROM latest"
PROVINCE_FORECAST_SQL = f"WITH {FORECAST_CTES},{LATEST_CTE},{PROVINCE_FORECAST_CTE}\nSELECT * FROM pforecast"
PROVINCE_OUTLOOK_SQL = f"""WITH {FORECAST_CTES},{LATEST_CTE},{PROVINCE_FORECAST_CTE}
SELECT provincia,
  avg(prob_precipitacion) AS prob_precipitacion, avg(viento_velocidad) AS viento_velocidad,
  max(temperatura_maxima) AS temperatura_maxima, min(temperatura_minima) AS temperatura_minima,
  max(humedad_relativa_maxima) AS humedad_relativa_maxima,
  min(humedad_relativa_minima) AS humedad_relativa_minima,
  max(sens_termica_maxima) AS sens_termica_maxima, min(sens_termica_minima) AS sens_termica_minima,
  max(racha_max) AS racha_max, max(uv_max) AS uv_max, max(cota_nieve_prov) AS cota_nieve_prov,
  stddev_pop(temperatura_minima) AS tmin_desviacion
FROM pforecast WHERE fecha >= DATE '2026-12-28' AND fecha < DATE '2026-12-28' + INTERVAL 7 DAY
GROUP BY provincia"""
PROVINCE_DAILY_STATS_SQL = f"WITH {_OBS}\nSELECT * FROM pds"
PROVINCE_MONTHLY_STATS_SQL = f"WITH {_OBS}\nSELECT * FROM pms"
PROVINCE_DAILY_SQL = f"WITH {_OBS}\nSELECT * FROM pdaily"
PROVINCE_WEEKLY_SQL = f"WITH {_OBS},{PROVINCE_WEEKLY_CTE}\nSELECT * FROM pweekly"

# --- climate analytics ----------------------------------------------------

STATION_COVERAGE_SQL = f"""WITH {DAILY_CTES}
SELECT base, CAST(year(fecha) AS INTEGER) AS year, count(*) AS days, count(tmax) AS tmax_days,
  count(prec) AS prec_days,
  count(*) / datediff('day', make_date(year(fecha), 1, 1), make_date(year(fecha) + 1, 1, 1)) AS share
FROM daily GROUP BY base, year(fecha)"""

MONTHLY_DAILY_RAIN_CHECK_SQL = f"""WITH {DAILY_CTES},{MONTHLY_CTES},
sums AS (
  SELECT base, CAST(date_trunc('month', fecha) AS DATE) AS fecha, sum(prec) AS daily_sum, count(*) AS days
  FROM daily WHERE prec IS NOT NULL GROUP BY base, date_trunc('month', fecha)
)
SELECT m.base, m.fecha, m.p_mes, s.daily_sum, s.days, m.p_mes - s.daily_sum AS diff
FROM monthly m JOIN sums s ON s.base = m.base AND s.fecha = m.fecha
WHERE m.p_mes IS NOT NULL"""

HEAT_WAVE_RUNS_SQL = f"""WITH {DAILY_CTES},
hot AS (
  SELECT base, fecha, tmax,
    datediff('day', DATE '1970-01-01', fecha) - row_number() OVER (PARTITION BY base ORDER BY fecha) AS g
  FROM daily WHERE tmax >= 32.0
)
SELECT base, min(fecha) AS first_day, max(fecha) AS last_day, CAST(count(*) AS INTEGER) AS days,
  max(tmax) AS peak_tmax
FROM hot GROUP BY base, g HAVING count(*) >= 3"""

DRY_SPELLS_SQL = f"""WITH {DAILY_CTES},
dry AS (
  SELECT base, year(fecha) AS year, fecha,
    datediff('day', DATE '1970-01-01', fecha)
      - row_number() OVER (PARTITION BY base, year(fecha) ORDER BY fecha) AS g
  FROM daily WHERE prec = 0
),
spells AS (SELECT base, year, g, count(*) AS n, min(fecha) AS start FROM dry GROUP BY base, year, g)
SELECT base, CAST(year AS INTEGER) AS year, CAST(n AS INTEGER) AS longest, start AS first_day FROM (
  SELECT *, row_number() OVER (PARTITION BY base, year ORDER BY n DESC, start) AS rn FROM spells
) WHERE rn = 1"""

DAILY_CLIMATOLOGY_SQL = f"""WITH {DAILY_CTES}
SELECT base, CAST(month(fecha) AS INTEGER) AS month, CAST(day(fecha) AS INTEGER) AS day,
  avg(tmax) AS tmax_mean, avg(tmin) AS tmin_mean, avg(tmed) AS tmed_mean, count(*) AS years
FROM daily GROUP BY base, month(fecha), day(fecha)"""

TEMPERATURE_ANOMALY_SQL = f"""WITH {_OBS}
SELECT provincia, fecha, tmed, normal, tmed - normal AS anomaly FROM (
  SELECT provincia, fecha, tmed,
    avg(tmed) OVER (PARTITION BY provincia, month(fecha), day(fecha)) AS normal
  FROM pdaily WHERE tmed IS NOT NULL)"""

PROVINCE_RECORDS_SQL = f"""WITH {_OBS},
ext AS (
  SELECT provincia, max(tmax) AS max_tmax, min(tmin) AS min_tmin FROM pdaily
  WHERE tmax IS NOT NULL OR tmin IS NOT NULL GROUP BY provincia
)
SELECT e.provincia, e.max_tmax,
  (SELECT min(p.fecha) FROM pdaily p WHERE p.provincia = e.provincia AND p.tmax = e.max_tmax) AS max_tmax_fecha,
  e.min_tmin,
  (SELECT min(p.fecha) FROM pdaily p WHERE p.provincia = e.provincia AND p.tmin = e.min_tmin) AS min_tmin_fecha
FROM ext e"""

LATEST_OBSERVATION_SQL = f"""WITH {DAILY_CTES}
SELECT base, fecha, tmax, tmin, tmed, prec, CAST(DATE '2027-01-10' - fecha AS INTEGER) AS age_days FROM (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY fecha DESC) AS rn FROM daily
  WHERE {' OR '.join(f'{c} IS NOT NULL' for c in sc.DAILY_MEASURES)}
) WHERE rn = 1"""

ROLLING_7DAY_RAIN_SQL = f"""WITH {DAILY_CTES}
SELECT base, fecha, sum(prec) OVER w AS prec_7d, CAST(count(prec) OVER w AS INTEGER) AS days_7d
FROM daily
WINDOW w AS (PARTITION BY base ORDER BY fecha RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

STATION_NEIGHBOURS_SQL = f"""WITH {STATION_CTES},
located AS (SELECT id, radians(latitud) AS la, radians(longitud) AS lo FROM stations
            WHERE latitud IS NOT NULL AND longitud IS NOT NULL),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
      + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
  FROM located a JOIN located b ON a.id < b.id
)
SELECT * FROM pairs WHERE distance_km <= 25.0"""

# --- feed quality ---------------------------------------------------------

_ALL_DAILY_ROWS = _daily_rows_cte("all_daily_rows", False)

DAILY_VERSIONS_SQL = f"""WITH {_ALL_DAILY_ROWS},
v AS (SELECT DISTINCT base, fecha, {DAILY_MEASURE_LIST}, landed_at FROM all_daily_rows),
g AS (
  SELECT base, fecha, count(*) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    {", ".join(f"count(DISTINCT coalesce(CAST({c} AS VARCHAR), '<null>')) AS n_{c}" for c in sc.DAILY_MEASURES)}
  FROM v GROUP BY base, fecha HAVING count(*) > 1
)
SELECT base, fecha, versions, first_landed, last_landed,
  list_filter([{", ".join(f"CASE WHEN n_{c} > 1 THEN '{c}' END" for c in sorted(sc.DAILY_MEASURES))}],
              lambda x: x IS NOT NULL) AS changed
FROM g"""


def _bad_number(c: str) -> str:
    ok = f"({_num(_comma(c))}) IS NOT NULL"
    if c == "prec":
        ok = f"({ok} OR trim(prec) IN ('Ip', 'Acum'))"
    return f"CAST(({_present(c)} AND NOT coalesce({ok}, false)) AS BIGINT)"


_QUALITY_NUMERIC = ["dir", "prec", "presmax", "presmin", "racha", "sol", "tmax", "tmed", "tmin", "velmedia"]

DAILY_QUALITY_REPORT_SQL = f"""WITH
counted AS (SELECT *, count(*) AS n FROM daily_raw GROUP BY ALL),
flagged AS (
  SELECT *, fecha IS NOT NULL AND landed_at < max(landed_at) OVER (PARTITION BY base, fecha) AS sup,
    regexp_matches(fecha, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL
      AS dated
  FROM counted
)
SELECT base, TRY_CAST(year AS INTEGER) AS year, sum(n) AS rows, sum(n - 1) AS copies,
  CAST(sum(CAST(coalesce(sup, false) AS BIGINT)) AS BIGINT) AS superseded,
  sum(CASE WHEN coalesce(dated, false) THEN 0 ELSE n END) AS no_date,
  sum(CASE WHEN coalesce(dated, false) AND NOT ({' OR '.join(_present(c) for c in sc.DAILY_MEASURES)})
      THEN n ELSE 0 END) AS no_measure,
  sum(CASE WHEN prec = 'Ip' THEN n ELSE 0 END) AS trace,
  sum(CASE WHEN prec = 'Acum' THEN n ELSE 0 END) AS accumulated,
  sum(n * ({' + '.join(f"CAST(coalesce(lower({c}) = 'varias', false) AS BIGINT)" for c in sc.DAILY_HOURS)}))
    AS several,
  sum(n * ({' + '.join(_bad_number(c) for c in _QUALITY_NUMERIC)})) AS bad_numbers
FROM flagged GROUP BY base, TRY_CAST(year AS INTEGER)"""

STAMP_PROVENANCE_SQL = """
SELECT feed, base, year, landed_at, source_url, count(*) AS rows FROM (
  SELECT 'DIA' AS feed, base, TRY_CAST(year AS INTEGER) AS year, landed_at, source_url FROM daily_raw
  UNION ALL
  SELECT 'MES', base, TRY_CAST(year AS INTEGER), landed_at, source_url FROM monthly_raw
) GROUP BY ALL"""

FORECAST_ISSUE_COMPLETENESS_SQL = """
SELECT elaborado, count(DISTINCT municipio) AS present,
  (SELECT count(DISTINCT municipio) FROM forecast_raw) - count(DISTINCT municipio) AS missing,
  count(*) AS rows
FROM forecast_raw GROUP BY elaborado"""

# --- forecast skill -------------------------------------------------------

_VERIFICATION_CTE = """
issue_max AS (
  SELECT elaborado, substr(municipio, 1, 2) AS provincia, fecha, max(temperatura_maxima) AS issue_max
  FROM fc WHERE temperatura_maxima IS NOT NULL GROUP BY ALL
),
by_lead AS (
  SELECT provincia, fecha, CAST(fecha - CAST(elaborado AS DATE) AS INTEGER) AS lead,
    avg(issue_max) AS forecast_tmax, count(*) AS issues
  FROM issue_max GROUP BY ALL
),
verification AS (
  SELECT b.provincia, b.fecha, b.lead, b.forecast_tmax, p.tmax AS observed_tmax,
    b.forecast_tmax - p.tmax AS error, b.issues
  FROM by_lead b JOIN pdaily p ON p.provincia = b.provincia AND p.fecha = b.fecha
  WHERE p.tmax IS NOT NULL
)"""

FORECAST_VERIFICATION_SQL = f"WITH {_OBS},{FORECAST_CTES},{_VERIFICATION_CTE}\nSELECT * FROM verification"

FORECAST_REVISIONS_SQL = f"""WITH {FORECAST_CTES},
r AS (
  SELECT municipio, fecha, elaborado, temperatura_maxima AS t,
    abs(temperatura_maxima - lag(temperatura_maxima) OVER (PARTITION BY municipio, fecha ORDER BY elaborado))
      AS step
  FROM fc WHERE temperatura_maxima IS NOT NULL
)
SELECT municipio, fecha, count(*) AS issues, arg_min(t, elaborado) AS first_value,
  arg_max(t, elaborado) AS last_value, CAST(max(step) AS INTEGER) AS max_step
FROM r GROUP BY municipio, fecha"""

FORECAST_BIAS_CORRECTION_SQL = f"""WITH {_OBS},{FORECAST_CTES},{_VERIFICATION_CTE},
fit AS (
  SELECT provincia, lead, regr_intercept(observed_tmax, forecast_tmax) AS a,
    regr_slope(observed_tmax, forecast_tmax) AS b, count(*) AS n_train
  FROM verification WHERE fecha < DATE '2026-12-01' GROUP BY provincia, lead
  HAVING count(*) >= 3 AND min(forecast_tmax) < max(forecast_tmax)
),
score AS (
  SELECT f.provincia, f.lead, count(*) AS n_test,
    sqrt(avg(pow(v.forecast_tmax - v.observed_tmax, 2))) AS rmse_raw,
    sqrt(avg(pow(f.a + f.b * v.forecast_tmax - v.observed_tmax, 2))) AS rmse_fit
  FROM fit f JOIN verification v ON v.provincia = f.provincia AND v.lead = f.lead
  WHERE v.fecha >= DATE '2026-12-01' GROUP BY f.provincia, f.lead
)
SELECT f.provincia, f.lead, f.a, f.b, f.n_train, coalesce(s.n_test, 0) AS n_test, s.rmse_raw, s.rmse_fit
FROM fit f LEFT JOIN score s ON s.provincia = f.provincia AND s.lead = f.lead"""

# --- completing the record ------------------------------------------------

PROVISIONAL_MONTHS_SQL = f"""WITH {DAILY_CTES},{MONTHLY_CTES}
SELECT base, CAST(date_trunc('month', fecha) AS DATE) AS fecha, count(*) AS days, sum(prec) AS p_mes,
  avg(tmax) AS tm_max, avg(tmed) AS tm_mes, avg(tmin) AS tm_min, min(tmax) AS ti_max, max(tmin) AS ts_min,
  CASE WHEN count(prec) > 0 THEN count(*) FILTER (prec >= 0.1) END AS np_001,
  CASE WHEN count(prec) > 0 THEN count(*) FILTER (prec >= 1) END AS np_010,
  CASE WHEN count(prec) > 0 THEN count(*) FILTER (prec >= 10) END AS np_100,
  CASE WHEN count(prec) > 0 THEN count(*) FILTER (prec >= 30) END AS np_300,
  CASE WHEN count(tmin) > 0 THEN count(*) FILTER (tmin <= 0) END AS nt_00,
  CASE WHEN count(tmax) > 0 THEN count(*) FILTER (tmax >= 30) END AS nt_30
FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM monthly m WHERE m.base = d.base AND m.fecha = date_trunc('month', d.fecha))
GROUP BY base, date_trunc('month', fecha)"""

DROUGHT_INDEX_SQL = f"""WITH {MONTHLY_CTES},
periods AS (
  SELECT c.base, c.fecha, round(c.p_mes + b.p_mes + a.p_mes, 1) AS rain_3m
  FROM monthly c
  JOIN monthly b ON b.base = c.base AND b.fecha = c.fecha - INTERVAL 1 MONTH
  JOIN monthly a ON a.base = c.base AND a.fecha = c.fecha - INTERVAL 2 MONTH
  WHERE c.p_mes + b.p_mes + a.p_mes IS NOT NULL
),
normals AS (
  SELECT base, month(fecha) AS m, avg(rain_3m) AS normal_3m, count(*) AS years,
    CASE WHEN max(rain_3m) > min(rain_3m) THEN stddev_pop(rain_3m) END AS spread
  FROM periods GROUP BY ALL
)
SELECT base, fecha, rain_3m, normal_3m, years, (rain_3m - normal_3m) / spread AS drought_index
FROM periods JOIN normals USING (base) WHERE m = month(fecha)"""

_NEAR_CTES = """
located AS (SELECT id, radians(latitud) AS la, radians(longitud) AS lo FROM stations
            WHERE latitud IS NOT NULL AND longitud IS NOT NULL),
near AS (
  SELECT a.id AS base, b.id AS neighbour FROM located a JOIN located b ON a.id <> b.id
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
    + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) <= 100.0
)"""

FILL_STATION_GAPS_SQL = f"""WITH {DAILY_CTES},{STATION_CTES},{_NEAR_CTES},
seen AS (SELECT base, fecha, tmax FROM daily WHERE tmax IS NOT NULL),
normals AS (SELECT base, month(fecha) AS m, avg(tmax) AS normal FROM seen GROUP BY ALL),
days AS (
  SELECT base, CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS fecha
  FROM seen GROUP BY base
),
gaps AS (SELECT * FROM days ANTI JOIN seen USING (base, fecha))
SELECT g.base, g.fecha, any_value(n.normal) + avg(s.tmax - o.normal) AS estimate, count(*) AS neighbours
FROM gaps g
JOIN normals n ON n.base = g.base AND n.m = month(g.fecha)
JOIN near ON near.base = g.base
JOIN seen s ON s.base = near.neighbour AND s.fecha = g.fecha
JOIN normals o ON o.base = s.base AND o.m = month(s.fecha)
GROUP BY g.base, g.fecha"""

OUTLOOK_ARCHIVE_SQL = f"""WITH {FORECAST_CTES},
issue_days AS (
  SELECT CAST(unnest(generate_series(min(CAST(elaborado AS DATE)), max(CAST(elaborado AS DATE)), INTERVAL 1 DAY))
    AS DATE) AS as_of FROM fc
),
latest AS (
  SELECT as_of, substr(municipio, 1, 2) AS provincia, municipio, fecha,
    {", ".join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN elaborado END) AS {c}" for c in sc.FORECAST_MEASURES)}
  FROM fc JOIN issue_days ON CAST(elaborado AS DATE) <= as_of AND fecha >= as_of AND fecha < as_of + INTERVAL 7 DAY
  GROUP BY as_of, municipio, fecha
),
pforecast AS (
  SELECT as_of, provincia, fecha,
    {", ".join(f"avg({c}) AS {c}" for c in ["prob_precipitacion", "viento_velocidad"])},
    {", ".join(f"max({c}) AS {c}" for c in ["temperatura_maxima", "humedad_relativa_maxima", "sens_termica_maxima",
                                           "racha_max", "uv_max", "cota_nieve_prov"])},
    {", ".join(f"min({c}) AS {c}" for c in ["temperatura_minima", "humedad_relativa_minima", "sens_termica_minima"])}
  FROM latest GROUP BY as_of, provincia, fecha
)
SELECT as_of, provincia,
  avg(prob_precipitacion) AS prob_precipitacion, avg(viento_velocidad) AS viento_velocidad,
  max(temperatura_maxima) AS temperatura_maxima, min(temperatura_minima) AS temperatura_minima,
  max(humedad_relativa_maxima) AS humedad_relativa_maxima,
  min(humedad_relativa_minima) AS humedad_relativa_minima,
  max(sens_termica_maxima) AS sens_termica_maxima, min(sens_termica_minima) AS sens_termica_minima,
  max(racha_max) AS racha_max, max(uv_max) AS uv_max, max(cota_nieve_prov) AS cota_nieve_prov,
  stddev_pop(temperatura_minima) AS tmin_desviacion
FROM pforecast GROUP BY as_of, provincia"""

AUDIT_DAILY_TABLE_SQL = f"""WITH {_ALL_DAILY_ROWS},
counted AS (
  SELECT * FROM all_daily_rows r
  WHERE landed_at = (SELECT max(landed_at) FROM all_daily_rows o WHERE o.base = r.base AND o.fecha = r.fecha)
),
raw_days AS (SELECT DISTINCT base, fecha FROM counted),
fresh AS (SELECT DISTINCT s.base, s.fecha FROM daily_loaded s JOIN counted c ON c.base = s.base AND c.fecha = s.fecha
          WHERE {" AND ".join(f"s.{c} IS NOT DISTINCT FROM c.{c}" for c in sc.DAILY_MEASURES)}),
days AS (
  SELECT coalesce(r.base, s.base) AS base, coalesce(r.fecha, s.fecha) AS fecha, r.base IS NOT NULL AS landed,
    s.base IS NOT NULL AS stored
  FROM raw_days r FULL JOIN (SELECT DISTINCT base, fecha FROM daily_loaded) s ON s.base = r.base AND s.fecha = r.fecha
)
SELECT d.base, CAST(year(d.fecha) AS INTEGER) AS year, count_if(landed) AS raw_days, count_if(stored) AS stored_days,
  count_if(landed AND NOT stored) AS missing, count_if(stored AND NOT landed) AS extra,
  count_if(stored AND landed AND f.base IS NULL) AS stale
FROM days d LEFT JOIN fresh f ON f.base = d.base AND f.fecha = d.fecha GROUP BY d.base, year(d.fecha)"""

PROVINCE_TIMELINE_SQL = f"""WITH {_OBS},{FORECAST_CTES},{LATEST_CTE},{PROVINCE_FORECAST_CTE}
SELECT coalesce(o.provincia, f.provincia) AS provincia, coalesce(o.fecha, f.fecha) AS fecha,
  coalesce(o.tmax, f.temperatura_maxima) AS tmax, coalesce(o.tmin, f.temperatura_minima) AS tmin,
  coalesce(o.velmedia, f.viento_velocidad) AS velmedia, coalesce(o.racha, f.racha_max) AS racha,
  o.prec, f.prob_precipitacion,
  list_filter([CASE WHEN o.racha IS NULL AND f.racha_max IS NOT NULL THEN 'racha' END,
               CASE WHEN o.tmax IS NULL AND f.temperatura_maxima IS NOT NULL THEN 'tmax' END,
               CASE WHEN o.tmin IS NULL AND f.temperatura_minima IS NOT NULL THEN 'tmin' END,
               CASE WHEN o.velmedia IS NULL AND f.viento_velocidad IS NOT NULL THEN 'velmedia' END],
              lambda x: x IS NOT NULL) AS from_forecast
FROM pds o FULL JOIN pforecast f ON f.provincia = o.provincia AND f.fecha = o.fecha"""

RAIN_FORECAST_RELIABILITY_SQL = f"""WITH {_OBS},{FORECAST_CTES},
chances AS (
  SELECT elaborado, substr(municipio, 1, 2) AS provincia, fecha, avg(prob_precipitacion) AS chance
  FROM fc GROUP BY ALL HAVING count(prob_precipitacion) > 0
),
outcomes AS (
  SELECT s.provincia, d.fecha, 100.0 * count_if(d.prec >= 0.1) / count(*) AS outcome
  FROM daily d JOIN stations s ON s.id = d.base WHERE d.prec IS NOT NULL GROUP BY ALL
)
SELECT CAST(c.fecha - CAST(c.elaborado AS DATE) AS INTEGER) AS lead,
  CAST(least(greatest(floor(chance / 10) * 10, 0), 90) AS INTEGER) AS prob_from,
  count(*) AS forecasts, avg(chance) AS mean_prob, avg(outcome) AS rain_pct
FROM chances c JOIN outcomes o ON o.provincia = c.provincia AND o.fecha = c.fecha GROUP BY ALL"""

SUSPECT_TEMPERATURES_SQL = f"""WITH {DAILY_CTES},{STATION_CTES},{_NEAR_CTES},
seen AS (
  SELECT base, fecha, 'tmax' AS measure, tmax AS value FROM daily WHERE tmax IS NOT NULL
  UNION ALL SELECT base, fecha, 'tmed', tmed FROM daily WHERE tmed IS NOT NULL
  UNION ALL SELECT base, fecha, 'tmin', tmin FROM daily WHERE tmin IS NOT NULL
),
normals AS (SELECT base, measure, month(fecha) AS m, avg(value) AS normal FROM seen GROUP BY ALL),
moved AS (SELECT s.*, n.normal FROM seen s JOIN normals n ON n.base = s.base AND n.measure = s.measure AND n.m = month(s.fecha)),
judged AS (
  SELECT s.base, s.fecha, s.measure, s.value, any_value(s.normal) + avg(o.value - o.normal) AS expected, count(*) AS neighbours
  FROM moved s JOIN near ON near.base = s.base
  JOIN moved o ON o.base = near.neighbour AND o.fecha = s.fecha AND o.measure = s.measure GROUP BY ALL
),
usual AS (SELECT base, measure, avg(value - expected) AS mean, stddev_pop(value - expected) AS spread FROM judged GROUP BY ALL)
SELECT j.* FROM judged j JOIN usual u ON u.base = j.base AND u.measure = j.measure
WHERE abs(value - expected - mean) > greatest(4 * spread, 1e-9)"""


def _trend(c: str) -> str:
    return f"""(SELECT sum((x - mx) * (y - my)) / nullif(sum((x - mx) * (x - mx)), 0) * 3652.5 FROM (
    SELECT x, {c} AS y, avg(x) OVER day AS mx, avg({c}) OVER day AS my FROM joined j
    WHERE j.provincia = p.provincia AND {c} IS NOT NULL WINDOW day AS (PARTITION BY base, month(fecha), day(fecha)))) AS {c}_trend"""


TEMPERATURE_TREND_SQL = f"""WITH {DAILY_CTES},{STATION_CTES},
joined AS (SELECT d.*, s.provincia, d.fecha - DATE '2000-01-01' AS x FROM daily d JOIN stations s ON s.id = d.base)
SELECT provincia, {_trend("tmax")}, {_trend("tmed")}, {_trend("tmin")}, days
FROM (SELECT provincia, count(*) AS days FROM joined GROUP BY provincia) p"""
