"""Declared schemas of the raw and curated tables.

Raw tables keep every value as text, exactly as the feed sends it; inference
is never used on them because it would turn station ids such as ``0076`` into
numbers. Curated tables carry the typed columns below.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


# --- stations -------------------------------------------------------------

STATION_RAW_FIELDS = ["indicativo", "provincia", "nombre", "indsinop", "latitud", "longitud", "altitud"]
STATION_RAW = _struct([(c, S) for c in STATION_RAW_FIELDS])

STATIONS = _struct([
    ("id", S), ("provincia", S), ("nombre", S), ("indsinop", S),
    ("latitud", D), ("longitud", D), ("altitud", D),
])

# --- daily observations ---------------------------------------------------

DAILY_HOURS = ["horapresmax", "horapresmin", "horaracha", "horatmax", "horatmin"]
DAILY_PLAIN = ["presmax", "presmin", "racha", "sol", "tmax", "tmed", "tmin", "velmedia"]
# the 15 measures of a daily row, in curated column order
DAILY_MEASURES = ["dir"] + DAILY_HOURS + ["prec"] + DAILY_PLAIN

# record fields of the daily feed, in the order the feed sends them
DAILY_RECORD_FIELDS = [
    "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec", "tmin", "horatmin",
    "tmax", "horatmax", "dir", "velmedia", "racha", "horaracha", "sol", "presmax", "horapresmax",
    "presmin", "horapresmin",
]
DAILY_RAW = _struct([("base", S), ("year", S)] + [(c, S) for c in DAILY_RECORD_FIELDS])

DAILY = _struct(
    [("base", S), ("fecha", T.DateType()), ("dir", I)]
    + [(c, D) for c in DAILY_HOURS] + [("prec", D)] + [(c, D) for c in DAILY_PLAIN]
)
DAILY_COLUMNS = [f.name for f in DAILY.fields]

# --- monthly observations -------------------------------------------------

MONTHLY_INT = [
    "e", "evap", "glo", "hr", "n_cub", "n_des", "n_fog", "n_gra", "n_llu", "n_nie", "n_nub",
    "n_tor", "np_001", "np_010", "np_100", "np_300", "nt_00", "nt_30", "nv_0050", "nv_0100",
    "nv_1000", "nw_55", "nw_91", "p_sol", "w_med", "w_rec",
]
MONTHLY_DOUBLE = [
    "inso", "p_mes", "q_mar", "q_med", "ti_max", "tm_max", "tm_mes", "tm_min", "ts_10", "ts_20",
    "ts_50", "ts_min",
]
# composite "value(day)" fields that the curated table leaves out
MONTHLY_DROPPED = ["p_max", "q_max", "q_min", "ta_max", "ta_min", "w_racha"]
MONTHLY_MEASURES = sorted(MONTHLY_INT + MONTHLY_DOUBLE)
MONTHLY_RECORD_FIELDS = sorted(MONTHLY_INT + MONTHLY_DOUBLE + MONTHLY_DROPPED)

MONTHLY = _struct(
    [("base", S), ("fecha", T.DateType())]
    + [(c, I if c in MONTHLY_INT else D) for c in MONTHLY_MEASURES]
)
MONTHLY_COLUMNS = [f.name for f in MONTHLY.fields]

# --- forecasts ------------------------------------------------------------

FORECAST_MEASURE_TYPES = [
    ("prob_precipitacion", I), ("viento_velocidad", D), ("temperatura_maxima", I),
    ("temperatura_minima", I), ("humedad_relativa_maxima", I), ("humedad_relativa_minima", I),
    ("estado_cielo", I), ("sens_termica_maxima", I), ("sens_termica_minima", I),
    ("racha_max", D), ("uv_max", I), ("cota_nieve_prov", I),
]
FORECAST_MEASURES = [n for n, _ in FORECAST_MEASURE_TYPES]
# wind measures arrive in km/h and are stored in m/s
FORECAST_WIND = ["viento_velocidad", "racha_max"]

# raw forecast row fields, in landing order
FORECAST_RAW_FIELDS = [
    "elaborado", "provincia", "municipio", "fecha", "prob_precipitacion", "cota_nieve_prov",
    "racha_max", "viento_velocidad", "temperatura_maxima", "temperatura_minima",
    "humedad_relativa_maxima", "humedad_relativa_minima", "estado_cielo", "sens_termica_maxima",
    "sens_termica_minima", "uv_max",
]
FORECAST_RAW = _struct([(c, S) for c in FORECAST_RAW_FIELDS])

FORECAST = _struct(
    [("elaborado", T.TimestampNTZType()), ("fecha", T.DateType()), ("municipio", S)]
    + FORECAST_MEASURE_TYPES
)
FORECAST_COLUMNS = [f.name for f in FORECAST.fields]
FORECAST_KEY = ["elaborado", "fecha", "municipio"]
