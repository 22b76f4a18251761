"""Station pairs within a distance, by a grid join on the unit sphere.

Each station becomes a point (x, y, z) on the unit sphere. Two stations at
most ``radius_km`` apart along the surface are at most the chord
``c = 2 sin(radius / 2R)`` apart in space, so with cubic cells of side ``c``
a pair always lies in the same cell or in neighbouring cells (27 in all).
Every station is keyed by its own cell on one side and by its 27 neighbour
cells on the other; an equi-join on the cell finds all candidates, and the
exact haversine distance keeps the true pairs. The grid works the same at the
poles and across the antimeridian, and the candidates per station grow with
local density only, never with the total number of stations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.functions.geo import EARTH_RADIUS_KM, haversine_km

NEIGHBOUR_RADIUS_KM = 25.0
_OFFSETS = [-1, 0, 1]


def _cells(df: DataFrame, side: float) -> DataFrame:
    lat, lon = F.radians("latitud"), F.radians("longitud")
    x = F.cos(lat) * F.cos(lon)
    y = F.cos(lat) * F.sin(lon)
    z = F.sin(lat)
    return df.select(
        "id", "latitud", "longitud",
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"),
    )


def station_neighbours(stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM,
                       radius_earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """(id_a, id_b, distance_km) for every unordered pair at most ``radius_km`` apart, id_a < id_b."""
    located = stations.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()) \
        .select("id", "latitud", "longitud")
    chord = 2.0 * math.sin(min(radius_km / (2.0 * radius_earth_km), math.pi / 2))
    side = max(chord, 1e-9)
    cells = _cells(located, side)
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                        for i in _OFFSETS for j in _OFFSETS for k in _OFFSETS])
    probes = (cells.select(F.col("id").alias("id_b"), F.col("latitud").alias("lat_b"),
                           F.col("longitud").alias("lon_b"), "cx", "cy", "cz",
                           F.explode(offsets).alias("o"))
              .select("id_b", "lat_b", "lon_b", (F.col("cx") + F.col("o.i")).alias("cx"),
                      (F.col("cy") + F.col("o.j")).alias("cy"), (F.col("cz") + F.col("o.k")).alias("cz")))
    home = cells.select(F.col("id").alias("id_a"), F.col("latitud").alias("lat_a"),
                        F.col("longitud").alias("lon_a"), "cx", "cy", "cz")
    pairs = home.join(probes, ["cx", "cy", "cz"], "inner").where(F.col("id_a") < F.col("id_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), radius_earth_km)
    return (pairs.select("id_a", "id_b", dist.alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))
