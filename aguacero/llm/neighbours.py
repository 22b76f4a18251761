"""Nearest vectors by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a Hadamard transform) turns
a unit vector, and its nearest signed axis is its bucket. Near vectors often
share a bucket, so each query looks into the buckets of its nearest axes in
several tables and ranks what it finds by exact distance.

The vectors are dealt into shards and the queries into blocks; every block
visits every shard once. What a task holds is one shard and one block, whatever
the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Walsh-Hadamard transform of the rows of ``x``; their length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def rotations(vectors: np.ndarray, tables: int, seed: int = 0):
    """For each table, the unit vectors of ``vectors`` turned by its own pseudo-rotation."""
    d = vectors.shape[1]
    unit = np.zeros((len(vectors), 1 << max(0, d - 1).bit_length()), np.float32)
    with np.errstate(over="ignore"):
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    unit[:, :d] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), (tables, 3, unit.shape[1]))
    for rounds in signs:
        turned = unit
        for s in rounds:
            turned = hadamard(turned * s)
        yield turned


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, tables: int, probes: int, enough: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest found of each query in one shard, as (query_id, vec_id, distance).

    Rows of one id are one candidate, at the distance of the nearest of them.
    A query that finds fewer than ``enough`` looks into the next-nearest axes as
    well, up to all of them, so a small shard is searched whole.
    """
    members, order = [], []
    for turned, asked in zip(rotations(vectors, tables), rotations(queries, tables), strict=True):
        axis = np.abs(turned).argmax(1)
        bucket = 2 * axis + (turned[np.arange(len(axis)), axis] > 0)
        by_bucket = np.argsort(bucket, kind="stable")
        members.append(np.split(by_bucket, np.cumsum(np.bincount(bucket, minlength=2 * turned.shape[1]))[:-1]))
        order.append(np.argsort(-np.stack([-asked, asked], 2).reshape(len(asked), -1), 1, kind="stable"))
    found = []
    for q, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        width = probes
        while True:
            near = np.unique(np.concatenate([t[b] for t, o in zip(members, order, strict=True) for b in o[q, :width]]))
            near = near[ids[near] != query_id]
            if len(np.unique(ids[near])) >= enough or width >= order[0].shape[1]:
                break
            width *= 2
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        by_id = np.lexsort((distance, ids[near]))
        first = by_id[np.unique(ids[near][by_id], return_index=True)[1]]
        near, distance = near[first], distance[first]
        if len(near) > k:
            kept = distance <= np.partition(distance, k - 1)[k - 1]
            near, distance = near[kept], distance[kept]
        best = np.lexsort((ids[near], distance))[:k]
        found += [(int(query_id), int(ids[near[i]]), float(distance[i])) for i in best]
    return found


def nearest(vectors: DataFrame, is_query: str, k: int = 10, tables: int = 16, probes: int = 6,
            enough: int = 500, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors found of each query: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is the SQL condition
    that marks the queries among them; each looks into the ``probes`` nearest of
    the buckets of every table, and into more while it has fewer than ``enough``
    candidates in a shard. ``score`` is the Euclidean distance of the
    original vectors in double precision; ties go to the smaller vec_id. Vectors
    that are null, empty, zero, or hold null or non-finite components take no
    part, nor do rows without an id. Vectors of different length are never
    compared. An id that comes twice counts once, at its nearest row.
    """
    sound = (vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) vector",
                                f"coalesce({is_query}, false) asks")
             .where("vec_id is not null and exists(vector, x -> x <> 0) and "
                    "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    n, asking = sound.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-asking // block_rows) or 1
    dealt = sound.withColumn("at", F.xxhash64("vec_id"))
    grid = (dealt.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod("at", F.lit(shards)).alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .union(dealt.where("asks").select(
                "vec_id", "vector", "asks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))),
                F.pmod(F.shiftright("at", 20), F.lit(blocks)).cast("int"))))

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        ids = group["vec_id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = []
        if asks.any() and not asks.all():
            found = search_shard(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k, tables, probes, max(k, enough))
        query_id, vec_id, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = (grid.groupBy("shard", "block", F.size("vector").alias("length")).applyInArrow(search, FOUND)
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
