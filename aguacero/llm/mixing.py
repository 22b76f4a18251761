"""Mixing sources to target weights by a splitting tree over blocks of documents.

1. Every source gets a target in words: its weight's share of the mix, at most
   ``most`` times its own size; what that leaves over goes to the others.
2. The documents of a source fall into blocks in a random, repeatable order. Whole
   blocks are taken until the target is near; within the last block, documents are.
3. A tree deals the taken blocks to output shards: each node splits its blocks
   between its two halves by a draw without replacement, so that the quotas of
   the sources follow the multivariate hypergeometric law and add up exactly.
4. Within its shard, each document has a random place.

Only counts per source and per block are gathered; documents are never sorted as
a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aguacero.session import cut_lineage, join_small

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """``weights`` go to the sources in the order of their names, over and over; a missing source comes last."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5  # words of the mix per word of the corpus
    most: float = 2.0  # times that a source, or a document, may be taken
    block_words: int = 250_000
    shard_blocks: int = 16
    seed: int = 17


def measure(docs: DataFrame, seed: int) -> DataFrame:
    """``row`` (all columns of a document) with its source, its size in words and its random place."""
    sized = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return sized.select("row", F.col("row.source").alias("source"), "size",
                        F.xxhash64("id", "size", F.lit(seed)).alias("place"))


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """``source``, ``source_size``, ``target`` in words and the number of ``blocks`` of every source.

    The level is what a weight of one gets: sources whose weight would take them
    over their limit are filled first, in the order in which they reach it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(mix.weights)))
               .withColumn("limit", mix.most * F.col("source_size"))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (mix.share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"),
                    F.greatest(F.lit(1), F.ceil(F.col("source_size") / mix.block_words)).alias("blocks")))


def in_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's figures and their block; sources are few, so the join is small."""
    named = sources.withColumnRenamed("source", "name")
    return (join_small(rows, named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("block", F.pmod("place", "blocks")))


def taken_blocks(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """How often each block is taken, and which documents of the last one once more.

    All documents of a block are taken ``times``; those up to the place ``upto``,
    and the one at ``extra``, which fills the gap that is left best, once more.
    """
    rows = in_blocks(sizes, sources)
    sums = (rows.groupBy("source", "block")
            .agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
            .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words"))
            .withColumn("room", F.col("target") - F.col("rounds") * F.col("source_size") - F.col("before"))
            .withColumn("times", F.col("rounds") + (F.col("room") >= F.col("words")).cast("int"))
            .withColumn("cut", (F.col("room") > 0) & (F.col("room") < F.col("words"))))
    sums = cut_lineage(sums.select("source", "block", "times", "cut", "room"))
    edge = sums.where("cut").select(F.col("source").alias("name"), F.col("block").alias("edge"), "room")
    block = Window.partitionBy("source", "block")
    inner = (join_small(rows.select("source", "block", "place", "size"), edge,
                        F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("edge")))
             .withColumn("so_far", F.sum("size").over(block.orderBy("place")))
             .withColumn("fits", F.col("so_far") <= F.col("room"))
             .withColumn("gap", F.col("room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("so_far"))).over(block), F.lit(0))))
    # the document that leaves the least of the gap open, or exceeds it least; none if the gap itself is less
    miss = F.abs(F.col("gap") - F.col("size"))
    cuts = inner.groupBy(F.col("source").alias("name"), F.col("block").alias("edge")).agg(
        F.max(F.when(F.col("fits"), F.col("place"))).alias("upto"),
        F.min(F.when(~F.col("fits") & (miss < F.col("gap")), F.struct(miss, "place")))["place"].alias("extra"))
    return (sums.join(cuts, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("edge")), "left")
            .select("source", "block", "times", "upto", "extra"))


def deal_to_shards(blocks: DataFrame, mix: Mix) -> DataFrame:
    """``blocks`` with ``shards``: the output shard of each time that the block is taken.

    Each pass splits all nodes of the tree that hold more than one shard. A node
    with n shards gives the first half of them its share of the blocks, drawn by a
    hash that differs from pass to pass.
    """
    partly = F.coalesce("upto", "extra").isNotNull().cast("int")
    drawn = (blocks.withColumn("time", F.explode(F.expr("sequence(0, 2)"))) if mix.most <= 2 else
             blocks.withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(int(mix.most))))))
    drawn = cut_lineage(drawn.where(F.col("time") < F.col("times") + partly).select("source", "block", "time"))
    shards = max(1, -(-drawn.count() // mix.shard_blocks))
    drawn = drawn.withColumn("shard", F.lit(0)).withColumn("width", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard", "width")
        order = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "time", F.lit(mix.seed + level)),
                                                 "source", "block", "time"))
        half = F.floor(F.col("width") / 2).cast("int")
        drawn = (drawn.withColumn("half", half)
                 .withColumn("left", order * F.col("width") <= F.count("*").over(node) * F.col("half"))
                 .select("source", "block", "time",
                         F.when(F.col("left"), F.col("shard")).otherwise(F.col("shard") + F.col("half")).alias("shard"),
                         F.when(F.col("left"), F.col("half")).otherwise(F.col("width") - F.col("half")).alias("width")))
    dealt = (drawn.groupBy(F.col("source").alias("name"), F.col("block").alias("number"))
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("time", "shard"))), lambda x: x["shard"]).alias("shards")))
    return cut_lineage(blocks.join(dealt, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number")), "left")
                       .select(F.col("source").alias("name"), F.col("block").alias("number"), "times", "upto", "extra", "shards"))


def plan_mix(docs: DataFrame, mix: Mix = Mix(), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its part in the mix.

    Adds size (words), source_size, target (words of its source), taken (words,
    repeats counted), shards (the output shard of each copy) and place (its random
    order there). Null and empty texts have size 0. Documents without a source
    form one. The same rows always give the same mix, however they are
    partitioned; rows with equal id and size share their fate.
    """
    sizes = cut_lineage(measure(docs.select("doc_id", "source", "text"), mix.seed).drop("row"))
    sources = cut_lineage(source_targets(sizes, mix))
    blocks = deal_to_shards(taken_blocks(sizes, sources), mix)
    rows = in_blocks(measure(docs, mix.seed).withColumn("row", F.struct(*(F.col("row")[c].alias(c) for c in keep))), sources)
    copies = F.col("times") + F.coalesce((F.col("place") <= F.col("upto")) | (F.col("place") == F.col("extra")),
                                         F.col("place") <= F.col("upto"), F.col("place") == F.col("extra"), F.lit(False)).cast("int")
    return (join_small(rows, blocks, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number")))
            .select("row", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                    F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), copies).alias("shards"), "place")
            .select(*(F.col("row")[c].alias(c) for c in keep), "size", "source_size", "target", "taken", "shards", "place"))


def mix_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: documents as often as they are taken, with ``shard``, in random order within it.

    A column named shard is replaced. Documents of size 0 follow their block.
    """
    columns = tuple(c for c in docs.columns if c != "shard")
    planned = plan_mix(docs.select(*columns), mix, columns)
    names = [f"c{i}" for i in range(len(columns))]
    flat = planned.toDF(*names, "size", "source_size", "target", "taken", "shards", "place")
    return (flat.select(*names, "place", F.posexplode("shards").alias("copy", "shard"))
            .repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64("place", "copy"))
            .select(*(F.col(n).alias(c) for n, c in zip(names, columns, strict=True)), "shard"))
