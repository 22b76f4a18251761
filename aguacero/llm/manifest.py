"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf of the tree of its source; the roots of these trees are the
leaves of one more. Trees are worked through forwards in time: nodes are labelled so
that children come before their parents, and each node sends its digest to its
parent through a priority queue ordered by label. A reversed sweep then hands every
node the siblings that its parent's proof does not hold yet.

The queue is external. Spark sorts what passes between blocks of ``BLOCK`` nodes and
keeps it on disk; only what stays within a block is in memory, as a heap. Each sweep
over the blocks shrinks the trees by that factor.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.session import cut_lineage, join_small

FAN_OUT = 16
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
PROOF = "array<struct<place:int,others:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(text: Column | str = "text") -> Column:
    """SHA-256 over all fields, each as its length in bytes, a colon and its value, or a dash if null."""
    columns = [F.col(c).cast("string") for c in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns)), 256)


def levels_above(nodes: int) -> int:
    """How often ``nodes`` siblings are gathered until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def sweep_up(digests: Sequence[str], levels: int) -> list[list[str]]:
    """All nodes of a block by level, its leaves first.

    The heap holds digests on their way, as (label of the receiver, place among its
    children, digest). A label is a level and a position, so all children of a node
    have come when it is its turn.
    """
    nodes = [list(digests)] + [[] for _ in range(levels)]
    queue = [((1, i // FAN_OUT), i % FAN_OUT, d) for i, d in enumerate(digests)] if levels else []
    while queue:
        label, parts = queue[0][0], []
        while queue and queue[0][0] == label:
            parts.append(heapq.heappop(queue)[2])
        digest = sha256("".join(parts).encode()).hexdigest()
        level, at = label
        nodes[level].append(digest)
        if level < levels:
            heapq.heappush(queue, ((level + 1, at // FAN_OUT), at % FAN_OUT, digest))
    return nodes


def sweep_down(nodes: list[list[str]], above: list[dict]) -> list[list[dict]]:
    """The proof of each leaf of a block: its siblings level by level, then what is ``above`` the block.

    The queue holds proofs on their way, by falling label, so a node has its own
    proof before it hands it on to its children.
    """
    top, proofs = len(nodes) - 1, [[] for _ in nodes[0]]
    queue = [((-top, 0), above)]
    while queue:
        (level, at), proof = heapq.heappop(queue)
        if level == 0:
            proofs[at] = proof
            continue
        first = at * FAN_OUT
        run = nodes[-level - 1][first:first + FAN_OUT]
        for i in range(len(run)):
            others = "".join(run[:i] + run[i + 1:])
            heapq.heappush(queue, ((level + 1, first + i), [{"place": i, "others": others}, *proof]))
    return proofs


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long").alias("block")


def _climb(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes`` (tree, place, of, digest); ``of`` counts the nodes of the tree."""
    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        of = block["of"][0].as_py()
        top = sweep_up(block["digest"].to_pylist(), min(LEVELS, levels_above(of)))[-1]
        return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() // BLOCK], pa.int64()),
                         "of": pa.array([-(-of // BLOCK)], pa.int64()), "digest": top})

    return nodes.groupBy("tree", _block()).applyInArrow(climb, "tree long, place long, of long, digest string")


def _descend(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof``, from those of the blocks that they form (tree, place, proof)."""
    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = min(LEVELS, levels_above(block["of"][0].as_py()))
        proofs = sweep_down(sweep_up(block["digest"].to_pylist(), levels), top["proof"][0].as_py())
        return block.append_column("proof", pa.array(proofs, pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))))

    return (nodes.groupBy("tree", _block()).cogroup(tops.groupBy("tree", F.col("place").alias("block")))
            .applyInArrow(descend, T.StructType([*nodes.schema, T.StructField("proof", T._parse_datatype_string(PROOF))])))


def _to_roots(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every sweep, and the root of each tree."""
    passed, most = [], 2
    while most > 1:
        passed.append(nodes)
        nodes = cut_lineage(_climb(nodes.select("tree", "place", "of", "digest")))
        most = nodes.agg(F.max("of")).first()[0] or 0
    return passed, nodes


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their group by ``order``, and ``of``, the rows of the group.

    Rows are sorted over all tasks at once, so a group may be of any size.
    """
    ordered = cut_lineage(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                          .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    key = F.struct(*group, F.lit(0))
    runs = ordered.groupBy(key.alias("key"), "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("key")
    runs = runs.select("key", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(whole).alias("of"))
    return (join_small(ordered.withColumn("key", key), cut_lineage(runs), ["key", "part"])
            .select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "of"))


def build_manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """Every row as doc_id, leaf, subroot (of its source), root, proof and ``seen``.

    A proof lists, level by level up to the root, the node's ``place`` in its run of up
    to 16 siblings and the digests of the ``others`` in order. Leaves come by doc_id,
    equal ones by digest; sources by name, a missing one first. ``seen`` is the digest
    of the row as it is found later: with ``tampered`` as its text where that is not
    null. Null and empty values differ. Repeated rows are leaves of their own, columns
    other than ``FIELDS`` are not read, and an empty table gives no rows. No task
    holds more than one block of nodes.
    """
    leaf = leaf_digest()
    seen = leaf if tampered is None else F.when(tampered.isNotNull(), leaf_digest(tampered)).otherwise(leaf)
    leaves = cut_lineage(docs.select("source", F.col("doc_id").cast("long"), leaf.alias("digest"), seen.alias("seen")))
    sources = numbered(leaves.select("source").distinct(), [], ["source"]).select(
        F.struct("source").alias("name"), F.col("place").alias("tree"), F.col("of").alias("trees"))
    placed = join_small(numbered(leaves, ["source"], ["doc_id", "digest", "seen"]).withColumn("name", F.struct("source")), sources, "name")
    leaves = cut_lineage(placed.select("tree", "trees", "place", "of", "digest", "doc_id", "seen"))

    passed, subroots = _to_roots(leaves)
    united = cut_lineage(subroots.join(leaves.select("tree", "trees").distinct(), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("of"), "digest"))
    above, roots = _to_roots(united)
    root = roots.first()
    proofs = roots.select("tree", "place", F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(above):
        proofs = _descend(nodes, proofs)
    proofs = proofs.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof")
    for nodes in reversed(passed):
        proofs = _descend(nodes, proofs)
    return join_small(proofs, subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), "proof", "seen")


def fold(digest: str, proof: str) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``proof``."""
    def up(own, level):
        at = level["place"] * 64
        return F.sha2(F.concat(F.substring(level["others"], F.lit(1), at), own, F.substring(level["others"], at + 1, F.length(level["others"]))), 256)
    return F.aggregate(proof, F.col(digest), up)


def verify_manifest(manifest: DataFrame) -> DataFrame:
    """Per row: doc_id, leaf, subroot, root, proof_sha256, folded_root (from ``seen`` and the proof) and whether it is verified."""
    others = F.array_join(F.transform("proof", lambda level: level["others"]), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), fold("seen", "proof").alias("folded_root")
                           ).withColumn("verified", F.col("folded_root") == F.col("root"))
