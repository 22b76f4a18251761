"""How filters interact: what each would remove in every order of applying them.

Which filters a document fails is a mask of bits, and the mask alone decides what
happens to the document at every step of every order. So each mask has one wide
integer with a field for every step, and the integers of all documents are summed
per part of the corpus. One addition counts 600 steps for five filters. A field has
64 bits, more than any number of documents needs, so none runs into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.session import cut_lineage

FIELD = 64
WORD = r"[^\x20\x09-\x0D]+"
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
COUNTS = (*OUTCOMES, "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures() -> dict[str, Column]:
    """What a text fails for by itself: few words, repeated words, capitals, symbols."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"),
            "D": F.rlike("text", F.lit("[#$%&*|]"))}


def steps(filters: Sequence[str]) -> list[tuple[str, int]]:
    """Every step of every order of the filters, as (order, index)."""
    return [("".join(order), i) for order in permutations(filters) for i in range(len(filters))]


@lru_cache
def packed_outcomes(filters: str) -> dict[str, list[int]]:
    """For each outcome and mask, the integer whose fields hold 1 where a step has that outcome.

    Bit i of a mask is set if a document fails filter i.
    """
    bit = {f: 1 << i for i, f in enumerate(filters)}
    meets: dict[str, Callable[[int, int, int], bool]] = {
        "kept": lambda mask, before, own: not mask & (before | own),
        "removed": lambda mask, before, own: bool(mask & own) and not mask & before,
        "redundant": lambda mask, before, own: bool(mask & own and mask & before),
        "unique_fails": lambda mask, before, own: mask == own}
    plain = [(sum(bit[f] for f in order[:i]), bit[order[i]]) for order, i in steps(filters)]
    return {name: [sum(1 << FIELD * n for n, (before, own) in enumerate(plain) if test(mask, before, own))
                   for mask in range(1 << len(filters))] for name, test in meets.items()}


def unpack(total: int, fields: int) -> list[int]:
    return [total >> FIELD * n & (1 << FIELD) - 1 for n in range(fields)]


def tally(filters: str, masks: Sequence[int], documents: Sequence[int], good: Sequence[int],
          toxic: Sequence[int]) -> list[tuple]:
    """(order, step, *COUNTS) of one part, from how many documents, good and toxic ones, have each mask."""
    packed = packed_outcomes(filters)

    def total(outcome: str, counts: Sequence[int]) -> list[int]:
        whole = sum(packed[outcome][m] * n for m, n in zip(masks, counts, strict=True))
        return unpack(whole, len(order_steps))

    order_steps = steps(filters)
    counted = [*(total(o, documents) for o in OUTCOMES), total("removed", good), total("removed", toxic)]
    removed = dict.fromkeys(filters, 0)
    for (order, i), n in zip(order_steps, counted[1], strict=True):
        removed[order[i]] += n
    return [(order, i + 1, *row, removed[order[i]]) for (order, i), *row in zip(order_steps, *counted, strict=True)]


def audit_masks(masks: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` and step, from rows with part, mask, good and toxic.

    Documents are counted by mask before they are gathered, so a part has at most one row for each mask.
    """
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def report(part: pa.Table) -> pa.Table:
        rows = tally(filters, *(part[c].to_pylist() for c in ("mask", "documents", "good", "toxic")))
        names = ("filter_order", "step", *COUNTS)
        columns = dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))
        return pa.table({"part": [part["part"][0].as_py()] * len(rows), "filter_order": columns.pop("filter_order"),
                         "step": pa.array(columns.pop("step"), pa.int32()), **{c: pa.array(v, pa.int64()) for c, v in columns.items()}})

    return counts.groupBy("part").applyInArrow(report, REPORT)


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part (the language), mask of failed filters, and whether labelled good and toxic, for every document.

    To the filters of ``text_failures`` comes E: another document with a smaller
    doc_id has the same text. Texts are compared by their SHA-256. Documents without
    an id fail nothing by E, and have no labels.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    mask = sum((F.coalesce(failed, F.lit(False)).cast("int") * (1 << i) for i, failed in enumerate(text_failures().values())), F.lit(0))
    rows = cut_lineage(texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")))
    # written out, so that the join can split the rows of a text with very many copies
    least = cut_lineage(rows.groupBy("digest").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
                        .where("least < greatest").drop("greatest"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copies = F.coalesce(F.col("doc_id") > F.col("least"), F.lit(False)).cast("int")
    return (rows.join(least, "digest", "left").select("doc_id", "part", (F.col("mask") + 16 * copies).alias("mask"))
            .join(known, "doc_id", "left")
            .select("part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the filters A to E do to the documents of each language, in every order.

    One row per part (a missing language is an empty one), filter_order and step:
    kept after this step, removed by it, redundant (failing it, but removed earlier),
    unique_fails (failing its filter only), good_lost and toxic_lost (removed here
    with such a label), and shapley (what its filter removes over all orders). A null
    text counts as empty. Repeated rows count each; clashing columns are not read; an
    empty table gives no rows.
    """
    return audit_masks(document_masks(docs, labels), "ABCDE")
