"""Bounded samples of labelled documents, for fitting classifiers on Spark's driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, n: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    max_chars: int) -> list[tuple[str, int]]:
    """At most ``max_rows`` labelled texts, together at most ``max_chars`` long, as (text, label).

    Documents come in the order of a hash of their id, so reruns draw the same
    sample. Texts are whole; one that would exceed ``max_chars`` is left out, and the
    next ones still count. A null text counts as empty. Of rows that share an id, the
    one with the shortest text is drawn. Rows without a label or an id are never
    drawn. What reaches Spark's driver is bounded by the two parameters, whatever the
    size of the corpus.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", F.struct(F.length("text").alias("n"), F.xxhash64("text")))
    sizes = (texts.select("doc_id", "own").join(F.broadcast(known), "doc_id").groupBy("doc_id")
             .agg(F.min("own").alias("own"), F.first("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn, room = [], max_chars
    for row in sizes.collect():
        if row.own.n <= room:
            drawn.append(row)
            room -= row.own.n
    if not drawn:
        return []
    chosen = docs.sparkSession.createDataFrame(drawn, sizes.schema)
    found = texts.join(F.broadcast(chosen), ["doc_id", "own"]).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")
    return [(r.text, r.label) for r in found.select("text", "label").toLocalIterator()]
