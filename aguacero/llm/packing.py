"""Packing documents into training windows that hold the sources in their proportions.

1. Documents are encoded once and written; what their sources hold is summed.
2. Each source is a queue of tokens. All queues are cut into the same number of
   lots, so a lot holds every source in proportion and is small enough for a task.
3. Within a lot, sources take turns by deficit round-robin: a round gives each
   source its share of a window, and what it can't give yet stays owed to it. The
   tokens in the order of the turns, cut every ``window`` tokens, are the windows.

What a source is owed passes from window to window and from lot to lot. The last
tokens of a lot fill windows whose sizes are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aguacero.session import join_small, new_work_dir

ENCODED = "doc_id long, source string, part int, before long, tokens long, ids binary"
ID = "H"  # ids take two bytes until windows are written
PIECES = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# how byte-level vocabularies split a text; tokens never cross these parts
PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
MARKS = {"<|endoftext|>": 50256}


@dataclass(frozen=True)
class Packing:
    """``grain`` is the least number of tokens that a source gives at a turn, unless its lot ends."""

    window: int = 1024
    grain: int = 64
    lot_tokens: int = 2_000_000
    end_id: int = 0


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level vocabulary from the lines of its rank file; ``MARKS`` in a text are tokens of their own."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PARTS, special_tokens=MARKS,
                             mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})


def encode_documents(docs: DataFrame, ranks_path: str, end_id: int) -> DataFrame:
    """Every document's ids with ``end_id`` behind them, and its place in the queue of its source.

    ``ids`` are little-endian 16-bit numbers. ``before`` counts the tokens of the
    same source earlier in the same ``part`` of the table.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, so_far = load_encoding(ranks), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                few = batch.slice(at, 1000)
                ids = [[*encoding.encode(t.as_py() or "", allowed_special="all"), end_id] for t in few.column(2)]
                before = []
                for source, own in zip(few.column(1).to_pylist(), ids, strict=True):
                    before.append(so_far.get(source, 0))
                    so_far[source] = before[-1] + len(own)
                yield pa.record_batch({
                    "doc_id": few.column(0), "source": few.column(1), "part": pa.array([part] * len(few), pa.int32()),
                    "before": pa.array(before, pa.int64()), "tokens": pa.array(map(len, ids), pa.int64()),
                    "ids": pa.array([array(ID, own).tobytes() for own in ids], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(encode, ENCODED)


def cut_into_lots(encoded: DataFrame, packing: Packing) -> DataFrame:
    """The part of each document that lies in each lot, with the place ``at`` in its source's queue.

    Queues are cut at multiples of ``grain``. ``share`` is the source's part of all
    tokens, and ``ahead`` what earlier lots took of it beyond their due.
    """
    queue = "coalesce(concat('=', source), '') queue"
    parts = encoded.selectExpr(queue, "part", "tokens").groupBy("queue", "part").agg(F.sum("tokens").alias("n"))
    whole = Window.partitionBy("queue")
    starts = parts.select("queue", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("first"), F.sum("n").over(whole).alias("total"))
    everything = encoded.agg(F.sum("tokens")).first()[0] or 1
    lots, grain = -(-everything // packing.lot_tokens), packing.grain

    # whole numbers only, so that the lots of a queue meet without gap or overlap
    def lot(at: str) -> str:
        return f"({at}) div {grain} * {lots} div grains"

    def edge(n: str) -> str:
        return f"(({n}) * grains + {lots - 1}) div {lots} * {grain}"

    placed = join_small(encoded.selectExpr("*", queue), starts, ["queue", "part"]).selectExpr(
        "*", "first + before begin", f"(total + {grain - 1}) div {grain} grains")
    cut = (placed.selectExpr("*", f"explode(sequence({lot('begin')}, {lot('begin + tokens - 1')})) lot")
           .selectExpr("*", f"greatest(begin, {edge('lot')}) at", f"least(begin + tokens, {edge('lot + 1')}) end").where("at < end"))
    return cut.selectExpr(
        "lot", "queue", "at", "doc_id", "source", "at - begin start", "tokens doc_tokens", f"total / {everything} share",
        f"{edge('lot')} - total * (lot / {lots}) ahead",
        "substring(ids, cast((at - begin) * 2 + 1 as int), cast((end - at) * 2 as int)) ids")


def take_turns(held: list[int], quanta: list[float], ahead: list[float], grain: int) -> Iterator[tuple[int, int]]:
    """Deficit round-robin: (queue, tokens) of each turn until all queues are empty.

    A round adds its quantum to what each queue is owed. A queue that is owed less
    than ``grain`` waits; its next turn is known at once, so rounds in which it
    would only wait cost nothing.
    """
    def turn(q: int, after: int) -> tuple[int, int]:
        return max(after + 1, int(np.ceil((min(grain, held[q] - given[q]) + given[q] + ahead[q]) / quanta[q] - 1e-9))), q

    given = [0] * len(held)
    due = [turn(q, 0) for q in range(len(held)) if held[q]]
    heapq.heapify(due)
    while due:
        rounds, q = heapq.heappop(due)
        owed = int(quanta[q] * rounds - ahead[q] - given[q] + 1e-6)
        give = min(max(owed, 1), held[q] - given[q])
        yield q, give
        given[q] += give
        if given[q] < held[q]:
            heapq.heappush(due, turn(q, rounds))


def window_ends(tokens: int, window: int) -> Iterator[int]:
    """Where windows end: every ``window`` tokens, then after the powers of two that the rest consists of."""
    at = 0
    while at < tokens:
        at += window if tokens - at >= window else 1 << (tokens - at).bit_length() - 1
        yield at


def pack_lot(lengths: list[int], first: list[int], quanta: list[float], ahead: list[float],
             packing: Packing) -> list[tuple[int, int, int, int, int]]:
    """The pieces of one lot as (document, start, length, window, offset).

    Documents come by queue; ``first`` has the first one of each queue, and their number at its end.
    """
    held = [sum(lengths[a:b]) for a, b in zip(first, first[1:])]
    first = first[:-1]
    ends = window_ends(sum(held), packing.window)
    pieces, number, begin, end, at = [], 0, 0, next(ends, 0), 0
    used = [0] * len(quanta)
    for q, give in take_turns(held, quanta, ahead, packing.grain):
        while give:
            if at == end:
                number, begin, end = number + 1, end, next(ends)
            n = min(give, end - at, lengths[first[q]] - used[q])
            pieces.append((first[q], used[q], n, number, at - begin))
            at, give, used[q] = at + n, give - n, used[q] + n
            if used[q] == lengths[first[q]]:
                first[q], used[q] = first[q] + 1, 0
    return pieces


def pack_documents(docs: DataFrame, ranks_path: str, packing: Packing = Packing()) -> DataFrame:
    """One row per piece of a document in a window: what it is, where it lies, and its ``ids``.

    ``start`` and ``length`` place the piece in its document's ``doc_tokens`` ids, of
    which the last is ``end_id``; ``sequence_id`` and ``offset`` place it in a window.
    ``ids`` are little-endian unsigned 32-bit numbers. Every id lies in exactly one
    piece, and a window has no gaps: it is full, or its length is a power of two.

    ``ranks_path`` is the rank file of a byte-level vocabulary of up to 65,536 tokens,
    which Spark's driver can read. Null and empty texts consist of ``end_id`` alone.
    Documents without a source form one; repeated rows are documents of their own; an
    empty table gives no pieces. A task holds one lot, however large a source or a
    document is. Ids are written once in the shared work folder.
    """
    folder = new_work_dir(docs.sparkSession, "token-ids")
    encode_documents(docs, ranks_path, packing.end_id).write.parquet(folder)

    def pack(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([("queue", "ascending"), ("at", "ascending")])
        ids, names = lot["ids"].to_pylist(), lot["queue"].to_pylist()
        first = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
        share, ahead = (lot[c].take(pa.array(first)).to_pylist() for c in ("share", "ahead"))
        lengths = [len(i) // 2 for i in ids]
        pieces = pack_lot(lengths, [*first, len(ids)], [s * packing.window for s in share], ahead, packing)
        row, start, length, number, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
        wide = np.frombuffer(b"".join(ids), "<u2").astype("<u4").tobytes()
        begin = 4 * ((np.cumsum(lengths) - lengths)[row] + start)
        of = lot.select(["doc_id", "source", "doc_tokens"]).take(pa.array(row))
        return pa.table({
            "doc_id": of["doc_id"], "source": of["source"], "start": lot["start"].to_numpy()[row] + start, "length": length,
            "doc_tokens": of["doc_tokens"], "sequence_id": (lot["lot"][0].as_py() << 32) + number, "offset": offset,
            "ids": pa.array([wide[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)], pa.binary())})

    return cut_into_lots(docs.sparkSession.read.parquet(folder), packing).groupBy("lot").applyInArrow(pack, PIECES)
