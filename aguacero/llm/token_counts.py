"""Token counts of documents without tokenizing them whole.

A SentencePiece BPE model never merges across the start of a run of spaces or
across a newline, unless a piece of its vocabulary does. So a text falls into
pre-tokens, and its count is the sum of theirs. Every distinct pre-token of the
corpus is encoded once; its length is joined to how often each document holds it.

A few pre-tokens make up most of every text. Their lengths travel to all tasks.
Only the frequencies of rare ones are shuffled, so that equal ones meet; as none
of these is frequent, no task gets more than its share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.session import cut_lineage

SPACE = "▁"  # what the model writes for a space
PRETOKEN = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
CROSSING = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)

ROW = ["doc_id", "n_bytes", "digest"]  # tells rows apart; rows equal in all three have equal counts


def pretokens(text: str) -> Counter[str]:
    """How often ``text`` holds each of its pre-tokens."""
    return Counter(PRETOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else ())


class PretokenEncoder:
    """Numbers of tokens of single pre-tokens."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self.processor.get_piece_size()):
            if CROSSING.search(piece := self.processor.id_to_piece(i)):
                raise ValueError(f"the piece {piece!r} spans pre-tokens")

    def lengths(self, pieces: list[str]) -> list[int]:
        # a newline in front keeps the model from adding its own space to the pre-token
        encoded = self.processor.encode([p if p[0] == "\n" else "\n" + p for p in pieces], num_threads=1)
        return [len(ids) - (1 if p[0] == "\n" else 2) for p, ids in zip(pieces, encoded, strict=True)]


def common_lengths(texts: DataFrame, model: bytes, common: int) -> dict[str, int]:
    """Numbers of tokens of at most ``common`` pre-tokens of ``texts``, together with all that are frequent.

    Each batch of texts reports the pre-tokens that make up at least one in ``common``
    of its own; those whose reports add up to one in ``common`` of the corpus are
    taken. So any left out makes up less than two in ``common`` of the corpus.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(pretokens(text.as_py()))
            total = found.total()
            often = {p: n for p, n in found.items() if n * common >= total}
            yield pa.record_batch({"piece": pa.array([None, *often], pa.string()),
                                   "n": pa.array([total, *often.values()], pa.int64())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PretokenEncoder(model)
        for batch in batches:
            yield pa.record_batch({"piece": batch.column(0), "length": pa.array(encoder.lengths(batch.column(0).to_pylist()))})

    reports = cut_lineage(texts.select("text").mapInArrow(report, "piece string, n long")
                          .groupBy("piece").agg(F.sum("n").alias("n")))
    total = reports.where("piece is null").first()
    if total is None:
        return {}
    taken = reports.where(F.col("piece").isNotNull() & (F.col("n") >= total.n / common)).select("piece")
    lengths = taken.mapInArrow(encode, "piece string, length long").toArrow()
    return dict(zip(*(c.to_pylist() for c in lengths.columns), strict=True))


def rare_frequencies(texts: DataFrame, lengths: dict[str, int], batch_rows: int = 200_000) -> DataFrame:
    """``piece`` and its number ``n`` for the pre-tokens of every row that ``lengths`` lacks.

    Each row also gives one null piece, whose ``n`` is the tokens of all its other pre-tokens.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = batch.select(ROW), 0
            pieces, numbers, sizes = [], [], []
            for i, text in enumerate(batch.column("text")):
                found, before, tokens = pretokens(text.as_py()), len(pieces), 0
                pieces.append(None)
                numbers.append(0)
                for piece, n in found.items():
                    if (length := lengths.get(piece)) is None:
                        pieces.append(piece)
                        numbers.append(n)
                    else:
                        tokens += n * length
                numbers[before] = tokens
                sizes.append(len(pieces) - before)
                if len(pieces) >= batch_rows or i == len(batch) - 1:
                    rows = keys.take(pa.array(np.repeat(np.arange(first, i + 1), sizes)))
                    yield pa.record_batch([*rows.columns, pa.array(pieces, pa.string()), pa.array(numbers, pa.int64())],
                                          [*ROW, "piece", "n"])
                    pieces, numbers, sizes, first = [], [], [], i + 1

    return texts.select(*ROW, "text").mapInArrow(scan, "doc_id long, n_bytes long, digest long, piece string, n long")


def weigh_pretokens(frequencies: DataFrame, model: bytes) -> DataFrame:
    """``frequencies`` with ``tokens`` in place of ``n`` and ``copies`` 1 for null pieces, whose ``n`` are tokens already.

    Equal pre-tokens meet in one task, next to each other, and are encoded once.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = PretokenEncoder(model), {None: 1}
        for batch in batches:
            pieces = batch.column("piece").dictionary_encode()
            new = [p for p in pieces.dictionary.to_pylist() if p not in known]
            # of the batch before, only its last pre-token can come again
            known |= dict(zip(new, encoder.lengths(new), strict=True))
            length = pa.array([known[p] for p in pieces.dictionary.to_pylist()], pa.int64()).take(pieces.indices)
            yield pa.record_batch([*batch.select(ROW).columns, pc.multiply(batch.column("n"), length.fill_null(1)),
                                   pc.is_null(batch.column("piece")).cast("int64")], [*ROW, "tokens", "copies"])
            last = batch.column("piece")[-1].as_py() if len(batch) else None
            known = {None: 1, last: known[last]}

    together = F.coalesce("piece", F.col("digest").cast("string"))
    return (frequencies.repartition(together).sortWithinPartitions("piece")
            .mapInArrow(encode, "doc_id long, n_bytes long, digest long, tokens long, copies long"))


def count_tokens(docs: DataFrame, model_path: str, limit: int, common: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``model_path`` is a SentencePiece BPE model that Spark's driver can read; it
    travels to the tasks with the job. No begin or end tokens are counted. A null
    text is empty and has no tokens. Repeated rows stay repeated, rows without an
    id are counted like others, and an empty table gives an empty one.

    At most ``common`` pre-tokens travel to all tasks, together no longer than
    ``common`` times the mean pre-token. Needs a checkpoint folder that all
    executors share.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    texts = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("digest"), "text"))
    frequencies = rare_frequencies(texts, common_lengths(texts, model, common))
    return (weigh_pretokens(frequencies, model)
            .groupBy(*ROW).agg(F.sum("tokens").alias("tokens"), F.sum("copies").alias("copies"))
            .select("doc_id", "n_bytes", F.expr("tokens div copies").alias("n_tokens"),
                    F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
