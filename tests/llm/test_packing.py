"""Packed windows: every token once, without gaps, and the sources in proportion."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from aguacero.llm import packing

RNG = random.Random(13)
PIECES = ["a", "Hola", " ", "  ", "\n", "\r\n", "\x1c", "é", "日本", "½", ".", "'s", "'S", "\x00", "<|endoftext|>", "<|endof", "🙂"]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_file():
    encoding = packing.load_encoding(open(RANKS, "rb").read())
    for _ in range(3000):
        text = "".join(RNG.choices(PIECES, k=RNG.randint(0, 14)))
        assert encoding.encode(text, allowed_special="all") == TOKENIZER.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_lies_in_one_piece_and_windows_have_no_gaps(spark):
    rows = [(i, "".join(RNG.choices(PIECES, k=RNG.randint(0, 90))), RNG.choice(["a"] * 8 + ["b", "c", "", None]), "own") for i in range(1500)]
    rows += [(2000, None, "a", "own"), (2001, "", "d", "own"), (2002, "long text " * 20_000, "b", "own"), (None, "no id", "a", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lot string").repartition(4)
    limits = packing.Packing(window=64, grain=8, lot_tokens=5000)
    pieces = packing.pack_documents(docs, RANKS, limits).collect()
    by_doc, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
    for doc_id, text, source, _ in rows:
        mine = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist()
        assert ids == [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        assert {(p.doc_tokens, p.source) for p in mine} == {(len(ids), source)}
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
    for window in windows.values():
        window.sort(key=lambda p: p.offset)
        assert [p.offset for p in window] == np.cumsum([0, *(p.length for p in window)])[:-1].tolist()
        size = sum(p.length for p in window)
        assert size <= 64 and size.bit_count() == 1
    again = packing.pack_documents(docs.union(docs.limit(0)), RANKS, limits).collect()
    assert sum(p.length for p in again) == sum(p.length for p in pieces)
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0


def test_windows_hold_the_sources_in_proportion():
    lengths = [RNG.randint(1, 400) for _ in range(3000)]
    first = [0, 2000, 2900, 3000]
    held = [sum(lengths[a:b]) for a, b in zip(first, first[1:])]
    quanta = [1024 * h / sum(held) for h in held]
    pieces = packing.pack_lot(lengths, first, quanta, [0.0, 3.5, 0.0], packing.Packing())
    taken = defaultdict(Counter)
    for row, _, length, window, _ in pieces:
        taken[window][sum(row >= f for f in first[1:-1])] += length
    for window in range(len(taken) - 12):
        assert all(abs(taken[window][q] - quanta[q]) <= 2 * 64 for q in range(3)), taken[window]
