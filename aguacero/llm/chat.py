"""Chat formatting of conversations whose turns hold typed content parts.

A turn is written as ``<turn ROLE>``, a newline, its content and ``</turn>``.
Text parts are escaped with backslashes, so no text can open or close a turn.
Other parts become numbered placeholders such as ``<image 1>``, and what they
refer to is recorded beside the text with the tokens that they will take.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = ("array<struct<kind:string,text:string,ref:string,"
         "width:long,height:long,seconds:double,pages:long>>")
FORMATTED = ("conv_id long, formatted string, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<n:long,kind:string,ref:string,tokens:long>>")
SPECIAL = re.compile(r"[\\<>]")
MARK = re.compile(r"\\(?P<escaped>.)|<turn (?P<role>(?:\\.|[^\\>])*)>\n|(?P<end></turn>\n)|<\w+ \d+>|(?P<plain>[^\\<]+)",
                  re.DOTALL)


def escape(text: str) -> str:
    return SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class PartVisitor:
    """Writes parts in order; one method per kind of part."""

    patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_file)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._attach("image", part, math.prod(-(-(part[s] or 0) // self.patch) for s in ("width", "height")))

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part, math.ceil((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part, (part["pages"] or 0) * self.tokens_per_page)

    def visit_file(self, part: dict) -> str:
        """A part of an unknown kind: referred to, but without tokens."""
        return self._attach("file", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append({"n": len(self.attachments) + 1, "kind": kind, "ref": part["ref"], "tokens": tokens})
        return f"<{kind} {len(self.attachments)}>"


def format_turns(turns: list[dict], learn_from: str = "assistant") -> dict:
    """The formatted text, its attachments, and as ``loss`` the places of the texts to learn from."""
    visitor, out, loss, at = PartVisitor(), [], [], 0

    def write(piece: str) -> None:
        nonlocal at
        out.append(piece)
        at += len(piece)

    for turn in turns:
        write(f"<turn {escape(turn['role'] or '')}>\n")
        for part in turn["parts"] or []:
            start = at
            write(visitor.visit(part))
            if turn["role"] == learn_from and (part["kind"] or "text") == "text" and at > start:
                loss.append({"start": start, "end": at})
        write("</turn>\n")
    return {"formatted": "".join(out), "loss": loss, "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[dict]:
    """The role and text of each turn of a formatted conversation; placeholders are left out."""
    turns = []
    for m in MARK.finditer(formatted):
        if m["role"] is not None:
            turns.append({"role": unescape(m["role"]), "text": []})
        elif piece := m["escaped"] or m["plain"]:
            turns[-1]["text"].append(piece)
    return [{"role": t["role"], "text": "".join(t["text"])} for t in turns]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss and attachments.

    ``turns`` has conv_id, turn and role, and either ``parts`` (see ``PARTS``) or
    plain ``text``. Turns come by number, unnumbered ones last, then by role and
    content; repeated rows are repeated turns. A null role or text is empty. Rows
    without a conv_id form one conversation. Offsets in ``loss`` are code points.
    A conversation is one text, so one task holds it; no task holds more than a
    batch of them.
    """
    if "parts" in turns.columns:
        parts = F.col("parts").cast(PARTS)
    else:
        parts = F.array(F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                                 *(F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")))).cast(PARTS)
    ordered = F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role",
                                                   parts.alias("parts"))))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered.alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": i.as_py(), **format_turns(t.as_py())} for i, t in zip(*batch.columns, strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    refs = pa.list_(pa.struct([("n", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", spans), ("attachments", refs)])
    return grouped.mapInArrow(write, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``turns`` (role, text) and ``learned``, the unescaped text under the loss, read from formatted text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": r["conv_id"], "formatted_chars": len(r["formatted"]), "turns": read_turns(r["formatted"]),
                     "learned": "".join(unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss"])}
                    for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted_chars", pa.int64()), ("turns", pa.list_(turn)),
                        ("learned", pa.string())])
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id long, formatted_chars long, turns array<struct<role:string,text:string>>, learned string")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back, to verify that nothing was lost.

    Per conversation: conv_id, n_turns, turns_sha256 (role, newline, text, newline
    of each turn), loss_chars and loss_sha256 (the text under the loss), formatted_chars.
    """
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
