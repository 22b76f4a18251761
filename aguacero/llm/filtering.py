"""Filters over whole rows by what Python makes of their texts, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, judge: Callable[[], Callable[[list[str | None]], list[bool]]],
              together: int = 64) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is accepted; all columns stay as they are.

    Each task calls ``judge`` once for a function that accepts or rejects up to
    ``together`` texts at a time.
    """
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = judge()
        for batch in batches:
            for start in range(0, len(batch), together):
                part = batch.slice(start, together)
                yield part.filter(pa.array(accepts(part.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
