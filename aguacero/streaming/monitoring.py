"""Live monitoring of API responses while a landing run is in progress.

Responses are classified as they stream in and counted per outcome in
ten-minute tumbling windows of fetch time. Windows start at multiples of ten
minutes since the epoch, so they align with whole UTC hours. The aggregation
runs without a watermark, so a response that arrives late is still counted in
its own window; the state holds one counter per (window, outcome), which grows
with the length of the run, not with the number of responses. Each trigger
rewrites the complete counts table, so a replayed trigger leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.operators.extract import classify_responses

WINDOW = "10 minutes"


def outcome_counts(responses: DataFrame) -> DataFrame:
    """(window_start, outcome, responses) over the classified responses, batch or streaming."""
    classified = classify_responses(responses, keep=("fetched_at",))
    return (classified.groupBy(F.window("fetched_at", WINDOW).alias("w"), "outcome")
            .agg(F.count(F.lit(1)).alias("responses"))
            .select(F.col("w.start").alias("window_start"), "outcome", "responses"))


def stream_response_outcomes(source: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Count outcomes of the streaming responses into ``table_path``; returns the final counts."""
    def publish(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (outcome_counts(source).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return source.sparkSession.read.parquet(table_path)
