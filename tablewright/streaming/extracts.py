"""Account extracts applied as a stream to the timestamp snapshot history.

Each trigger carries one extract run. Its rows are reduced to one row per
account (greatest updated_at, NULL stamps ignored) and applied with the
timestamp strategy of ``operators.snapshots``. The history table records the
last applied run in the same swap as its rows, so a replayed trigger, or a
run older than the last applied one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.versions import ACCOUNT_COLUMNS, timestamp_rows
from ..operators.relations import RelationName
from ..operators.snapshots import snapshot_timestamp


def snapshot_stream(spark: SparkSession, stream: DataFrame, target: RelationName, checkpoint: str, *,
                    available_now: bool = True) -> StreamingQuery:
    """Apply each triggered extract run to the timestamp history ``target``."""
    def each(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        runs = [r[0] for r in batch.select("extract_id").distinct().orderBy("extract_id").collect()]
        for run in runs:
            rows = timestamp_rows(batch.where(F.col("extract_id") == run), keys=["account_id"]).select(
                *ACCOUNT_COLUMNS)
            snapshot_timestamp(session, target, rows, key="account_id", run=int(run))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
