"""Stream Parquet files from a landing zone, and replay archived data through one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.model import Table
from starmart.sources.scratch import COMPRESSION_OPTIONS, ScratchDir
from starmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming files and the trigger settings for streaming from it.

    Without an ``interval`` such as '5 minutes', the stream processes the available files and stops.
    ``max_bytes`` limits the micro-batch size, so a large backlog is split into several batches.
    """

    folder: str
    interval: str | None = None
    max_bytes: int | None = None

    def follow(
        self,
        feed: Table,
        warehouse: Warehouse,
        name: str,
        handler: Callable[[DataFrame, int, Warehouse], object],
    ) -> StreamingQuery:
        """Start a stream that passes each batch, its ID and the current warehouse to ``handler``.

        The checkpoint is stored in the warehouse under ``name``, so a restart resumes from it. The
        last micro-batch is replayed after a crash, so ``handler`` must be idempotent.
        """
        spark = warehouse.spark
        location = warehouse.location
        reader = spark.readStream.schema(feed.schema)
        if self.max_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(str(self.folder))
            .writeStream.option("checkpointLocation", f"{location}/_streams/{name}")
            .foreachBatch(
                lambda df, batch_id: handler(
                    df, batch_id, Warehouse.open(spark, location)
                )
            )
            .trigger(**trigger)
            .start()
        )


def replay_archive(
    archive_df: DataFrame,
    offset_col: str,
    start_stream: Callable[[LandingZone, Warehouse], StreamingQuery],
    warehouse: Warehouse,
    num_batches: int = 3,
) -> Warehouse:
    """Replay archived rows through a stream in arrival order and return the updated warehouse.

    Rows are split on ``offset_col`` into batches of similar size. The stream stops after each
    batch and restarts from its checkpoint for the next.
    """
    spark = warehouse.spark
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = (
        archive_df.agg(F.percentile_approx(offset_col, quantiles, 100)).first()[0] or []
    )
    above_bounds = [
        F.lit(True),
        *(F.col(offset_col) > bound for bound in bounds),
        F.lit(False),
    ]
    with ScratchDir(spark) as scratch:
        inbox = LandingZone(scratch.new_path())
        for above_lower, above_upper in pairwise(above_bounds):
            batch_df = archive_df.filter(above_lower & ~above_upper)
            batch_df.write.options(**COMPRESSION_OPTIONS).mode("append").parquet(
                inbox.folder
            )
            start_stream(inbox, warehouse).awaitTermination()
    return Warehouse.open(spark, warehouse.location)
