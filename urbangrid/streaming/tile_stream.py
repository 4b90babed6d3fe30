"""Structured Streaming job that keeps the clean-cell table up to date.

Window metadata rows land as Parquet files in a landing folder. A file
stream picks them up in arrival order, however late a window arrives (there
is no event-time cut-off: a late window is still a window to clean). Each
micro-batch cleans its windows' pixels exactly as the batch job does and
merges them into the stored table, where they replace any earlier cells of the
same windows. So neither a batch replayed after a failure nor a window that
is delivered again is stored twice. With a pixel table laid out by window
bucket, a batch reads only its own windows' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from urbangrid.operators.cells import clean_cells
from urbangrid.operators.layout import broadcast_if_small
from urbangrid.sources.clean_table import merge_windows, pixels_of


def start_clean_cell_stream(spark: SparkSession, landing: str, pixels: DataFrame, target: str,
                            checkpoint: str, tile_schema: StructType,
                            files_per_trigger: int = 8,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the landed files are done."""
    windows = (spark.readStream.schema(tile_schema)
               .option("maxFilesPerTrigger", files_per_trigger)
               .parquet(landing))

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        ids = [r["tile_id"] for r in batch.select("tile_id").distinct().collect()]
        if not ids:
            return
        latest = batch.groupBy("tile_id").agg(
            F.max_by(F.struct(*batch.columns), "ingested_at").alias("window")).select("window.*")
        cells = clean_cells(pixels_of(pixels, ids), broadcast_if_small(latest, len(ids)))
        merge_windows(spark, target, cells, latest)

    writer = (windows.writeStream.foreachBatch(clean_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
