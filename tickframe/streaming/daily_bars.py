"""The daily bars table maintained from the bar feed read as a stream.

Each micro-batch is reduced to one state row per (symbol, trade_date) and
merged into the stored state with the same associative merge the batch job
uses, so the table after the last batch equals the batch result over the same
rows. Deliveries can arrive any time after their trading day: the state lives
in the table, not in a watermarked operator, so nothing is dropped as late.

The stream finds the files that arrived; the merge reads them and records them in
the table. A file that is seen again, after a stop or with a new checkpoint, is
recognised there, so restarts neither lose nor duplicate deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.bar_jobs import read_daily_bars, upsert_daily_bars
from ..session import run_dir
from ..sources import tables
from ..sources.versioned import FILE_PATH, VersionedTable


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single-file table streams its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def start_daily_bars_stream(spark: SparkSession, feed_path: str, table: VersionedTable, checkpoint: str,
                            files_per_trigger: int = 1000, available_now: bool = True):
    """Start the stream from ``feed_path`` into ``table``; returns the running query.

    Each commit rewrites the years that it touches, so a trigger takes many files.
    """
    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    folder, name = _stream_location(spark, feed_path)
    if name:
        reader = reader.option("pathGlobFilter", name)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = [r[0] for r in batch.distinct().collect()]
        upsert_daily_bars(spark.read.schema(schema).parquet(feed_path), table, arrived)

    writer = reader.parquet(folder).select(FILE_PATH).writeStream.foreachBatch(merge_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                      checkpoint_dir: str | None = None) -> DataFrame:
    """Run the stream over everything available now and return the resulting daily bars."""
    base = run_dir(spark, "daily_bars_stream")
    table = VersionedTable(spark, table_dir or f"{base}/table")
    query = start_daily_bars_stream(spark, tables.table_path(data_dir, "bar_feed"), table,
                                    checkpoint_dir or f"{base}/checkpoint")
    query.awaitTermination()
    return read_daily_bars(table)
