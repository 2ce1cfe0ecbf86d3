"""Landed result pages as a stream: each new arrival batch is merged into the
raw works table and processed into the core tables.

A batch takes all files that have arrived, up to a number of bytes: what a batch
costs apart from its rows is then not paid again for every small file.

The file stream keeps its progress in a checkpoint, so a stopped job restarts
with the files it has not taken yet. Batch ``n`` continues from the tables of the
last committed batch and writes only the buckets it changes, to its own folder;
replaying it writes them again from the same inputs, so a replay is harmless. Page
IDs already taken are kept, so a page delivered again is ignored. When all files
are taken, decisions that a late page or a newer payload overturned are made anew,
so the tables don't depend on how the pages were split or in which order they came.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.plans.increments import settle, take_in_pages
from papertrail.plans.scratch import run_folder
from papertrail.plans.store import Store, buckets_for

PAGE_SCHEMA = (
    "page_id bigint, scope_type string, scope_value string, page_no int, per_page int, cursor_in string, "
    "landed_at timestamp_ntz, http_status int, body string"
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def landed_stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The stream source of a landed table: its folder, or the single file as a glob."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, p = _fs(spark, path)
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else path + "*"


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """IDs of the batches whose state is completely written."""
    fs, p = _fs(spark, f"{folder}/committed")
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(p))


def _mark_committed(spark: SparkSession, folder: str, batch_id: int) -> None:
    fs, p = _fs(spark, f"{folder}/committed/{batch_id}")
    fs.mkdirs(p)


def latest_store(spark: SparkSession, folder: str, before: int | None = None) -> Store | None:
    """The tables after the last committed batch (``before`` a given one), settled if they have been."""
    done = [b for b in committed_batches(spark, folder) if before is None or b < before]
    if not done:
        return None
    settled = Store(spark, f"{folder}/settled/{done[-1]}")
    return settled if settled.places else Store(spark, f"{folder}/batches/{done[-1]}")


def process_batch(spark: SparkSession, folder: str, pages: DataFrame, batch_id: int, run_ts=None) -> None:
    """Merge and process one arrival batch on top of the last committed tables."""
    store = Store(spark, f"{folder}/batches/{batch_id}", latest_store(spark, folder, batch_id), buckets=buckets_for(pages))
    take_in_pages(store, pages, f"stream-{batch_id}", run_ts)
    store.commit()
    _mark_committed(spark, folder, batch_id)


def run_stream(
    spark: SparkSession,
    tables_dir: str,
    folder: str,
    max_bytes_per_trigger: int = 1 << 30,
    run_ts: dt.datetime | None = None,
) -> None:
    """Take in every landed page file not taken yet (``availableNow``) and stop."""
    src = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(landed_stream_path(spark, tables_dir, "work_pages"))
    )
    q = (
        src.writeStream.foreachBatch(lambda df, bid: process_batch(spark, folder, df, bid, run_ts))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    done = committed_batches(spark, folder)
    if len(done) > 1:
        store = Store(spark, f"{folder}/settled/{done[-1]}", latest_store(spark, folder))
        if settle(store, f"settle-{done[-1]}", run_ts):
            store.commit()


def stream_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per work of the last committed batch: its processing status and how often it was seen."""
    store = latest_store(spark, folder)
    raw = store and store.read("raw_work")
    if raw is None:
        return spark.createDataFrame([], "source_record_id string, processed_status string, times_seen bigint")
    return raw.select(
        F.col("record_id").alias("source_record_id"), "processed_status", F.col("sightings").alias("times_seen")
    )


def stream_works(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the raw works table and the core tables current from the landed
    pages as they arrive; returns each work's status and sightings."""
    folder = folder or run_folder(spark, "stream")
    run_stream(spark, tables_dir, folder)
    return stream_state(spark, folder)
