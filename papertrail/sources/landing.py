"""Landed tables: one Parquet dataset per table name under a directory."""

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "work_pages",
    "author_fetches",
    "venue_fetches",
    "registry_responses",
    "job_ledger",
    "crawl_state",
    "sync_requests",
)

# Bytes (as stored) per task above which parsing is worth spreading.
SPREAD_BYTES_PER_TASK = 1 << 20
# Bytes (as stored) that one task parses at most when the input is spread.
TASK_BYTES = 16 << 20
# A file is read by one task for each row group, however many splits it is cut into.
ROW_GROUP_BYTES = 128 << 20


def spread(df: DataFrame) -> DataFrame:
    """Rows of an input that few tasks would read, spread so that parsing runs in parallel.

    The number of splits does not tell how many tasks have rows: all but one split
    of a row group are empty. So files and their size are counted instead, both from
    the scan's metadata (no job runs). An input in enough files, or small enough that
    one task parses it quickly, is returned as it is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    readers = max(len(df.inputFiles()), size // ROW_GROUP_BYTES, 1)
    if readers >= 4 * parallelism or size < SPREAD_BYTES_PER_TASK * readers:
        return df
    return df.repartition(max(2 * parallelism, -(-size // TASK_BYTES)))


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
