"""Document lengths in flat token files that have no index.

Such a file is one run of token IDs, with a separator after each document. Every
block of a file is searched by itself, in one vectorised comparison, and yields the
places of its separators. A prefix scan over these places then joins the blocks:
a document may begin in one block and end in any later one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.llm.storage import written

_RUN = 256


def document_lengths(blocks: DataFrame, separator: int, bytes_per_token: int = 2) -> DataFrame:
    """``file, doc_no, start, n_tokens, ended`` for every document of every file.

    ``blocks`` has ``file``, ``offset`` (in bytes, from the file's start) and ``data``;
    a block's size is free, but tokens are never cut. ``doc_no`` counts from 0 in each
    file, ``start`` is in tokens, ``n_tokens`` leaves the separator out. What follows
    a file's last separator is a document with ``ended`` false. Null or empty blocks
    hold nothing; two separators in a row enclose an empty document.
    """
    kind = np.dtype(f"<u{bytes_per_token}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [o // bytes_per_token for o in batch["offset"].to_pylist()]
            data = [np.frombuffer(d.as_buffer(), kind) if d.is_valid else np.zeros(0, kind) for d in batch["data"]]
            ends = [(np.flatnonzero(d == separator) + s).tolist() for d, s in zip(data, starts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], pa.array(starts, pa.int64()), pa.array([len(d) for d in data], pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "start", "n", "ends"],
            )

    scanned = blocks.select("file", F.col("offset").cast("bigint").alias("offset"), "data")
    scanned = written(scanned.mapInArrow(run, "file string, start bigint, n bigint, ends array<bigint>"), "separators")
    # The scan runs over runs of blocks first, so that no task gets all blocks of a large file.
    size = scanned.groupBy("file").agg(F.greatest(F.max("n"), F.lit(1)).alias("size"), F.max(F.col("start") + F.col("n")).alias("total"))
    placed = scanned.join(size, "file").withColumn("run", F.floor(F.col("start") / (F.col("size") * _RUN)))
    found = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    runs = placed.groupBy("file", "run").agg(F.sum(F.size("ends")).alias("run_docs"), F.max(found).alias("run_end"))
    earlier = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("file", "run", F.sum("run_docs").over(earlier).alias("run_docs"), F.max("run_end").over(earlier).alias("run_end"))
    before = Window.partitionBy("file", "run").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(runs, ["file", "run"]).select(
        "file", "ends",
        (F.coalesce("run_docs", F.lit(0)) + F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))).alias("docs"),
        (F.coalesce(F.max(found).over(before), "run_end", F.lit(-1)) + 1).alias("open"),
    )
    ended = joined.select("file", "docs", "open", "ends", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("docs") + F.col("i")).alias("doc_no"),
        F.when(F.col("i") > 0, F.element_at("ends", F.greatest("i", F.lit(1))) + 1).otherwise(F.col("open")).alias("start"),
        "end", F.lit(True).alias("ended"),
    )
    tail = placed.groupBy("file").agg(
        F.sum(F.size("ends")).cast("bigint").alias("doc_no"), (F.coalesce(F.max(found), F.lit(-1)) + 1).alias("start"),
        F.max("total").alias("end"),
    ).filter("start < end").withColumn("ended", F.lit(False))
    return ended.unionByName(tail).select("file", "doc_no", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
