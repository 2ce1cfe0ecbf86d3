"""Draws the documents that look most like a target set, by importance resampling.

Each run of words is hashed to one of ``buckets`` features. A feature's gain says
how much more frequent it is among the target texts than among all documents; a
document's weight is the mean gain of its features. Random noise of the right
shape added to the weights turns "take the highest" into a draw without
replacement. The highest are found by sorting with regular samples: every task
sorts its rows, evenly spaced rows of all sorted runs cut the order into segments,
each segment is gathered and merged on its own, and the number of rows in the
segments before it turns a place in a segment into a rank among all.
"""

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.llm.storage import written
from papertrail.llm.words import pieces, utf8

_PIECE_BYTES = 1 << 20
_LONG = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_CRC = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
_CRC ^= _CRC[0]


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned crc32 of every ``data[start:end]``, one byte of all of them at a time."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint32)
    for i in np.flatnonzero(lengths > _LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    order = np.argsort(-lengths, kind="stable")
    order = order[np.searchsorted(-lengths[order], -_LONG) :]
    starts, lengths = starts[order], lengths[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for j in range(int(lengths[0]) if len(order) else 0):
        n = np.searchsorted(-lengths, -j)
        now = crc[:n]
        crc[:n] = _CRC[(now ^ data[starts[:n] + j]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out[order] = ~crc
    return out


def text_features(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words of many texts, the place where each text's begin, and its number of words."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    # The words of all texts, joined by single blanks: a run of words is a slice of these bytes.
    lengths = ends - starts + 1
    to = np.cumsum(lengths)
    joined = np.full(to[-1] if len(to) else 0, 32, np.uint8)
    keep = np.repeat(starts - to + lengths, lengths) + np.arange(len(joined))
    last = np.zeros(len(joined), dtype=bool)
    last[to - 1] = True
    joined[~last] = data[keep[~last]]
    found, owner = [], []
    for n in range(1, longest + 1):
        head = np.arange(max(0, len(starts) - n + 1))
        head = head[text[head] == text[head + n - 1]]
        found.append(_crc32(joined, (to - lengths)[head], to[head + n - 1] - 1) % np.uint32(buckets))
        owner.append(text[head])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(offsets))), np.diff(first)


def _hashed(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, features`` with the buckets of each text as 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in pieces(batch, max_bytes=_PIECE_BYTES)):
            found, first, words = text_features(part["text"], longest, buckets)
            features = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(first * 4), pa.py_buffer(found)])
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_words": pa.array(words, pa.int64()), "features": features.cast(pa.binary())})

    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, features binary")


def feature_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Every task counts its own; the driver learns one number for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            n += np.bincount(utf8(batch["features"])[0].view(np.uint32), minlength=buckets)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"bucket": at, "n": n[at]})

    out = np.zeros(buckets, np.int64)
    for row in hashed.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def feature_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a natural logarithm each bucket is more frequent in the target, one occurrence added to each."""
    s, t = everywhere.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _noise(ids: list[int | None], seed: int) -> np.ndarray:
    """Thousandths of a standard Gumbel variable for each ID, the same in every run."""
    h = np.array([int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16) for i in ids], float)
    return np.floor(-1000 * np.log(-np.log((h + 0.5) / 4294967296))).astype(np.int64)


def _order(score: int, doc_id: int | None) -> tuple:
    """Sorts high scores first, then small IDs, then null IDs."""
    return -score, doc_id is None, doc_id or 0


def _sorted_runs(hashed: DataFrame, gains: np.ndarray, seed: int, min_words: int) -> DataFrame:
    """Scores documents; the rows of a task follow each other from the best to the worst, with their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            data, offsets = utf8(batch["features"])
            total = np.concatenate(([0], np.cumsum(gains[data.view(np.uint32)])))
            n = np.diff(offsets) // 4
            weight = np.diff(total[offsets // 4]) // np.maximum(n, 1)
            score = weight + _noise(batch["doc_id"].to_pylist(), seed)
            parts.append(pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_features": n, "weight": weight, "score": score,
                "eligible": batch["n_words"].to_numpy() >= min_words,
            }))
        if parts:
            rows = pa.Table.from_batches(parts).sort_by([("eligible", "descending"), ("score", "descending"), ("doc_id", "ascending")])
            place = pa.array(np.arange(len(rows)))
            run_id = pa.array(np.full(len(rows), TaskContext.get().partitionId()), pa.int32())
            yield from rows.append_column("place", place).append_column("run", run_id).to_batches(max_chunksize=100_000)

    schema = "doc_id bigint, n_features bigint, weight bigint, score bigint, eligible boolean, place bigint, run int"
    return hashed.mapInArrow(run, schema)


def resample(
    documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, min_words: int = 20,
    percent: int = 10, seed: int = 2024, segment_rows: int = 1_000_000, samples: int = 100_000,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is null for those not drawn.

    Drawn are the highest ``percent`` of the documents with ``min_words`` words or more,
    of equal scores the smaller ID first and a null ID last. ``target`` needs a column ``text``.
    A null text has no words and weight 0. The driver learns the counts of the buckets, about
    ``samples`` evenly spaced scores, and one count for each segment of ``segment_rows`` rows.
    """
    hashed = written(_hashed(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), longest, buckets), "features")
    wanted = _hashed(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), longest, buckets)
    gains = feature_gains(feature_counts(hashed, buckets), feature_counts(wanted, buckets))
    runs = written(_sorted_runs(hashed, gains, seed, min_words), "sorted-runs")
    eligible = runs.filter("eligible")
    total = eligible.count()
    draw = total * percent // 100

    # Each run starts its regular samples at another place, so that short runs count as well.
    step = max(1, total // samples)
    spaced = eligible.filter((F.col("place") + F.pmod(F.xxhash64("run"), F.lit(step))) % step == 0)
    every = max(1, segment_rows // step)
    cuts = sorted(_order(r.score, r.doc_id) for r in spaced.select("score", "doc_id").collect())[every::every]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["score"].to_pylist(), batch["doc_id"].to_pylist())
            segment = pa.array([bisect_right(cuts, _order(score, doc_id)) for score, doc_id in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, segment], [*batch.schema.names, "segment"])

    columns = ["doc_id", "n_features", "weight", "score"]
    schema = "doc_id bigint, n_features bigint, weight bigint, score bigint, segment int"
    rows = eligible.select(*columns).mapInArrow(placed, schema)
    offsets, before = [], 0
    for segment, n in sorted(rows.groupBy("segment").count().collect()):
        if before >= draw:
            break
        offsets.append((segment, before))
        before += n
    # Only segments that reach into the drawn rows are exchanged.
    reached = rows.filter(F.col("segment") <= (offsets[-1][0] if offsets else -1))
    starts = F.broadcast(documents.sparkSession.createDataFrame(offsets, "segment int, before bigint"))
    merged = Window.partitionBy("segment").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reached.withColumn("place", F.row_number().over(merged)).join(starts, "segment")
    rank = F.col("before") + F.col("place")
    drawn = ranked.select(*columns, F.when(rank <= draw, rank).alias("rank"))
    others = rows.filter(F.col("segment") > (offsets[-1][0] if offsets else -1)).select(*columns)
    others = others.unionByName(runs.filter("not eligible").select(*columns))
    return drawn.unionByName(others.withColumn("rank", F.lit(None).cast("bigint")))
