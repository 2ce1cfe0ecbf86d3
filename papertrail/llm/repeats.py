"""Removes passages that an earlier document already has, with suffix arrays.

Two equal strings of ``length`` bytes have the same anchor: of their short
substrings, the one with the least hash. Anchors therefore send equal strings from
any documents to the same shard, and only around anchors that occur in several
documents is text sent at all. Each shard sorts the suffixes of its passages by
Larsson-Sadakane refinement, which doubles the compared depth and leaves alone what
is already apart. Suffixes of equal rank at a depth of ``length`` bytes have that
prefix in common; the first document of such a class keeps the string. A passage that fills more than one shard is
merged by binary search in the strings of the shards before.

Whole copies of a text are found by a digest and take no part in this.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.llm import words as W
from papertrail.llm.storage import small, written

SHARD_ROWS = 100_000
_LAST = np.uint64(2**64 - 1)


def refine(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``text`` ordered by their first ``depth`` bytes or more, and the rank of each position.

    Equal ranks mean equal prefixes of ``depth`` bytes, where so many are left.
    """
    n = len(text)
    filled = np.concatenate((text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)))
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key * np.uint64(257) + filled[i : i + n]
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], key[order[1:]] != key[order[:-1]])) if n else np.zeros(0, bool)
    done = 7
    while True:
        head = np.flatnonzero(new)
        rank = np.empty(n, np.int64)
        rank[order] = np.repeat(head, np.diff(np.append(head, n)))
        if done >= depth or len(head) == n:
            return order, rank
        step = min(done, depth - done)
        open_ = ~new
        open_[:-1] |= ~new[1:]
        at = np.flatnonzero(open_)
        suffix = order[at]
        after = np.where(suffix + step < n, rank[np.minimum(suffix + step, n - 1)], -1)
        by = np.lexsort((after, rank[suffix]))
        order[at], after, group = suffix[by], after[by], rank[suffix[by]]
        new[at[1:]] |= (after[1:] != after[:-1]) | (group[1:] != group[:-1])
        done += step


def _sliding(values: np.ndarray, width: int, of: np.ufunc, last: np.uint64) -> np.ndarray:
    """``of`` over every run of ``width`` values that begins at each place."""
    n = len(values)
    blocks = np.concatenate((values, np.full(-n % width + width, last))).reshape(-1, width)
    ahead = of.accumulate(blocks, axis=1).reshape(-1)
    behind = of.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return of(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the least substrings of all strings of ``length`` bytes."""
    size = 2 * length // 5
    span = length - size + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - size + 1)
    hashes = np.full(len(data), _LAST)
    hashes[starts] = W.word_hashes(data, starts, starts + size, lower=False)
    for end in offsets[1:-1]:
        hashes[max(0, end - size + 1) : end] = _LAST
    least = _sliding(hashes, span, np.minimum, _LAST)
    most = _sliding(least[::-1], span, np.maximum, np.uint64(0))[::-1]
    at = np.flatnonzero((hashes == most) & (hashes != _LAST))
    return at, hashes[at]


class Shard:
    """Passages around one or more anchors, and for the last anchor the strings of earlier shards."""

    def __init__(self, length: int):
        self.length, self.anchor = length, None
        self.strings, self.first = np.zeros(0, f"S{length}"), np.zeros(0, np.int64)

    def covered(self, anchor: np.ndarray, doc: np.ndarray, passage: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last string of each passage that an earlier document has (last < first: none).

        ``passage`` holds one row of bytes for each, filled with zeros after ``size``.
        """
        length, width = self.length, passage.shape[1]
        kinds, index = np.unique(np.ascontiguousarray(passage).view(f"V{width}").ravel(), return_inverse=True)
        text = kinds.view(np.uint8).reshape(-1, width)
        owner = np.full(len(kinds), np.iinfo(np.int64).max)
        np.minimum.at(owner, index, doc)
        sizes, group = np.zeros(len(kinds), np.int64), np.zeros(len(kinds), np.uint64)
        sizes[index], group[index] = size, anchor
        _, rank = refine(text.reshape(-1), length)
        rank = rank.reshape(-1, width)[:, : width - length + 1]
        whole = np.arange(rank.shape[1]) + length <= sizes[:, None]
        first = np.full(text.size, np.iinfo(np.int64).max)
        owners = np.broadcast_to(owner[:, None], rank.shape)
        np.minimum.at(first, rank[whole], owners[whole])
        early = np.where(whole, first[np.where(whole, rank, 0)], np.iinfo(np.int64).max)
        view = np.lib.stride_tricks.sliding_window_view(text, length, axis=1)

        def strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            part, inside = view[rows], whole[rows]
            return np.ascontiguousarray(part[inside]).view(f"V{length}").ravel(), inside

        if self.anchor is not None and len(self.strings) and (rows := np.flatnonzero(group == self.anchor)).size:
            asked, inside = strings(rows)
            at = np.minimum(np.searchsorted(self.strings, asked.view(f"S{length}")), len(self.strings) - 1)
            known = np.where(self.strings[at] == asked.view(f"S{length}"), self.first[at], np.iinfo(np.int64).max)
            part = early[rows]
            part[inside] = np.minimum(part[inside], known)
            early[rows] = part
        last = anchor[-1]
        rows = np.flatnonzero(group == last)
        asked, inside = strings(rows)
        asked, firsts = asked.view(f"S{length}"), early[rows][inside]
        if self.anchor == last:
            asked, firsts = np.concatenate((self.strings, asked)), np.concatenate((self.first, firsts))
        by = np.lexsort((firsts, asked))
        asked, firsts = asked[by], firsts[by]
        keep = np.concatenate(([True], asked[1:] != asked[:-1])) if len(asked) else np.zeros(0, bool)
        self.anchor, self.strings, self.first = last, asked[keep], firsts[keep]
        found = early[index] < doc[:, None]
        none = ~found.any(axis=1)
        begin, end = found.argmax(axis=1), found.shape[1] - 1 - found[:, ::-1].argmax(axis=1)
        return begin, np.where(none, -1, end)


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, doc_id, version, start, passage``: all strings of ``length`` bytes around every anchor."""
    size = 2 * length // 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, max_bytes=1 << 20):
                data, offsets = W.utf8(piece["text"])
                at, hashes = anchors(data, offsets, length)
                doc = np.searchsorted(offsets, at, side="right") - 1
                start = np.maximum(offsets[doc], at + size - length)
                end = np.minimum(offsets[doc + 1], at + length)
                ends = np.concatenate(([0], np.cumsum(end - start)))
                place = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
                passage = pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[place])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), piece["doc_id"].take(pa.array(doc)), piece["version"].take(pa.array(doc)), pa.array(start - offsets[doc]), passage],
                    names=["anchor", "doc_id", "version", "start", "passage"],
                )

    return texts.mapInArrow(run, "anchor bigint, doc_id bigint, version bigint, start bigint, passage binary")


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                data, offsets = W.utf8(piece["text"])
                at, hashes = anchors(data, offsets, length)
                doc = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), piece["doc_id"].take(pa.array(doc))], names=["anchor", "doc_id"])

    return texts.mapInArrow(run, "anchor bigint, doc_id bigint")


def _repeated(passages: DataFrame, length: int) -> DataFrame:
    """``doc_id, version, start, end`` of bytes in strings that an earlier document has."""
    width = 2 * length - 2 * length // 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(length)
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(at, SHARD_ROWS)
                data, offsets = W.utf8(part["passage"])
                size = np.diff(offsets)
                rows = np.zeros((len(size), width), np.uint8)
                rows[np.arange(width) < size[:, None]] = data
                anchor, doc = (part[c].to_numpy(zero_copy_only=False) for c in ("anchor", "doc_id"))
                begin, end = shard.covered(anchor.view(np.uint64), doc, rows, size)
                has = end >= begin
                start = part["start"].to_numpy(zero_copy_only=False)[has]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[has]), part["version"].filter(pa.array(has)), pa.array(start + begin[has]), pa.array(start + end[has] + length)],
                    names=["doc_id", "version", "start", "end"],
                )

    ordered = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return ordered.mapInArrow(run, "doc_id bigint, version bigint, start bigint, end bigint")


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents``.

    Removes each byte of a text that lies in a string of ``length`` bytes which also
    occurs in a document with a smaller ``doc_id``, judged on the whole input.
    ``kept`` holds the other bytes, joined. ``documents`` has ``doc_id`` and ``text``;
    other columns are ignored. Null texts count as empty. Rows that repeat an ID
    don't count as earlier than one another, and each keeps what its own text has
    alone; rows without ID are left as they are
    and remove nothing.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Tells apart the texts of rows that repeat an ID.
    texts = texts.withColumn("version", F.xxhash64("text"))
    row = ["doc_id", "version"]
    digest = texts.filter("doc_id is not null").select(*row, F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digest.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = written(digest.join(small(written(first, "copied-texts")), "digest").filter("doc_id > first").select(*row).distinct(), "copies")
    single = texts.filter("doc_id is not null").join(small(copies), row, "left_anti")

    shared = _anchors(single, length).groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
    shared = written(shared.filter("lo < hi").select("anchor"), "shared-anchors")
    found = _repeated(_passages(single, length).join(small(shared, rows=5_000_000), "anchor"), length)

    before = Window.partitionBy(*row).orderBy("start", "end")
    opens = F.col("start") > F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = written(found, "repeats").withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(before))
    spans = spans.groupBy(*row, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = written(spans.groupBy(*row).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")), "spans")
    marks = spans.unionByName(copies.select(*row, F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.lit(2**62).alias("end"))).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                out = []
                for doc_id, text, cut in zip(piece["doc_id"].to_pylist(), piece["text"].cast(pa.binary()).to_pylist(), piece["spans"].to_pylist(), strict=True):
                    cut = [(s["start"], min(s["end"], len(text))) for s in cut or [] if s["end"] < 2**62 or len(text) >= length]
                    at, kept = 0, []
                    for a, b in cut:
                        kept.append(text[at:a])
                        at = b
                    kept.append(text[at:])
                    out.append((doc_id, len(text), sum(b - a for a, b in cut), len(cut), b"".join(kept)))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], kinds[i]) for i in range(5)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return texts.join(small(marks), row, "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
