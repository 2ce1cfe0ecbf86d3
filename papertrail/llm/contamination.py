"""Finds benchmark items inside documents: MinHash containment search by size class.

An item's words rarely fill more than a small part of a long document, so the
MinHash signature of a whole document says nothing about it. Items are therefore
put in classes by their number of shingles, and for each class every document is
read as overlapping passages of two to four times that length. An item and a passage that
holds it then share a fair part of their shingles, and one of ``hashes`` minima
agrees almost surely (a passage that holds 0.8 of an item is missed with a
probability under 0.002, one that holds all of it with one under 0.0001).
Every pair found so is verified: the exact share of the item's distinct shingles
that the whole document has must reach ``threshold``.

Nothing is shuffled. The items travel to the documents in blocks of bounded size;
more items mean more blocks, each compared with all documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.llm import storage
from papertrail.llm import words as W

RESULT = "doc_id bigint, item_id bigint, n_shared bigint, n_item_shingles bigint, containment double"


def _multipliers(hashes: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _short(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)


class ItemBlock:
    """Shingle sets and signatures of a block of items, by size class."""

    def __init__(self, rows: list[tuple[int, str]], width: int, hashes: int):
        runs, before = W.text_shingles(pa.array([t for _, t in rows], pa.large_string()), width)
        self.ids, self.sets, classes = [], [], {}
        for i, (item, _) in enumerate(rows):
            own = W.distinct(runs[before[i] : before[i + 1]])
            if len(own):
                classes.setdefault(int(np.ceil(np.log2(len(own)))), []).append(len(self.ids))
                self.ids.append(item)
                self.sets.append(own)
        self.classes = {}
        factors = _multipliers(hashes)
        for level, members in classes.items():
            minima = np.array([[(_short(self.sets[m]) * f).min() for f in factors] for m in members], np.uint32)
            tables = []
            for j in range(hashes):
                order = np.argsort(minima[:, j], kind="stable")
                marks = np.zeros(1 << 16, dtype=bool)
                marks[minima[:, j] & 0xFFFF] = True
                tables.append((marks, minima[order, j], np.array(members)[order]))
            self.classes[level] = tables


def _halves(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places that each pair of neighbours has, for texts with ``count`` values each; an odd last value is its own pair."""
    pairs = (count + 1) // 2
    first = np.repeat(np.cumsum(count) - count, pairs)
    left = first + 2 * (np.arange(len(first)) - np.repeat(np.cumsum(pairs) - pairs, pairs))
    return left, np.minimum(left + 1, np.repeat(np.cumsum(count) - 1, pairs))


def _candidates(runs: np.ndarray, before: np.ndarray, items: ItemBlock, hashes: int) -> set[tuple[int, int]]:
    """Pairs of a text's place and an item's place of which one minimum agrees.

    A text has one minimum for each ``2 ** level`` of its shingles, so that the higher
    levels take less and less memory, whatever the length of the longest item.
    """
    found: set[tuple[int, int]] = set()
    count = np.diff(before)
    has = np.flatnonzero(count)
    if not len(has) or not items.classes:
        return found
    count, factors = count[has], _multipliers(hashes)
    halves, owners, level_counts = [], {}, count
    for level in range(max(items.classes) + 1):
        if level:
            halves.append(_halves(level_counts))
            level_counts = (level_counts + 1) // 2
        if level in items.classes:
            owner = np.repeat(has, level_counts)
            owners[level] = owner, np.flatnonzero(owner[1:] == owner[:-1])
    short = _short(runs)
    for j, factor in enumerate(factors):
        least = short * factor
        for level in range(max(items.classes) + 1):
            if level:
                left, right = halves[level - 1]
                least = np.minimum(least[left], least[right])
            if level not in items.classes:
                continue
            owner, same = owners[level]
            passage = least.copy()
            passage[same] = np.minimum(least[same], least[same + 1])
            marks, minima, members = items.classes[level][j]
            for p in np.flatnonzero(marks[passage & 0xFFFF]):
                lo, hi = np.searchsorted(minima, passage[p]), np.searchsorted(minima, passage[p], side="right")
                found.update((int(owner[p]), int(m)) for m in members[lo:hi])
    return found


def find_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    hashes: int = 32,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id, item_id, n_shared,
    n_item_shingles, containment``. Null or empty texts hold nothing and are found
    nowhere. An item of fewer than ``width`` words is found only as a whole text.
    Repeated document or item rows give repeated result rows. ``block_bytes``
    bounds the text of the items that are sent to the executors at once.
    """
    spark = documents.sparkSession
    docs = storage.texts(documents)
    result, rows, size = None, [], 0

    def search(block: list[tuple[int, str]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = ItemBlock(sent.value, width, hashes)
            for batch in batches:
                for piece in W.pieces(batch):
                    runs, before = W.text_shingles(piece["text"], width)
                    ids, out = piece["doc_id"], []
                    sets: dict[int, np.ndarray] = {}
                    for d, m in sorted(_candidates(runs, before, own, hashes)):
                        if d not in sets:
                            sets = {d: W.distinct(runs[before[d] : before[d + 1]])}
                        at = np.searchsorted(sets[d], own.sets[m])
                        shared = int((sets[d][np.minimum(at, len(sets[d]) - 1)] == own.sets[m]).sum())
                        if shared >= threshold * len(own.sets[m]):
                            out.append((ids[d].as_py(), own.ids[m], shared, len(own.sets[m]), shared / len(own.sets[m])))
                    names = ["doc_id", "item_id", "n_shared", "n_item_shingles", "containment"]
                    kinds = [pa.int64()] * 4 + [pa.float64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[i] for r in out], kinds[i]) for i in range(5)], names=names
                    )

        return docs.mapInArrow(run, RESULT)

    for row in items.filter(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        if rows and size + len(row.text) > block_bytes:
            found = search(rows)
            result, rows, size = found if result is None else result.unionAll(found), [], 0
        rows.append((row.item_id, row.text))
        size += len(row.text)
    found = search(rows)
    return found if result is None else result.unionAll(found)
