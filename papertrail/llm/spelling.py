"""Spelling variants: the words one edit apart, and the form that a rare one most likely stands for.

The vocabulary is counted over all texts, sorted and cut into blocks, and each
block becomes an FM-index: its words between delimiters, with intervals of
suffix ranks instead of the suffixes. Of two words that differ by one edit, one
half of either is found unchanged in the other. So a word is looked up twice:
its first half exactly and the second with one edit allowed, then the other way
round in an index of reversed words. A half's matches lie side by side in the
sorted vocabulary, so a word visits only the blocks that can hold them, and a
frequent beginning fills several blocks instead of one.
"""

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.llm.storage import written
from papertrail.llm.words import pieces

_LETTERS = re.compile("[a-zÀ-ÿ]+")
_LAST = "\U0010ffff"
_END, _DELIMITER, _FIRST_LETTER = 0, 1, 2


def count_words(documents: DataFrame, min_length: int = 6, misprint_every: int = 199, max_held: int = 500_000) -> DataFrame:
    """``word, n``: every run of letters of at least ``min_length`` code points and how often it occurs.

    Only A-Z are lower-cased. Of the different words of a document, one in
    ``misprint_every`` loses a letter, chosen by a hash of the document's ID and the
    word, so that the vocabulary holds misprints whose origin is known. A null text
    has no words; a null ID counts as an empty one. A task holds up to ``max_held``
    words before it hands its counts on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

        for batch in (part for whole in batches for part in pieces(whole)):
            for doc_id, text in zip(batch["id"].to_pylist(), pc.ascii_lower(pc.fill_null(batch["text"], "")).to_pylist()):
                seed = zlib.crc32(f"{doc_id}:".encode())
                for word, n in Counter(map(itemgetter(0), _LETTERS.finditer(text))).items():
                    if len(word) < min_length:
                        continue
                    h = zlib.crc32(word.encode(), seed)
                    if h % misprint_every == 0:
                        word = word[: h % len(word)] + word[h % len(word) + 1 :]
                        if len(word) < min_length:
                            continue
                    total[word] += n
            if len(total) > max_held:
                yield counted()
                total.clear()
        yield counted()

    ids = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    return documents.select(ids, "text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _suffix_ranks(codes: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by sorting ever longer prefixes."""
    rank, width = codes.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        both = rank * (len(codes) + 1) + after
        order = np.argsort(both, kind="stable")
        both = both[order]
        rank[order] = np.concatenate(([0], np.cumsum(both[1:] != both[:-1])))
        if rank[order[-1]] == len(codes) - 1:
            return order
        width *= 2


class WordIndex:
    """An FM-index that reads words from their first letter on and finds those one edit away."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\n" + "\n".join(w[::-1] for w in words) + "\n").encode("utf-32-le"), np.uint32)
        self.letters = np.unique(text)[1:]
        codes = np.append(np.searchsorted(self.letters, text) + _FIRST_LETTER, _END)
        codes[np.flatnonzero(text == 10)] = _DELIMITER
        suffixes = _suffix_ranks(codes)
        self.size = len(codes)
        self.before = codes[suffixes - 1]
        rows = np.argsort(self.before, kind="stable")
        self.places = self.before[rows] * self.size + rows
        self.word_of = np.searchsorted(np.flatnonzero(codes == _DELIMITER), suffixes)

    def extend(self, code: np.ndarray | int, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes in ``lo:hi`` with the letter ``code`` put before them."""
        base = np.asarray(code, np.int64) * self.size
        return np.searchsorted(self.places, base + lo), np.searchsorted(self.places, base + hi)

    def any_letter(self, query: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every state followed by each letter that occurs there: ``query, code, lo, hi``."""
        states, sigma = np.arange(len(lo)), len(self.letters)
        wide = hi - lo > sigma
        pairs = [(states[wide, None] * (sigma + 2) + np.arange(_FIRST_LETTER, sigma + 2)).ravel()]
        width = (hi - lo)[~wide]
        rows = np.repeat(lo[~wide] - np.cumsum(width) + width, width) + np.arange(width.sum())
        found = np.repeat(states[~wide], width) * (sigma + 2) + self.before[rows]
        pairs.append(np.unique(found[self.before[rows] >= _FIRST_LETTER]))
        state, code = np.divmod(np.concatenate(pairs), sigma + 2)
        new_lo, new_hi = self.extend(code, lo[state], hi[state])
        some = new_hi > new_lo
        return query[state[some]], code[some], new_lo[some], new_hi[some]

    def one_edit_away(self, words: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``words``, all of one length, and of the index words that differ by one edit after the first ``exact`` letters."""
        length = len(words[0])
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)
        place = np.searchsorted(self.letters, text)
        known = np.append(self.letters, 0)[place] == text
        codes = np.where(known, place, len(self.letters)) + _FIRST_LETTER
        query = np.arange(len(words))
        lo, hi = self.extend(_DELIMITER, np.zeros_like(query), np.full_like(query, self.size))
        for i in range(exact):
            lo, hi = self.extend(codes[query, i], lo, hi)
            some = hi > lo
            query, lo, hi = query[some], lo[some], hi[some]
        edited = tuple(np.zeros(0, np.int64) for _ in range(3))
        for i in range(exact, length + 1):
            other = self.any_letter(query, lo, hi)
            if i == length:
                edited = tuple(map(np.concatenate, zip(edited, (other[0], *other[2:]))))
                break
            same = other[1] == codes[other[0], i]
            changed = tuple(a[~same] for a in (other[0], *other[2:]))
            # An added letter is followed by the word's own; a replaced or a left-out one is not.
            on = tuple(map(np.concatenate, zip(edited, changed)))
            on = (on[0], *self.extend(codes[on[0], i], on[1], on[2]))
            some = on[2] > on[1]
            edited = tuple(map(np.concatenate, zip(tuple(a[some] for a in on), changed, (query, lo, hi))))
            query, lo, hi = (a[same] for a in (other[0], *other[2:]))
        lo, hi = self.extend(_DELIMITER, edited[1], edited[2])
        some = hi > lo
        return edited[0][some], self.word_of[lo[some]]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Looks up the queries of each block; its index words come first."""
    block, index, words, counts = None, None, [], []
    for batch in batches:
        blocks, exact = batch["block"].to_numpy(), batch["exact"].to_numpy()
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | ((exact[1:] == 0) != (exact[:-1] == 0))) + 1
        for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
            part = batch.slice(start, end - start)
            if blocks[start] != block:
                block, index, words, counts = blocks[start], None, [], []
            if exact[start] == 0:
                words += part["key"].to_pylist()
                counts.append(part["n"].to_numpy())
                continue
            if not words:
                continue
            if index is None:
                index, numbers = WordIndex(words), np.concatenate(counts)
            keys, halves = part["key"].to_pylist(), exact[start:end]
            shape = np.array([len(k) for k in keys]) * (1 << 32) + halves
            for one in np.unique(shape):
                at = np.flatnonzero(shape == one)
                query, near = index.one_edit_away([keys[i] for i in at], int(one & 0xFFFFFFFF))
                step = -1 if block % 2 else 1
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([keys[i][::step] for i in at[query]], pa.string()),
                    "near": pa.array([words[i][::step] for i in near], pa.string()), "near_n": numbers[near],
                })


def near_words(vocabulary: DataFrame, block_words: int = 100_000) -> DataFrame:
    """``word, near, near_n``: every ordered pair of words of ``vocabulary`` (``word, n``, distinct) that differ by one edit.

    An edit adds, drops or replaces one code point. Words need two code points at
    least. The driver learns the first word of every block, one for ``block_words`` words.
    """
    keys = vocabulary.select(F.posexplode(F.array("word", F.reverse("word"))).alias("side", "key"), "n")
    parts = max(1, -(-2 * vocabulary.count() // block_words))
    # A block has one side only: its number is twice the partition's, plus the side.
    block = (F.spark_partition_id() * 2 + F.col("side")).alias("block")
    index = written(keys.repartitionByRange(parts, "side", "key").select(block, "side", "key", "n"), "spelling-index")
    firsts = sorted((r.side, r.key, r.block) for r in index.groupBy("side", "block").agg(F.min("key").alias("key")).collect())
    starts = [(side, key) for side, key, _ in firsts]

    def visits(side: int, half: str) -> list[int]:
        first = max(0, bisect_right(starts, (side, half)) - 1)
        return [b for s, _, b in firsts[first : bisect_right(starts, (side, half + _LAST))] if s == side]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for side, key in zip(batch["side"].to_pylist(), batch["key"].to_pylist()):
                exact = (len(key) + side) // 2
                out += [(b, key, exact) for b in visits(side, key[:exact])]
            to, key, exact = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(to, pa.int32()), "key": pa.array(key, pa.string()),
                "exact": pa.array(exact, pa.int32()), "n": pa.nulls(len(to), pa.int64()),
            })

    schema = "block int, key string, exact int, n bigint"
    rows = index.select("block", "key", F.lit(0).alias("exact"), "n").unionByName(index.select("side", "key").mapInArrow(routed, schema))
    dealt = rows.repartition(parts, "block").sortWithinPartitions("block", F.col("exact") > 0)
    return dealt.mapInArrow(_search, "word string, near string, near_n bigint").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``word, form`` lead in the end. Each step doubles the way covered."""
    paths = written(forms.select("word", F.col("form").alias("root")), "spelling-paths")
    while True:
        on = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = paths.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = written(longer, "spelling-paths")
        if longer.filter("moved").isEmpty():
            return paths
        paths = longer.drop("moved")


def group_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, misprint_every: int = 199) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``min_count`` occurrences.

    ``form`` is the most frequent word one edit away (of equally frequent ones the
    first in code-point order) if it is ``times`` as frequent as the word, else null.
    ``root`` is where the forms lead in the end, or the word itself. No texts give no rows.
    """
    vocabulary = written(count_words(documents, min_length, misprint_every).filter(F.col("n") >= min_count), "spelling-words")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    found = written(vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ), "spelling-near")
    roots = _last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
