"""Token IDs in compressed files that many tasks decode at once.

IDs are compressed by a range asymmetric numeral system with one static frequency
table for all files. A block holds whole documents, in ascending order of their
IDs, as many interleaved streams that numpy advances together. Every block stands
for itself: it carries the final states, checkpoints from which decoding can start
in the middle, a checksum, and its documents' IDs and lengths. Blocks are rows of
a Parquet dataset, so writing, retries and splits are Spark's own.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm import storage
from papertrail.llm import words as W
from papertrail.llm.storage import new_path, written

_BITS = 20
_TOTAL = 1 << _BITS
_LOW = np.uint64(1 << 32)
_STREAMS = 1024
BLOCK_TOKENS = 1 << 18
CHECKPOINT_STEPS = 128
_KNOWN_RUNS = 1 << 20
# Kinds of UTF-8 bytes; the second half of the table is for those that follow 0xC3, which hold most Latin-1 letters.
_UPPER, _LOWER, _MARK = 1, 2, 3
_KIND = np.zeros(512, np.uint8)
_KIND[33:127] = _MARK
_KIND[[ord("'"), *range(48, 58)]] = 0
_KIND[65:91], _KIND[97:123] = _UPPER, _LOWER
_KIND[256 + 0x80 : 256 + 0x9F], _KIND[256 + 0x9F : 256 + 0xC0] = _UPPER, _LOWER
_KIND[[256 + 0x97, 256 + 0xB7]] = 0
_BLOCK = (
    "part int, block int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, streams int, "
    "states binary, words binary, checkpoints array<struct<step:int,word:bigint,states:binary>>, checksum bigint"
)


@dataclass
class Frequencies:
    """Shares of all token IDs, as whole numbers that sum to a power of two."""

    share: np.ndarray
    before: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "Frequencies":
        used = counts > 0
        share = np.zeros(len(counts), np.int64)
        if used.any():
            room = _TOTAL - used.sum()
            share[used] = 1 + counts[used] * room // counts.sum()
            share[np.argmax(share)] += _TOTAL - share.sum()
        before = np.concatenate(([0], np.cumsum(share)[:-1]))
        return cls(share.astype(np.uint64), before.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), share))


def encode(ids: np.ndarray, table: Frequencies) -> tuple[int, np.ndarray, np.ndarray, list[tuple[int, int, np.ndarray]]]:
    """Number of streams, final states, 32-bit words, and checkpoints (step, word, states)."""
    streams = int(min(_STREAMS, max(1, len(ids) // 256)))
    steps = -(-len(ids) // streams)
    filled = np.concatenate((ids, np.full(steps * streams - len(ids), ids[-1] if len(ids) else 0, ids.dtype))).reshape(steps, streams)
    state, out, marks, size = np.full(streams, _LOW), [], [], 0
    bits, half = np.uint64(_BITS), np.uint64(32)
    for step in range(steps - 1, -1, -1):
        share = table.share[filled[step]]
        full = (state >> np.uint64(64 - _BITS)) >= share
        out.append(state[full].astype(np.uint32))
        size += len(out[-1])
        state[full] >>= half
        state = ((state // share) << bits) + state % share + table.before[filled[step]]
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((step, size, state.copy()))
    words = np.concatenate([np.zeros(0, np.uint32), *out[::-1]])
    return streams, state, words, [(step, len(words) - back, states) for step, back, states in reversed(marks)]


def decode(n: int, streams: int, state: np.ndarray, words: np.ndarray, table: Frequencies, step: int = 0, word: int = 0) -> np.ndarray:
    """IDs from ``step * streams`` on; ``state`` and ``word`` are those of a checkpoint or the block's start."""
    steps = -(-n // streams)
    out = np.empty((steps - step, streams), np.uint32)
    state, mask, bits, half = state.copy(), np.uint64(_TOTAL - 1), np.uint64(_BITS), np.uint64(32)
    for i in range(steps - step):
        slot = state & mask
        symbol = out[i] = table.symbol[slot]
        state = table.share[symbol] * (state >> bits) + slot - table.before[symbol]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << half) | words[word : word + len(low)]
        word += len(low)
    return out.reshape(-1)[: n - step * streams]


def _parts(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of all texts that are tokenized by themselves, and for each text the number of runs before it.

    Runs end at white space and where a Latin letter meets punctuation. The apostrophe
    stays with its letters, which it may form a token with. Latin-1 letters are
    lower-cased, unless a combining character may follow.
    """
    data, offsets = W.utf8(column)
    after_lead = np.zeros(len(data), bool)
    after_lead[1:] = data[:-1] == 0xC3
    kind = _KIND[data + (after_lead.astype(np.uint16) << 8)]
    alone = np.ones(len(data), bool)
    alone[:-1] = data[1:] < 0xC4
    data = data + ((kind == _UPPER) & alone) * np.uint8(32)
    mark, letter = kind == _MARK, (kind == _UPPER) | (kind == _LOWER)
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:] & ~after_lead[1:])) + 1
    starts, ends, first = W.word_spans(data, np.concatenate((offsets, cuts)))
    ends = np.concatenate(([0], np.cumsum(ends - starts)))
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[~W.is_space(data)])])
    return runs.dictionary_encode(), first[: len(offsets)]


class _Encoder:
    """The tokenizers library with the IDs of all runs that it has encoded, up to a number of them."""

    def __init__(self, path: str, end: int):
        from tokenizers import Tokenizer, pre_tokenizers

        # Tasks already share the cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for library in (self.library, self.words):
            library.no_truncation()
            library.no_padding()
        # Lower-case words need neither normalizing nor a search for punctuation.
        self.words.normalizer = None
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        suffix = self.library.model.end_of_word_suffix
        self.closes = np.zeros(1 << 16, bool)
        self.closes[[i for t, i in self.library.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.end = end
        self._forget()

    def _forget(self) -> None:
        """Keeps the end ID alone, as the run of no text."""
        self.known = pa.array([b""], pa.large_binary())
        self.ids, self.ends = np.array([self.end], np.uint16), np.array([0, 1])

    def _learn(self, runs: pa.Array) -> np.ndarray:
        """Encodes ``runs`` that are not known; returns their places."""
        data, offsets = W.utf8(runs)
        kind = _KIND[data + ((np.concatenate(([0], data[:-1])) == 0xC3).astype(np.uint16) << 8)]
        strange = np.concatenate(([0], np.cumsum((kind != _LOWER) & (data != 0xC3))))
        simple = np.diff(strange[offsets]) == 0
        texts = runs.cast(pa.large_string())
        words, others = texts.filter(pa.array(simple)), texts.filter(pa.array(~simple)).to_pylist()
        joined = [pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part.cast(pa.string())), " ")[0].as_py()
                  for part in (words[at : at + 4096] for at in range(0, len(words), 4096))]
        found = [np.array(e.ids, np.uint16) for e in self.words.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint16), *found])
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer does not mark the last token of every word")
        rest = [np.array(e.ids, np.uint16) for e in self.library.encode_batch_fast(others, add_special_tokens=False)]
        lengths = np.cumsum([len(r) for r in rest], dtype=np.int64)
        place = np.empty(len(runs), np.int64)
        place[simple] = len(self.known) + np.arange(len(words))
        place[~simple] = len(self.known) + len(words) + np.arange(len(others))
        self.known = pa.concat_arrays([self.known, runs.filter(pa.array(simple)), runs.filter(pa.array(~simple))])
        self.ends = np.concatenate((self.ends, self.ends[-1] + ends, self.ends[-1] + len(ids) + lengths))
        self.ids = np.concatenate((self.ids, ids, *rest))
        return place

    def __call__(self, column: pa.Array) -> pa.Array:
        """Every text's IDs and the end ID."""
        column = pc.fill_null(column, "")
        whole = np.zeros(len(column), bool)
        for token in self.special:
            whole |= pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        if whole.any():  # A special token may lie across runs.
            texts = column.filter(pa.array(whole)).to_pylist()
            found = iter([np.array([*e.ids, self.end], np.uint16).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)])
            others = iter(self(column.filter(pa.array(~whole))).to_pylist())
            return pa.array([next(found if w else others) for w in whole], pa.binary())
        runs, first = _parts(column)
        if len(self.known) > _KNOWN_RUNS:
            self._forget()
        place = pc.index_in(runs.dictionary, value_set=self.known)
        new = place.is_null().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().copy()
        place[new] = self._learn(runs.dictionary.filter(pa.array(new)))
        order = np.insert(place[runs.indices.to_numpy(zero_copy_only=False)], first[1:], 0)
        size = np.diff(self.ends)[order]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(self.ends[order] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = 2 * ends[first + np.arange(len(first))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())


def tokenized(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``doc_id`` and ``ids``: every whole text's token IDs and ``end``, as little-endian unsigned 16-bit integers.

    Encodes with the tokenizers library, each distinct word of a task once. The
    tokenizer must lower-case, drop white space, split letters from punctuation, mark
    the last token of a word, and have fewer than 65,536 IDs.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(SparkFiles.get(name), end)
        for batch in batches:
            for piece in W.pieces(batch, max_bytes=1 << 22):
                yield pa.RecordBatch.from_arrays([piece["doc_id"], encoder(piece["text"])], names=["doc_id", "ids"])

    return storage.texts(documents).mapInArrow(run, "doc_id bigint, ids binary")


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Writes ``doc_id, ids`` to ``path`` in ascending order of ``doc_id``: ``blocks`` and their ``frequencies``."""
    spark = tokens.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(W.utf8(batch["ids"])[0].view(np.uint16), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    sent = spark.sparkContext.broadcast(_frequencies(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, block = sent.value, TaskContext.get().partitionId(), 0
        ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            values = np.concatenate(parts)
            streams, states, words, marks = encode(values, table)
            row = {
                "part": part, "block": block, "doc_ids": ids, "lengths": [len(p) for p in parts], "n_tokens": len(values),
                "streams": streams, "states": states.tobytes(), "words": words.tobytes(),
                "checkpoints": [{"step": s, "word": w, "states": x.tobytes()} for s, w, x in marks],
                "checksum": zlib.crc32(values.astype("<u4").tobytes()),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                ids.append(doc_id)
                parts.append(np.frombuffer(value.as_buffer(), np.uint16))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield packed()
                    ids, parts, size, block = [], [], 0, block + 1
        if ids:
            yield packed()

    mark = pa.struct([("step", pa.int32()), ("word", pa.int64()), ("states", pa.binary())])
    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()), ("streams", pa.int32()), ("states", pa.binary()), ("words", pa.binary()),
        ("checkpoints", pa.list_(mark)), ("checksum", pa.int64()),
    ])
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def _frequencies(spark: SparkSession, path: str) -> Frequencies:
    counts = np.zeros(1 << 16, np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").toLocalIterator():
        counts[row.id] = row.n
    return Frequencies.of(counts)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files at ``path``.

    ``start`` counts the tokens of all documents before, ``ids`` holds little-endian
    unsigned 32-bit integers. A block whose checksum is wrong raises an error.
    """
    sent = spark.sparkContext.broadcast(_frequencies(spark, path))
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", inside.alias("inside"), "n_tokens").join(parts, "part")
    starts = starts.select("part", "block", (F.col("inside") + F.col("part_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch[c][row].as_py() for c in ("part", "block", "doc_ids", "lengths", "n_tokens", "streams", "states", "words", "checksum")}
                ids = decode(b["n_tokens"], b["streams"], np.frombuffer(b["states"], np.uint64), np.frombuffer(b["words"], np.uint32), table)
                data = ids.astype("<u4").tobytes()
                if zlib.crc32(data) != b["checksum"]:
                    raise ValueError(f"block {b['block']} of part {b['part']} is damaged")
                ends = np.cumsum(b["lengths"]).tolist()
                begins = [0, *ends[:-1]]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["part"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                        pa.array(begins, pa.int64()), pa.array(b["lengths"], pa.int64()),
                        pa.array([data[4 * x : 4 * y] for x, y in zip(begins, ends, strict=True)], pa.binary()),
                    ],
                    names=["part", "block", "doc_id", "begin", "n_tokens", "ids"],
                )

    found = blocks.mapInArrow(run, "part int, block int, doc_id bigint, begin bigint, n_tokens bigint, ids binary")
    return found.join(F.broadcast(starts), ["part", "block"]).select("doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids")


def write_documents(documents: DataFrame, tokenizer: str, end: int = 1) -> str:
    """Encodes ``doc_id`` and ``text`` of every document into new token files and returns their path.

    Null and empty texts have the end ID alone. Repeated rows are written each;
    rows without ``doc_id`` come first. No rows give files without blocks.
    """
    path = new_path(documents.sparkSession, "token-files")
    write_token_files(written(tokenized(documents, tokenizer, end), "tokens", compression="zstd"), path)
    return path
