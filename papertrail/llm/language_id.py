"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of letters given the up to three before them in the
same word. All models live in arrays sorted by a packed key of four symbols, so a
text's letters are looked up by binary search, many at once. A text gets the
language under which its letters take the fewest bits on average.

The counts come from all training texts, and every letter sequence takes part. If
there are more sequences than the executors should hold, they hold the values of the
frequent ones only; the others are kept in tables, and what a text has of them is
joined with these. The confidence and the limit beyond which a text counts as no
known language are calibrated on all training texts.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm import storage
from papertrail.llm import words as W
from papertrail.llm.storage import written

UNDETERMINED = "und"
_ORDER = 4
_SHORT = 40
_PIECE_BYTES = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For every code point the lower-case letter's symbol, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint16)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = min(ord(c.lower()[0]), 0xFFFF)
    return table


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed symbols of every letter and word end with what precedes them in the word,
    the number of them before each text, and the number of letters of each text."""
    data, offsets = W.utf8(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    leads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    first = np.minimum(leads[offsets], len(points))
    symbol = np.concatenate((np.zeros(3, np.uint64), _letters()[points].astype(np.uint64)))
    one = symbol[2:-1].copy()
    one[first[:-1][first[:-1] < len(one)]] = 0
    two = np.where(one > 0, np.concatenate((np.zeros(1, np.uint64), one[:-1])), np.uint64(0)) if len(one) else one
    three = np.where(two > 0, np.concatenate((np.zeros(1, np.uint64), two[:-1])), np.uint64(0)) if len(one) else one
    symbol = symbol[3:]
    used = (symbol > 0) | (one > 0)
    key = (three << np.uint64(48)) | (two << np.uint64(32)) | (one << np.uint64(16)) | symbol
    seen = np.concatenate(([0], np.cumsum(used)))[first]
    letters = np.concatenate(([0], np.cumsum(symbol > 0)))[first]
    return key[used], seen, np.diff(letters)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of the rows of ``values`` that belong to each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(values[order], at, axis=0) if len(at) else values[:0]


@dataclass
class LanguageModels:
    """Sorted keys with natural-log probabilities by language, from the longest order down to one symbol.

    With ``tables`` (the folder of all sequences and contexts), the arrays hold only frequent sequences of the longest order.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: float
    sharpness: float = 1.0
    limits: np.ndarray | None = None
    tables: str | None = None

    @classmethod
    def fit(cls, languages: list[str], keys: np.ndarray, counts: np.ndarray) -> "LanguageModels":
        """From distinct four-symbol keys and their counts by language (one column each)."""
        tables = []
        for order in range(_ORDER, 0, -1):
            tables.append((keys, counts))
            shorter = keys & np.uint64((1 << 16 * (order - 1)) - 1)
            keys, counts = _sums(shorter, (counts > 0).astype(np.float64))
        unseen = -np.log(max(2, len(tables[-1][0])) + 1.0)
        out = cls(languages, [], [], [], [], unseen)
        below_keys, below = np.zeros(0, np.uint64), np.zeros((0, len(languages)))
        for keys, counts in reversed(tables):
            once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.5, 0.95)
            contexts, sums = _sums(keys >> np.uint64(16), np.concatenate((counts, counts > 0), axis=1))
            total, kinds = np.split(sums, 2, axis=1)
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            at = np.searchsorted(contexts, keys >> np.uint64(16))
            if len(below_keys):
                mask = np.uint64((1 << 16 * len(out.keys)) - 1)
                lower = np.exp(below[np.searchsorted(below_keys, keys & mask)])
            else:
                lower = np.exp(unseen)
            log = np.log(np.maximum(counts - discount, 0) / np.maximum(total[at], 1) + weight[at] * lower)
            out.keys.insert(0, keys)
            out.logs.insert(0, log.astype(np.float32))
            out.contexts.insert(0, contexts)
            out.backoffs.insert(0, np.log(weight).astype(np.float32))
            below_keys, below = keys, log
        return out

    def log_probabilities(self, keys: np.ndarray, order: int = 0) -> np.ndarray:
        """One row for each key, one column for each language."""
        if order == _ORDER:
            return np.full((len(keys), len(self.languages)), self.unseen, np.float32)
        table = self.keys[order]
        if not len(table):
            return np.full((len(keys), len(self.languages)), self.unseen, np.float32)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        out = self.logs[order][at]
        missing = np.flatnonzero(table[at] != keys)
        if len(missing):
            keys = keys[missing]
            context = keys >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            known = (self.contexts[order][at] == context)[:, None]
            shorter = keys & np.uint64((1 << 16 * (_ORDER - 1 - order)) - 1)
            out[missing] = np.where(known, self.backoffs[order][at], 0) + self.log_probabilities(shorter, order + 1)
        return out

    def sums(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Of each text: the log probability by language, the numbers of symbols and letters, and the keys left to the tables."""
        keys, first, letters = _grams(column)
        out, left = np.zeros((len(letters), len(self.languages))), [keys[:0]] * len(letters)
        if self.tables:
            held = np.isin(keys, self.keys[0])
            logs = np.zeros((len(keys), len(self.languages)), np.float32)
            logs[held] = self.logs[0][np.searchsorted(self.keys[0], keys[held])]
            left = [keys[a:b][~held[a:b]] for a, b in zip(first[:-1], first[1:], strict=True)]
        else:
            logs = self.log_probabilities(keys)
        has = np.diff(first) > 0
        if has.any():
            out[has] = np.add.reduceat(logs.astype(np.float64), first[:-1][has], axis=0)
        return out, np.diff(first), letters, left

    def posterior(self, entropies: np.ndarray) -> np.ndarray:
        scaled = -self.sharpness * entropies
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, max_grams: int = 1 << 20) -> LanguageModels | None:
    """Models of the languages in ``lang`` from the texts in ``text``; None if no row has both.

    Executors hold about ``max_grams`` letter sequences; beyond that, the rare ones stay in tables and count all the same.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
            return [_sums(np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]))]

        for batch in batches:
            for piece in W.pieces(batch, max_bytes=_PIECE_BYTES):
                for lang in piece["lang"].unique().to_pylist():
                    own = piece.filter(pc.equal(piece["lang"], lang))
                    keys = np.sort(_grams(own["text"])[0])
                    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
                    parts = held.setdefault(lang, [])
                    parts.append((keys[at], np.diff(np.append(at, len(keys)))))
                    if len(parts) > 16:
                        held[lang] = merged(parts)
        for lang, parts in held.items():
            keys, n = merged(parts)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"],
            )

    counts = labelled.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = written(counts, "letter-sequences")
    languages = sorted(x.lang for x in counts.select("lang").distinct().collect())
    if not languages:
        return None
    if counts.count() <= max_grams:
        models = _in_arrays(counts, languages)
    else:
        total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        frequent = counts.join(F.broadcast(total), "lang").filter(F.col("n") * max_grams >= F.col("total") * len(languages))
        models = _in_tables(counts, languages, frequent.select("gram").distinct())
    return _calibrated(models, labelled)


def _in_arrays(counts: DataFrame, languages: list[str]) -> LanguageModels:
    held = counts.toArrow()
    keys, place = np.unique(held["gram"].to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(keys), len(languages)))
    table[place, np.searchsorted(np.array(languages, dtype=object), held["lang"].to_numpy())] = held["n"].to_numpy()
    return LanguageModels.fit(languages, keys, table)


def _last(gram: Column, order: int) -> Column:
    """The last ``order`` symbols of a packed key."""
    return gram if order == _ORDER else gram.bitwiseAND(F.lit((1 << 16 * order) - 1))


def _in_tables(counts: DataFrame, languages: list[str], frequent: DataFrame) -> LanguageModels:
    """The same models as ``LanguageModels.fit`` makes, computed and kept in tables.

    ``sequences`` and ``contexts`` hold a row for each language and key of each order.
    """
    spark, path = counts.sparkSession, storage.new_path(counts.sparkSession, "language-models")
    by_order = {_ORDER: counts}
    for order in range(_ORDER - 1, 0, -1):
        shorter = by_order[order + 1].groupBy("lang", _last(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("n"))
        by_order[order] = written(shorter, "letter-sequences")
    unseen = float(-np.log(max(2, by_order[1].select("gram").distinct().count()) + 1.0))
    for order in range(1, _ORDER + 1):
        own = by_order[order].withColumn("context", F.shiftrightunsigned("gram", 16))
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.least(F.greatest(once / F.greatest(once + 2 * twice, F.lit(1)), F.lit(0.5)), F.lit(0.95))
        discounts = F.broadcast(own.groupBy("lang").agg(discount.alias("discount")))
        contexts = own.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).join(discounts, "lang")
        contexts = contexts.withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total"))
        own = own.join(contexts, ["lang", "context"])
        if order > 1:
            below = spark.read.parquet(f"{path}/sequences/{order - 1}").select("lang", F.col("gram").alias("short"), F.exp("log").alias("lower"))
            own = own.withColumn("short", _last(F.col("gram"), order - 1)).join(below, ["lang", "short"])
        else:
            own = own.withColumn("lower", F.exp(F.lit(unseen)))
        log = F.log(F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total") + F.col("weight") * F.col("lower"))
        own.select("lang", "gram", log.alias("log")).write.parquet(f"{path}/sequences/{order}")
        contexts.select("lang", "context", F.log("weight").alias("backoff")).write.parquet(f"{path}/contexts/{order}")
    models = LanguageModels(languages, [], [], [], [], unseen, tables=path)
    held = _looked_up(frequent, models).orderBy("gram", "lang").toArrow()
    keys = held["gram"].to_numpy().view(np.uint64).reshape(-1, len(languages))[:, 0]
    order = np.argsort(keys)
    models.keys, models.logs = [keys[order]], [held["log"].to_numpy().reshape(-1, len(languages))[order].astype(np.float32)]
    return models


def _looked_up(grams: DataFrame, models: LanguageModels) -> DataFrame:
    """``gram, lang, log`` for each distinct ``gram`` and language, from the tables."""
    spark = grams.sparkSession
    out = grams.select("gram", F.explode(F.array(*map(F.lit, models.languages))).alias("lang"), F.lit(0.0).alias("log"), F.lit(True).alias("open"))
    for order in range(_ORDER, 0, -1):
        own = spark.read.parquet(f"{models.tables}/sequences/{order}").select("lang", F.col("gram").alias("key"), F.col("log").alias("found"))
        contexts = spark.read.parquet(f"{models.tables}/contexts/{order}")
        key = _last(F.col("gram"), order)
        out = out.withColumns({"key": key, "context": F.shiftrightunsigned(key, 16)})
        out = out.join(own, ["lang", "key"], "left").join(contexts, ["lang", "context"], "left")
        step = F.when(F.col("open"), F.coalesce("found", "backoff", F.lit(0.0))).otherwise(0.0)
        out = out.select("gram", "lang", (F.col("log") + step).alias("log"), (F.col("open") & F.col("found").isNull()).alias("open"))
    return out.select("gram", "lang", (F.col("log") + F.when(F.col("open"), models.unseen).otherwise(0.0)).alias("log"))


def _entropies(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, the text's mean ``nats`` per symbol by language, and its number of ``letters``."""
    sent = texts.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            for piece in W.pieces(batch, max_bytes=_PIECE_BYTES):
                sums, symbols, letters, left = own.sums(piece["text"])
                width = np.arange(len(letters) + 1, dtype=np.int32)
                ends = np.concatenate(([0], np.cumsum([len(x) for x in left])))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"],
                        pa.ListArray.from_arrays(pa.array(width * len(own.languages)), pa.array(sums.reshape(-1))),
                        pa.array(symbols.astype(np.int64)),
                        pa.array(letters.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*left, np.zeros(0, np.uint64)]).view(np.int64))),
                    ],
                    names=["doc_id", "sums", "symbols", "letters", "left"],
                )

    rows = texts.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, sums array<double>, symbols bigint, letters bigint, left array<bigint>"
    )
    if models.tables:
        rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "letter-sums")
        left = rows.select("row", F.explode("left").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("n"))
        values = _looked_up(left.select("gram").distinct(), models)
        more = left.join(values, "gram").groupBy("row", "lang").agg(F.sum(F.col("n") * F.col("log")).alias("log"))
        more = more.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("lang", "log")))["log"].alias("more"))
        both = F.zip_with("sums", "more", lambda a, b: a + b)
        rows = rows.join(more, "row", "left").withColumn("sums", F.coalesce(both, "sums"))
    return rows.select("doc_id", F.transform("sums", lambda x: -x / F.greatest("symbols", F.lit(1))).alias("nats"), "letters")


def _calibrated(models: LanguageModels, labelled: DataFrame) -> LanguageModels:
    """Sets the sharpness that makes the true languages likeliest, and each language's limit."""
    place = F.array_position(F.array(*map(F.lit, models.languages)), F.col("lang")) - 1
    scored = _entropies(labelled.withColumn("doc_id", place).filter("doc_id >= 0"), models).filter("letters > 0")
    own, least = F.get("nats", F.col("doc_id").cast("int")), F.array_min("nats")
    choices = [2.0**i for i in range(7)]

    def likelihood(sharpness: float) -> Column:
        others = F.aggregate("nats", F.lit(0.0), lambda total, x: total + F.exp(-sharpness * (x - least)))
        return F.greatest(-sharpness * (own - least) - F.log(others), F.lit(float(np.log(1e-6))))

    found = scored.groupBy("doc_id").agg(
        F.array(*[F.sum(likelihood(x)) for x in choices]).alias("likely"), F.max(F.when(F.col("letters") >= _SHORT, own)).alias("worst")
    ).collect()
    likely = np.sum([x.likely for x in found], axis=0) if found else np.zeros(len(choices))
    # The first choice that the next one does not improve on.
    better = np.append(likely[1:] > likely[:-1], False)
    models.sharpness = choices[int(np.argmin(better))]
    models.limits = np.full(len(models.languages), -models.unseen * 2)
    for x in found:
        if x.worst is not None:
            models.limits[x.doc_id] = x.worst * 1.5
    return models


def identify(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id, lang_pred, score, nats, rejected`` for every row of ``documents``.

    Reads ``doc_id`` and ``text`` only. ``lang_pred`` is ``und`` with score 0 where
    the text is null, empty or without letters, or if there are no models.
    ``rejected`` is true for these, and for texts of 40 letters or more that fit
    their best language worse than its texts do. Ties go to the first language by name.
    """
    texts = storage.texts(documents)
    if models is None:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("nats"), F.lit(True).alias("rejected")
        )
    known, least = F.col("letters") > 0, F.array_min("nats")
    best = F.array_position("nats", least).cast("int")
    others = F.transform("nats", lambda x: F.exp(-float(models.sharpness) * (x - least)))
    score = 1 / F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
    limit = F.element_at(F.array(*(F.lit(float(x)) for x in models.limits)), best)
    return _entropies(texts, models).select(
        "doc_id",
        F.when(known, F.element_at(F.array(*map(F.lit, models.languages)), best)).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, score).otherwise(0.0).alias("score"),
        F.when(known, least).otherwise(0.0).alias("nats"),
        (~known | ((F.col("letters") >= _SHORT) & (least > limit))).alias("rejected"),
    )
