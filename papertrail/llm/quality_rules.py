"""Quality statistics of texts, and an ordered list of rules learned from labelled ones.

The rules are learned by sequential covering: a rule is a conjunction of
thresholds, grown condition by condition on two thirds of the labelled documents
and pruned on the rest; what it covers is set aside before the next one is grown.
The finished list is one Spark conditional expression that names the first rule
that a document meets.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm import storage
from papertrail.llm import words as W
from papertrail.llm.storage import written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits"]
_WORD = re.compile(r"[^ \t-\r]")


def _marked(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _marked(b"#*$%&|<>")
_CAPITALS = _marked(bytes(range(65, 91)))
_MARKS = _marked(b"!?|:;")
_DIGITS = _marked(bytes(range(48, 58)))


def _repeat_words(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """For each text the number of words in runs of ``width`` words that it has twice or more."""
    out = np.zeros(len(first) - 1, np.int64)
    runs, before = W.shingle_hashes(words, first, width)
    for i in np.flatnonzero(np.diff(first) > width):
        own = runs[before[i] : before[i + 1]]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own)
            edge = np.zeros(len(own) + width, np.int64)
            edge[at] += 1
            edge[at + width] -= 1
            out[i] = (np.cumsum(edge) > 0).sum()
    return out


def _repeat_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if _WORD.search(x)]
    return len(lines) - len(set(lines))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of :data:`COUNTS` for every row of ``documents``.

    Reads ``doc_id`` and ``text``; null texts count as empty. Words are runs without
    white space, compared as they are; ``word_chars`` counts code points.
    ``n_dup_lines`` counts lines with a word that equal an earlier one.
    ``n_repeat_words`` counts the words in five-word runs that the text has twice or
    more, the first ones included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                data, offsets = W.utf8(piece["text"])
                starts, ends, first = W.word_spans(data, offsets)

                def total(marks: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                    return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])

                white = np.isin(data, [9, 10, 11, 12, 13, 32])
                hashes = W.word_hashes(data, starts, ends, lower=False)
                counts = [
                    np.diff(first), total(((data & 0xC0) != 0x80) & ~white), total(_SYMBOLS[data]),
                    np.array([_repeat_lines(t) for t in piece["text"].to_pylist()], np.int64), _repeat_words(hashes, first, 5),
                    total(_CAPITALS[data]), total(_MARKS[data]), total(_DIGITS[data]),
                ]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *[pa.array(c.astype(np.int64)) for c in counts]], names=["doc_id", *COUNTS])

    return storage.texts(documents).mapInArrow(run, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def measures() -> dict[str, Column]:
    """What conditions test: the number of words, and shares that don't depend on a text's length."""
    per_word = {c: F.coalesce(F.round(F.try_divide(c, "n_words"), 4), F.lit(0.0)) for c in COUNTS[1:]}
    return {"n_words": F.col("n_words").cast("double")} | per_word


@dataclass
class Rule:
    """Texts are rejected where all conditions (measure, whether above, threshold) hold."""

    conditions: list[tuple[str, bool, float]]

    def meets(self, values: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(values.values()))), bool)
        for name, above, bound in self.conditions:
            out &= values[name] > bound if above else values[name] <= bound
        return out

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {bound:g}" for name, above, bound in self.conditions)

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, bound in self.conditions:
            out &= measures()[name] > bound if above else measures()[name] <= bound
        return out


def learn(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 3, conditions: int = 3) -> list[Rule]:
    """Rules for rejecting texts from the measures of labelled ones (``bad``: to be rejected).

    A rule stays if it covers ``least`` bad texts or more and at least ``precision``
    of all that it covers is bad, by an estimate that starts at one half and so asks
    for more examples the higher ``precision`` is.
    """
    grow = np.arange(len(bad)) % 3 > 0
    open_, rules = np.ones(len(bad), bool), []

    def share(rule: Rule, part: np.ndarray) -> tuple[float, int]:
        met = rule.meets(values) & open_ & part
        good = int(bad[met].sum())
        return (good + 1) / (met.sum() + 2), good

    while (bad & open_ & grow).sum() >= least:
        rule = Rule([])
        while len(rule.conditions) < conditions and not bad[met := rule.meets(values) & open_ & grow].all():
            before, best = bad[met].mean(), (0.0, None)
            for name, column in values.items():
                for bound in np.unique(np.quantile(column[met], np.linspace(0, 1, 65))):
                    for above in (True, False):
                        hit = met & (column > bound if above else column <= bound)
                        good = bad[hit].sum()
                        gain = good * (np.log2(good / hit.sum()) - np.log2(before)) if good else 0.0
                        if gain > best[0] + 1e-9:
                            best = (gain, (name, above, float(bound)))
            if best[1] is None:
                break
            rule.conditions.append(best[1])
        while len(rule.conditions) > 1 and share(Rule(rule.conditions[:-1]), ~grow) >= share(rule, ~grow):
            rule.conditions.pop()
        every = np.ones(len(bad), bool)
        if not rule.conditions or share(rule, every)[0] < precision or share(rule, every)[1] < least:
            break
        rules.append(rule)
        open_ &= ~rule.meets(values)
    return rules


def judge(documents: DataFrame, labels: DataFrame, label_rows: int = 50_000, precision: float = 0.95) -> DataFrame:
    """The statistics of every row of ``documents`` and ``rule``, the first learned rule that it meets, or null.

    ``labels`` has ``doc_id`` and ``quality`` (0: to be rejected); at most
    ``label_rows`` of them teach the rules. Rows without a label value are left out,
    and so are documents without one. Without labels of both values there are no rules.
    """
    found = written(text_statistics(documents), "text-statistics")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    named = measures()
    taught = found.join(known, "doc_id").select(
        F.xxhash64("doc_id").alias("place"), "quality", *[c.alias(f"m_{n}") for n, c in named.items()]
    ).orderBy("place").limit(label_rows).toArrow()
    values = {n: taught[f"m_{n}"].to_numpy() for n in named}
    rules = learn(values, taught["quality"].to_numpy() == 0, precision) if taught.num_rows else []
    choice = F.lit(None).cast("string")
    for rule in reversed(rules):
        choice = F.when(rule.column(), F.lit(str(rule))).otherwise(choice)
    return found.withColumn("rule", choice)
