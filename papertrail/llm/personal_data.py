"""Finds and redacts personal data with DataFrame expressions only.

Four kinds have a fixed format and a check: e-mail addresses, IP addresses, card
numbers (Luhn) and phone numbers. For secrets such as access tokens, which have
no fixed format, generators propose every long run of mixed characters and every
quoted value, overlaps included. Gradient-boosted trees score the candidates by
their format and surroundings, and a threshold calibrated for precision selects.

The trees learn without hand-made labels: a candidate right after a word like
``token`` or ``password`` counts as a secret, one made of ordinary words and numbers,
as in links and dates, as none. The trees never see the announcing word, so they carry
over to secrets that nothing announces; such candidates teach nothing themselves.
Announced candidates are always selected. Candidates are counted by their (few,
bounded) feature values over all texts before training.
The trained trees become one SQL expression.

Regular expressions use possessive loops and start only where a run of characters
starts, so they take time in proportion to the text. Only selected secrets are
compared with all other spans of their text.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import add, or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.storage import written

_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BASE_KINDS = list(PATTERNS)
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_ADDRESS = rf"^{_PART}(?:\.{_PART}){{3}}$"
# Runs that mix letters and digits, and values in quotes.
_GENERATORS = [r"(?:\G|(?<![A-Za-z0-9_+/-]))[A-Za-z0-9_+/-]{12,}+", r'(?<=")[^\s"]{8,200}+(?=")']
_ANNOUNCED = r'(?i)(?:token|secret|password|passwd|api.?key|credential)\W{0,6}$'
# Where letters, digits and cases mix inside a word.
_MIXED = "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
FEATURES = ["length", "digits", "letters", "variety", "hex", "quoted", "assigned"]
_RUN = r"^[A-Za-z0-9_+/-]{12,}$"
_SPAN = "struct<start:int,end:int>"
_CANDIDATE = "struct<start:int,end:int,match:string,before:string>"
_BLOCK = 64
_PIECE = 4096


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _listed_in_order(items: Column, measure: Callable, merge: Callable, entry: Callable, kind: str) -> Column:
    """What ``entry`` makes of each item and of the merged measures of all items before it, without nulls.

    A fold copies its state at every step. Items are therefore taken in blocks: what
    lies before a block comes from the blocks' totals, so that no state grows long.
    """

    def step(state: Column, item: Column) -> Column:
        new = entry(state["at"], item).cast(kind)
        listed = _bound(new, lambda e: F.when(e.isNull(), state["listed"]).otherwise(F.concat(state["listed"], F.array(e))))
        return F.struct(merge(state["at"], measure(item)).alias("at"), listed.alias("listed"))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda at, item: merge(at, measure(item)))

    def listed(blocks: Column, totals: Column) -> Column:
        def one(block: Column, i: Column) -> Column:
            at = F.aggregate(F.slice(totals, F.lit(1), i), F.lit(0), merge)
            return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("listed")), step, lambda s: s["listed"])

        return F.flatten(F.transform(blocks, one))

    def in_blocks(items: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(F.size(items) / _BLOCK).cast("int"))
        return F.transform(places, lambda i: F.slice(items, i * _BLOCK + 1, F.lit(_BLOCK)))

    return _bound(_bound(items, in_blocks), lambda blocks: _bound(F.transform(blocks, total), lambda totals: listed(blocks, totals)))


def _located(text: Column, pattern: str, wanted: Callable[[Column], Column], described: bool = False) -> Column:
    """Start and end (in code points) of every match that is ``wanted``; if ``described``, with its text and what stands before it."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def entry(at: Column, found: Column) -> Column:
        start = at + F.char_length(found["gap"])
        more = [found["match"].alias("match"), found["before"].alias("before")] if described else []
        return F.when(wanted(found["match"]), F.struct(start.alias("start"), (start + F.char_length(found["match"])).alias("end"), *more))

    def with_context(pairs: Column) -> Column:
        def one(pair: Column, i: Column) -> Column:
            # Two matches and the gaps around them are longer than any word that announces a third.
            earlier = [F.get(pairs, i - 2)["gap"], F.get(pairs, i - 2)["match"], F.get(pairs, i - 1)["gap"], F.get(pairs, i - 1)["match"]]
            before = F.concat_ws("", *[F.right(t, F.lit(24)) for t in [*earlier, pair["gap"]]])
            return F.struct(pair["match"].alias("match"), pair["gap"].alias("gap"), F.right(before, F.lit(24)).alias("before"))

        return F.transform(pairs, one)

    # There is one gap more than matches: the rest of the text.
    pairs = F.filter(F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("gap"))), lambda p: p["match"].isNotNull())
    return _listed_in_order(
        _bound(pairs, with_context) if described else pairs,
        lambda p: F.char_length(p["gap"]) + F.char_length(p["match"]), add, entry, _CANDIDATE if described else _SPAN,
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    values = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(_ADDRESS)
    if kind == "card":
        size = F.length(_digits(match))
        return F.when(size.between(13, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _described(span: Column) -> Column:
    """A candidate with its features, each of a few whole values, and its weak label, null if unknown."""
    match, before, size = span["match"], span["before"], span["end"] - span["start"]

    def share(others: str) -> Column:
        return F.floor(10 * F.length(F.regexp_replace(match, others, "")) / size)

    values = {
        "length": F.least(size, F.lit(64)) / 4,
        "digits": share("[^0-9]"),
        "letters": share("[^A-Za-z]"),
        "variety": F.least(F.size(F.array_distinct(F.split(match, ""))), F.lit(32)) / 2,
        "hex": match.rlike("^[0-9a-fA-F]+$"),
        "quoted": before.rlike("[\"']$"),
        "assigned": before.rlike("[=:]\\W{0,3}$"),
    }
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"),
        *[values[f].cast("int").cast("double").alias(f) for f in FEATURES],
        F.when(before.rlike(_ANNOUNCED), 1.0).when(~match.rlike(_MIXED), 0.0).alias("label"),
    )


def _tree(node, features: Column) -> Column:
    """A trained tree's node as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        features[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree(node.leftChild(), features)
    ).otherwise(_tree(node.rightChild(), features))


def _selector(candidates: DataFrame, precision: float, trees: int):
    """A function from a candidate to its score, and the score it must reach; None without examples of both labels."""
    labelled = candidates.select(F.explode("candidates").alias("c")).filter("c.label is not null")
    counted = labelled.groupBy(*[F.col(f"c.{f}").alias(f) for f in [*FEATURES, "label"]])
    counted = written(counted.agg(F.count("*").cast("double").alias("n")).coalesce(1), "candidate-counts")
    if counted.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted)
    model = GBTClassifier(weightCol="n", maxIter=trees, maxDepth=3, seed=1).fit(rows)
    parts = list(zip(model.trees, model.treeWeights, strict=True))

    def score(c: Column) -> Column:
        return sum((_tree(t._java_obj.rootNode(), c) * float(w) for t, w in parts), F.lit(0.0))

    scored = model.transform(rows).select(
        vector_to_array("rawPrediction")[1].alias("raw"), "label", "n"
    ).groupBy(F.round("raw", 6).alias("raw")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("hits"))
    # The raw prediction of a boosted classifier is twice the weighted sum of its trees.
    hits = n = 0.0
    least = None
    for row in scored.orderBy(F.desc("raw")).toLocalIterator():
        hits, n = hits + row.hits, n + row.n
        if row.hits / row.n >= 0.5 and hits / n >= precision:
            least = row.raw / 2 - 1e-5
    return None if least is None else (score, least)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _better(a: Column, b: Column) -> Column:
    """An announced one, then a higher score, then an earlier start, then a later end."""
    return F.struct(a["announced"], a["score"], -a["start"], a["end"]) > F.struct(b["announced"], b["score"], -b["start"], b["end"])


def find_spans(documents: DataFrame, precision: float = 0.95, trees: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, email, ip, card, phone, secret``: the spans of each kind as arrays of ``start, end``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Offsets
    count code points, ends are exclusive. Spans of one kind don't overlap and are
    in order; a secret overlaps no span of another kind. Null and empty texts have
    none. One row per input row, repeated ones included. ``precision`` is the share
    of secrets among the training examples that the trees select. Columns named in
    ``keep`` follow in one struct, ``kept``, so that no join has to bring them back.
    """
    text = F.coalesce("text", F.lit(""))

    def none(kind: str) -> Column:
        return F.array().cast(f"array<{kind}>")

    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    digit = text.rlike("[0-9]")
    extra = [F.struct(*keep).alias("kept")] if keep else []
    names = ["kept"] if keep else []
    # A quoted value that is one run of characters is a match of the first generator already.
    proposed = [lambda m: m.rlike("[0-9]"), lambda m: m.rlike("[0-9]") & ~m.rlike(_RUN)]
    raw = documents.select("doc_id", text.alias("text"), digit.alias("digit"), *extra).select(
        "doc_id", *names,
        *[F.when(needs.get(k, F.col("digit")), _located(F.col("text"), p, partial(_valid, k))).otherwise(none(_SPAN)).alias(k) for k, p in PATTERNS.items()],
        *[F.when(F.col("digit"), _located(F.col("text"), p, w, described=True)).otherwise(none(_CANDIDATE)).alias(f"g{i}")
          for i, (p, w) in enumerate(zip(_GENERATORS, proposed, strict=True))],
    )
    checked = raw.select(
        "doc_id", *names, *PATTERNS,
        F.transform(F.concat("g0", "g1"), _described).alias("candidates"),
    )
    found = written(checked, "spans")
    chosen = _selector(found, precision, trees)
    spans = "array<struct<start:int,end:int>>"
    score, least = chosen or (lambda c: F.lit(0.0), float("inf"))
    likely = F.transform("candidates", lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), score(c).alias("score"), F.coalesce(c["label"] == 1, F.lit(False)).alias("announced")))
    kept = found.withColumn("likely", F.filter(likely, lambda c: c["announced"] | (c["score"] >= least))).withColumn(
        "likely", F.filter("likely", lambda c: ~reduce(or_, [F.exists(k, lambda b: _overlap(b, c)) for k in BASE_KINDS]))
    )
    best = F.filter("likely", lambda c: ~F.exists("likely", lambda o: _overlap(o, c) & _better(o, c)))
    secret = F.array_sort(F.transform(best, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"))))
    return kept.select("doc_id", *BASE_KINDS, secret.cast(spans).alias("secret"), *names)


def redact(text: Column, spans: dict[str, Column]) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the first and longest names them all."""

    def labelled(kind: str) -> Column:
        name = F.lit(kind.upper())
        return F.transform(spans[kind], lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), name.alias("kind")))

    named = F.array_sort(F.concat(*map(labelled, spans)))

    def redacted(pieces: Column) -> Column:
        """The text from its pieces of equal length, so that no cut has to count from the text's start."""

        def part(a: Column, b: Column) -> Column:
            first = F.floor(a / _PIECE).cast("int")
            last = F.floor((b - 1) / _PIECE).cast("int")
            return F.substring(F.array_join(F.slice(pieces, first + 1, F.greatest(last - first + 1, F.lit(0))), ""), a - first * _PIECE + 1, b - a)

        def entry(at: Column, span: Column) -> Column:
            return F.when(span["start"] >= at, F.concat(part(at, span["start"]), F.lit("["), span["kind"], F.lit("]")))

        parts = _listed_in_order(named, lambda s: -s["end"], lambda a, b: F.greatest(a, b), entry, "string")
        end = F.aggregate(named, F.lit(0), lambda at, s: F.greatest(at, -s["end"]))
        return F.concat(F.array_join(parts, ""), _bound(end, lambda at: part(at, F.greatest(at, F.char_length(text)))))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return F.when(F.size(named) > 0, _bound(pieces, redacted)).otherwise(text)
