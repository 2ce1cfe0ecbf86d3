"""Mixes sources of documents to target sizes: how many copies of each document the mix takes.

A document of a source that the mix takes 1.3 times has one sure copy and
another with probability 0.3. Drawing these one by one would miss the targets,
so the draws depend on each other: two documents are paired, and words pass
between their probabilities, in a random direction, until one of them is 0 or 1.
Every document keeps its probability, and the expected words of the pair stay
the same whatever the draw. The documents of a source are paired in groups, each
of which leaves at most one document open; those are grouped again, until one
group holds all that a source has left. There the last open document is rounded,
and smaller ones of the group make up for the words that this adds or takes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.storage import small, written
from papertrail.operators.ranking import global_rank


def word_count(text: str) -> Column:
    """Number of runs of characters other than blanks and ASCII control spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source, source_size, target`` for the sources of ``sized`` (``source, size``).

    Sources in code-point order, null last, take the ``weights`` in turn and share the
    size of all documents by them. A target stops at ``most`` times its source's size;
    what is cut off is shared by the others in the same way, until none is above.
    """
    sizes = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranked = global_rank(sizes, [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    shares = written(ranked.select("source", "source_size", weight.alias("weight")), "source-weights")
    limit, unit = F.col("source_size") * most, 0.0
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = limit <= F.lit(unit) * F.col("weight")
        rest = shares.agg(F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        following = (total - (rest.taken or 0)) / rest.weight if rest.weight else unit
        if following <= unit:
            return shares.select("source", "source_size", F.least(limit, F.lit(unit) * F.col("weight")).alias("target"))
        unit = following


def _draw(seed: int, *columns: Column) -> Column:
    """A number from 0 to 1, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settled(group: Column, seed: int) -> Column:
    """Passes words between the documents of a group until all but one are taken fully or not at all."""

    def pair(state: Column, new: Column) -> Column:
        old = state["open"]
        held, room = old["part"] * old["size"], (1 - old["part"]) * old["size"]
        new_held, new_room = new["part"] * new["size"], (1 - new["part"]) * new["size"]
        up, down = F.least(room, new_held), F.least(held, new_room)
        rises = _draw(seed, F.size(state["done"]), old["doc_id"], new["doc_id"]) * (up + down) < down
        # The document that reaches its bound is set to it exactly; the other keeps what rounding leaves.
        settles = F.when(rises, room <= new_held).otherwise(held <= new_room)
        bound = F.when(rises == settles, 1.0).otherwise(0.0)
        moved = F.when(rises, up).otherwise(-down)
        one = F.when(settles, old).otherwise(new).withField("part", bound)
        left = F.when(settles, (new_held - moved) / new["size"]).otherwise((held + moved) / old["size"])
        other = F.when(settles, new).otherwise(old).withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), left)))
        return F.struct(F.concat(state["done"], F.array(one)).alias("done"), other.alias("open"))

    first = F.struct(F.slice(group, 1, 0).alias("done"), group[0].alias("open"))
    return F.aggregate(F.slice(group, 2, F.size(group)), first, pair, lambda s: F.concat(s["done"], F.array(s["open"])))


def _rounded(group: Column) -> Column:
    """Rounds the open document at the end of a settled group and evens out the words by changing others, large ones first."""
    last = F.element_at(group, -1)
    up = last["part"] >= 0.5

    def even(state: Column, new: Column) -> Column:
        change = F.when(new["part"] == 1, -new["size"]).otherwise(new["size"])
        helps = F.abs(state["over"] + change) < F.abs(state["over"])
        part = F.when(helps, 1 - new["part"]).otherwise(new["part"])
        return F.struct(
            F.concat(state["done"], F.array(new.withField("part", part))).alias("done"),
            F.when(helps, state["over"] + change).otherwise(state["over"]).alias("over"),
        )

    rounded = last.withField("part", F.when(up, 1.0).otherwise(0.0))
    over = (F.when(up, 1.0).otherwise(0.0) - last["part"]) * last["size"]
    others = F.sort_array(F.slice(group, 1, F.size(group) - 1), asc=False)
    return F.aggregate(others, F.struct(F.array(rounded).alias("done"), over.alias("over")), even, lambda s: s["done"])


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 2024, group_size: int = 64
) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words that the mix takes of every document, repeats counted.

    ``size`` is a text's number of words, 0 for null; ``target`` is what
    :func:`source_targets` gives the document's source. A document is taken whole, up to
    ``most`` times, so a source may miss its target by half the size of its largest one. Rows that repeat an ID are documents of their own. Runs over the same
    rows with the same ``seed`` agree. No documents give no rows.
    """
    sized = written(documents.select("doc_id", "source", word_count("text").alias("size")), "sized")
    targets = written(source_targets(sized, weights, most), "targets")
    goal = small(targets.select(F.col("source").alias("of"), "source_size", "target"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(share).cast("bigint")
    docs = sized.join(goal, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", whole.alias("copies"), (share - whole).alias("part")
    )
    docs = written(docs, "shares")
    still_open = "size > 0 and part > 0 and part < 1"
    parts, level = [docs.filter(f"not ({still_open})")], 0
    rows = docs.filter(still_open)
    while True:
        counts = written(rows.groupBy("source").agg(F.count("*").alias("n")), "open-counts")
        if counts.isEmpty():
            break
        groups = small(counts.select(F.col("source").alias("of"), F.ceil(F.col("n") / group_size).alias("groups")))
        # Groups are dealt by hash, so that a large source has many and no row needs a number.
        group = F.pmod(F.xxhash64(F.lit(seed + level), "doc_id", "size"), F.col("groups"))
        item = F.struct("size", "doc_id", "source_size", "target", "copies", "part")
        settled = (
            rows.join(groups, F.col("source").eqNullSafe(F.col("of"))).groupBy("source", "groups", group.alias("group"))
            .agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
            .select("source", "groups", _settled(F.col("items"), seed + level).alias("items"))
        )
        last = F.when(F.col("groups") == 1, _rounded(F.col("items"))).otherwise(F.col("items"))
        settled = written(settled.select("source", F.explode(last).alias("i")).select("source", "i.*"), "settled")
        parts.append(settled.filter(f"not ({still_open})"))
        rows = settled.filter(still_open)
        level += 1
    taken = F.col("size") * (F.col("copies") + F.col("part").cast("bigint"))
    return reduce(DataFrame.unionByName, parts).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
