"""Exact Jaccard similarity join of texts in the metric space of their shingle sets.

Texts are joined in regions around pivots, and texts at a region's boundary are
copied to all regions that a similar text may lie in.

* Texts with equal sets form one class; classes, not texts, are joined.
* Regions: all shingles have one fixed order, the more common ones later. Two sets that
  are at least ``percent`` alike share one of the first ``n - ceil(n * percent / 100) + 1``
  shingles of each in that order. Each such shingle is a region, and a class is
  copied to all regions that its boundary reaches. Most regions hold one class
  and end here.
* In every region classes are compared with one pivot, the one with the fewest
  shingles of its own. Those close to it are linked; a region that lies in one
  component is done.
* What remains is joined within its regions, between different components.
* A shingle's place in a set bounds the distance to any set that it is the first
  shared one with. Both joins compare only what this bound leaves possible.

Every comparison counts shared shingles exactly. The result holds the components,
so that a group of many copies is linked through few of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.llm import storage
from papertrail.llm import words as W
from papertrail.llm.components import connected_components
from papertrail.llm.storage import small, written

_BUCKET_BITS = 20
_SLICE = 1 << 12


def _sets(column: pa.Array, width: int) -> list[np.ndarray]:
    runs, before = W.text_shingles(column, width)
    return [W.distinct(runs[a:b]) for a, b in zip(before[:-1], before[1:], strict=True)]


def _kind(own: np.ndarray) -> int | None:
    """A number for the class of texts with this set."""
    return int(W.mix(own + np.uint64(len(own))).sum(dtype=np.uint64).view(np.int64)) if len(own) else None


def _classes(texts: DataFrame, width: int) -> DataFrame:
    """Per text: its class and its number of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                sets = _sets(piece["text"], width)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(map(_kind, sets), pa.int64()), pa.array(map(len, sets), pa.int64())], names=["doc_id", "kind", "n"]
                )

    return texts.mapInArrow(run, "doc_id bigint, kind bigint, n bigint")


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def shingle_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each hash bucket are, in steps that widen with the count.

    The buckets count all shingles of all texts. A passage that many texts share
    stands out from its bucket's other shingles, the more clearly the more texts
    there are. The levels only set the order of shingles, on which no result depends,
    and take the same memory for any number of texts.
    """
    rows = "slice int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for piece in W.pieces(batch):
                total += np.bincount(_bucket(W.text_shingles(piece["text"], width)[0]), minlength=len(total))
        if total.any():
            slices = np.minimum(total, 0xFFFF).astype(np.uint16).reshape(-1, _SLICE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(slices)), pa.int32()), pa.array([x.tobytes() for x in slices], pa.binary())], names=["slice", "counts"]
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["slice", "counts"]
        )

    found = texts.select("text").mapInArrow(count, rows).repartition("slice").mapInArrow(add, rows).toArrow()
    total = np.zeros((1 << _BUCKET_BITS) // _SLICE * _SLICE, np.int64).reshape(-1, _SLICE)
    for at, counts in zip(found["slice"].to_pylist(), found["counts"].to_pylist(), strict=True):
        total[at] = np.frombuffer(counts, np.int64)
    usual = np.median(total)
    above = np.maximum(total.reshape(-1) - usual, 0) / (np.sqrt(usual) + 1)
    return (4 * np.log2(1 + above)).astype(np.uint8)


def _boundaries(texts: DataFrame, sent: Broadcast, percent: int, width: int) -> DataFrame:
    """Per text: its class, its number of shingles, and the regions that its class reaches.

    ``sent`` holds the levels that order the shingles. Within a task only the first
    text of a class names the regions. They take as much room as the texts, so they
    are computed where they are needed and not kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, seen = sent.value, {None}
        for batch in batches:
            for piece in W.pieces(batch):
                kinds, sizes, regions = [], [], []
                for own in _sets(piece["text"], width):
                    n = len(own)
                    kinds.append(_kind(own))
                    reach = 0 if kinds[-1] in seen else n - -(-n * percent // 100) + 1
                    seen.add(kinds[-1])
                    order = np.argsort(levels[_bucket(own)], kind="stable")[:reach]
                    regions.append(own[order].view(np.int64))
                    sizes.append(n)
                ends = np.concatenate(([0], np.cumsum([len(r) for r in regions])))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"],
                        pa.array(kinds, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*regions, np.zeros(0, np.int64)]))),
                    ],
                    names=["doc_id", "kind", "n", "regions"],
                )

    return texts.mapInArrow(run, "doc_id bigint, kind bigint, n bigint, regions array<bigint>")


def _shared(pairs: DataFrame, kinds: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the number of shingles that both or either of their sets have.

    The texts of all partners of ``a`` meet in groups of a few hundred, each led by
    ``a`` itself, and pass by one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, head = None, np.zeros(0, np.uint64)
        for batch in batches:
            for piece in W.pieces(batch):
                out = []
                for group, kind, own in zip(piece["a"].to_pylist(), piece["kind"].to_pylist(), _sets(piece["text"], width), strict=True):
                    if _kind(own) != kind:  # another text under the same ID
                        continue
                    if kind == group:
                        lead, head = kind, own
                    elif lead == group:
                        both = int((head[np.minimum(np.searchsorted(head, own), len(head) - 1)] == own).sum())
                        out.append((group, kind, both, len(head) + len(own) - both))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["a", "b", "shared", "either"]
                )

    slots = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).cast("int").alias("slots"))
    followers = pairs.join(slots, "a").select("a", F.col("b").alias("kind"), F.pmod(F.hash("b"), "slots").alias("slot"))
    leaders = slots.select("a", F.col("a").alias("kind"), F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    asked = written(followers.unionByName(leaders).join(kinds, "kind"), "asked-texts")
    met = texts.join(small(asked), "doc_id").select("a", "slot", "kind", "text")
    met = met.repartition("a", "slot").sortWithinPartitions("a", "slot", F.col("kind") != F.col("a"))
    return met.select("a", "kind", "text").mapInArrow(run, "a bigint, b bigint, shared bigint, either bigint")


def _unpacked(spot: Column) -> tuple[Column, Column]:
    """The ``place`` and ``n`` that were packed into one number."""
    return F.shiftright(spot, 32).alias("place"), spot.bitwiseAND(F.lit((1 << 32) - 1)).alias("n")


def _may_link(x: Column, y: Column, percent: int) -> Column:
    """Whether two members of the first region that they share can be ``percent`` per cent alike.

    They have no shingle before it in common, so at most what follows it. In a later
    region that they share, the test may fail, but not in the first.
    """
    most = F.least(x["n"] - x["place"], y["n"] - y["place"])
    return most * (100 + percent) >= (x["n"] + y["n"]) * percent


def _possible(pairs: DataFrame, kinds: DataFrame, texts: DataFrame, sent: Broadcast, percent: int, width: int) -> DataFrame:
    """The ``pairs`` whose boundaries have enough in common.

    What two sets share lies in both boundaries or behind one of them.
    """
    pairs = written(pairs, "region-pairs")
    asked = written(pairs.select(F.explode(F.array("a", "b")).alias("kind")).distinct(), "region-kinds")
    named = written(kinds.join(small(asked), "kind").select("doc_id").distinct(), "region-texts")
    own = _boundaries(texts.join(small(named), "doc_id"), sent, percent, width).filter(F.size("regions") > 0)
    # Other texts may have the same ID.
    own = written(own.select("kind", "n", "regions").join(small(asked), "kind").dropDuplicates(["kind"]), "region-boundaries")
    x = own.select(F.col("kind").alias("a"), F.struct("n", "regions").alias("x"))
    y = own.select(F.col("kind").alias("b"), F.struct("n", "regions").alias("y"))
    behind = F.greatest(F.col("x.n") - F.size("x.regions"), F.col("y.n") - F.size("y.regions"))
    most = F.size(F.array_intersect("x.regions", "y.regions")) + behind
    near = most * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    return x.join(small(pairs), "a").join(y, "b").filter(near).select("a", "b")


def near_duplicate_groups(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of texts that links of ``percent`` per cent Jaccard similarity or more connect.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A text's
    set holds its distinct runs of ``width`` words, A-Z lower-cased; a shorter text
    has its whole sequence as its one run. Two texts are linked when
    ``100 * shared >= percent * either``. Returns one row per input row: ``doc_id,
    n_shingles, component_id``, the smallest ``doc_id`` that links reach from it.
    Null and empty texts are linked with nothing. Repeated rows are linked like any
    equal texts.
    """
    texts = storage.texts(documents)
    sent = texts.sparkSession.sparkContext.broadcast(shingle_levels(texts, width))
    rows = written(_classes(texts, width), "classes")
    kinds = rows.filter("kind is not null").groupBy("kind").agg(F.min("doc_id").alias("doc_id"))

    # Place and size travel as one number, place first: most of what is shuffled is region rows.
    reach = _boundaries(texts, sent, percent, width).select(F.posexplode("regions").alias("place", "region"), "kind", "n")
    reach = reach.select("region", "kind", F.shiftleft(F.col("place").cast("bigint"), 32).bitwiseOR(F.col("n")).alias("spot"))
    region = Window.partitionBy("region")
    shared = reach.withColumns({
        "pivot": F.min(F.struct("spot", "kind")).over(region), "lo": F.min("kind").over(region), "hi": F.max("kind").over(region)
    })
    members = written(shared.filter("lo < hi").select("region", "kind", "spot", "pivot").distinct(), "regions")
    members = members.select("region", "kind", *_unpacked(F.col("spot")), F.struct("pivot.kind", *_unpacked(F.col("pivot.spot"))).alias("pivot"))
    pivot, member = F.col("pivot"), F.struct("place", "kind", "n")
    stars = members.filter((F.col("kind") != pivot["kind"]) & _may_link(pivot, member, percent))
    stars = stars.select(F.least("kind", pivot["kind"]).alias("a"), F.greatest("kind", pivot["kind"]).alias("b")).distinct()
    measured = written(_shared(written(stars, "pivot-pairs"), kinds, texts, width), "pivot-distances")
    linked = F.col("shared") * 100 >= F.col("either") * percent
    links = measured.filter(linked).select("a", "b")
    parts = connected_components(links)

    placed = members.join(parts.withColumnRenamed("node", "kind"), "kind", "left").select(
        "region", "kind", "place", "n", F.coalesce("component", "kind").alias("component")
    )
    split = placed.groupBy("region").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    left = written(placed.join(split.select("region"), "region"), "open-regions")
    x, y = F.struct("x.place", "x.kind", "x.n"), F.struct("y.place", "y.kind", "y.n")
    rest = (
        left.alias("x").join(
            left.alias("y"),
            (F.col("x.region") == F.col("y.region")) & (F.col("x.kind") < F.col("y.kind"))
            & (F.col("x.component") != F.col("y.component")) & _may_link(x, y, percent),
        )
        .select(F.col("x.kind").alias("a"), F.col("y.kind").alias("b")).distinct()
        .join(measured.select("a", "b"), ["a", "b"], "left_anti")
    )
    more = _shared(written(_possible(rest, kinds, texts, sent, percent, width), "possible-pairs"), kinds, texts, width).filter(linked).select("a", "b")
    parts = connected_components(links.unionByName(more)).withColumnRenamed("node", "kind")
    names = kinds.join(parts, "kind", "left").withColumn("component", F.coalesce("component", "kind"))
    smallest = names.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = names.join(smallest, "component").select("kind", "component_id")
    return rows.select("doc_id", "kind", F.col("n").alias("n_shingles")).join(names, "kind", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
