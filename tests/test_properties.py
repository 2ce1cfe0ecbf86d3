"""Laws checked on generated values: fingerprints ignore key order, abstracts round-trip,
and results do not depend on how the input is partitioned."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from papertrail.functions import abstract_text, fingerprint

words = st.text(alphabet="abcXYZ", min_size=1, max_size=4)
leaf = st.one_of(st.integers(-5, 5), st.text(alphabet="ab ", max_size=3), st.booleans(), st.none())
docs = st.recursive(leaf, lambda inner: st.dictionaries(words, inner, max_size=3) | st.lists(inner, max_size=3), max_leaves=8)


def shuffled(value, rng):
    if isinstance(value, dict):
        items = list(value.items())
        rng.shuffle(items)
        return {k: shuffled(v, rng) for k, v in items}
    if isinstance(value, list):
        return [shuffled(v, rng) for v in value]
    return value


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(words, docs, min_size=1, max_size=4), st.integers(0, 1000))
def test_fingerprint_ignores_key_order(spark, doc, seed):
    other = shuffled(doc, random.Random(seed))
    df = spark.createDataFrame([(json.dumps(doc),), (json.dumps(other),)], "p string")
    a, b = [r[0] for r in df.select(fingerprint(F.col("p"))).collect()]
    assert a == b


@settings(max_examples=20, deadline=None)
@given(st.lists(words, min_size=1, max_size=12))
def test_abstract_index_round_trips(spark, tokens):
    index = {}
    for i, w in enumerate(tokens):
        index.setdefault(w, []).append(i)
    df = spark.createDataFrame([(index,)], "m map<string,array<int>>")
    assert df.select(abstract_text(F.col("m"))).first()[0] == " ".join(tokens)


def test_outcomes_do_not_depend_on_partitioning(spark, sf_small):
    from papertrail.plans import catalog

    base = sorted(map(tuple, catalog.process_works(spark, sf_small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        catalog._LOADED.clear()
        again = sorted(map(tuple, catalog.process_works(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
