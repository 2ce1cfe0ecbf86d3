"""Keyword names, ranks, readable documents and kept state, each against a plain account of the rule."""

import random

import pytest
from pyspark.sql import functions as F

from papertrail.functions.json import is_json_object
from papertrail.operators.ranking import global_rank
from papertrail.plans.process import name_clashes
from papertrail.plans.scratch import run_folder
from papertrail.plans.warehouse_jobs import State


def one_by_one(claims):
    """Loads works in order; one that meets a name held by another ID fails and takes nothing."""
    held, failed, works = {}, set(), {}
    for work, name, keyword, _ in claims:
        works.setdefault(work, []).append((name, keyword))
    for work, names in works.items():
        if any(held.get(n, k) != k for n, k in names):
            failed.add(work)
        else:
            held.update(names)
    return failed


def failing(spark, claims):
    df = spark.createDataFrame(claims, "source_record_id string, normalized_name string, keyword_id string, _rank int")
    return {r[0] for r in name_clashes(df).collect()}


def test_a_failing_work_takes_no_name(spark):
    claims = [("W1", "a", "a1", 1), ("W2", "a", "a2", 2), ("W2", "b", "b2", 3), ("W3", "b", "b3", 4), ("W4", "b", "b2", 5)]
    assert failing(spark, claims) == one_by_one(claims) == {"W2", "W4"}


@pytest.mark.parametrize("seed", [1, 2])
def test_ownership_equals_loading_one_by_one(spark, seed):
    r = random.Random(seed)
    claims = []
    for w in range(60):
        for name in r.sample("abcdefgh", r.randint(1, 3)):
            claims.append((f"W{w:02}", name, f"{name}{r.randint(1, 2)}", len(claims)))
    assert failing(spark, claims) == one_by_one(claims)


def test_ranks_are_dense_with_other_columns_carried(spark):
    df = spark.range(200_000).select((F.xxhash64("id")).alias("k"), F.col("id"), F.lit("x").alias("other"))
    ranked = global_rank(df, [F.col("k")])
    row = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(row) == (200_000, 200_000, 1, 200_000)


def test_an_ill_typed_field_leaves_a_document_readable(spark):
    bodies = ['{"n": 3000000000, "s": "a"}', '{"n": "n/a", "s": "a"}', '[{"n": 1}]', '{"n": 1', None, '{"n": 1}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn(
        "d", F.from_json("body", "struct<n:int,s:string,_corrupt_record:string>", {"columnNameOfCorruptRecord": "_corrupt_record"})
    )
    got = df.select(is_json_object(F.col("body"), F.col("d")).alias("ok"), "d.s").collect()
    assert [r.ok for r in got] == [True, True, False, False, False, True]
    assert [r.s for r in got][:2] == ["a", "a"]


def test_state_is_carried_and_runs_accumulate(spark):
    first, second = State(spark, run_folder(spark, "first")), State(spark, run_folder(spark, "second"))
    assert first.read("journal_topics") is None
    first.write("journal_topics", spark.range(2))
    first.write("papers", spark.range(3))
    second.write("papers", spark.range(5))
    second.carry(first)
    assert second.read("journal_topics").count() == 2 and second.read("papers").count() == 5
    run = spark.sql("select 'r1' as job_run_id")
    first.warehouse.add("ops.job_runs", run)
    second.warehouse.add("ops.job_runs", run, first.warehouse)
    second.warehouse.add("ops.job_runs", run)
    assert second.warehouse.read("ops.job_runs").count() == 3
