"""Written copies and the spreading of landed input."""

from pyspark.sql import functions as F

from papertrail.plans import catalog
from papertrail.plans.scratch import materialize
from papertrail.sources.landing import spread
from tests.builders import at, page_body, work


def plan(df):
    return df._jdf.queryExecution().toString()


def test_a_copy_is_read_only_as_far_as_it_is_used(spark):
    rows = spark.range(3).select("id", F.struct(F.col("id").alias("a"), F.lit("long").alias("b")).alias("w"), F.lit(None).alias("none"))
    copy = materialize(rows)
    assert copy.columns == ["id", "w", "none"]
    assert sorted(copy.collect()) == sorted(rows.collect())
    assert "ReadSchema: struct<w:struct<a:bigint>>" in plan(copy.select("w.a"))


def test_a_file_with_one_row_group_is_parsed_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(60_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 512).alias("body")).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # The file has more splits than there are cores, but only one of them has rows.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        rows = spark.read.parquet(path)
        assert rows.select(F.spark_partition_id()).distinct().count() == 1
        assert spread(rows).select(F.spark_partition_id()).distinct().count() > 1
        assert spread(rows).count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_unique_keys_are_checked_on_works_parsed_once(spark, landing):
    lp = landing.pages([(1, "x", at(0), 200, page_body([work("W1"), work("W2")]))]).empty_rest()
    assert "from_json" not in plan(catalog.check_unique_keys(spark, lp.root))
