"""Buckets of the prefix scan hold similar row counts, whatever the order values."""

from pyspark.sql import functions as F

from eventide.operators.scan import choose_buckets, prefix_aggregate


def test_outlying_values_do_not_fill_one_bucket(spark):
    order = F.when(F.col("id") == 0, -10**15).when(F.col("id") == 9999, 10**15).otherwise(F.col("id"))
    rows = spark.range(10_000).select(order.alias("at"))
    buckets = choose_buckets(rows, "at", rows_per_bucket=500)
    sizes = [n for _, n in rows.groupBy(buckets.expr("at").alias("bucket")).count().collect()]
    assert max(sizes) <= 600


def test_bucket_numbers_never_fall(spark):
    rows = spark.range(3000).select((F.col("id") * F.col("id") * F.col("id") - 10**9).alias("at"))
    buckets = choose_buckets(rows, "at", rows_per_bucket=50)
    numbers = [n for (n,) in rows.orderBy("at").select(buckets.expr("at")).collect()]
    assert numbers == sorted(numbers)


def test_running_count_over_uneven_and_repeated_values(spark):
    rows = spark.range(2000).select((F.col("id") % 2).alias("key"), F.when(F.col("id") < 900, 7).otherwise(F.col("id") * 1000).alias("at"))
    counted = prefix_aggregate(rows, ["key"], "at", {"n": ("count", F.lit(1))}, buckets=choose_buckets(rows, "at", 100))
    got = sorted((key, n) for key, _, n in counted.collect())
    assert got == [(key, n) for key in (0, 1) for n in range(1, 1001)]


def test_no_rows(spark):
    assert choose_buckets(spark.range(0), "id").changes == ()
