"""Dense numbering agrees with a brute-force row_number and does not depend on partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.numbering import number_rows


def _input(spark):
    # One hot group holding most rows (it must span many partitions), small groups,
    # a NULL group and NULL order values.
    hot = [("hot", i % 37, f"v{i:05d}") for i in range(3000)]
    small = [(f"g{i % 50}", i % 3, f"w{i:05d}") for i in range(400)]
    odd = [(None, 1, "n1"), (None, None, "n2"), ("g1", None, "n3")]
    return spark.createDataFrame(hot + small + odd, "grp string, a int, b string")


def _brute(df, group_by, order_by):
    order = [F.col(c).asc_nulls_first() for c in order_by]
    w = Window.partitionBy(*group_by).orderBy(*order) if group_by else Window.orderBy(*order)
    return df.withColumn("expected", F.row_number().over(w))


def test_within_groups_matches_brute_force(spark):
    df = _input(spark)
    got = number_rows(df, ["a", "b"], "n", group_by=["grp"], num_partitions=16)
    # b is unique, so it identifies rows even where grp or a is NULL.
    joined = got.join(_brute(df, ["grp"], ["a", "b"]).select("b", "expected"), "b")
    assert joined.count() == df.count()
    assert joined.where("n != expected").count() == 0


def test_global_matches_brute_force_and_is_dense(spark):
    df = _input(spark)
    got = number_rows(df, ["grp", "a", "b"], "n", num_partitions=16)
    joined = got.join(_brute(df, [], ["grp", "a", "b"]).select("b", "expected"), "b")
    assert joined.count() == df.count()
    assert joined.where("n != expected").count() == 0
    stats = got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(stats) == (1, df.count(), df.count())


def test_numbers_do_not_depend_on_partitioning(spark):
    df = _input(spark)
    a = number_rows(df.repartition(3), ["a", "b"], "n", group_by=["grp"], num_partitions=5)
    b = number_rows(df.repartition(11, "b"), ["a", "b"], "n", group_by=["grp"], num_partitions=23)
    pairs = a.join(b.select("b", F.col("n").alias("m")), "b")
    assert pairs.count() == df.count()
    assert pairs.where("n != m").count() == 0
