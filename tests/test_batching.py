from pyspark.sql import functions as F

from spamflow.operators.batching import assign_batches, sequence_numbers


def sizes(df):
    return [r.n for r in df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).orderBy("batch_id").collect()]


def test_batch_sizes_keep_the_tail(spark):
    for n, expected in ((10, [4, 4, 2]), (11, [4, 4, 3]), (12, [4, 4, 4])):
        df = spark.range(n).withColumnRenamed("id", "msg_id")
        assert sizes(assign_batches(df, [], "msg_id", 4)) == expected
    df = spark.range(10).withColumnRenamed("id", "msg_id")
    assert sizes(assign_batches(df, [], "msg_id", 4, min_tail=3)) == [4, 4]


def test_ordinals_independent_of_partitioning(spark):
    df = spark.range(0, 1000, 3).withColumn("g", F.col("id") % 2).repartition(13)
    a = {r.id: r.ordinal for r in sequence_numbers(df, ["g"], "id", partitions=5).collect()}
    b = {r.id: r.ordinal for r in sequence_numbers(df.repartition(3), ["g"], "id", partitions=11).collect()}
    assert a == b
    for g in (0, 1):
        ids = sorted(i for i in a if i % 2 == g)
        assert [a[i] for i in ids] == list(range(len(ids)))


def test_batch_of_one(spark):
    df = spark.range(5).withColumnRenamed("id", "msg_id")
    rows = assign_batches(df, [], "msg_id", 1).orderBy("msg_id").collect()
    assert [(r.batch_id, r.position) for r in rows] == [(i, 0) for i in range(5)]
