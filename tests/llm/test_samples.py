"""Samples of labelled rows keep every label value, however large the table."""

from pyspark.sql import functions as F

from ledgerspark.llm.samples import labelled_sample


def test_rare_values_stay_in_samples_of_large_tables(spark):
    rare = F.when(F.col("id") < 30, "rare").when(F.col("id") == 30, "single").otherwise("common")
    labels = spark.range(200_000).select("id", rare.alias("lang"))
    docs = spark.range(200_000).withColumn("text", F.lit("x"))
    found = {r["lang"]: r["count"] for r in labelled_sample(docs, labels, "id", 200).groupBy("lang").count().collect()}
    assert (found["rare"], found["single"]) == (30, 1)
    assert 100 < found["common"] < 300


def test_every_one_of_many_values_keeps_a_row(spark):
    labels = spark.range(20_000).select("id", (F.col("id") % 500).alias("label"))
    sample = labelled_sample(spark.range(20_000), labels, "id", 100)
    assert sample.select("label").distinct().count() == 500
    assert sample.count() < 1000


def test_small_tables_are_taken_whole(spark):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (None, 1)], "id long, label int")
    assert sorted(map(tuple, labelled_sample(spark.range(5), labels, "id").collect())) == [(1, 1), (2, 0)]
    assert labelled_sample(spark.range(5), labels.limit(0), "id").count() == 0
