"""Tests that salted joins distribute skewed keys and the Bloom filter has no false negatives."""

from pyspark.sql import functions as F

from touchline.llm import steps


def test_salted_join_distributes_skewed_struct_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def make_join_key(version):
        return F.struct(
            F.lit(None).cast("long").alias("id"), version.alias("version")
        ).alias("key")

    id_col = F.col("id")
    skewed_df = spark.range(9000).select(
        "id", make_join_key(F.when(id_col < 100, id_col).otherwise(0))
    )
    lookup_df = spark.range(200).select(make_join_key(id_col % 100))
    joined_df = steps.count_and_salted_join(
        skewed_df, lookup_df, "key", ["id"]
    ).withColumn("at", F.spark_partition_id())
    partition_sizes = [size for _, size in joined_df.groupBy("at").count().collect()]
    assert sum(partition_sizes) == 18_000 and max(partition_sizes) < 9000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(steps, "SIEVE_WORDS", 1000)
    input_df = spark.range(110_000).selectExpr(
        "xxhash64(id) AS hash", "id < 10000 AS known"
    )
    filtered_df = steps.apply_bloom_filter(
        input_df, steps.materialize_shared(input_df.filter("known")), "hash"
    )
    counts = dict(filtered_df.groupBy("known").count().collect())
    assert counts[True] == 10_000 and counts[False] < 8000
