"""Test that filtering by document key removes only the intended rows."""

from pyspark.sql import functions as F

from touchline.llm.documents import texts, without
from touchline.llm.steps import materialize_shared


def test_keys_do_not_collide_for_rows_with_null_ids(spark):
    docs = spark.range(400_000).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.md5(F.col("id").cast("string")).alias("text"),
        (F.col("id") % 2 == 0).alias("junk"),
    )
    # There are enough texts to cause 32-bit hash collisions between junk and non-junk rows.
    hash_groups = docs.groupBy(F.hash("text")).agg(
        (F.min("junk") < F.max("junk")).alias("mixed")
    )
    assert not hash_groups.filter("mixed").isEmpty()
    rejected = materialize_shared(texts(docs.filter("junk")).select("doc"))
    assert without(docs, rejected).groupBy("junk").count().collect() == [
        (False, 200_000)
    ]
