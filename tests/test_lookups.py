"""Tests that lookup tables write balanced, non-overlapping files and prune them on read."""

from collections import Counter

from tests.support import day, make_df, values
from touchline import schemas
from touchline.operators.ranking import with_exclusive_cumsum
from touchline.warehouse.lookups import LookupTable


def test_exclusive_cumsum_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(200).selectExpr("id % 2 AS season", "id", "id % 7 AS n")
    expected = [(i, sum(n % 7 for n in range(i % 2, i, 2))) for i in range(200)]
    assert (
        values(
            with_exclusive_cumsum(df, ["season"], ["id"], "n", "before"), "id", "before"
        )
        == expected
    )


def test_lookup_prunes_files_outside_key_range(spark, tmp_path):
    days = [*range(40), *[7] * 20]
    rows = [{"date": day(offset), "season": "a/b"} for offset in days]
    table = LookupTable(spark, str(tmp_path), schemas.MATCHES, "date")
    table.write(make_df(spark, "stored_matches", *rows), files=4)
    assert Counter(values(table.find(), "date")) == Counter(map(day, days))
    files = sorted(tmp_path.glob("rows/*/*.parquet"))
    assert len(files) == 4
    # Deliberately corrupt the out-of-range files so that a lookup fails if it opens them.
    for file in files[1:]:
        file.write_bytes(b"damaged")
    assert values(table.find(day(2), day(3), ["a/b"]), "date") == [day(2), day(3)]
    assert table.find(seasons=["1999"]).isEmpty()
