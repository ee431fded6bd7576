"""Partition matches into blocks that can be rated independently.

Ratings only propagate between clubs that play each other, so each league is a block. A league too
large for one task is split into connected components of clubs, such as divisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.sizes import split_by_group_size
from touchline.runtime import materialize

# Maximum number of rows that one task processes in memory.
ROWS_PER_TASK = 1_000_000


def with_blocks(
    matches_df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Add a ``block`` column such that, within a group, each club belongs to exactly one block."""
    small_df, large_df = split_by_group_size(matches_df, group_cols, max_rows)
    single_block_df = small_df.withColumn("block", F.lit(""))
    if large_df is None:
        return single_block_df
    home = F.struct(*group_cols, F.col("home_team").alias("club"))
    away = F.struct(*group_cols, F.col("away_team").alias("club"))
    components_df = materialize(
        connected_components(large_df.select(home.alias("a"), away.alias("b")))
    )
    labeled_df = large_df.withColumn("node", home).join(components_df, "node")
    return single_block_df.unionByName(
        labeled_df.select(*matches_df.columns, F.col("component.club").alias("block"))
    )
