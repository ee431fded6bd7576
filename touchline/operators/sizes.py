"""Split rows by group size so that jobs can handle oversized groups separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.runtime import materialize


def split_by_group_size(
    df: DataFrame, key_cols: Sequence[str], max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most ``max_size`` rows and the rows of larger groups.

    The second element is ``None`` if no group exceeds the limit.
    """
    oversized_groups = df.groupBy(*key_cols).count().filter(F.col("count") > max_size)
    if oversized_groups.isEmpty():
        return df, None
    oversized_groups = materialize(oversized_groups)
    return df.join(oversized_groups, [*key_cols], "left_anti"), df.join(
        oversized_groups, [*key_cols], "left_semi"
    )
