"""Union multiple DataFrames, tagging each row with its source."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union ``dfs`` by name, storing each input's key in ``tag_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
