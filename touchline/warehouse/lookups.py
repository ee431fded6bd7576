"""Range-partitioned copies of warehouse tables, optimized for lookups by one column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.bundles import Seasons, of_seasons
from touchline.operators.ranking import with_exclusive_cumsum
from touchline.runtime import materialize, temporary_steps
from touchline.schemas import INT, TEXT

_RANGES_SCHEMA = schemas.columns(season=TEXT, low=TEXT, high=TEXT, file_no=INT)


def _file_name() -> Column:
    """Build a file's partition value. The season is hashed because it can be arbitrary text."""
    return F.concat_ws("-", F.md5("season"), "file_no")


@dataclass(frozen=True)
class LookupTable:
    """A table with each season range-partitioned into a few files by the non-null ``column``.

    A small metadata table stores the non-overlapping ranges, which lookups use to prune files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def write(self, df: DataFrame, files: int) -> None:
        """Write the table, which must not exist yet, with at most ``files`` files per season.

        A value never spans files, so a file exceeds its target size by less than one value's rows.
        """
        with temporary_steps(self.spark):
            self._plan(df, files).write.parquet(f"{self.path}/ranges")
            bounds = (
                self._ranges()
                .groupBy("season")
                .agg(F.collect_list("low").alias("cuts"))
            )
            file_no = F.size(F.filter("cuts", lambda bound: bound <= self._value()))
            assigned_df = df.join(materialize(bounds), "season").withColumn(
                "file_no", file_no
            )
            output_df = assigned_df.select(
                *self.schema.names, _file_name().alias("file")
            )
            sorted_df = output_df.repartition("file").sortWithinPartitions(
                "file", self.column
            )
            sorted_df.write.partitionBy("file").parquet(f"{self.path}/rows")

    def find(
        self, low: object = None, high: object = None, seasons: Seasons = None
    ) -> DataFrame:
        """Return rows in ``[low, high]``, optionally filtered by season. None means unbounded."""
        ranges, df = of_seasons(self._ranges(), seasons), self._rows()
        if low is not None:
            ranges = ranges.filter(F.col("high") >= F.lit(low).cast("string"))
            df = df.filter(F.col(self.column) >= low)
        if high is not None:
            ranges = ranges.filter(F.col("low") <= F.lit(high).cast("string"))
            df = df.filter(F.col(self.column) <= high)
        files = [name for (name,) in ranges.select(_file_name()).collect()]
        return df.filter(F.col("file").isin(files)).drop("file")

    def contents(self) -> DataFrame:
        """Read the table back and return the row count and file number per season and value."""
        file_no = F.substring_index("file", "-", -1).cast("int").alias("file_no")
        counts = (
            self._rows()
            .groupBy("season", self._value().alias("lookup_value"), "file")
            .count()
        )
        return counts.select(
            "season", "lookup_value", F.col("count").alias("row_count"), file_no
        )

    def _plan(self, df: DataFrame, files: int) -> DataFrame:
        counts = materialize(df.groupBy("season", self._value().alias("value")).count())
        offsets = with_exclusive_cumsum(
            counts, ["season"], ["value"], "count", "before"
        )
        bucket = F.floor(F.col("before") * files / F.col("total"))
        return (
            offsets.join(
                counts.groupBy("season").agg(F.sum("count").alias("total")), "season"
            )
            .groupBy("season", bucket)
            .agg(F.min("value").alias("low"), F.max("value").alias("high"))
            .withColumn(
                "file_no",
                F.row_number().over(Window.partitionBy("season").orderBy("low")),
            )
            .select(_RANGES_SCHEMA.names)
        )

    def _value(self) -> Column:
        return F.col(self.column).cast("string")

    def _ranges(self) -> DataFrame:
        return self.spark.read.schema(_RANGES_SCHEMA).parquet(f"{self.path}/ranges")

    def _rows(self) -> DataFrame:
        schema = schemas.columns(self.schema, file=TEXT)
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")
