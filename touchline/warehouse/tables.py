"""Table subclasses that add metric overflow handling and automatic lookup index maintenance."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from touchline.bundles import Seasons
from touchline.functions.numbers import EXACT_BELOW, stored_metrics
from touchline.runtime import in_parallel
from touchline.schemas import DOUBLE, METRIC, outsized
from touchline.sources.filesystem import Directory
from touchline.sources.table import Files, Folder, Table
from touchline.warehouse.indexes import Lookup

WIDE_METRIC = DecimalType(38, METRIC.scale)
# Sums fit in the wide decimal as long as a column's absolute overflow values total less than this.
WIDE_METRIC_LIMIT = 1e15


class MetricTable(Table):
    """A table that preserves loaded metric values regardless of magnitude.

    Each metric is stored as an exact decimal, plus a double overflow column for values that do not
    fit. Reads coalesce the two into the narrowest type that fits all values read: the declared
    decimal, a wide decimal once a value reaches one million, or a double. Decimals have scale 20.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        lineage_cols: Mapping[str, DataType] | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self._metrics = [field.name for field in schema if field.dataType == METRIC]
        overflow_cols = dict.fromkeys(map(outsized, self._metrics), DOUBLE)
        super().__init__(
            spark, path, schema, {**(lineage_cols or {}), **overflow_cols}, sorted_by
        )
        self._ordinary: set[str] = set()

    def read(
        self, seasons: Seasons = None, *, traced: bool = False, files: Files = None
    ) -> DataFrame:
        """Read the current snapshot. If ``traced``, keep decimal and overflow columns as stored."""
        if traced:
            return super().read(seasons, traced=True, files=files)
        folders = self.folders(seasons, files)
        widened_cols = {
            name: F.coalesce(
                F.col(outsized(name)).cast(dtype), F.col(name).cast(dtype)
            ).alias(name)
            for name, dtype in self._wider_types(folders).items()
        }
        df = self.scan(folders, seasons)
        return df.select([widened_cols.get(name, name) for name in self.schema.names])

    def _wider_types(self, folders: Sequence[Folder]) -> dict[str, DataType]:
        """Return the target type for each metric that needs widening.

        Overflow is rare, so Parquet statistics usually let the scan skip every row.
        """
        unchecked = [
            f for f in folders if f.version is not None and f.path not in self._ordinary
        ]
        if not unchecked or not self._metrics:
            return {}
        overflow_cols = [F.col(outsized(name)) for name in self._metrics]
        overflow_conds = [
            (col >= EXACT_BELOW) | (col <= -EXACT_BELOW) for col in overflow_cols
        ]
        sums = (
            F.sum(F.when(cond, F.abs(col)))
            for cond, col in zip(overflow_conds, overflow_cols)
        )
        totals = (
            self.scan(unchecked).filter(reduce(or_, overflow_conds)).agg(*sums).first()
        )
        if not any(totals):
            self._ordinary |= {folder.path for folder in unchecked}
        return {
            name: WIDE_METRIC if total < WIDE_METRIC_LIMIT else DOUBLE
            for name, total in zip(self._metrics, totals)
            if total
        }

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Split widened metrics, as returned by ``read``, into decimal and overflow columns."""
        widened = [
            f.name
            for f in df.schema
            if f.name in self._metrics and f.dataType != METRIC
        ]
        split_df = df.withColumns(stored_metrics(widened)) if widened else df
        return super()._conform(split_df, *extra_cols)


class IndexedTable(MetricTable):
    """A table that updates its lookup indexes on every write, regardless of which job writes."""

    def create_lookup(self, column: str) -> Lookup:
        """Create a lookup index on ``column`` if it does not exist."""
        return self.lookup(column).create()

    def lookup(self, column: str) -> Lookup:
        """Return a handle to the lookup index on ``column`` without creating it."""
        return Lookup(self, column)

    def lookups(self) -> list[Lookup]:
        """Return all existing lookup indexes."""
        columns = Directory(self.spark, f"{self.path}/lookups").names("*")
        return [lookup for lookup in map(self.lookup, columns) if lookup.exists()]

    def publish(
        self,
        staged: Sequence[Folder],
        replacing: Seasons = (),
        batch: int | None = None,
    ) -> None:
        """Index new files before committing them, so lookups miss no rows if a job fails midway."""
        existing = {folder.part_of or folder.path for folder in self.folders()}
        if new := [
            folder
            for folder in staged
            if (folder.part_of or folder.path) not in existing
        ]:
            in_parallel(
                self.spark, *(partial(lookup.add, new) for lookup in self.lookups())
            )
        super().publish(staged, replacing, batch)
