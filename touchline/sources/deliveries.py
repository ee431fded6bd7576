"""Read the player feed, resolving columns from each file's own headers.

A column missing from a file normally reads as null, indistinguishable from an all-null column. To
detect it, every header is declared with a sentinel default. The task that opens a file finds the
missing headers from the Parquet footer and fills them with the sentinel. Each column then uses the
first of its headers that is present. This handles mixed files in one scan, in batch or streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from touchline.functions.numbers import parse_number
from touchline.operators.headers import accepted_headers, resolve_source_headers
from touchline.schemas import DOUBLE, GAME_KEY, LONG, PLAYER_FEED, TEXT
from touchline.sources.filesystem import exact_path

SOURCE_FILE = "source_file"
# Maps each required column to its accepted source headers, in order of preference.
ACCEPTED_HEADERS = {name: (name,) for name in ("src_order", *GAME_KEY)} | {
    declared: accepted_headers(target)
    for target, declared in resolve_source_headers(PLAYER_FEED.names).items()
}

HeaderTypes = dict[str, DataType]


class MissingColumnError(ValueError):
    """A player feed file has no header for a required column."""


class MixedTypesError(TypeError):
    """The files of the player feed give one header several types, so no one scan reads them."""


def _field_with_sentinel(header: str, source_type: DataType) -> StructField:
    """Build a field with a widened type and a sentinel default that no provider sends."""
    if isinstance(source_type, StringType):
        read_type = TEXT
        sentinel = "'\U0010ffff no such header'"
    elif isinstance(source_type, IntegralType):
        read_type = LONG
        sentinel = "-9187345610294857713L"
    elif isinstance(source_type, FloatType | DoubleType):
        read_type = DOUBLE
        sentinel = "-1.797693134862315E308D"
    else:
        return StructField(header, source_type)
    return StructField(header, read_type, metadata={"EXISTS_DEFAULT": sentinel})


def _is_absent(field: StructField) -> Column:
    sentinel = field.metadata.get("EXISTS_DEFAULT")
    return F.col(field.name).eqNullSafe(F.expr(sentinel)) if sentinel else F.lit(False)


def _supports_sentinels(types: HeaderTypes) -> bool:
    """Check that all types have sentinels. If not (e.g. decimal), files need identical headers."""
    required = [
        header
        for headers in ACCEPTED_HEADERS.values()
        for header in headers
        if header in types
    ]
    return all(
        _field_with_sentinel(header, types[header]).metadata for header in required
    )


@dataclass(frozen=True)
class Layout:
    """Maps each required column to its candidate source fields, with lowercase names."""

    sources: dict[str, list[StructField]]

    @classmethod
    def of(cls, types: HeaderTypes, *, open_ended: bool = False) -> "Layout":
        """Build a layout from header types. With ``open_ended``, include all accepted headers."""
        return cls(
            {
                name: [
                    _field_with_sentinel(
                        header, types.get(header, PLAYER_FEED[name].dataType)
                    )
                    for header in headers
                    if open_ended or header in types
                ]
                for name, headers in ACCEPTED_HEADERS.items()
            }
        )

    @property
    def schema(self) -> StructType:
        """The schema used to read the files."""
        return StructType(
            [f for field in PLAYER_FEED for f in self.sources.get(field.name, [field])]
        )

    def faults(self, df: DataFrame) -> DataFrame:
        """Return each incomplete row's file and missing columns. Parquet stats prune the rest."""
        conditions = {
            ACCEPTED_HEADERS[name][0]: reduce(
                and_, map(_is_absent, fields), F.lit(True)
            )
            for name, fields in self.sources.items()
        }
        missing = F.concat_ws(
            ", ", *(F.when(cond, name) for name, cond in conditions.items())
        )
        return df.filter(reduce(or_, conditions.values())).select(
            "_metadata.file_path", missing
        )

    def require_columns(self, df: DataFrame) -> None:
        """Raise ``MissingColumnError`` for the first file that is missing a required column."""
        if violation := self.faults(df).agg(F.min(F.struct("*"))).first()[0]:
            raise MissingColumnError("{} has no header for {}".format(*violation))

    def columns(self, *, checked: bool) -> list[Column]:
        """Return the feed's column expressions. Unless ``checked``, a missing column raises."""

        def cast_field(field: StructField, target_type: DataType) -> Column:
            is_text_metric = (field.dataType, target_type) == (TEXT, DOUBLE)
            value = F.col(field.name)
            return parse_number(value) if is_text_metric else value.cast(target_type)

        def resolve_column(name: str, target_type: DataType) -> Column:
            *preferred, fallback = self.sources[name]
            value = cast_field(fallback, target_type)
            if not checked:
                message = F.lit(f" has no header for {ACCEPTED_HEADERS[name][0]}")
                error = F.raise_error(F.concat("_metadata.file_path", message))
                value = F.when(_is_absent(fallback), error).otherwise(value)
            for field in reversed(preferred):
                value = F.when(_is_absent(field), value).otherwise(
                    cast_field(field, target_type)
                )
            return value.alias(name, metadata={})

        return [
            (
                resolve_column(field.name, field.dataType)
                if field.name in ACCEPTED_HEADERS
                else F.col(field.name)
            )
            for field in PLAYER_FEED
        ]


@dataclass(frozen=True)
class _FileSet:
    """Files that can be read in a single scan, with their merged header types."""

    paths: Sequence[str]
    types: HeaderTypes
    base: str | None = None

    def agrees_with(self, other: "_FileSet") -> bool:
        merged_types = self.types | other.types
        is_compatible = merged_types == other.types | self.types
        return is_compatible and (
            self.types == other.types or _supports_sentinels(merged_types)
        )


def _reader(spark: SparkSession, base_path: str | None) -> DataFrameReader:
    return spark.read.option("basePath", base_path) if base_path else spark.read


def _infer_header_types(
    spark: SparkSession, paths: Sequence[str], base_path: str | None = None
) -> HeaderTypes | None:
    """Merge header types from Parquet footers on the executors. Return None on a type conflict."""
    try:
        schema = _reader(spark, base_path).parquet(*paths, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as error:
        if isinstance(error, AnalysisException) and "UNABLE_TO_INFER_SCHEMA" in str(
            error
        ):
            return {}
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise
    return {field.name.lower(): field.dataType for field in schema}


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[str], base_path: str | None
) -> list[_FileSet]:
    """Group files by schema, bisecting to isolate type conflicts and merging compatible groups."""
    types = _infer_header_types(spark, files, base_path)
    if types is not None and (len(files) == 1 or _supports_sentinels(types)):
        return [_FileSet(files, types, base_path)]
    middle = len(files) // 2
    file_sets = _group_files_by_schema(spark, files[:middle], base_path)
    for right in _group_files_by_schema(spark, files[middle:], base_path):
        for i, left in enumerate(file_sets):
            if left.agrees_with(right):
                file_sets[i] = _FileSet(
                    [*left.paths, *right.paths], left.types | right.types, base_path
                )
                break
        else:
            file_sets.append(right)
    return file_sets


def _discover_file_sets(spark: SparkSession, path: str) -> list[_FileSet]:
    types = _infer_header_types(spark, [path])
    if types is not None and _supports_sentinels(types):
        return [_FileSet([path], types)]
    files = sorted(
        map(exact_path, spark.read.schema(PLAYER_FEED).parquet(path).inputFiles())
    )
    return (
        _group_files_by_schema(spark, files, path)
        if len(files) > 1
        else [_FileSet([path], types)]
    )


def _read(spark: SparkSession, file_set: _FileSet) -> DataFrame:
    layout = Layout.of(file_set.types, open_ended=not file_set.types)
    if missing := [
        ACCEPTED_HEADERS[name][0]
        for name, fields in layout.sources.items()
        if not fields
    ]:
        raise MissingColumnError(
            f"{file_set.paths[0]} has no header for {', '.join(missing)}"
        )
    df = _reader(spark, file_set.base).schema(layout.schema).parquet(*file_set.paths)
    if len(df.inputFiles()) > 1:
        layout.require_columns(df)
    source_file = F.col("_metadata.file_path").alias(SOURCE_FILE)
    return df.select(*layout.columns(checked=True), source_file)


def read_player_files(
    spark: SparkSession, files: Sequence[str], base_path: str
) -> DataFrame:
    """Read the given Parquet files under ``base_path`` as one feed, adding ``source_file``."""
    return reduce(
        DataFrame.union,
        (
            _read(spark, file_set)
            for file_set in _group_files_by_schema(spark, files, base_path)
        ),
    )


def find_incomplete_files(
    spark: SparkSession, files: Sequence[str], base_path: str
) -> dict[str, str]:
    """Map the URI of each non-empty file that lacks required columns to the missing names."""

    def find_missing_columns(file_set: _FileSet) -> DataFrame:
        layout = Layout.of(file_set.types)
        return layout.faults(
            _reader(spark, base_path).schema(layout.schema).parquet(*file_set.paths)
        )

    violations_df = reduce(
        DataFrame.union,
        map(find_missing_columns, _group_files_by_schema(spark, files, base_path)),
    )
    return dict(violations_df.distinct().collect())


def read_player_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files or directories into one DataFrame with the player feed schema.

    Headers are resolved per file, ignoring case and order, and may be string or numeric. If two
    headers map to one column, the preferred one is used even when null. A non-empty file with no
    header for a required column raises ``MissingColumnError`` eagerly, before anything is loaded.
    """
    file_sets = [
        file_set for path in paths for file_set in _discover_file_sets(spark, path)
    ]
    return reduce(
        DataFrame.union, (_read(spark, file_set) for file_set in file_sets)
    ).drop(SOURCE_FILE)


def infer_stream_layout(spark: SparkSession, path: str) -> Layout:
    """Infer a layout from the existing files, allowing any accepted header in later files.

    A stream has a fixed schema, so each header must keep its current type (or, if not yet seen,
    its declared type). Use ``streaming.relay`` for feeds that cannot guarantee this.
    """
    file_set, *other_sets = _discover_file_sets(spark, path)
    if other_sets:
        raise MixedTypesError(
            f"the files of {path} give one header several types; use a relay"
        )
    _read(spark, file_set)
    return Layout.of(file_set.types, open_ended=True)
