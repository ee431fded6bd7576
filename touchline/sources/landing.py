"""Read and write feeds as text landing files, partitioned by season.

Each record also stores its season, which preserves labels that are not safe as directory names.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.bundles import Seasons, of_seasons
from touchline.runtime import materialize
from touchline.sources.table import OTHER_SEASONS, SEASON_FOLDER, with_season_folder

CORRUPT_RECORD_COLUMN = "unreadable_line"
# Multiline CSV is not splittable across tasks, so keep the files small.
ROWS_PER_FILE = 1_000_000

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"json": _TIME_FORMATS, "csv": _TIME_FORMATS | _CSV}
READ_OPTIONS = {
    "json": {"allowSingleQuotes": False},
    "csv": _CSV | {"multiLine": True, "enforceSchema": False},
}


def write_landing_files(feed_df: DataFrame, path: str, file_format: str) -> None:
    """Write a feed to a new directory as JSON Lines ("json") or CSV with headers ("csv")."""
    writer = with_season_folder(feed_df).write.partitionBy(SEASON_FOLDER)
    writer.save(
        path, file_format, maxRecordsPerFile=ROWS_PER_FILE, **WRITE_OPTIONS[file_format]
    )


def read_landing_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    seasons: Seasons = None,
    unreadable_folder: str | None = None,
) -> DataFrame:
    """Read the landing files for the given seasons with an explicit schema.

    Malformed records fail the read, unless a new ``unreadable_folder`` is given to quarantine them.
    """
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    # In CSV an unquoted empty field is null and a quoted one is an empty string. By default Spark
    # reads both as null, so set nullValue to a random token that will not occur in the data.
    reader = reader.option("nullValue", uuid.uuid4().hex)
    if unreadable_folder:
        reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        extra_cols = [CORRUPT_RECORD_COLUMN, SEASON_FOLDER]
    else:
        reader = reader.options(mode="FAILFAST")
        extra_cols = [SEASON_FOLDER]
    read_schema = schemas.columns(schema, **dict.fromkeys(extra_cols, schemas.TEXT))
    df = reader.load(path, schema=read_schema)
    if seasons is not None:
        df = df.filter(F.col(SEASON_FOLDER).isin(*seasons, OTHER_SEASONS))
    if unreadable_folder:
        df = materialize(df)
        df.select(extra_cols).dropna().write.parquet(unreadable_folder)
        df = df.filter(F.isnull(CORRUPT_RECORD_COLUMN))
    return of_seasons(df, seasons).select(schema.names)
