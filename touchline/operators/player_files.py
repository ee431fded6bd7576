"""Parse landed player CSV files, resolving columns from each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import delimited
from touchline.functions.numbers import finite_or_null, lenient_count, parse_number
from touchline.operators.headers import HEADER_SYNONYMS, accepted_headers
from touchline.schemas import GAME_KEY, PLAYER_COUNTS, PLAYER_METRICS

ABSENT = "(absent)"
LINE_COLUMNS = ["file_id", *GAME_KEY, "line_no", "text", "reason"]


def _header_positions(lowercase_headers: Column) -> Column:
    """Return the 1-based position of each standard column's source header, or null if missing."""

    def find_first_position(synonyms: Column) -> Column:
        positions = F.transform(
            synonyms, lambda header: F.array_position(lowercase_headers, header)
        )
        return F.get(F.array_remove(positions, 0), 0).cast("int")

    synonyms_per_column = F.lit(
        [list(accepted_headers(target)) for target in HEADER_SYNONYMS]
    )
    return F.transform(synonyms_per_column, find_first_position)


def _select_standard_fields(fields_col: str) -> Column:
    """Select the field for each standard column, using null for empty or missing fields."""
    return F.transform(
        "positions", lambda pos: F.nullif(F.try_element_at(fields_col, pos), F.lit(""))
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, standard column ``positions`` and any error in ``fault``."""
    file_error = F.when(F.isnull("body") | (F.col("body") == ""), "empty_file").when(
        F.size(F.array_distinct("lowered")) < F.size("lowered"), "clashing_headers"
    )
    return (
        files.withColumn("header_line", delimited.first_line(F.col("body")))
        .withColumn("header", delimited.fields(F.col("header_line")))
        .withColumn("lowered", F.transform("header", F.lower))
        .withColumns(
            {"positions": _header_positions(F.col("lowered")), "fault": file_error}
        )
    )


def _cast_field(target: str, text: Column) -> Column:
    if target in PLAYER_COUNTS:
        return lenient_count(text)
    return finite_or_null(parse_number(text)) if target in PLAYER_METRICS else text


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per data line, with its raw ``text`` and typed standard columns.

    Lines with the wrong field count get a rejection ``reason``. A file that is empty or has
    duplicate headers (ignoring case) yields one rejected row, line 1, with the whole body as text.
    """
    is_readable = F.isnull("fault")
    lines = F.when(is_readable, delimited.split_lines(F.col("body"))).otherwise(
        F.array("body")
    )
    line_error = F.when(F.size("fields") != F.col("width"), "wrong_field_count")
    typed_cols = (
        _cast_field(name, F.get("cells", index)).alias(name)
        for index, name in enumerate(HEADER_SYNONYMS)
    )
    return (
        _with_layout(files)
        .withColumn("width", F.size("header"))
        .select("*", F.posexplode(lines).alias("line_index", "text"))
        .filter(~is_readable | ((F.col("line_index") > 0) & (F.col("text") != "")))
        .withColumn("fields", F.when(is_readable, delimited.fields(F.col("text"))))
        .withColumn("cells", _select_standard_fields("fields"))
        .withColumns(
            {
                "line_no": F.col("line_index") + 1,
                "reason": F.coalesce("fault", line_error),
            }
        )
        .select(*LINE_COLUMNS, *typed_cols)
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Count readable files by season, standard column and source header."""
    header_mapping = F.map_from_arrays(
        F.lit(list(HEADER_SYNONYMS)), _select_standard_fields("header")
    )
    return (
        _with_layout(files)
        .filter(F.isnull("fault"))
        .select("season", F.explode(header_mapping).alias("target", "source_header"))
        .fillna(ABSENT, "source_header")
        .groupBy("season", "target", "source_header")
        .agg(F.count("*").alias("files"))
    )
