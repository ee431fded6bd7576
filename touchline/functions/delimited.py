"""CSV parsing for string columns. Unlike ``from_csv``, these functions do not require a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r?\n"
QUOTED_PART = r'"((?:[^"]++|"")*+)"?'
FIELD_AFTER_COMMA = rf",((?:{QUOTED_PART})?[^,]*+)"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(text, LINE_END)


def first_line(text: Column) -> Column:
    """Return the first line without splitting the rest of the text."""
    return F.split(text, LINE_END, 2)[0]


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, rf"\A{QUOTED_PART}", 1), F.lit('""'), F.lit('"')
    )
    return F.concat(unescaped, F.regexp_replace(field, rf"\A{QUOTED_PART}", ""))


def fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, handling quoted commas and doubled-quote escapes."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(quoted, _unquote)).otherwise(
        F.split(line, ",")
    )
