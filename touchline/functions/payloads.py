"""JSON validation, typed field extraction and embedding validation."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import is_finite

EMBEDDING_SIZE = 1536


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, which is the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(sentinel)


def _get_field(
    payload: Column, name: str, variant_type: str, target_type: str
) -> Column:
    value = F.try_variant_get(payload, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(value) == variant_type, value.try_cast(target_type)
    )


def get_string_field(payload: Column, name: str) -> Column:
    """Return a top-level field if it is a JSON string, otherwise null."""
    return _get_field(payload, name, "STRING", "string")


def get_int_field(payload: Column, name: str) -> Column:
    """Return a top-level field if it is an integer literal that fits in 32 bits, otherwise null."""
    return _get_field(payload, name, "BIGINT", "int")


def get_string_pair(payload: Column, name: str) -> Column:
    """Return a top-level field if it is an array of exactly two strings, otherwise null."""
    items = F.try_variant_get(payload, f"$.{name}", "array<variant>")
    all_strings = F.forall(
        items, lambda item: F.schema_of_variant(item).eqNullSafe("STRING")
    )
    return F.when((F.size(items) == 2) & all_strings, items.cast("array<string>"))


def is_embedding(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Return whether the array has exactly ``size`` elements, all finite and non-null."""
    # When there is no match, array_contains returns null if the array has a null, else false.
    no_missing = F.array_contains(vector, F.lit(float("nan")).cast("float")).eqNullSafe(
        False
    )
    all_finite = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return (F.size(vector) == size) & no_missing & all_finite
