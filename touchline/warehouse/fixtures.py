"""The fixtures table: one row per fixture, built from duplicated and out-of-order snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.payloads import get_int_field, get_string_field
from touchline.operators.constraints import fixture_rules, with_rejection_reason
from touchline.operators.ranking import keep_last
from touchline.runtime import in_parallel
from touchline.sources.table import KeyedTable
from touchline.warehouse.store import Warehouse

# Snapshots are ordered by update time, with delivery order as the tiebreaker. The latest is kept.
RECENCY_ORDER = ["updated_at", "src_order"]


def get_or_create_fixtures_table(warehouse: Warehouse) -> KeyedTable:
    """Return the warehouse's fixtures table, creating it if it does not exist."""
    path = f"{warehouse.root}/fixtures"
    return KeyedTable(warehouse.spark, path, schemas.FIXTURES, ["fixture_id"])


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that satisfy all column constraints."""
    return (
        with_rejection_reason(snapshots, fixture_rules())
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def quarantine_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Deduplicate and quarantine the snapshots that violate a column constraint."""
    invalid = with_rejection_reason(snapshots, fixture_rules()).filter(
        F.isnotnull("reason")
    )
    key = ["src_order"]
    warehouse.add_aside("rejected_fixture_feed", invalid.dropDuplicates(key), key)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid snapshot of each fixture, with its payload parsed."""
    latest = keep_last(valid_snapshots(snapshots), ["fixture_id"], RECENCY_ORDER)
    return latest.withColumn("raw_json", F.parse_json("raw_json"))


def upsert_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Insert new fixtures and update those with a more recent snapshot than the stored one.

    The provider's ``fixture_id`` is used as the id, so neither values nor ids depend on how the
    snapshots are batched, on load order or on reruns.
    """
    table = get_or_create_fixtures_table(warehouse)
    existing = table.read().select(
        "fixture_id", F.struct(*RECENCY_ORDER).alias("stored")
    )
    changes = (
        latest_snapshots(snapshots)
        .join(existing, "fixture_id", "left")
        .filter(F.isnull("stored") | (F.struct(*RECENCY_ORDER) > F.col("stored")))
        .withColumn("id", F.col("fixture_id"))
    )
    in_parallel(
        warehouse.spark,
        lambda: quarantine_snapshots(warehouse, snapshots),
        lambda: table.upsert(changes),
    )


def explode_payload_events(fixtures: DataFrame) -> DataFrame:
    """Return one row per element of the ``events`` array in each fixture's parsed payload."""
    events = F.try_variant_get("raw_json", "$.events", "array<variant>")
    exploded = fixtures.select(
        "fixture_id", F.posexplode(events).alias("index", "event")
    )
    return exploded.select(
        "fixture_id",
        (F.col("index") + 1).alias("event_no"),
        get_int_field(F.col("event"), "minute").alias("minute"),
        *(
            get_string_field(F.col("event"), name).alias(name)
            for name in ("type", "team", "player")
        ),
    )
