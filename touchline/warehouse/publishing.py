"""Write-audit-publish: only league seasons that pass the data quality suite are published."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.bundles import Feeds, Rules, Seasons
from touchline.operators import audits
from touchline.runtime import broadcast_if_small, in_parallel
from touchline.schemas import LEAGUE_SEASON
from touchline.sources.table import Table
from touchline.warehouse.loading import load_seasons
from touchline.warehouse.store import Warehouse


def staging_area(warehouse: Warehouse) -> Warehouse:
    """Return the staging warehouse in which loads for ``warehouse`` are audited."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/staging")


def load_audited(
    warehouse: Warehouse,
    feeds: Feeds,
    rules: Rules,
    targets: DataFrame,
    seasons: Seasons = None,
) -> DataFrame:
    """Stage the feeds, audit them and publish each passing league season in full.

    A passing league season overwrites its published data; a failing one leaves it unchanged.
    Returns the audit results, which are also stored in the staging area.
    """
    spark = warehouse.spark
    staging = staging_area(warehouse)
    ids_after = warehouse.create().highest_ids()
    load_seasons(staging, feeds, rules, seasons, reset=True, ids_after=ids_after)

    audit_df = audits.run_audit_suite(staging.read(), targets).filter(
        F.col("total_matches") > 0
    )
    audit_table = Table(spark, f"{staging.root}/verdicts", audit_df.schema).create()
    audit_table.replace(audit_df)
    passing_keys = audit_table.read().filter("passed").select(LEAGUE_SEASON)

    broadcast_keys = broadcast_if_small(passing_keys)
    writes = [
        partial(table.stage, df.join(broadcast_keys, LEAGUE_SEASON, "left_semi"))
        for table, df in zip(
            warehouse.tables.values(), staging.read(traced=True), strict=True
        )
    ]
    staged = in_parallel(spark, *writes)
    for table in reversed(warehouse.tables.values()):
        table.delete(passing_keys)
    for table, folders in zip(warehouse.tables.values(), staged, strict=True):
        table.publish(folders)
    return audit_table.read()
