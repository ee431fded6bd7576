"""Per-run warehouses and output directories for the predefined jobs."""

import logging

from pyspark.sql import SparkSession

from touchline.runtime import new_folder
from touchline.sources.dataset import Dataset
from touchline.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique job output path, logging it so that side outputs can be found."""
    output_dir = new_folder(spark, prefix)
    log.info("writing %s to %s", prefix, output_dir)
    return output_dir


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with no tables in a new directory."""
    return Warehouse(spark, new_output_folder(spark, "warehouse"))


def create_seeded_warehouse(data: Dataset) -> Warehouse:
    """Create a warehouse seeded from the stored tables. The source tables are never modified."""
    return create_empty_warehouse(data.spark).adopt(data)
