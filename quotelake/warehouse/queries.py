"""Warehouse jobs over a dataset directory. Each loads a new scratch database and queries the loaded tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.gold.runs import GoldRuns
from quotelake.gold.star import join_dimensions
from quotelake.schemas import IDENTITY_COLUMNS, MEASURES
from quotelake.sources.dataset import DEFAULT_RUN_DATE, read_table
from quotelake.warehouse import incremental, stage
from quotelake.warehouse.tables import (
    DIM_DATE,
    INCREMENTAL_LAYOUT,
    create_scratch_warehouse,
)


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the warehouse from the latest complete gold run and profile the loaded tables."""
    warehouse = create_scratch_warehouse(spark)
    return stage.profile_loaded_tables(
        warehouse,
        stage.run_warehouse_stage(GoldRuns.of_dataset(spark, data_dir), warehouse),
    )


def warehouse_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension of the latest complete gold run and return its distinct dates, numbered in order."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_tables()
    warehouse.overwrite(
        DIM_DATE, GoldRuns.of_dataset(spark, data_dir).latest().dim_date
    )
    return stage.get_loaded_dates(warehouse)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the latest complete gold run, append the silver snapshots missing from it, and return all stored facts."""
    warehouse = create_scratch_warehouse(spark, INCREMENTAL_LAYOUT)
    incremental.initial_load(GoldRuns.of_dataset(spark, data_dir).latest(), warehouse)
    incremental.append_snapshots(
        read_table(spark, data_dir, "silver_snapshots"), warehouse, load_date
    )
    incremental.validate(warehouse)
    is_appended = F.col("appended_on").isNotNull()
    return join_dimensions(warehouse.star()).select(
        *IDENTITY_COLUMNS, "timestamp", *MEASURES, is_appended.alias("appended")
    )
