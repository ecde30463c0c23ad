"""Individual steps of the warehouse stage, run on the latest complete gold run in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.gold.runs import GoldRuns
from quotelake.operators.frames import aggregate_each, union_all
from quotelake.warehouse import stage
from quotelake.warehouse.tables import (
    DIM_CRYPTO,
    DIM_DATE,
    FACTS,
    FULL_REFRESH_LAYOUT,
    TABLES,
    conform_to_schema,
    create_scratch_warehouse,
)


def uppercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the asset dimension to the warehouse schema, with the key first and uppercase column names."""
    return conform_to_schema(
        GoldRuns.of_dataset(spark, data_dir).latest().dim_crypto,
        FULL_REFRESH_LAYOUT[DIM_CRYPTO],
    )


def conform_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the time dimension to the warehouse schema, keeping the date and dropping the timestamp."""
    return conform_to_schema(
        GoldRuns.of_dataset(spark, data_dir).latest().dim_date,
        FULL_REFRESH_LAYOUT[DIM_DATE],
    )


def warehouse_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables and list each column with its data type and its non-null count in gold."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_tables()

    def profile_columns(name: str, source_df: DataFrame) -> DataFrame:
        column_stats = {
            column.name: {
                "data_type": F.lit(column.dataType.simpleString()),
                "source_values": F.count(column.name),
            }
            for column in warehouse.table(name).schema
        }
        return aggregate_each(source_df, "column_name", column_stats).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        map(profile_columns, TABLES, GoldRuns.of_dataset(spark, data_dir).latest())
    )


def warehouse_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the asset dimension to its table, moving the key column from last to first, and return the table."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_tables()
    warehouse.append(
        DIM_CRYPTO, GoldRuns.of_dataset(spark, data_dir).latest().dim_crypto
    )
    return warehouse.table(DIM_CRYPTO)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three tables and return the loaded fact table."""
    warehouse = create_scratch_warehouse(spark)
    stage.run_warehouse_stage(GoldRuns.of_dataset(spark, data_dir), warehouse)
    return warehouse.table(FACTS)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three tables and return their row counts."""
    warehouse = create_scratch_warehouse(spark)
    stage.run_warehouse_stage(GoldRuns.of_dataset(spark, data_dir), warehouse)
    return stage.count_table_rows(warehouse)
