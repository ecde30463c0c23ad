"""Warehouse stage: fully refresh the tables from a complete gold run and validate the load."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError, ValidationError
from quotelake.gold.runs import ROW_COUNTS, GoldRuns
from quotelake.operators.frames import count_rows_per_table, union_all
from quotelake.warehouse.tables import DIM_DATE, TABLES, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseReport:
    """Load summary: the gold run date, source row counts per table, and the dates the warehouse now covers."""

    run_date: date
    source_rows: dict[str, int]
    dates_covered: list[date]


def run_warehouse_stage(runs: GoldRuns, warehouse: Warehouse) -> WarehouseReport:
    """Publish the latest complete gold run to the warehouse.

    Raises:
        EmptyInputError: If no gold run is complete. The warehouse is left unchanged.
        ValidationError: If a table's row count differs from its source after loading.
    """
    run = runs.inventory().where("chosen").first()
    if run is None:
        raise EmptyInputError("Found no complete gold run")

    warehouse.create_tables()
    warehouse.refresh(runs.run(run.run_date))

    source_counts = {
        table: run[count_column]
        for table, count_column in zip(TABLES, ROW_COUNTS, strict=True)
    }
    loaded_counts = dict(count_table_rows(warehouse).collect())
    if loaded_counts != source_counts:
        raise ValidationError(
            f"The warehouse holds {loaded_counts} rows, but the gold run has {source_counts}"
        )

    dates = sorted(
        row.date for row in get_loaded_dates(warehouse).select("date").collect()
    )
    report = WarehouseReport(run.run_date, source_counts, dates)
    logger.info("%s", report)
    return report


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return count_rows_per_table(
        {name: warehouse.table(name) for name in TABLES}, "table_name"
    )


def get_loaded_dates(warehouse: Warehouse) -> DataFrame:
    """Return each date in the time dimension with its key count and chronological position."""
    dates = (
        warehouse.table(DIM_DATE)
        .groupBy(F.col("DATE").alias("date"))
        .agg(F.count("*").alias("date_keys"))
    )
    # The unpartitioned window is safe because the aggregation leaves only one row per date.
    return dates.withColumn("position", F.row_number().over(Window.orderBy("date")))


def profile_loaded_tables(warehouse: Warehouse, report: WarehouseReport) -> DataFrame:
    """Return each table's source row count alongside its loaded row, column, distinct key and date counts."""

    def profile_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        key_columns = [column for column in table.columns if column.endswith("_KEY")]
        date_count = F.count_distinct("DATE") if name == DIM_DATE else F.lit(None)
        return table.agg(
            F.lit(name).alias("table_name"),
            F.lit(report.run_date).alias("run_date"),
            F.lit(report.source_rows[name]).cast("long").alias("source_rows"),
            F.count("*").alias("loaded_rows"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count_distinct(*key_columns).alias("distinct_keys"),
            date_count.cast("long").alias("date_count"),
        )

    return union_all(map(profile_table, TABLES))
