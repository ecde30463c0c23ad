"""Warehouse table schemas and load operations."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quotelake.gold.star import Star
from quotelake.operators.frames import empty_frame
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import scratch_path
from quotelake.operators.writing import write_options
from quotelake.schemas import (
    CALENDAR_COLUMNS,
    FACT_COLUMNS,
    IDENTITY_COLUMNS,
    build_schema,
)
from quotelake.sources import filesystem

DIM_CRYPTO, DIM_DATE, FACTS = TABLES = (
    "DIM_CRYPTO",
    "DIM_DATE",
    "FACT_CRYPTO_SNAPSHOT",
)

# Schemas for full refreshes. The time dimension has no timestamp, so rows may differ only in their key.
FULL_REFRESH_LAYOUT = {
    DIM_CRYPTO: build_schema("crypto_key", *IDENTITY_COLUMNS),
    DIM_DATE: build_schema("date_key", *CALENDAR_COLUMNS),
    FACTS: build_schema(*FACT_COLUMNS),
}
# Schemas for incremental loads, which need the timestamp to match existing snapshots. Each fact stores the position of
# its source row or record and, if appended, its load date. KEY_MARKS holds the date_key high-water mark after each load.
KEY_MARKS = "KEY_MARKS"
DELIVERY_ORDER_COLUMNS = ["src_file", "ingestion_time", "src_pos"]
_PARTITION_METADATA = {"partition": True}
INCREMENTAL_LAYOUT = {
    DIM_CRYPTO: FULL_REFRESH_LAYOUT[DIM_CRYPTO],
    DIM_DATE: build_schema("date_key", "timestamp", *CALENDAR_COLUMNS[1:]).add(
        "date", DateType(), metadata=_PARTITION_METADATA
    ),
    FACTS: build_schema(
        *FACT_COLUMNS, "row_id", *DELIVERY_ORDER_COLUMNS, appended_on=DateType()
    ).add("quote_date", DateType(), metadata=_PARTITION_METADATA),
    KEY_MARKS: build_schema("date_key"),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, cast them to the types in ``schema`` and uppercase their names.

    Columns follow the schema's order because Spark inserts by position. Invalid dates become null, whereas any other
    invalid cast fails the load.
    """

    def cast_column(column: StructField) -> Column:
        value = F.col(column.name)
        return (
            value.try_cast(column.dataType)
            if column.dataType == DateType()
            else value.cast(column.dataType)
        )

    return df.select(
        *[cast_column(column).alias(column.name.upper()) for column in schema]
    )


@dataclass(frozen=True)
class Warehouse:
    """The three star schema tables in a Spark catalog database.

    Attributes:
        database: ``name`` for the session catalog, or ``catalog.name`` for any other catalog.
        location: The root directory for table files. Defaults to a location chosen by the catalog.
        provider: The table format, or None for catalogs that only support their native format, such as JDBC.
            Tables are partitioned only when a provider is set.
    """

    spark: SparkSession
    database: str
    location: str | None = None
    provider: str | None = "parquet"
    layout: Mapping[str, StructType] = field(
        default_factory=lambda: FULL_REFRESH_LAYOUT
    )

    def create_tables(self) -> None:
        """Create the database and tables if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._quoted()} {self._location_clause()}"
        )
        using_clause = f"USING {self.provider}" if self.provider else ""
        for name, schema in self.layout.items():
            if self.location is not None:
                filesystem.make_directory(self.spark, f"{self.location}/{name.lower()}")
            columns = ", ".join(
                f"`{column.name.upper()}` {column.dataType.simpleString()}"
                for column in schema
            )
            partition_column = self.partition_column(name)
            partition_clause = (
                f"PARTITIONED BY (`{partition_column.upper()}`)"
                if partition_column
                else ""
            )
            definition = f"({columns}) {using_clause} {partition_clause} {self._location_clause(name.lower())}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._quoted(name)} {definition}"
            )
            if partition_column and self.location is not None:
                # An in-memory catalog has no metadata for partitions written by earlier processes.
                self.spark.catalog.recoverPartitions(self._quoted(name))

    def partition_column(self, name: str) -> str | None:
        """Return the table's date partition column, or None if it is unpartitioned."""
        return next(
            (
                column.name
                for column in self.layout[name]
                if self.provider and column.metadata
            ),
            None,
        )

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.table(self._quoted(name))

    def star(self) -> Star:
        """Read the star schema with the lowercase column names used by the rest of the package."""
        tables = (self.table(name) for name in TABLES)
        return Star(*(table.toDF(*map(str.lower, table.columns)) for table in tables))

    def forget_cached_files(self) -> None:
        """Invalidate cached file listings so that writes from other sessions become visible."""
        for name in self.layout:
            self.spark.catalog.refreshTable(self._quoted(name))

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to a table, matching columns by name, and return the number of rows written."""
        observation = Observation()
        self._insert(
            "INTO",
            name,
            self._arranged(name, df).observe(observation, F.count("*").alias("rows")),
        )
        return observation.get["rows"]

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, matching columns by name."""
        self._insert("OVERWRITE", name, self._arranged(name, df))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert("OVERWRITE", name, self._arranged(name, df), partitions="dynamic")

    def refresh(self, star: Star) -> None:
        """Overwrite all three tables.

        There is no cross-table transaction, so the fact table is truncated first and loaded last. Readers may see an
        empty fact table temporarily, but never facts whose keys refer to a different version of the dimensions.
        """
        if not self.table(FACTS).isEmpty():
            self.overwrite(FACTS, empty_frame(self.spark, self.layout[FACTS]))
        run_concurrently(
            self.spark,
            lambda: self.overwrite(DIM_CRYPTO, star.dim_crypto),
            lambda: self.overwrite(DIM_DATE, star.dim_date),
        )
        self.overwrite(FACTS, star.facts)

    def _arranged(self, name: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance it to avoid every task writing to every partition."""
        df = conform_to_schema(df, self.table(name).schema)
        partition_column = self.partition_column(name)
        return (
            df.hint("rebalance", partition_column.upper()) if partition_column else df
        )

    def _insert(
        self, mode: str, name: str, df: DataFrame, partitions: str = "static"
    ) -> None:
        options = write_options(df) | {"partitionOverwriteMode": partitions}
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        options_clause = f"WITH ({options_sql})" if self.provider else ""
        self.spark.sql(
            f"INSERT {mode} {self._quoted(name)} {options_clause} SELECT * FROM {{rows}}",
            rows=df,
        )

    def _quoted(self, *table: str) -> str:
        return ".".join(
            "`" + part.replace("`", "``") + "`"
            for part in (*self.database.split("."), *table)
        )

    def _location_clause(self, *subdirs: str) -> str:
        if self.location is None:
            return ""
        path = "/".join([filesystem.qualify_path(self.spark, self.location), *subdirs])
        return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_warehouse(
    spark: SparkSession, layout: Mapping[str, StructType] = FULL_REFRESH_LAYOUT
) -> Warehouse:
    """Return a warehouse with a unique database name and scratch location, isolating trial loads from production."""
    return Warehouse(
        spark,
        f"trial_{uuid.uuid4().hex}",
        scratch_path(spark, "warehouse"),
        layout=layout,
    )
