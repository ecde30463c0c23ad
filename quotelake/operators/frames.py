"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.functions import ColumnOrName, as_column


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as parameters or totals, via Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_per_table(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per table, with its key in ``label_col`` and its ``row_count``."""
    counts = (
        df.agg(F.lit(key).alias(label_col), F.count("*").alias("row_count"))
        for key, df in tables.items()
    )
    return union_all(counts)


def aggregate_each(
    df: DataFrame,
    label_col: str,
    aggregates: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute aggregate sets that share a schema in one pass, returning a row per set with its key in ``label_col``."""
    structs = [
        F.struct(F.lit(key).alias(label_col), *named(columns))
        for key, columns in aggregates.items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("reports"))
        .select(*by, F.inline_outer("reports"))
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns. Rows are unchanged."""
    return df.select(F.inline(F.array(F.struct("*"))))
