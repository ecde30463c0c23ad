"""Apply vectorised Python functions to a column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.arrays import lengths_to_offsets

# Intermediate arrays use about 30 times as much memory as the slice itself.
SLICE_BYTES = 2**21
SLICE_ROWS = 2048


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def slices(
    values: pa.Array, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of non-null strings or lists within both limits. An oversized value stays whole in its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def add_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence[Sequence]],
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` by applying ``compute`` to each slice of ``source``.

    There is no shuffle, and only ``source`` is sent to Python. Other columns stay in the JVM, where Spark prunes them.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                results = zip(compute(batch[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in results],
                    fields=fields,
                )

    struct_column = temp_column_name(df, "result")
    output_columns = {name: F.col(struct_column)[name] for name in schema.names}
    return (
        df.withColumn(struct_column, compute_udf(source))
        .withColumns(output_columns)
        .drop(struct_column)
    )
