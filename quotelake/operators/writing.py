"""Write options shared by all tables."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter

# Spark creates this marker file in the output directory when a write completes.
SUCCESS_MARKER = "_SUCCESS"


def write_options(df: DataFrame) -> dict[str, str]:
    """Return the options for a single file-based write of ``df``."""
    return {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # A killed job leaves completed task files in its staging directory. An append reusing that directory would
        # commit them along with its own files and create duplicate rows.
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
        # Prices and volumes have high cardinality, and attempting dictionary encoding makes writes about 40% slower.
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name, data_type in df.dtypes
            if data_type == "double"
        },
    }


def writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write`` configured with :func:`write_options`."""
    return df.write.options(**write_options(df))
