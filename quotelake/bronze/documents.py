"""Parse bronze documents (``object_name``, ``last_modified``, ``content``) into records, and audit both."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError
from quotelake.functions.instants import (
    day_path,
    folder_date,
    parse_timestamp,
    utc_date,
)
from quotelake.functions.json_text import document_payloads, field_names, parse_document
from quotelake.functions.text import normalize_field_name
from quotelake.operators.ordering import OrderedGroups, number_sorted_rows, running_sum
from quotelake.operators.scratch import checkpoint
from quotelake.schemas import RECORD_FIELDS

# A string map preserves the original field names and order, and reads numeric values as strings too.
_RAW_RECORD_TYPE = "map<string, string>"


def unnest_records(
    documents: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Explode each ``data`` array into rows of ``src_file``, ``src_pos``, ``ingestion_time`` and a ``record`` map.

    Malformed documents and those without an array produce no rows. If given, ``observation`` collects the total
    (``documents``) and malformed (``unreadable``) document counts in the same pass.
    """
    parsed = documents.select(
        "object_name", parse_document("content", _RAW_RECORD_TYPE).alias("document")
    ).select(
        F.col("object_name").alias("src_file"),
        parse_timestamp("document.ingestion_time").alias("ingestion_time"),
        F.col("document").isNull().alias("unreadable"),
        "document.data",
    )
    # posexplode_outer stops Spark from inferring a filter on the array, which would parse each document again.
    exploded = parsed.select(
        "*", F.posexplode_outer("data").alias("src_pos", "record")
    ).drop("data")
    if observation is not None:
        is_first_row = F.coalesce("src_pos", F.lit(0)) == 0
        metrics = F.count_if(is_first_row).alias("documents"), F.count_if(
            "unreadable"
        ).alias("unreadable")
        exploded = exploded.observe(observation, *metrics)
    return exploded.where(F.col("record").isNotNull()).select(
        "src_file", "src_pos", "ingestion_time", "record"
    )


def add_first_record_ids(record_counts: DataFrame) -> DataFrame:
    """Add ``first_id``, the 1-based id of each file's first record, with files ordered by name.

    Expects one row per ``src_file``, with its record count in ``records``.
    """
    running_totals = (
        OrderedGroups.of(record_counts, [], ["src_file"])
        .add(through=running_sum("records"))
        .to_frame()
    )
    return running_totals.withColumn(
        "first_id", F.col("through") - F.col("records") + 1
    ).drop("through")


def assign_record_ids(documents: DataFrame) -> DataFrame:
    """Assign a consecutive ``record_id`` to each (``src_file``, ``src_pos``), sorting only one row per document."""
    elements = parse_document("content", "struct<id: string>")["data"]
    positions = F.array_compact(
        F.transform(elements, lambda element, index: F.when(element.isNotNull(), index))
    )
    file_positions = documents.select(
        "object_name", F.coalesce(positions, F.array())
    ).toDF("src_file", "positions")
    with_first_ids = add_first_record_ids(
        checkpoint(file_positions).withColumn("records", F.size("positions"))
    )
    records = with_first_ids.select(
        "src_file", "first_id", F.posexplode("positions").alias("place", "src_pos")
    )
    return records.select(
        (F.col("first_id") + F.col("place")).alias("record_id"), "src_file", "src_pos"
    )


def normalized_field_names(record_column: str = "record") -> Column:
    """Return a record's normalised field names in their original order."""
    names = F.map_keys(record_column)
    # Fast path: most records are already normalised, and checking the concatenated names beats a call per name.
    concatenated = F.concat_ws("", names)
    normalized_names = F.transform(names, lambda name: normalize_field_name(name))
    return F.when(concatenated == normalize_field_name(concatenated), names).otherwise(
        normalized_names
    )


def project_fields(records: DataFrame) -> DataFrame:
    """Replace the ``record`` map with a string column for each field in ``RECORD_FIELDS``.

    If several keys normalise to the same field name, the last value is used.
    """
    passthrough_columns = [name for name in records.columns if name != "record"]
    reversed_fields = records.select(
        *passthrough_columns,
        F.reverse(normalized_field_names()).alias("names"),
        F.reverse(F.map_values("record")).alias("values")
    )
    fields = [
        F.get("values", (F.array_position("names", name) - 1).cast("int")).alias(name)
        for name in RECORD_FIELDS
    ]
    return reversed_fields.select(*passthrough_columns, *fields)


def extract_raw_records(
    documents: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Extract untyped records from all documents without deduplicating. Supports batch and streaming input."""
    return project_fields(unnest_records(documents, observation))


def extract_record_payloads(documents: DataFrame) -> DataFrame:
    """Extract each record's full payload as single-line JSON, numbered by document name and position."""
    payloads = (
        documents.select(F.col("object_name").alias("src_file"), "content")
        .orderBy("src_file")
        .select(
            "src_file",
            F.posexplode(document_payloads("content")).alias("src_pos", "payload"),
        )
        .where(F.col("payload").isNotNull())
    )
    field_count = F.size(F.array_distinct(field_names("payload")))
    return number_sorted_rows(payloads, "source_order").select(
        "src_file",
        "src_pos",
        "source_order",
        field_count.alias("field_count"),
        "payload",
    )


def get_latest_document(documents: DataFrame) -> DataFrame:
    """Return the most recently modified document, or raise ``EmptyInputError`` if there is none.

    Only metadata is sorted, and no content is parsed.
    """
    metadata = documents.select("last_modified", "object_name")
    latest = metadata.orderBy(F.desc("last_modified"), F.desc("object_name")).first()
    if latest is None:
        raise EmptyInputError("Found no bronze documents")
    return documents.where(F.col("object_name") == latest.object_name)


def audit_documents(documents: DataFrame) -> DataFrame:
    """Report each document's ``status``, record count and whether its folder matches its ingestion date."""
    parsed = documents.withColumn(
        "document", parse_document("content", "struct<id: string>")
    )
    record_count = F.array_size("document.data")
    status = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(record_count.isNull(), "no_data")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    ingestion_date = utc_date("ingestion_time")
    return parsed.select(
        "object_name",
        "last_modified",
        status.alias("status"),
        F.coalesce(record_count, F.lit(0)).cast("long").alias("record_count"),
        folder_date("object_name").alias("folder_date"),
        parse_timestamp("document.ingestion_time").alias("ingestion_time"),
    ).withColumns(
        {
            "expected_folder": day_path(ingestion_date),
            "misfiled": F.when(
                ingestion_date.isNotNull(),
                ~ingestion_date.eqNullSafe(F.col("folder_date")),
            ),
        }
    )


def field_census(documents: DataFrame) -> DataFrame:
    """Profile each raw field name: normalised name, whether silver keeps it, and record, null and document counts."""
    reversed_fields = unnest_records(documents).select(
        "src_file",
        F.reverse(F.map_keys("record")).alias("names"),
        F.reverse(F.map_values("record")).alias("values"),
    )
    last_value = F.get(
        "values", (F.array_position("names", F.col("raw_name")) - 1).cast("int")
    )
    counts_per_document = (
        reversed_fields.withColumn("raw_name", F.explode(F.array_distinct("names")))
        .groupBy("raw_name", "src_file")
        .agg(
            F.count("*").alias("records"),
            F.count_if(last_value.isNull()).alias("null_values"),
        )
    )
    normalized_name = normalize_field_name("raw_name")
    return (
        counts_per_document.groupBy("raw_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("records", "null_values")],
            F.count("*").alias("documents")
        )
        .select(
            "raw_name",
            normalized_name.alias("normalized_name"),
            normalized_name.isin(RECORD_FIELDS).alias("kept"),
            "records",
            "null_values",
            "documents",
        )
    )
