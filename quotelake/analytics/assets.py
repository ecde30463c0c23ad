"""Asset history analytics: symbol and name changes, id lineage and snapshot coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.closes import asset_date_window
from quotelake.functions.instants import utc_date
from quotelake.operators.components import connected_components
from quotelake.operators.dedupe import has_few_copies, keep_last
from quotelake.operators.lookup import lookup_join
from quotelake.operators.ordering import (
    OrderedGroups,
    lead_value,
    group_sum,
    lag_value,
    row_number,
)
from quotelake.operators.scratch import scratch_table
from quotelake.schemas import IDENTITY_COLUMNS
from quotelake.silver.keys import (
    SNAPSHOT_KEY,
    get_normalized_quotes,
    normalize_identity,
    quotes,
)

_LABEL = ["symbol", "name"]


def identity_versions(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol and name. Reverting to an old name starts a new version."""
    normalized_quotes = get_normalized_quotes(silver).select(
        *SNAPSHOT_KEY, *_LABEL, "row_id"
    )
    if has_few_copies(normalized_quotes, SNAPSHOT_KEY):
        # Range partitioning lets deduplication and the ordered-group slicing share one shuffle and one sort.
        normalized_quotes = normalized_quotes.repartitionByRange(*SNAPSHOT_KEY)
    snapshots = keep_last(
        normalized_quotes, SNAPSHOT_KEY, ["row_id"], _LABEL, in_key_order=True
    )
    label = F.struct(*_LABEL)
    version_starts = (
        OrderedGroups.of(snapshots, ["id"], ["last_updated"])
        .add(
            label_before=lag_value(label),
            position=row_number(),
            total=group_sum(F.lit(1)),
        )
        .where(~label.eqNullSafe(F.col("label_before")))
        .add(
            version=row_number(),
            next_start=lead_value(F.struct("last_updated", "position")),
        )
    )
    return version_starts.to_frame().select(
        "id",
        "version",
        *_LABEL,
        F.col("last_updated").alias("valid_from"),
        F.col("next_start.last_updated").alias("valid_to"),
        (
            F.coalesce("next_start.position", F.col("total") + 1) - F.col("position")
        ).alias("snapshots"),
    )


def lineages(silver: DataFrame) -> DataFrame:
    """Assign each id to a lineage: the connected component of ids linked by having shared a symbol and name."""
    identities = normalize_identity(
        silver.select(*IDENTITY_COLUMNS).dropna()
    ).distinct()
    identities = scratch_table(identities, "identities")

    # One edge from each id to its label's smallest id gives the same components as an edge between every pair.
    labelled = identities.where((F.col("symbol") != "") & (F.col("name") != ""))
    min_id_per_label = labelled.groupBy(*_LABEL).agg(F.min("id").alias("hub"))
    edges = lookup_join(labelled, min_id_per_label, _LABEL, spread_by=["id"])
    components = connected_components(edges, "id", "hub").toDF("id", "lineage_id")

    ids = identities.select("id").distinct().join(components, "id", "left")
    ids = ids.withColumn("lineage_id", F.coalesce("lineage_id", "id"))
    lineage_sizes = components.groupBy("lineage_id").agg(
        (F.count("*") + 1).alias("lineage_size")
    )
    with_sizes = lookup_join(
        ids, lineage_sizes, ["lineage_id"], spread_by=["id"], key_source=components
    )
    return with_sizes.select(
        "id", "lineage_id", F.coalesce("lineage_size", F.lit(1)).alias("lineage_size")
    )


def coverage_gaps(silver: DataFrame) -> DataFrame:
    """Find date ranges with no snapshot, between each asset's first date and the latest date across all assets."""
    asset_dates = quotes(silver).select("id", utc_date("last_updated").alias("date"))
    max_date = asset_dates.agg(F.max("date")).scalar()
    covered_dates = asset_dates.distinct().withColumn(
        "next_date", F.lead("date").over(asset_date_window())
    )
    gap_end = F.coalesce(F.date_sub("next_date", 1), max_date)
    return covered_dates.select(
        "id",
        F.date_add("date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.date_diff(gap_end, "date").alias("missing_days"),
        F.col("next_date").isNull().alias("ongoing"),
    ).where(F.col("missing_days") > 0)
