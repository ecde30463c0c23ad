"""Test the generic operators against naive reference implementations on skewed data."""

import random
import statistics
import threading
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from quotelake.errors import ConfigurationError, EmptyInputError, ValidationError
from quotelake.operators import guards, ordering, quantiles
from quotelake.operators.components import connected_components
from quotelake.operators.dedupe import has_few_copies, keep_last
from quotelake.operators.frames import small_frame
from quotelake.operators.lookup import (
    KeySample,
    lookup_join,
    prefilter_if_broadcastable,
)
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import scratch_path
from quotelake.schemas import build_schema
from quotelake.session import temporary_settings
from tests.builders import collect_sorted_tuples, values

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def events(spark):
    """Return a skewed DataFrame with half of the rows in group 0 and some null group keys."""
    return spark.range(30_000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 101), 7) AS grp",
        "id * 7919 % 30011 AS step",
        "pmod(hash(id), 1000) AS amount",
    )


def largest_partition_fraction(df):
    sizes = values(
        df.withColumn("partition", F.spark_partition_id()).groupBy("partition").count(),
        "count",
    )
    return max(sizes) / sum(sizes)


def test_sliced_windows_match_native_windows(events):
    groups = ordering.OrderedGroups.of(events, ["grp"], ["step"]).add(
        number=ordering.row_number(),
        so_far=ordering.running_sum("amount"),
        peak=ordering.running_max(F.when(F.col("amount") > 990, F.col("step"))),
        total=ordering.group_sum("amount"),
        before=ordering.lag_value("amount"),
        after=ordering.lead_value("amount"),
    )
    window = Window.partitionBy("grp").orderBy("step")
    expected_df = events.select(
        "*",
        F.row_number().over(window).alias("number"),
        F.sum("amount").over(window).alias("so_far"),
        F.max(F.when(F.col("amount") > 990, F.col("step"))).over(window).alias("peak"),
        F.sum("amount").over(Window.partitionBy("grp")).alias("total"),
        F.lag("amount").over(window).alias("before"),
        F.lead("amount").over(window).alias("after"),
    )
    assert collect_sorted_tuples(groups.to_frame()) == collect_sorted_tuples(
        expected_df
    )


def test_lead_value_skips_slices_emptied_by_filter(events):
    is_extreme = (F.col("step") < 20) | (F.col("step") > 29_990)
    groups = (
        ordering.OrderedGroups.of(events, [], ["step"])
        .where(is_extreme)
        .add(after=ordering.lead_value("step"))
    )
    expected_df = events.where(is_extreme).withColumn(
        "after", F.lead("step").over(Window.orderBy("step"))
    )
    assert collect_sorted_tuples(groups.to_frame()) == collect_sorted_tuples(
        expected_df
    )


def test_skewed_group_is_split_across_slices(events):
    slice_sizes_df = (
        ordering.OrderedGroups.of(events, ["grp"], ["step"])
        .sliced.groupBy("_slice", "grp")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 0.3 * events.count()


@pytest.mark.parametrize("count", [0, 1, 500])
def test_number_rows_assigns_consecutive_numbers_in_sort_order(spark, count):
    result_df = ordering.number_rows(
        spark.range(count).select((-F.col("id")).alias("rank")),
        ["rank"],
        "key",
        start=10,
    )
    assert collect_sorted_tuples(result_df) == [
        (1 - count + i, 10 + i) for i in range(count)
    ]


@pytest.mark.parametrize("keep_unmatched", [True, False])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, events, keep_unmatched
):
    dim_df = spark.range(90).selectExpr("id AS grp", "id * 2 AS attribute")
    unsalted_df = events.join(dim_df, "grp", "left" if keep_unmatched else "inner")
    salted_df = lookup_join(
        events, dim_df, ["grp"], spread_by=["step"], keep_unmatched=keep_unmatched
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(unsalted_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.4
        < 0.5
        < largest_partition_fraction(unsalted_df)
    )


def test_unique_keys_are_never_salted(spark, at_scale, capsys):
    df = spark.range(2000)
    lookup_join(
        df, df.withColumn("attribute", -F.col("id")), ["id"], spread_by=["id"]
    ).explain()
    assert "_salt" not in capsys.readouterr().out


def test_shared_sample_finds_same_hot_keys_as_separate_samples(events):
    df = events.withColumn("often_null", F.when(F.col("amount") > 300, F.col("step")))
    key_sets = [["grp"], ["often_null"], ["grp", "often_null"], ["step"]]
    shared_sample = KeySample(df, *key_sets)
    for keys in key_sets:
        assert sorted(shared_sample.salts(keys), key=str) == sorted(
            KeySample(df, keys).salts(keys), key=str
        )
    assert [bool(shared_sample.salts(keys)) for keys in key_sets] == [
        True,
        True,
        True,
        False,
    ]
    assert KeySample(df.limit(0), *key_sets).salts(["grp"]) == []


@pytest.mark.parametrize(("threshold", "remaining"), [("10MB", 2), ("-1", 9)])
def test_prefilter_applies_only_when_keys_are_broadcastable(
    spark, threshold, remaining
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            prefilter_if_broadcastable(spark.range(9), spark.range(2)).count()
            == remaining
        )


@pytest.mark.parametrize("order", [["position"], ["position", "key"]])
@pytest.mark.parametrize("value", ["position", "string(position)"])
def test_keep_last_returns_entire_last_row_including_nulls(spark, order, value):
    df = spark.range(6).selectExpr(
        "id % 2 AS key", "id AS position", f"if(position = 5, NULL, {value}) AS value"
    )
    deduped_df = keep_last(df, ["key"], order, copies=F.count("*"))
    assert collect_sorted_tuples(
        deduped_df.withColumn("value", F.col("value").cast("int"))
    ) == [(0, 4, 4, 3), (1, 5, None, 3)]


@pytest.mark.parametrize(
    ("count", "key", "expected"),
    [
        (0, "id", True),
        (100_000, "id % 80000", True),
        (100_000, "id % 20000", False),
        (100_000, "if(id % 5 = 0, 0, id)", False),
        (100_000, "if(id % 5 = 0, NULL, id)", False),
    ],
)
def test_has_few_copies_detects_high_duplication_and_hot_keys(
    spark, count, key, expected
):
    assert (
        has_few_copies(spark.range(count).selectExpr(f"{key} AS key"), ["key"])
        == expected
    )


def sample_columns(num_rows):
    rng = random.Random(num_rows)
    generators = {
        "smooth": lambda i: rng.lognormvariate(0, 8),
        "hot_value": lambda i: 5.0 if i % 3 == 0 else rng.uniform(0, 10),
        "two_camps": lambda i: -1.0 if i % 2 else 1e308,
        "half_constant": lambda i: 0.0 if i % 2 else rng.random(),
        "few": lambda i: [1.0, 2.0, 3.0, 10.0][i] if i < 4 else None,
        "none": lambda i: None,
    }
    return {
        name: [generate(i) for i in range(num_rows)]
        for name, generate in generators.items()
    }


@pytest.mark.parametrize(
    ("count", "max_sorted"),
    [(0, 100), (1, 100), (2, 100), (999, 100), (1_002, 2), (150_000, 20)],
)
def test_exact_medians(spark, count, max_sorted):
    columns = sample_columns(count)
    rows = [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    df = small_frame(spark, rows, build_schema(**dict.fromkeys(columns, DoubleType())))
    non_null_values = {
        name: [value for value in column if value is not None]
        for name, column in columns.items()
    }
    assert collect_sorted_tuples(
        quantiles.exact_medians(df, list(columns), max_sorted)
    ) == sorted(
        (name, len(column), statistics.median(column) if column else None)
        for name, column in non_null_values.items()
    )


def test_cumulative_medians(spark):
    rng = random.Random(2)
    samples = [
        (float(rng.randrange(300) + 40 * day), day)
        for day in (3, 4, 7, 8)
        for _ in range(day * 31)
    ]
    histogram = [
        {"value": value, "period": day, "count": count}
        for (value, day), count in Counter(samples).items()
    ]
    df = small_frame(
        spark,
        histogram,
        build_schema(value=DoubleType(), period=IntegerType(), count=LongType()),
    )
    assert collect_sorted_tuples(
        quantiles.cumulative_medians(df, "value", "period", last_period=9)
    ) == [
        (period, statistics.median(value for value, day in samples if day <= period))
        for period in range(3, 10)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (500, leaf) for leaf in range(400, 600)
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(110)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = small_frame(
        spark,
        [{"a": a, "b": b} for a, b in edges],
        build_schema(a=LongType(), b=LongType()),
    )
    assert collect_sorted_tuples(connected_components(edges_df, "a", "b")) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize("day_type", ["long", "string"])
def test_foreign_key_is_validated_only_against_its_own_dimension(spark, day_type):
    dimensions = {
        "asset": spark.range(3).toDF("asset"),
        "day": spark.range(2).selectExpr(f"id::{day_type} AS day"),
    }

    def validate_facts(num_rows, asset_key, day_key):
        facts_df = spark.range(num_rows).selectExpr(
            f"{asset_key}::long AS asset", f"{day_key}::{day_type} AS day"
        )
        guards.require_star_integrity(facts_df, dimensions)

    validate_facts(0, 9, 9)
    validate_facts(3, 1, 1)
    with pytest.raises(ValidationError, match="day 2 has 0 dimension rows and 3 facts"):
        validate_facts(3, 2, 2)
    with pytest.raises(
        ValidationError, match="asset None has 0 dimension rows and 2 facts"
    ):
        validate_facts(2, "NULL", 1)


def test_guards_reject_orphan_keys_duplicates_and_empty_input(spark):
    keys_df = spark.range(3).toDF("key")
    guards.require_star_integrity(keys_df.union(keys_df), {"key": keys_df})
    guards.require_unique(guards.require_non_empty(keys_df, "keys"), "key")
    with pytest.raises(ValidationError, match="key 3 has 0 dimension rows and 1 facts"):
        guards.require_star_integrity(spark.range(4).toDF("key"), {"key": keys_df})
    with pytest.raises(ValidationError, match="has 2 dimension rows"):
        guards.require_star_integrity(keys_df, {"key": keys_df.union(keys_df)})
    with pytest.raises(ValidationError, match="occurs 2 times"):
        guards.require_unique(keys_df.union(keys_df), "key")
    with pytest.raises(EmptyInputError, match="no keys"):
        guards.require_non_empty(keys_df.limit(0), "keys")


def test_concurrent_actions_overlap_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def fake_cluster_session(conf):
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    configured_spark = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch_path(configured_spark, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_path(fake_cluster_session({}), "x")
