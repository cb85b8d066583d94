"""Test that operators match their built-in Spark equivalents and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    median,
    nullif,
    pmod,
    when,
    xxhash64,
)

from faresift.operators import frequent, joins
from faresift.operators.batches import ordered_batches
from faresift.operators.running import (
    with_preceding_min,
    exact_median,
    number_rows,
    number_within,
)
from faresift.operators.selection import (
    first_row_per_key,
    top_distinct,
    top_of_best_tier,
)
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(pmod(xxhash64("id"), lit(40)) + 1)
    value = pmod(F.hash("id"), lit(200)) - 50
    return spark.range(-100, 2900, numPartitions=5).withColumns(
        {"key": key, "value": value}
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable auto-broadcast and AQE partition coalescing to mimic shuffles on large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def keep_first_rows(df):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    return df.withColumn("number", row_number).filter("number = 1").drop("number")


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def test_first_row_per_key_uses_partial_aggregation(rows):
    result = first_row_per_key(rows, ["key"], ["value", "id"])
    assert "partial_min_by" in get_physical_plan(result)
    assert_rows(result, collect_rows(keep_first_rows(rows)))


@pytest.mark.parametrize("size", [1, 10, 100])
@pytest.mark.parametrize("hot_key_leads", [False, True])
def test_top_distinct_matches_deduplicate_sort_and_limit(rows, size, hot_key_leads):
    if hot_key_leads:
        rows = rows.withColumn(
            "value", when(col("key") == 0, -99).otherwise(col("value"))
        )
    top_rows = collect_rows(keep_first_rows(rows).orderBy("value", "id").limit(size))
    expected = [{"place": rank, **row} for rank, row in enumerate(top_rows, 1)]
    assert_rows(top_distinct(rows, ["key"], ["value", "id"], size), expected)


def test_top_of_best_tier_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(top_of_best_tier(rows, ["key"], "value", ["id"], 5))
    assert plan.count("Exchange") == 1 and "row_number(), 5, Partial" in plan


def test_number_rows_avoids_single_partition_shuffle(rows, fixed_partitions):
    numbered_df = number_rows(rows, [desc("value"), "id"], "place")
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    row_number = F.row_number().over(Window.orderBy(desc("value"), "id"))
    assert_rows(numbered_df, collect_rows(rows.withColumn("place", row_number)))


def test_blockwise_operators_match_window_functions(rows, tiny_parts):
    window = Window.partitionBy("key").orderBy("id")
    numbered_df = rows.withColumn("number", F.row_number().over(window))
    assert_rows(number_within(rows, ["key"], "id", "number"), collect_rows(numbered_df))
    preceding_min = F.min("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows(
        with_preceding_min(rows, ["key"], "id", "value", "low"),
        collect_rows(rows.withColumn("low", preceding_min)),
    )


def test_median_across_blocks(rows, tiny_parts):
    expected = rows.groupBy("key").agg(
        count("*").alias("n_rows"), median("value").alias("median")
    )
    assert_rows(exact_median(rows, ["key"], "value"), collect_rows(expected))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, tiny_parts, how):
    facts_df = rows.withColumn("key", nullif("key", lit(7)))
    lookup_df = facts_df.filter("id < -70").select("key", col("id").alias("partner"))
    expected = collect_rows(facts_df.join(lookup_df, "key", how))
    assert_rows(joins.salted_join(facts_df, lookup_df, ["key"], "id", how), expected)


def test_salted_join_spreads_hot_key_across_partitions(
    rows, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 20)
    lookup_df = rows.groupBy("key").count()
    assert get_max_partition_size(rows.join(lookup_df, "key")) >= 1000
    assert (
        get_max_partition_size(joins.salted_join(rows, lookup_df, ["key"], "id")) < 600
    )


@pytest.mark.parametrize("n_batches", [1, 2, 5])
@pytest.mark.parametrize("position", ["nullif(key, 3)", "CAST(NULL AS INT)"])
def test_every_row_is_in_exactly_one_batch(rows, position, n_batches):
    rows = rows.withColumn("position", expr(position))
    batch_predicates = ordered_batches(rows, "position", n_batches)
    n_matches = sum(when(predicate, 1).otherwise(0) for predicate in batch_predicates)
    assert len(batch_predicates) == n_batches and rows.filter(n_matches != 1).isEmpty()


def test_sketches_are_merged_over_two_levels(rows, monkeypatch):
    monkeypatch.setattr(frequent, "_SKETCHES_PER_MERGE", 2)
    assert frequent.frequent_items(rows, col("key"), 1, 100).collect() == [
        (0, 1000, 3000)
    ]
