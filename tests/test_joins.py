"""Test that only small lookups are broadcast and that skewed join keys are salted otherwise."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.operators.key_filter import KeyFilter
from speedmend.operators.lookup import BROADCAST_CONFIG_KEY, Lookup, broadcast_if_small
from speedmend.operators.skew import find_skewed_keys, salted_join
from tests.frames import get_query_plan, setting, collect_sorted, values


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table where a third of the rows share one key and another third have a null key."""
    return spark.range(30_000, numPartitions=60).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS segid"
    )


@pytest.fixture
def side(spark) -> DataFrame:
    return spark.range(5, 500).selectExpr("id AS segid", "repeat('x', 100) AS name")


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("66000", True), ("65000", False), ("0", False)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    facts, side, limit, is_broadcast
):
    with setting(BROADCAST_CONFIG_KEY, limit), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        for joined_df in (
            Lookup.of(side, ["segid"]).join(facts),
            facts.join(broadcast_if_small(side), "segid"),
        ):
            plan = get_query_plan(joined_df)
            assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
                is_broadcast,
                not is_broadcast,
            )


def test_lookup_size_includes_array_elements(spark):
    with setting(BROADCAST_CONFIG_KEY, "20000"):
        assert not Lookup.of(
            spark.range(1).select("id", F.sequence(F.lit(1), F.lit(5000))), ["id"]
        ).fits_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, side, how):
    assert collect_sorted(salted_join(facts, side, ["segid"], how)) == collect_sorted(
        facts.join(side, "segid", how)
    )


def test_only_skewed_keys_are_salted_in_proportion_to_row_count(facts):
    assert values(find_skewed_keys(facts, ["segid"], pieces=32), "salts") == [11, 11]


def test_salted_join_spreads_skewed_keys_across_partitions(facts, side):
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(facts, side, ["segid"], "left")
        rows_per_partition = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(rows_per_partition) < sum(rows_per_partition) / 4


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = KeyFilter(spark.range(0, 100_000, 5).selectExpr("id AS segid"))
    df = spark.range(100_000).selectExpr("int(nullif(id, 1)) AS segid")
    passing_keys = set(values(key_filter.passing(df), "segid"))
    assert (
        set(range(0, 100_000, 5)) <= passing_keys
        and len(passing_keys) < 20_000 + 0.03 * 80_000
    )
    assert key_filter.failing(df).count() == 100_000 - len(passing_keys)
    assert KeyFilter(df.limit(0)).passing(df).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_prefiltered_join_matches_regular_join(facts, side, no_broadcasts, how):
    joined_df = Lookup.of(side, ["segid"]).join_few(facts, how, skewed=True)
    assert collect_sorted(joined_df) == collect_sorted(facts.join(side, "segid", how))
