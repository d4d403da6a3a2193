"""Test that pivotal sampling preserves weighted sums and expected values, and that source mixes meet their targets."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from speedmend.llm.mixing import (
    apply_mix,
    document_sizes,
    pivotal_sample,
    plan_mix,
    assign_cyclic_weights,
)
from speedmend.llm.queries import source_mix, standard_mix
from tests.frames import make_df, get_query_plan, setting, collect_sorted
from tests.llm.texts import extract_words

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"
DOCS_SCHEMA = "doc_id bigint, source string, text string, copies string, key string"


def assert_near_targets(plan) -> None:
    plan.createOrReplaceTempView("plan")
    deviation_sql = "SELECT abs(sum(copies * size) - max(target)), max(size) FROM plan GROUP BY source"
    assert all(
        deviation <= max_size / 2 + 1e-6
        for deviation, max_size in plan.sparkSession.sql(deviation_sql).collect()
    )


def test_pivotal_sample_preserves_weighted_sum_and_expected_values():
    rng = np.random.default_rng(0)
    sizes = [1, 5, 5, 40, 7, 300]
    probabilities = [0.5, 0.3, 0.7, 0.05, 0.95, 0.2]
    samples = np.array(
        [pivotal_sample(sizes, probabilities, rng.random(6)) for _ in range(20_000)]
    )
    assert samples @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_redistributes_budget_exceeding_source_capacity():
    sizes = make_df(
        SIZES_SCHEMA,
        [
            (1, "a", 10),
            (2, "b", 60),
            (3, "c", 200),
            (4, None, 200),
            (5, "unwanted", 30),
            (6, "d", 0),
        ],
    )
    weights = make_df(
        WEIGHTS_SCHEMA,
        [
            ("a", 6.0),
            ("b", 2.0),
            ("c", 1.0),
            ("c", 0.5),
            (None, 1.0),
            ("d", 1.0),
            ("absent", 9.0),
        ],
    )
    targets = [
        target
        for _, target in collect_sorted(
            plan_mix(sizes, weights, 1.0, max_copies=2), "doc_id", "target"
        )
    ]
    assert targets == pytest.approx([20, 120, 180, 180, 0, 0])
    saturated_plan = plan_mix(sizes, weights, 50.0, max_copies=2)
    assert collect_sorted(saturated_plan, "doc_id", "copies") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 0),
        (6, 0),
    ]


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(no_broadcasts):
    rng = Random(0)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "a", "b", None]), rng.randint(1, 100))
        for doc_id in range(3000)
    ]
    sizes = make_df(SIZES_SCHEMA, rows)
    weights = make_df(
        WEIGHTS_SCHEMA, [("hot", 1.0), ("a", 3.0), ("b", 0.2), (None, 1.0)]
    )
    plan = plan_mix(sizes, weights, fan_in=16)
    assert_near_targets(plan)
    assert all(
        abs(row.copies - row.target / row.source_size) < 1 for row in plan.collect()
    )
    assert collect_sorted(
        plan_mix(sizes.repartition(5), weights, fan_in=16)
    ) == collect_sorted(plan)
    assert collect_sorted(
        plan_mix(sizes, weights, fan_in=16, seed=1)
    ) != collect_sorted(plan)


def test_handles_nulls_long_texts_duplicates_and_column_collisions():
    rows = [
        (1, "a", "word " * 300_000, "x", "y"),
        (2, "a", None),
        (3, "a", " "),
        *[(None, None, "one two")] * 2,
    ]
    docs = make_df(DOCS_SCHEMA, rows)
    plan = plan_mix(
        document_sizes(docs),
        make_df(WEIGHTS_SCHEMA, [("a", 1.0), (None, 1.0)]),
        budget=9,
        max_copies=3,
    )
    assert collect_sorted(plan, "doc_id", "size", "copies") == [
        (None, 4, 3),
        (1, 300_000, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted(mixed, "doc_id", "copies", "key")) == {
        (1, "x", "y"): 3,
        (None, None, None): 6,
    }


def test_handles_empty_input():
    docs = make_df(DOCS_SCHEMA, [])
    assert apply_mix(docs, standard_mix(docs)).collect() == []


def test_standard_weights_cycle_in_code_point_order_with_nulls_last():
    sizes = {"Z": 300, "a": 100, "\uffff": 200, "😀": 300, None: 100}
    docs = make_df(
        DOCS_SCHEMA,
        [
            (doc_id, source, "w " * size)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = dict(standard_mix(docs).select("source", "target").collect())
    assert targets == pytest.approx(
        {source: 1.5 * size for source, size in sizes.items()}
    )


def test_assigns_weights_to_many_sources_without_single_partition_shuffle():
    sources = [*sorted(f"host{i}.example" for i in range(2000)), None]
    sizes = make_df(
        SIZES_SCHEMA,
        [(doc_id, source, 1) for doc_id, source in enumerate(sources[::-1] * 2)],
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        weights = assign_cyclic_weights(sizes, [3, 1, 2.5])
        assert "SinglePartition" not in get_query_plan(weights)
        assert dict(weights.collect()) == {
            source: [3, 1, 2.5][i % 3] for i, source in enumerate(sources)
        }


def test_sample_mix_meets_budget(spark, sample_folder, sample_texts):
    mix = source_mix(spark, sample_folder)
    sizes = {doc_id: len(extract_words(text)) for doc_id, text in sample_texts.items()}
    assert collect_sorted(mix, "doc_id", "size") == sorted(sizes.items())
    assert sum(dict(collect_sorted(mix, "source", "target")).values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix.collect())
    assert_near_targets(mix)
