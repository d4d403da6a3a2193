"""Test jump consistent hashing against a reference implementation, and slot assignment within shards."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from speedmend.llm.queries import document_shards
from speedmend.llm.sharding import assign_shards, jump_hash, shard_for_key
from tests.frames import make_df, get_query_plan, setting, collect_sorted


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(shards):
    rng = Random(shards)
    keys = sorted(
        [
            0,
            1,
            -1,
            -(2**63),
            2**63 - 1,
            *[rng.randrange(-(2**63), 2**63) for _ in range(300)],
        ]
    )
    hashed_df = make_df("key bigint", [(key,) for key in keys]).withColumn(
        "shard", jump_hash(F.col("key"), shards)
    )
    assert collect_sorted(hashed_df) == [
        (key, reference_jump_hash(key, shards)) for key in keys
    ]


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    transition_counts = Counter(
        collect_sorted(
            spark.range(34_000).select(shard_for_key("id", 16), shard_for_key("id", 17))
        )
    )
    assert {new for old, new in transition_counts if old != new} == {16}
    assert all(
        90 < transition_counts[old, 16] < 160
        and 1850 < transition_counts[old, old] < 2150
        for old in range(16)
    )


def test_slots_are_contiguous_and_independent_of_partitioning_and_key_type(spark):
    sharded_rows = collect_sorted(assign_shards(spark.range(3000), 5, "id"))
    assert_contiguous_slots([assignment for _, *assignment in sharded_rows])
    with setting("spark.sql.shuffle.partitions", "3"):
        assert (
            collect_sorted(
                assign_shards(
                    spark.range(3000).selectExpr("int(id)").repartition(7), 5, "id"
                )
            )
            == sharded_rows
        )


def test_slot_assignment_for_skewed_key_is_spread_across_partitions(spark):
    with setting("spark.sql.adaptive.enabled", "false"):
        sharded_df = assign_shards(
            spark.range(9000).withColumn("source", F.lit("web")),
            2,
            "source",
            row_id="id",
        )
        assignments = collect_sorted(
            sharded_df, "shard", "slot", "spark_partition_id()"
        )
    assert_contiguous_slots([assignment for *assignment, _ in assignments])
    assert (
        len({shard for shard, _, _ in assignments}) == 1
        and max(Counter(partition_id for *_, partition_id in assignments).values())
        < 3000
    )


def test_handles_null_keys_duplicates_column_collisions_and_empty_input(no_broadcasts):
    df = make_df(
        "doc_id bigint, part string, offset int, shard string",
        [(None, "a", 1, "x"), (4, "b", 2, "x")] * 2,
    )
    sharded_df = assign_shards(df, 3)
    assert collect_sorted(sharded_df, "doc_id", "part", "offset") == collect_sorted(
        df.drop("shard")
    )
    assert len(set(collect_sorted(sharded_df, "doc_id", "shard"))) == 2
    assert_contiguous_slots(collect_sorted(sharded_df, "shard", "slot"))
    assert assign_shards(df.limit(0), 3).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(df, 0)


def test_manifest_reports_full_text_size_and_checksum_without_python_udfs(
    spark, tmp_path
):
    texts = [None, "", "é😀", "long " * 500_000]
    make_df("doc_id bigint, text string", enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    manifest_df = document_shards(spark, str(tmp_path))
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in enumerate(encoded_texts)
    ]
    assert (
        collect_sorted(manifest_df, "doc_id", "size", "text_crc32", "law") == expected
    )
    assert all(row.grown_shard in (row.shard, 16) for row in manifest_df.collect())
    assert "Python" not in get_query_plan(manifest_df)
