"""Slot tables and the placement of rows."""

import pytest

from tillroll.llm.sharding import assign_shards, slot_owners

NAMES = [f"s{n}" for n in range(10)]


def test_shards_own_equal_shares():
    owners = slot_owners(NAMES, 1009)
    counts = [owners.count(k) for k in range(10)]
    assert sum(counts) == 1009 and max(counts) - min(counts) <= 1


def test_few_slots_move_when_a_shard_leaves():
    before, after = slot_owners(NAMES, 10_007), slot_owners(NAMES[:-1], 10_007)
    stayed = [a == b for a, b in zip(before, after) if a != 9]
    assert sum(stayed) / len(stayed) > 0.85


def test_bad_tables_are_refused():
    for shards, slots in ((NAMES, 1000), ([], 11), (["a", "a"], 11), (NAMES, 7)):
        with pytest.raises(ValueError):
            slot_owners(shards, slots)


def test_placement_follows_the_table(spark):
    rows = spark.range(2000).selectExpr("id", "id % 3 as slot_name", "'x' as shard", "cast(null as string) as text")
    placed = assign_shards(rows, ["id"], NAMES, 1009).collect()
    owners = slot_owners(NAMES, 1009)
    assert sorted(r.id for r in placed) == list(range(2000))
    assert all(r.shard == NAMES[owners[r.slot]] for r in placed)
    assert {r.shard for r in assign_shards(rows, ["text"], NAMES, 1009).collect()} <= set(NAMES)
    assert assign_shards(rows.limit(0), ["id"], NAMES, 1009).count() == 0
