"""Balanced shards: equal counts, slots without gaps, linked rows together."""

from __future__ import annotations

from collections import Counter

import pytest
from feedpulse.llm.shards import balanced_shards

SCHEMA = "id int, text string, shard string"


def dealt(spark, texts: list[str | None], shards: int) -> list:
    """Deals rows whose every third number repeats, and checks what always holds."""
    rows = [(at - (at % 3 == 0), text, "own") for at, text in enumerate(texts)]
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA), "id", "text", shards).collect()
    assert sorted((row.id, row.text or "") for row in found) == sorted((a, text or "") for a, text, _ in rows)
    slots = {shard: sorted(row.slot for row in found if row.shard == shard) for shard in range(shards)}
    assert all(slots[shard] == list(range(len(slots[shard]))) for shard in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    return found


def homes(found: list) -> dict[str | None, Counter]:
    counts: dict[str | None, Counter] = {}
    for row in found:
        counts.setdefault(row.text, Counter())[row.shard] += 1
    return counts


def test_small_groups_stay_whole_beside_single_rows(spark):
    texts = [f"group {at % 60}" for at in range(240)] + [f"single {at}" for at in range(400)] + [None, None, ""]
    assert all(len(shards) == 1 for shards in homes(dealt(spark, texts, 4)).values())


def test_a_group_larger_than_a_shard_fills_few_of_them(spark):
    found = homes(dealt(spark, ["often"] * 900 + [f"single {at}" for at in range(1100)], 8))
    assert len(found["often"]) <= 5  # 3.6 shards' worth of rows


def test_pairs_alone_mostly_stay_together(spark):
    found = homes(dealt(spark, [f"pair {at // 2}" for at in range(2000)], 4))
    assert sum(len(shards) == 1 for shards in found.values()) > 900


@pytest.mark.parametrize("texts", [[], ["one"], ["same"] * 5])
def test_fewer_rows_than_shards(spark, texts):
    dealt(spark, texts, 8)
