"""Tests for consistent-hash sharding: balanced loads, contiguous slots and clockwise overflow."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries, sharding
from ordermill.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, records


def create_doc_ids_df(spark, num_docs):
    return spark.range(num_docs).toDF("doc_id")


def assert_balanced(rows, num_shards):
    loads = Counter(row["shard"] for row in rows)
    assert set(loads) <= set(range(num_shards))
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]


def test_query_balances_shards_and_reports_sizes_and_checksums(spark, sample_data):
    rows = index_by_doc_id(queries.ring_sharding(spark, sample_data))
    assert_balanced(list(rows.values()), 40)
    assert {i: (row["size"], row["text_crc32"]) for i, row in rows.items()} == {
        i: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for i, text in support.read_documents(sample_data)
    }


def test_clockwise_probing_skips_only_full_shards(spark):
    ring = HashRing(10, 4)
    hashed_df = create_doc_ids_df(spark, 2000).withColumn("hash", F.xxhash64("doc_id"))
    rows = records(assign_shards(hashed_df, 10, slack=0.25, virtual_nodes=4))
    loads = Counter(row["shard"] for row in rows)
    assert max(loads.values()) == 250
    for row in rows:
        start = bisect_left(ring.positions, row["hash"])
        probe_order = ring.owners[start:] + ring.owners[:start]
        assert probe_order[0] == row["home_shard"]
        assert all(
            loads[shard] == 250
            for shard in probe_order[: probe_order.index(row["shard"])]
        )


def test_adding_a_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    before = index_by_doc_id(assign_shards(create_doc_ids_df(spark, 20_000), 40))
    after = index_by_doc_id(assign_shards(create_doc_ids_df(spark, 20_000), 41))
    assert sum(before[i]["shard"] != after[i]["shard"] for i in before) < 0.1 * len(
        before
    )
    assert (
        index_by_doc_id(
            assign_shards(create_doc_ids_df(spark, 20_000).repartition(5), 40)
        )
        == before
    )


def test_shards_stay_balanced_when_hot_key_is_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_ARC_ROWS", 100)
    skewed_df = create_doc_ids_df(spark, 3000).selectExpr(
        "if(doc_id % 3 = 0, NULL, doc_id) AS doc_id"
    )
    assert_balanced(records(assign_shards(skewed_df, 7)), 7)


def test_assigns_slots_to_all_edge_case_rows(spark):
    docs_df = corpus(
        spark, [*enumerate(support.EDGE_CASE_TEXTS), (1, ""), (None, "y" * 2_000_000)]
    )
    rows = records(
        assign_shards(support.with_conflicting_columns(docs_df, "SHARD", "slot"), 40)
    )
    assert len(rows) == docs_df.count()
    assert_balanced(rows, 40)
    support.assert_conflicting_columns_preserved(rows)
    assert assign_shards(corpus(spark, []), 40).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(create_doc_ids_df(spark, 500), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    assert index_by_doc_id(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == index_by_doc_id(sharded_df)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 6


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(create_doc_ids_df(spark, 1), 0)
