from __future__ import annotations

import zlib
from collections import Counter

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from reelmart.llm.flows import FlowNetwork, plan_transfers
from reelmart.llm.queries import balanced_shards
from reelmart.llm.resharding import ShardedTable, reshard
from tests.comparison import fetch
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
)

AMOUNTS = st.lists(st.integers(0, 50), min_size=1, max_size=8)


def assert_gapless_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(AMOUNTS, AMOUNTS, st.lists(st.integers(0, 2), min_size=8, max_size=8))
def test_plan_minimizes_bytes_moved_and_cross_zone_traffic(sizes, capacities, zones):
    assume(sum(sizes) <= sum(capacities))
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones))
    )
    sent = Counter()
    received = Counter()
    surplus = Counter(dict(enumerate(sizes)))
    zone_surplus = Counter()
    for source, target, size in transfers:
        sent[source] += size
        received[target] += size
    assert sent == surplus and received <= Counter(dict(enumerate(capacities)))
    surplus.subtract(dict(enumerate(capacities)))
    for shard, size in surplus.items():
        zone_surplus[zones[shard]] += size
    assert (
        sum(size for source, target, size in transfers if source != target)
        == (+surplus).total()
    )
    assert (
        sum(
            size for source, target, size in transfers if zones[source] != zones[target]
        )
        == (+zone_surplus).total()
    )


def test_min_cost_flow_reroutes_suboptimal_greedy_assignment():
    network = FlowNetwork()
    for tail, head in ["sa", "sb", "xt", "yt"]:
        network.connect(tail, head, 1, 0)
    arcs = {
        endpoints: network.connect(*endpoints, 1, cost)
        for endpoints, cost in {"ax": 1, "ay": 2, "bx": 2, "by": 9}.items()
    }
    network.saturate("s", "t")
    assert {endpoints for endpoints, arc in arcs.items() if arc.flow} == {"ay", "bx"}


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, [4, 5])


def test_balanced_shards_distributes_all_documents_evenly_by_size(spark, medium_dir):
    rows = balanced_shards(spark, medium_dir).collect()
    docs = fetch(medium_dir, "SELECT doc_id, encode(text) FROM documents")
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in docs
    )
    assert_gapless_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 24) <= max(row.size for row in rows)
        for size in shard_sizes
    )


def test_rewrites_only_files_with_moved_rows(spark, tmp_path):
    spark.range(0, 120, numPartitions=12).selectExpr(
        "id AS doc_id", "'ab' AS text"
    ).write.parquet(f"{tmp_path}/old")
    per_file_table = ShardedTable.of_files(spark, f"{tmp_path}/old")
    old_table = ShardedTable(
        per_file_table.schema,
        {file: shard // 4 for file, shard in per_file_table.files.items()},
    )
    new_table, transfers = reshard(spark, old_table, 4, f"{tmp_path}/new")

    assert [transfer for transfer in transfers if transfer.target == 3] == [
        (0, 3, 100),
        (1, 3, 100),
        (2, 3, 100),
    ]
    assert len(set(old_table.files) & set(new_table.files)) == 9
    shard_by_doc = dict(
        ShardedTable.load(spark, f"{tmp_path}/new")
        .read(spark)
        .select("doc_id", "shard")
        .collect()
    )
    assert shard_by_doc == {
        doc_id: doc_id // 40 if doc_id % 40 < 30 else 3 for doc_id in range(120)
    }
    assert reshard(spark, new_table, 4, f"{tmp_path}/again")[0] == new_table


def test_handles_edge_case_rows_and_paths_with_uneven_capacities(spark, tmp_path):
    docs_df = with_conflicting_columns(create_df(spark, edge_case_documents()))
    docs_df.repartition(3).write.parquet(f"{tmp_path}/old 100%")
    new_table, _ = reshard(
        spark,
        ShardedTable.of_files(spark, f"{tmp_path}/old 100%"),
        [0, 500, 10**6],
        f"{tmp_path}/a b",
    )
    assert collect_row_counts(
        spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/a b")
    ) <= collect_row_counts(docs_df)
    assert collect_row_counts(
        new_table.read(spark).drop("shard", "slot")
    ) == collect_row_counts(docs_df.drop("shard", "slot"))
    assert_gapless_slots(new_table.read(spark).select("shard", "slot").collect())
    assert 0 not in new_table.files.values()


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert balanced_shards(spark, str(tmp_path)).collect() == []
