"""Tests for the min-cost flow planner against brute force, and for resharding round trips."""

import random
import zlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.llm import queries
from sensorlake.llm.min_cost_flow import plan_min_cost_transfers
from sensorlake.llm.sharding import Layout, plan_blocks, reshard
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_table,
    with_conflicting_columns,
)


def write_document_files(spark, directory, *row_counts):
    """Write one Parquet file per row count and return the layout. Each row counts as 10 bytes."""
    directory.mkdir()
    for file_index, count in enumerate(row_counts):
        ids = range(file_index * 100_000, file_index * 100_000 + count)
        table = pa.table({"doc_id": ids, "text": ["x" * 9] * count})
        pq.write_table(table, directory / f"{file_index}.parquet")
    return Layout.of_table(spark, str(directory))


def get_validated_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from 0 and return the row count per shard."""
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    return sizes


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(0, 2) for _ in range(rng.randint(1, 4))]
    capacities = [rng.randint(0, 3) for _ in range(3)]
    capacities[-1] += max(sum(sizes) - sum(capacities), 0)
    zones = {shard: rng.choice("ab") for shard in range(4)}

    def transfer_cost(src, dst):
        return (src != dst) * (1 if zones[src] == zones[dst] else 10)

    sources = [shard for shard, size in enumerate(sizes) for _ in range(size)]
    plans = product(range(3), repeat=len(sources))
    feasible = (
        plan
        for plan in plans
        if all(plan.count(i) <= cap for i, cap in enumerate(capacities))
    )
    moves = list(Counter(plan_min_cost_transfers(sizes, capacities, zones)).elements())
    assert sorted(src for src, _ in moves) == sources
    assert Counter(dst for _, dst in moves) <= Counter(dict(enumerate(capacities)))
    assert sum(transfer_cost(*move) for move in moves) == min(
        sum(map(transfer_cost, sources, plan)) for plan in feasible
    )


def test_moves_only_surplus_with_many_shards():
    sizes = [random.Random(seed).randint(0, 2_000) for seed in range(20_000)]
    transfers = plan_min_cost_transfers(sizes, [1_000] * 21_000)
    total_moved = sum(amount for (src, dst), amount in transfers.items() if src != dst)
    assert total_moved == sum(max(size - 1_000, 0) for size in sizes)


def test_rejects_insufficient_shard_capacity():
    with pytest.raises(ValueError, match="too small"):
        plan_min_cost_transfers([5], [2, 2])


def test_reshard_rewrites_only_oversized_file(spark, tmp_path):
    old_layout = write_document_files(
        spark, tmp_path / "old files", 11_000, 5_000, 4_000
    )
    moved_df = (
        plan_blocks(old_layout, [1] * 4)
        .filter("shard != new_shard")
        .select("shard", "new_shard", "size")
    )
    assert_same_rows(moved_df, [(0, 2, 10_000), (0, 3, 50_000)])

    new_layout = reshard(old_layout, [1] * 4, str(tmp_path / "new"))
    assert (
        new_layout.files[1] == old_layout.files[1]
        and new_layout.files[2][:1] == old_layout.files[2]
    )
    assert old_layout.files[0][0] not in new_layout.files[0]
    assert get_validated_shard_sizes(new_layout.read().collect()) == dict.fromkeys(
        range(4), 5_000
    )
    assert_same_rows(
        new_layout.read().select("doc_id"), old_layout.read().select("doc_id")
    )
    rerun_layout = reshard(
        Layout.load(spark, str(tmp_path / "new")), [1] * 4, str(tmp_path / "new")
    )
    assert rerun_layout.files == new_layout.files


def test_reshard_to_fewer_shards_with_unequal_capacities(spark, tmp_path):
    new_layout = reshard(
        write_document_files(spark, tmp_path / "old", 30, 30, 30, 30),
        [1, 0, 3],
        str(tmp_path / "new"),
    )
    assert get_validated_shard_sizes(new_layout.read().collect()) == {0: 30, 2: 90}


def test_reshard_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x" * 1_000_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, None, 2] * 5, shard=["old"] * 15)
    )
    docs_df.write.parquet(str(tmp_path / "old"))
    old_layout = Layout.of_table(spark, str(tmp_path / "old"))
    resharded_df = reshard(old_layout, [1] * 5, str(tmp_path / "new")).read()
    assert sum(get_validated_shard_sizes(resharded_df.collect()).values()) == 15
    assert_same_rows(resharded_df.drop("shard", "slot"), docs_df.drop("shard"))


def test_rejects_partitioned_table(spark, tmp_path):
    documents(spark, ["a"], lang=["en"]).write.parquet(
        str(tmp_path / "old"), partitionBy="lang"
    )
    with pytest.raises(ValueError, match="partition folders"):
        Layout.of_table(spark, str(tmp_path / "old"))


def test_empty_input_produces_empty_shards(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_tuples(queries.min_cost_resharding(spark, str(tmp_path))) == []


def test_resharding_query_balances_bytes_across_shards(spark, medium_dir):
    table = read_sample_table(medium_dir, "documents").to_pydict()
    payloads = dict(zip(table["doc_id"], map(str.encode, table["text"])))
    rows = queries.min_cost_resharding(spark, medium_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(data) + 1, zlib.crc32(data))
            for doc_id, data in payloads.items()
        ],
    )
    assert sorted(get_validated_shard_sizes(rows)) == list(range(8))
    totals = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert all(
        abs(total - sum(totals) / 8) <= max(row.size for row in rows)
        for total in totals
    )
