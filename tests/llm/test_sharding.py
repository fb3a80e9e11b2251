"""Test that shards are balanced, contiguous, stratified by source and independent of input order."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from opslake.llm import sharding
from opslake.llm.queries import shard_manifest
from opslake.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_edge_case_df, write_corpus

SOURCES = {"hot": 601, "medium": 203, None: 95, "rare": 7}


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = [
        sum(assignment[0] == shard for assignment in assignments)
        for shard in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_shards_are_stratified_by_source_regardless_of_input_order(spark):
    rows = [
        (doc_id, "text", None, source)
        for doc_id, source in enumerate(Counter(SOURCES).elements())
    ]

    def collect_assignments(input_rows: list, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            assign_shards(make_df(spark, input_rows), 7, seed).select(
                "shard", "slot", "source", "doc_id"
            )
        )

    result = collect_assignments(rows, 0)
    assert_balanced_and_contiguous([row[:2] for row in result], 7)
    counts = Counter((shard, source) for shard, _, source, _ in result)
    assert all(
        abs(counts[shard, source] - size / 7) < 2
        for shard in range(7)
        for source, size in SOURCES.items()
    )
    assert result == collect_assignments(rows[::-1], 0) != collect_assignments(rows, 1)


def test_edge_case_rows_and_duplicates_get_unique_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_PER_TASK", 4)
    docs = make_edge_case_df(spark).unionByName(
        make_df(spark, [(9, "again", None, "web")] * 11), allowMissingColumns=True
    )
    sharded = assign_shards(docs, 5).toArrow()
    assert sharded.column_names == [
        *(name for name in docs.columns if name != "shard"),
        "shard",
        "slot",
    ]
    assert_rows(
        sharded.select(range(4)), [*EDGE_CASE_ROWS, *[(9, "again", None, "web")] * 11]
    )
    assert_balanced_and_contiguous(
        collect_sorted_rows(sharded.select(["shard", "slot"])), 5
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_df(spark, [(doc_id, "text") for doc_id in range(50)]), 2),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(25))


def test_manifest_handles_fewer_rows_than_shards(spark, tmp_path):
    manifest = shard_manifest(
        spark, write_corpus(tmp_path, [(1, None), (2, "123456789"), (3, "é")])
    ).toArrow()
    checksums = manifest.select(["doc_id", "size", "text_crc32", "slot"])
    assert_rows(
        checksums, [(1, 1, 0, 0), (2, 10, 0xCBF43926, 0), (3, 3, 0x0E048D3E, 0)]
    )
