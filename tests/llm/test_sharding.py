"""Test that shards are balanced, positions are contiguous, and rebalancing moves little data."""

import zlib
from collections import Counter, defaultdict
from itertools import count

import pytest
import xxhash

from racelake.llm.sharding import VIRTUAL_SLOTS, ShardMap, shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_clean_rows,
    generate_text,
)
from tests.support import rows


def get_shard_sizes(manifest):
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in manifest:
        sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return sizes


def get_virtual_slot(text):
    return xxhash.xxh64_intdigest(text or "", seed=42) % VIRTUAL_SLOTS


def test_assigns_all_edge_case_rows_to_shards(spark, tmp_path):
    input_rows = make_clean_rows(30) + EDGE_CASE_ROWS
    manifest = shard_documents(
        make_documents_df(spark, input_rows), str(tmp_path), shards=4
    ).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _, _ in input_rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    expected_slots = Counter(
        (doc_id, get_virtual_slot(text)) for doc_id, text, _, _ in input_rows
    )
    assert Counter((row.doc_id, row.virtual_slot) for row in manifest) == expected_slots
    assert sorted(get_shard_sizes(manifest)) == [0, 1, 2, 3]


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    colliding_text = next(
        text
        for text in map(str, count())
        if get_virtual_slot(text) == get_virtual_slot(generate_text(-2))
    )
    colliding_rows = [(doc_id, colliding_text) for doc_id in range(5000, 5010)]
    hot_key_rows = [(doc_id, generate_text(-2)) for doc_id in range(6000, 6600)]
    manifest = shard_documents(
        make_documents_df(spark, make_clean_rows(1200) + colliding_rows + hot_key_rows),
        str(tmp_path),
        shards=16,
    ).collect()
    sizes = get_shard_sizes(manifest)
    assert len(sizes) == 16 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert len({row.shard for row in manifest if 5000 <= row.doc_id < 6000}) == 1
    assert len({row.shard for row in manifest if row.doc_id >= 6000}) == 16


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark, tmp_path):
    docs = make_documents_df(
        spark, make_clean_rows(1200) + [(7, generate_text(-2))] * 600
    )
    manifest = shard_documents(docs, f"{tmp_path}/maps", shards=16)
    sizes = get_shard_sizes(manifest.collect())
    assert len(sizes) == 16 and max(sizes.values()) < 1.02 * min(sizes.values())
    write_shards(docs, ShardMap.load(spark, f"{tmp_path}/maps"), f"{tmp_path}/shards")
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard") == rows(
        manifest, "doc_id", "shard"
    )


def test_rebalance_creates_new_version_and_limits_data_movement(spark, tmp_path):
    docs = make_documents_df(spark, make_clean_rows(1500))
    maps_dir = f"{tmp_path}/maps"
    manifest_v1, manifest_v2, manifest_v3 = (
        sorted(shard_documents(docs, maps_dir, n_shards).collect())
        for n_shards in (8, 9, 6)
    )
    for version, (manifest, n_shards) in enumerate(
        [(manifest_v1, 8), (manifest_v2, 9), (manifest_v3, 6)], 1
    ):
        sizes = get_shard_sizes(manifest)
        assert sorted(sizes) == list(range(n_shards)) and max(
            sizes.values()
        ) < 1.01 * min(sizes.values())
        shard_map = ShardMap.load(spark, maps_dir, version)
        assert {row.map_version for row in manifest} == {version}
        assert all(
            row.shard == shard_map.shard_of_slot[row.virtual_slot] for row in manifest
        )
    assert [row.virtual_slot for row in manifest_v1] == [
        row.virtual_slot for row in manifest_v2
    ]
    assert (
        sum(
            old.size
            for old, new in zip(manifest_v1, manifest_v2)
            if old.shard != new.shard
        )
        < get_shard_sizes(manifest_v2).total() / 8
    )

    write_shards(docs, ShardMap.load(spark, maps_dir), f"{tmp_path}/shards")
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard") == [
        (row.doc_id, row.shard) for row in manifest_v3
    ]
    with pytest.raises(OSError, match="Cannot move"):
        shard_map.save(spark, maps_dir)


def test_handles_empty_input(spark, tmp_path):
    assert (
        rows(shard_documents(make_documents_df(spark, []), str(tmp_path), shards=4))
        == []
    )
    assert (
        ShardMap.load(spark, str(tmp_path)).shard_of_slot
        == ShardMap.initial(4).shard_of_slot
    )
