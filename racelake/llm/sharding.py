"""Size-balanced sharding using a fixed number of virtual slots.

Each record's text hashes to one of thousands of slots, and a small versioned map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots move. Identical texts share a slot and hence a shard,
unless the duplicates alone exceed the target shard size. The map lists these hot texts, which are salted by id.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from racelake.llm.offsets import salt_from_row_position, with_offsets
from racelake.llm.tables import collection_literal, store
from racelake.sources.storage import list_names, move, read_json, write_json

VIRTUAL_SLOTS = 4096
BALANCE_TOLERANCE = 0.005
_ORDER_BITS = 36


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. The number of slots never changes.

    ``spread_texts`` and ``spread_records`` hold the hot keys: hashes of texts and of (id, text) pairs, respectively,
    whose rows exceed the target shard size.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]
    spread_records: list[int]

    @classmethod
    def initial(cls, shards: int, num_slots: int = VIRTUAL_SLOTS) -> "ShardMap":
        """Create version 0, which assigns slots to shards round-robin."""
        return cls(0, shards, [slot % shards for slot in range(num_slots)], [], [])

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "ShardMap | None":
        """Load the given version, or the latest by default (``None`` if the folder has no map yet)."""
        file_names = (
            list_names(spark, folder)
            if version is None
            else [_shard_map_file_name(version)]
        )
        return (
            cls(**read_json(spark, f"{folder}/{file_names[-1]}"))
            if file_names
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to the folder atomically. Existing versions are never overwritten."""
        file_name = _shard_map_file_name(self.version)
        write_json(spark, f"{folder}/_{file_name}", asdict(self))
        move(spark, f"{folder}/_{file_name}", f"{folder}/{file_name}")

    def route(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` from ``text_hash``, ``record_hash`` and ``row``, without a shuffle."""
        routing_key = (
            when(col("record_hash").isin(self.spread_records), col("row"))
            .when(col("text_hash").isin(self.spread_texts), col("record_hash"))
            .otherwise(col("text_hash"))
        )
        slot = pmod(routing_key, len(self.shard_of_slot)).cast("int")
        return records.withColumns(
            {
                "virtual_slot": slot,
                "shard": collection_literal(self.shard_of_slot, "array<int>")[slot],
            }
        )


def shard_documents(
    docs: DataFrame, map_folder: str, shards: int, num_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Balance the documents across shards, save the next shard map version, and return the manifest.

    The manifest has a row per document: ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``virtual_slot``,
    ``shard``, ``position`` (contiguous from 0 per shard, in deterministic pseudorandom order) and ``map_version``.
    A null text is treated as empty, and a null id is hashed like any other. Duplicate rows each get a position, and
    are salted by row position if they alone exceed the target shard size. A single text larger than the target yields
    an oversized shard. Empty input returns an empty manifest and moves no slots. ``num_slots`` only applies when the
    folder has no map yet.
    """
    spark = docs.sparkSession
    records = store(_with_size_and_hashes(docs).drop("text"))
    shard_map = rebalance_shards(
        ShardMap.load(spark, map_folder) or ShardMap.initial(shards, num_slots),
        records,
        shards,
    )
    shard_map.save(spark, map_folder)
    sort_hash = shiftrightunsigned(xxhash64("doc_id", "text_hash"), 64 - _ORDER_BITS)
    routed_df = shard_map.route(records)
    routed_df = routed_df.withColumn(
        "order", shiftleft(col("shard").cast("long"), _ORDER_BITS) + sort_hash
    )
    row_counts = dict(routed_df.groupBy("shard").count().collect())
    shard_offsets = list(
        accumulate((row_counts.get(shard, 0) for shard in range(shards)), initial=0)
    )
    return with_offsets(
        routed_df, "order", ["doc_id", "text_hash"], lit(1), salt_from_row_position()
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (
            col("before")
            - collection_literal(shard_offsets, "array<long>")[col("shard")]
        ).alias("position"),
        lit(shard_map.version).alias("map_version"),
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, folder: str) -> None:
    """Write ``doc_id`` and ``text`` to a new folder, partitioned by shard. Large shards are split across tasks."""
    # Materialize when routing depends on row position, so that task retries are deterministic.
    records = (
        store(_with_size_and_hashes(docs))
        if shard_map.spread_records
        else _with_size_and_hashes(docs)
    )
    routed_df = shard_map.route(records).select("doc_id", "text", "shard")
    routed_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def rebalance_shards(
    shard_map: ShardMap,
    records: DataFrame,
    shards: int,
    tolerance: float = BALANCE_TOLERANCE,
) -> ShardMap:
    """Compute the next map version for the given shard count, from materialized records with hashes and ``size``.

    Slots are reassigned until shard sizes differ by at most ``tolerance`` times the target size, or no move helps.
    """
    num_slots = len(shard_map.shard_of_slot)
    if not 0 < shards <= num_slots:
        raise ValueError(f"{num_slots} slots cannot fill {shards} shards.")
    shard_map = replace(shard_map, spread_texts=[], spread_records=[])
    slot_bytes = _bytes_per_slot(records, shard_map)
    target_bytes = slot_bytes.sum() / shards
    if hot_slots := np.flatnonzero(slot_bytes > target_bytes).tolist():
        candidates_df = records.where(pmod("text_hash", num_slots).isin(hot_slots))
        hot_texts, hot_records = (
            _find_hot_keys(candidates_df, key, target_bytes)
            for key in ("text_hash", "record_hash")
        )
        shard_map = replace(
            shard_map, spread_texts=hot_texts, spread_records=hot_records
        )
        slot_bytes = _bytes_per_slot(records, shard_map)
    assignments = _reassign_slots(
        shard_map.shard_of_slot, slot_bytes, shards, tolerance * target_bytes
    )
    return replace(
        shard_map,
        version=shard_map.version + 1,
        shards=shards,
        shard_of_slot=assignments,
    )


def _with_size_and_hashes(docs: DataFrame) -> DataFrame:
    content = coalesce("text", lit("")).cast("binary")
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id,
        "text",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
        xxhash64(xxhash64(content), doc_id).alias("record_hash"),
        xxhash64(monotonically_increasing_id()).alias("row"),
    )


def _find_hot_keys(records: DataFrame, key: str, target_bytes: float) -> list[int]:
    """Return the duplicated keys whose rows exceed ``target_bytes``. There are always fewer such keys than shards."""
    key_stats_df = records.groupBy(key).agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    return sorted(
        row[key]
        for row in key_stats_df.where(
            (col("bytes") > target_bytes) & (col("rows") > 1)
        ).collect()
    )


def _bytes_per_slot(records: DataFrame, shard_map: ShardMap) -> np.ndarray:
    slot_bytes = np.zeros(len(shard_map.shard_of_slot), np.int64)
    for slot, size in (
        shard_map.route(records).groupBy("virtual_slot").agg(F.sum("size")).collect()
    ):
        slot_bytes[slot] = size
    return slot_bytes


def _reassign_slots(
    shard_of_slot: Sequence[int],
    slot_bytes: np.ndarray,
    shards: int,
    tolerance_bytes: float,
) -> list[int]:
    """Reassign the slots of removed shards, then greedily move slots to the smallest shard to reduce skew."""
    assignments = np.array(shard_of_slot)
    shard_bytes = np.zeros(shards, np.int64)
    np.add.at(
        shard_bytes, assignments[assignments < shards], slot_bytes[assignments < shards]
    )
    for slot in sorted(
        np.flatnonzero(assignments >= shards), key=lambda slot: -slot_bytes[slot]
    ):
        assignments[slot] = shard_bytes.argmin() if slot_bytes[slot] else slot % shards
        shard_bytes[assignments[slot]] += slot_bytes[slot]
    while True:
        smallest_shard = shard_bytes.argmin()
        size_diffs = shard_bytes[assignments] - shard_bytes[smallest_shard]
        # The gain is half the reduction in the sum of squared sizes. That sum is bounded below, so the loop terminates.
        gains = np.where(
            size_diffs > tolerance_bytes,
            slot_bytes * (size_diffs - slot_bytes).astype(float),
            0,
        )
        slot = gains.argmax()
        if gains[slot] <= 0:
            return assignments.tolist()
        shard_bytes[assignments[slot]] -= slot_bytes[slot]
        shard_bytes[smallest_shard] += slot_bytes[slot]
        assignments[slot] = smallest_shard


def _shard_map_file_name(version: int) -> str:
    return f"map-{version:08d}.json"
