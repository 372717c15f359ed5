"""A compact representation of large cliques that avoids enumerating their edges.

Vertices in exactly the same set of cliques form a *cohort*, stored as one row with a size. Clique sets *overlap* if
they share a clique, so each set overlaps itself. Members of overlapping cohorts are clique neighbours (*mates*). The
*reach* of a set is the number of vertices in the union of its cliques.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from racelake.operators.joins import skew_join
from racelake.operators.ordered import (
    running_rank,
    build_range_ordering,
    with_running_measures,
)
from racelake.operators.pairs import tiled_join
from racelake.sources.parquet import publish

# Clique sets encode the 64 * BITSET_WORDS largest cliques in a bitset, which is much faster to compare than an array.
BITSET_WORDS = 2


def find_cohorts(memberships: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Group (``clique``, ``id``) rows into cohorts and return ``(members, cohorts)``, both written under ``work_dir``.

    ``cohorts`` has one row per ``cohort`` with its ``cliques``, ``size`` and ``reach``. ``members`` has one row per
    vertex ``id`` with the columns of its cohort.
    """
    clique_sizes, size_ordering = build_range_ordering(
        memberships.groupBy("clique").count(), [], [-col("count"), "clique"]
    )
    ranked = skew_join(
        memberships,
        with_running_measures(clique_sizes, size_ordering, rank=running_rank()),
        "clique",
    )
    clique_lists = ranked.groupBy("id").agg(
        expr("sort_array(collect_set(rank - 1)) AS list")
    )
    clique_sets = publish(
        clique_lists.select("id", _to_clique_set("list").alias("cliques")),
        f"{work_dir}/sets",
    )
    weighted_sets = publish(
        clique_sets.groupBy("cliques").agg(count("*").alias("weight")),
        f"{work_dir}/weighted",
    )
    cohorts = weighted_sets.withColumnRenamed("weight", "size").join(
        compute_overlap_weights(weighted_sets, weighted_sets, f"{work_dir}/own"),
        "cliques",
    )
    cohorts = publish(
        cohorts.withColumn("cohort", monotonically_increasing_id()),
        f"{work_dir}/cohorts",
    )
    return (
        publish(skew_join(clique_sets, cohorts, "cliques"), f"{work_dir}/members"),
        cohorts,
    )


def find_overlapping_cohorts(cohorts: DataFrame) -> DataFrame:
    """Return each pair of distinct overlapping cohorts once, prefixing the second cohort's columns with ``other_``."""
    left = _explode_cliques(cohorts)
    right = left.toDF(
        *(name if name == "clique" else f"other_{name}" for name in left.columns)
    )
    is_first_overlap = (col("cohort") < col("other_cohort")) & ~clique_sets_overlap(
        "earlier", "other_earlier"
    )
    return (
        tiled_join(left, right, ["clique"])
        .where(is_first_overlap)
        .drop("clique", "earlier", "other_earlier")
    )


def compute_overlap_weights(
    query_sets: DataFrame, weighted_sets: DataFrame, work_dir: str
) -> DataFrame:
    """For each distinct ``cliques`` in ``query_sets``, sum the ``weight`` of all overlapping sets as ``reach``.

    An overlapping set is counted once, at the first shared clique. A clique's contribution depends only on the cliques
    before it, so sets with a common prefix share that computation on both sides. Sets with no overlap are omitted.
    """
    query_cliques = _explode_cliques(
        publish(query_sets.select("cliques").distinct(), f"{work_dir}/asked")
    )
    prefixes = (
        query_cliques.select("clique", "earlier")
        .distinct()
        .withColumn("step", monotonically_increasing_id())
    )
    prefixes = publish(prefixes, f"{work_dir}/steps")
    prefix_weights = (
        _explode_cliques(weighted_sets)
        .groupBy("clique", col("earlier").alias("held"))
        .agg(F.sum("weight").alias("weight"))
    )
    prefix_weights = publish(prefix_weights.where("weight <> 0"), f"{work_dir}/held")
    first_overlaps = tiled_join(prefixes, prefix_weights, ["clique"]).where(
        ~clique_sets_overlap("earlier", "held")
    )
    contributions = prefixes.join(
        first_overlaps.groupBy("step").agg(F.sum("weight").alias("gain")), "step"
    )
    return (
        skew_join(query_cliques, contributions, ["clique", "earlier"])
        .groupBy("cliques")
        .agg(F.sum("gain").alias("reach"))
    )


def clique_sets_overlap(left: str, right: str) -> Column:
    """Return whether two clique sets share at least one clique."""
    bitset_checks = (
        f"({left}.bits_{index} & {right}.bits_{index}) <> 0"
        for index in range(BITSET_WORDS)
    )
    return expr(
        " OR ".join([*bitset_checks, f"arrays_overlap({left}.rest, {right}.rest)"])
    )


def union_clique_sets(left: str, right: str) -> Column:
    """Return the union of two clique sets."""
    words = [
        f"{left}.bits_{index} | {right}.bits_{index}" for index in range(BITSET_WORDS)
    ]
    merged_overflow = f"sort_array(array_union({left}.rest, {right}.rest))"
    return _make_clique_set(
        words, f"if(size({left}.rest) = 0, {right}.rest, {merged_overflow})"
    )


def _explode_cliques(clique_sets: DataFrame) -> DataFrame:
    """Explode ``cliques`` into one row per ``clique``, with the set of preceding cliques in ``earlier``."""
    word_columns = ", ".join(f"cliques.bits_{index}" for index in range(BITSET_WORDS))
    candidates = expr(
        f"explode(concat(sequence(0L, {64 * BITSET_WORDS - 1}L), cliques.rest)) AS clique"
    )
    is_member = f"if(clique < {64 * BITSET_WORDS}, bit_get(words[int(clique div 64)], int(clique % 64)) = 1, true)"
    prefix_words = [
        f"cliques.bits_{index} & CASE sign(clique div 64 - {index})"
        " WHEN 1 THEN -1L WHEN 0 THEN ~shiftleft(-1L, int(clique % 64)) ELSE 0L END"
        for index in range(BITSET_WORDS)
    ]
    prefix_overflow = "slice(cliques.rest, 1, int(greatest(array_position(cliques.rest, clique) - 1, 0)))"
    exploded = (
        clique_sets.withColumn("words", expr(f"array({word_columns})"))
        .select("*", candidates)
        .where(is_member)
    )
    return exploded.withColumn(
        "earlier", _make_clique_set(prefix_words, prefix_overflow)
    ).drop("words")


def _to_clique_set(clique_indices: str) -> Column:
    words = [
        f"aggregate({clique_indices}, 0L, (bits, n) -> if(n div 64 = {index}, bits | shiftleft(1L, int(n % 64)), bits))"
        for index in range(BITSET_WORDS)
    ]
    return _make_clique_set(
        words, f"filter({clique_indices}, n -> n >= {64 * BITSET_WORDS})"
    )


def _make_clique_set(words: list[str], overflow: str) -> Column:
    word_fields = (f"{word} AS bits_{index}" for index, word in enumerate(words))
    return expr(f"struct({', '.join(word_fields)}, {overflow} AS rest)")
