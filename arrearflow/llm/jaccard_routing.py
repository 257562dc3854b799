"""Determine which shingle sets must be compared so that no similar pair is missed.

A single signature tree over the whole corpus would prune nothing, since its upper bitmaps would be
all ones. Instead, sets are partitioned into tiles of bounded size, each with its own tree. A set is
compared against another tile only if the prefix filter finds a candidate match there.

Prefix filter (Chaudhuri et al., 2006): sort all shingles by ascending frequency. If two sets are
similar, their first shared shingle is followed, in both, by enough shingles to reach the required
overlap. A set's prefix consists of the shingles that are followed by at least that many.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.llm.frames import Store, get_shuffle_partitions
from arrearflow.operators.joins import KeyCounts, join_lookup

# Every set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_WEIGHT = 256

# Tiles shrink by up to this factor when there would otherwise be fewer tiles than tasks.
_MIN_TILE_SIZE = 8


def meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check `numerator / denominator >= threshold` using integer arithmetic."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def build_tile_routes(
    shingle_sets: DataFrame,
    threshold: Fraction,
    shingles_per_tile: int,
    materialize: Store,
) -> DataFrame:
    """Return each candidate `node` with its `tile` and the tiles to compare against (`visits`)."""
    assignments = materialize(
        _assign_tiles(
            materialize(_build_prefixes(shingle_sets, threshold, materialize)),
            shingles_per_tile,
            materialize,
        )
    )
    passage_tiles = materialize(
        assignments.groupBy("passage")
        .agg(
            F.sort_array(F.collect_set("tile")).alias("tiles"),
            F.count("*").alias("nodes"),
        )
        .where(F.col("nodes") > 1)
    )
    candidate_tiles = F.array_distinct(F.flatten(F.collect_set("tiles")))
    return (
        join_lookup(
            assignments,
            passage_tiles,
            "passage",
            counts=KeyCounts(passage_tiles, ["passage"], "nodes"),
        )
        .groupBy("node")
        .agg(F.min("tile").alias("tile"), candidate_tiles.alias("visits"))
    )


def _build_prefixes(
    shingle_sets: DataFrame, threshold: Fraction, materialize: Store
) -> DataFrame:
    """Return each `node` with its prefix `passages` and a partition key, `home`.

    A passage groups all shingles that occur in exactly the same nodes; these are adjacent in the
    sort order. `home` co-locates near-duplicates: it is the minimum node containing the prefix
    passage with the highest weight (frequency times length).
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor("node").alias("passage"),
            F.min("node").alias("least_holder"),
        )
        .where(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("passage")
    )
    passage_sort_key = F.struct(F.col("holders") * F.col("length"), "passage")
    return (
        join_lookup(
            postings,
            shared_shingles,
            "shingle",
            counts=KeyCounts(shared_shingles, ["shingle"], "holders"),
        )
        .groupBy("node", "holders", "passage", "least_holder")
        .agg(F.count("*").alias("length"))
        .withColumn("from_here_on", F.sum("length").over(frequency_window))
        .join(shingle_sets.select("node", "size"), "node")
        .where(meets_threshold(F.col("from_here_on"), F.col("size"), threshold))
        .groupBy("node")
        .agg(
            F.greatest(F.max("size"), F.lit(_MIN_WEIGHT)).alias("weight"),
            F.collect_list("passage").alias("passages"),
            F.max_by("least_holder", passage_sort_key).alias("home"),
        )
    )


def _assign_tiles(
    prefixes: DataFrame, shingles_per_tile: int, materialize: Store
) -> DataFrame:
    """Assign each node a `tile`, returning one row per `node` and `passage`.

    Small `home` groups share a tile. Oversized groups are salted across as many tiles as they need.
    """
    group_weights = materialize(
        prefixes.groupBy("home").agg(F.sum("weight").alias("home_weight"))
    )
    total_weight = group_weights.agg(F.sum("home_weight")).first()[0] or 1
    weight_per_partition = total_weight / get_shuffle_partitions(prefixes.sparkSession)
    tile_weight = min(
        max(weight_per_partition, shingles_per_tile / _MIN_TILE_SIZE), shingles_per_tile
    )
    n_tiles = F.lit(math.ceil(total_weight / tile_weight))
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("home_weight") / tile_weight))
    tile = (F.pmod(F.xxhash64("home"), n_tiles) + salt) % n_tiles
    weighted_prefixes = join_lookup(
        prefixes,
        group_weights,
        "home",
        counts=KeyCounts(group_weights, ["home"], "home_weight"),
    )
    return weighted_prefixes.select(
        "node", tile.alias("tile"), F.explode("passages").alias("passage")
    )
