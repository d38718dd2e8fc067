"""Distributed signature trees, one for each block of potentially similar sets.

Each block is sorted and split into tiles: subtrees small enough for one task. The levels above the tiles are
DataFrames whose bitmaps hash shingles into 32,768 bits, and they are traversed pairwise with joins. Each tile
pair that survives pruning is sent to a task, which continues the traversal down to individual sets.

When only connected components are needed, a first pass joins each tile with itself and one other tile, which
connects a near-duplicate cluster of any size in linear time. The full traversal then skips any node pair
whose sets are all known to be in the same component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.llm.components import components, contract_to_stars
from remanso.llm.corpus import stored
from remanso.llm.ragged import Ragged
from remanso.llm.signature_tree import (
    FAN_OUT,
    join_similar_sets,
    meets_jaccard_threshold,
)
from remanso.llm.tasks import chunked_udf, map_chunks
from remanso.operators.joins import lookup
from remanso.operators.ordering import compute_balanced_slices, add_preceding_aggregate

TILE_SETS = 256
TILE_SHINGLES = 1 << 17
# Matches the bitmap size used by Spark's bitmap aggregate functions.
_FOLDED_BITS = 1 << 15


def find_similar_components(sets: DataFrame, percent: int) -> DataFrame:
    """Map each connected set (`node`) to the minimum `set_id` in its component (`root`); roots are omitted.

    `sets` must be materialized, with `set_id`, `block`, `shingles`, `size` and `shareable` (maximum shared shingles).
    """
    tiles = _build_tiles(
        sets.withColumn("component", F.col("set_id")), _build_similarity_sort_key()
    )
    paired_tile_ids = F.array_distinct(
        F.array("tile", F.floor(F.greatest(F.col("tile") - 1, F.lit(0)) / FAN_OUT))
    )
    initial_pairs = tiles.select(
        "block", F.explode(paired_tile_ids).alias("one"), F.col("tile").alias("other")
    )
    known_components = components(_join_tiles(initial_pairs, tiles, percent))
    large_blocks = stored(tiles.filter(F.col("tile") > 1).select("block").distinct())
    if large_blocks.isEmpty():
        return known_components
    tiles = _build_tiles_by_component(
        lookup(sets, large_blocks, "block", "semi"), known_components
    )
    return components(
        known_components.union(
            _join_tiles(_find_candidate_tile_pairs(tiles, percent), tiles, percent)
        )
    )


def find_similarity_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return each pair of similar sets once, with their ids in columns `one` and `other`."""
    tiles = _build_tiles(
        sets.withColumn("component", F.col("set_id")), _build_similarity_sort_key()
    )
    return _join_tiles(
        _find_candidate_tile_pairs(tiles, percent), tiles, percent, every_link=True
    )


def _build_similarity_sort_key() -> Column:
    """Build a numeric key that sorts by size, minimum shingle and unshared fraction, with a hash as tiebreaker."""
    unshared = F.floor(255 * (1 - F.col("shareable") / F.col("size")))
    similarity_key = (
        F.col("size") * 2**10 + F.pmod(F.col("shingles")[0], F.lit(2**10))
    ) * 2**8 + unshared
    return similarity_key * 2**14 + F.pmod(F.xxhash64("set_id"), F.lit(2**14))


def _build_tiles_by_component(
    sets: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Build tiles in which each large component is contiguous and sorts before all other sets."""
    sets = sets.join(
        known_components.toDF("set_id", "root"), "set_id", "left"
    ).withColumn("component", F.coalesce("root", "set_id"))
    large_components = stored(
        known_components.groupBy(F.col("root").alias("component"))
        .count()
        .filter(F.col("count") >= TILE_SETS)
    )
    component_key = F.pmod(F.xxhash64("component"), F.lit(2**30)) * 2**20 + F.pmod(
        F.xxhash64("set_id"), F.lit(2**20)
    )
    order = F.when(F.isnotnull("count"), -1 - component_key).otherwise(
        _build_similarity_sort_key()
    )
    return _build_tiles(stored(lookup(sets, large_components, "component")), order)


def _build_tiles(sets: DataFrame, order: Column) -> DataFrame:
    """Split each block into tiles of at most `TILE_SETS` sets and, excluding the last set, `TILE_SHINGLES` shingles."""
    keyed_sets = sets.withColumn("place", order)
    weight = F.greatest("size", F.lit(TILE_SHINGLES // TILE_SETS))
    slices = compute_balanced_slices(keyed_sets, F.col("place"), ["block"])
    members = F.sort_array(
        F.collect_list(F.struct("place", "component", "size", "shareable", "shingles"))
    )
    return stored(
        add_preceding_aggregate(
            keyed_sets,
            "ahead",
            F.sum,
            weight,
            F.struct("place", "set_id"),
            slices,
            ["block"],
        )
        .groupBy("block", F.floor(F.zeroifnull("ahead") / TILE_SHINGLES).alias("tile"))
        .agg(members.alias("members"))
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the node ids `one` and `other` to `nodes`, adding its third column as `left` and `right`."""
    with_left = pairs.join(nodes.toDF("block", "one", "left"), ["block", "one"])
    return with_left.join(nodes.toDF("block", "other", "right"), ["block", "other"])


def _join_tiles(
    pairs: DataFrame, tiles: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    """Return edges between the components in each tile pair; by default, only enough to preserve connectivity."""

    def unpack_tile(tile: pa.ListScalar) -> tuple[Ragged, np.ndarray] | None:
        if not tile.is_valid:
            return None
        return (
            Ragged.of_hashes(tile.values.field("shingles")),
            tile.values.field("component").to_numpy(),
        )

    def join_chunk(chunk: pa.RecordBatch):
        edge_lists = (
            join_similar_sets(unpack_tile(left_tile), unpack_tile(right_tile), percent)
            for left_tile, right_tile in zip(chunk["left"], chunk["right"])
        )
        return list(
            np.concatenate(
                [
                    edges if every_link else contract_to_stars(edges)
                    for edges in edge_lists
                ],
                axis=1,
            )
        )

    right = F.when(F.col("one") != F.col("other"), F.col("right")).alias("right")
    tile_pairs = (
        _join_pair_nodes(pairs, tiles)
        .select("left", right)
        .filter(F.isnotnull("right") | (F.size("left") > 1))
    )
    return map_chunks(tile_pairs, join_chunk, "one long, other long", sized_by="left")


def _find_candidate_tile_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the tile pairs that survive top-down pruning of the tree."""
    levels = [stored(_build_leaf_nodes(tiles))]
    max_node_id = tiles.select(F.max("tile")).first()[0] or 0
    while max_node_id >= FAN_OUT:
        levels.append(stored(_build_parent_nodes(levels[-1])))
        max_node_id //= FAN_OUT
    pairs = tiles.filter(F.col("tile") == 0).select(
        "block", F.col("tile").alias("one"), F.col("tile").alias("other")
    )
    for nodes in reversed(levels):
        for side in ("one", "other"):
            first_child = F.col(side) * FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))
            )
        child_pairs = _join_pair_nodes(
            pairs.filter(F.col("one") <= F.col("other")),
            nodes.select("block", "node", F.struct("*")),
        )
        pairs = stored(
            child_pairs.filter(
                _is_candidate_pair(F.col("left"), F.col("right"), percent)
            ).select("block", "one", "other")
        )
    return pairs


def _build_leaf_nodes(tiles: DataFrame) -> DataFrame:
    signature = chunked_udf(
        _build_tile_bitmaps, "struct<bitmap: binary, hidden: long>"
    )("members.shingles")
    return tiles.withColumn("folded", signature).select(
        "block",
        F.col("tile").alias("node"),
        "folded.*",
        F.array_min("members.size").alias("smallest"),
        F.array_max("members.size").alias("largest"),
        F.array_max("members.shareable").alias("shareable"),
        F.array_min("members.component").alias("first_component"),
        F.array_max("members.component").alias("last_component"),
    )


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("block", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"),
        *(F.min(name).alias(name) for name in ("smallest", "first_component")),
        *(
            F.max(name).alias(name)
            for name in ("hidden", "largest", "shareable", "last_component")
        ),
    )


def _is_candidate_pair(left: Column, right: Column, percent: int) -> Column:
    bitmap_bound = chunked_udf(_count_common_bits, "long")(
        left.bitmap, right.bitmap
    ) + F.least(left.hidden, right.hidden)
    max_overlap = F.least(
        bitmap_bound, left.largest, right.largest, left.shareable, right.shareable
    )
    spans_components = F.least(
        left.first_component, right.first_component
    ) < F.greatest(left.last_component, right.last_component)
    return spans_components & meets_jaccard_threshold(
        max_overlap, left.smallest, right.smallest, percent
    )


def _build_tile_bitmaps(tiles: pa.Array) -> tuple[list[bytes], list[int]]:
    """Return each tile's bitmap and the maximum number of shingles lost to bit collisions within any one set."""
    bitmaps, max_collisions = [], []
    for tile in tiles:
        sets = Ragged.of_hashes(tile.values)
        bits = Ragged(
            (sets.values % _FOLDED_BITS).astype(np.int32), sets.offsets
        ).distinct()
        bitmaps.append(
            np.packbits(np.bincount(bits.values, minlength=_FOLDED_BITS) > 0).tobytes()
        )
        max_collisions.append(int((sets.lengths - bits.lengths).max()))
    return bitmaps, max_collisions


def _count_common_bits(ones: pa.Array, others: pa.Array) -> np.ndarray:
    intersection = Ragged.of_bytes(ones).values & Ragged.of_bytes(others).values
    return (
        np.bitwise_count(intersection)
        .reshape(len(ones), -1)
        .sum(axis=1, dtype=np.int64)
    )
