"""Tiled all-pairs comparison within arbitrarily large buckets.

Each bucket is split into blocks of bounded size, and each pair of blocks is a *tile*. A task
compares a tile's two blocks as matrices, so member pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from envspark.llm.batches import iter_group_slices

TILE_KEYS = ("bucket", "low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame, block: Column, partners: Column
) -> DataFrame:
    """Replicate each ``bucket`` member once for each of the first ``partners`` blocks.

    The result is partitioned and sorted by tile. ``block`` is the member's own block and is
    retained as a column.
    """
    return (
        members.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), partners - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block")
    )


def iter_tile_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield row slices for each tile's two blocks. Both slices are the same for a diagonal tile."""
    block, low, high = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    for tile in iter_group_slices(batch, *TILE_KEYS):
        split_idx = tile.start + int(block[tile].searchsorted(high[tile.start]))
        if low[tile.start] == high[tile.start]:
            yield tile, tile
        elif tile.start < split_idx < tile.stop:
            yield slice(tile.start, split_idx), slice(split_idx, tile.stop)
