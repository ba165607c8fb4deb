"""Connected-component labelling of cells in a grid of time, latitude and longitude.

The grid is partitioned into fixed-size tiles that overlap by one cell, so any two adjacent cells share a tile.
Each tile is labelled in memory. Only the few local components that share an overlapping cell are merged by the
distributed connected components algorithm, and regions can be arbitrarily large.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.operators.components import find_connected_components
from jamline.sources.scratch import materialize

# Per-axis strides of the packed cell id.
_ROW_STRIDE = 2**17
_SLOT_STRIDE = 2**33

_FORWARD_NEIGHBOUR_OFFSETS = [
    slot_delta * _SLOT_STRIDE + row_delta * _ROW_STRIDE + column_delta
    for slot_delta, row_delta, column_delta in product((-1, 0, 1), repeat=3)
    if (slot_delta, row_delta, column_delta) > (0, 0, 0)
]
_NON_ADJACENT_OFFSET = 2 * _SLOT_STRIDE


def pack_cell(slot: Column, row: Column, column: Column) -> Column:
    """Encode a cell as a single integer id that sorts by slot, row and column.

    Slots must be in [0, 2^30), rows in [-32000, 32000] and columns in [-65000, 65000].
    """
    return (
        slot * _SLOT_STRIDE
        + row.cast("bigint") * _ROW_STRIDE
        + column
        + (_SLOT_STRIDE + _ROW_STRIDE) // 2
    )


def unpack_cell(cell: Column) -> tuple[Column, Column, Column]:
    """Decode a packed cell id into its slot, row and column."""
    row = F.floor((cell % _SLOT_STRIDE - _SLOT_STRIDE // 2) / _ROW_STRIDE)
    column = cell % _ROW_STRIDE - _ROW_STRIDE // 2
    return (
        F.floor((cell - cell % _SLOT_STRIDE) / _SLOT_STRIDE),
        row.cast("int"),
        column.cast("int"),
    )


def label_regions(
    cells: DataFrame, tile_shape: tuple[int, int, int] = (256, 64, 64)
) -> DataFrame:
    """Label each distinct packed ``cell`` with its ``region``, identified by the region's minimum cell id.

    Cells are adjacent if they differ by at most 1 on every axis. ``tile_shape`` limits the number of cells
    collected into one row and does not affect the result.
    """
    tiled_cells = cells.select("cell")
    axes = ("tile_slot", "tile_row", "tile_column")
    for axis, coordinate, size in zip(axes, unpack_cell(F.col("cell")), tile_shape):
        tile_indices = F.sequence(
            F.floor((coordinate - 1) / size), F.floor(coordinate / size)
        )
        tiled_cells = tiled_cells.withColumn(axis, F.explode(tile_indices))
    tiles = tiled_cells.groupBy(*axes).agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )
    local_labels = materialize(
        tiles.select("cells")
        .mapInArrow(_label_tiles, "cell bigint, piece bigint")
        .groupBy("cell")
        .agg(F.min("piece").alias("node"), F.collect_set("piece").alias("pieces"))
    )
    shared_cells = local_labels.filter(F.size("pieces") > 1)
    roots = find_connected_components(
        shared_cells.select(F.col("node").alias("a"), F.explode("pieces").alias("b"))
    )
    return local_labels.join(roots, "node", "left").select(
        "cell", F.coalesce("root", "node").alias("region")
    )


def _label_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each cell with the minimum cell id of its connected component within the tile."""
    for batch in batches:
        cells = batch["cells"].flatten().to_numpy()
        # Adjacency depends only on id differences, so a large gap between tiles lets us label the whole batch at once.
        gaps = np.minimum(np.diff(cells, prepend=0), _NON_ADJACENT_OFFSET)
        gaps[
            np.diff(batch["cells"].value_parent_indices().to_numpy(), prepend=0) != 0
        ] = _NON_ADJACENT_OFFSET
        yield pa.record_batch(
            {"cell": cells, "piece": cells[_find_component_roots(np.cumsum(gaps))]}
        )


def _find_component_roots(positions: np.ndarray) -> np.ndarray:
    """Run union-find over sorted cell positions and return, for each, the lowest index in its component."""
    parent = np.arange(len(positions))
    for offset in _FORWARD_NEIGHBOUR_OFFSETS:
        candidate_idx = np.searchsorted(positions, positions + offset) % len(positions)
        src_idx = np.flatnonzero(positions[candidate_idx] == positions + offset)
        dst_idx = candidate_idx[src_idx]
        while not np.array_equal(
            src_roots := parent[src_idx], dst_roots := parent[dst_idx]
        ):
            np.minimum.at(
                parent,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
    return parent
