"""Counting neighbours in space and time.

Points are dealt into tiles many times as wide as the distance and as long as
the time span, so that few lie so near an edge that the next tile needs a copy.
Within a tile, points are sorted by small cells and time. Two binary searches
then give a cell's points within the time span. Cells that lie wholly within
the distance are counted by that alone; only the points of cells on the rim are
looked at one by one. The more crowded the points, the smaller the cells, so
the work grows far less than the number of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE, LONG = 16, 4  # a tile, in distances and in time spans
SHARE = 200_000  # points that a task looks at together; those of a tile always are
PAIRS = 2_000_000  # points of rim cells compared at a time
MOST_CELLS = 32  # cells in a distance


def _earlier_in_tiles(tile: np.ndarray, x: np.ndarray, y: np.ndarray, at: np.ndarray, asks: np.ndarray, distance: int, seconds: int):
    """Number and latest time of the earlier neighbours of the points at ``asks``; x, y and ``at`` count from the tile's edge."""
    crowd = np.bincount(tile).max() / ((WIDE + 2) ** 2 * (LONG + 1))
    width = -(-distance // int(np.clip(np.cbrt(crowd / 6), 1, MOST_CELLS))) or 1
    reach = -(-distance // width)
    across = ((WIDE + 2) * distance) // width + 2 * reach + 2
    span = (LONG + 1) * seconds + 1
    cell_x, cell_y = x // width + reach, y // width + reach
    keys = ((tile * across + cell_x) * across + cell_y) * span + at
    order = np.argsort(keys)
    sorted_keys, sorted_x, sorted_y, sorted_at = keys[order], x[order], y[order], at[order]
    asks = order[asks[order]]  # in the order of the keys, so that searches run along the table
    own, px, py = keys[asks], x[asks], y[asks]
    left, low = px % width, py % width
    number, latest = np.zeros(len(asks), np.int64), np.full(len(asks), -1)
    for dx in range(-reach, reach + 1):
        for dy in range(-reach, reach + 1):
            edges = [(d * width - inside, d * width - inside + width - 1) for d, inside in ((dx, left), (dy, low))]
            nearest = sum(np.maximum(np.maximum(first, -last), 0) ** 2 for first, last in edges)
            farthest = sum(np.maximum(np.abs(first), np.abs(last)) ** 2 for first, last in edges)
            some = np.flatnonzero(nearest <= distance * distance)
            key = own[some] + (dx * across + dy) * span
            start, end = np.searchsorted(sorted_keys, key - seconds), np.searchsorted(sorted_keys, key)
            some, start, end = (values[end > start] for values in (some, start, end))
            whole = farthest[some] <= distance * distance
            number[some[whole]] += (end - start)[whole]
            latest[some[whole]] = np.maximum(latest[some[whole]], sorted_at[end[whole] - 1])
            some, start, end = (values[~whole] for values in (some, start, end))
            ends = np.cumsum(end - start)
            first = 0
            while first < len(some):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
                lengths = (end - start)[first:last]
                who = np.repeat(np.arange(first, last), lengths)
                other = np.arange(len(who)) + np.repeat(start[first:last] - (ends[first:last] - lengths - done), lengths)
                asked = some[who]
                near = (px[asked] - sorted_x[other]) ** 2 + (py[asked] - sorted_y[other]) ** 2 <= distance * distance
                asked, other = asked[near], other[near]
                if len(asked):
                    final = np.flatnonzero(np.append(asked[1:] != asked[:-1], True))  # the latest of each point
                    number[asked[final]] += np.diff(final, prepend=-1)
                    latest[asked[final]] = np.maximum(latest[asked[final]], sorted_at[other[final]])
                first = last
    return asks, number, latest


def earlier_neighbours(points: DataFrame, distance: int, seconds: int, share: int = SHARE) -> DataFrame:
    """For each point with an earlier neighbour: ``id``, ``kind``, ``at``, ``n_earlier`` and ``last_earlier``.

    ``points`` holds ``id``, ``kind``, whole numbers ``x`` and ``y`` and ``at``
    in seconds, none of them null. Neighbours are of the same kind, at most
    ``distance`` apart in a straight line, and earlier by more than 0 and at
    most ``seconds``. Tasks look at about ``share`` points at a time.
    """
    wide, long = WIDE * distance, LONG * seconds
    tile = ["kind", "tile_x", "tile_y", "tile_t"]

    def tiles(c: str, width: int, before: int, after: int) -> Column:
        """The tiles that a point is needed in: its own, and those whose edge is at most so far before or after it."""
        inside = F.pmod(F.col(c), F.lit(width))
        own = F.call_function("div", F.col(c) - inside, F.lit(width))
        return F.explode(F.sequence(own - (inside < before).cast("int"), own + (inside >= width - after).cast("int")))

    placed = points.select("id", "kind", "x", "y", "at", tiles("x", wide, distance, distance).alias("tile_x"))
    placed = placed.select("*", tiles("y", wide, distance, distance).alias("tile_y"))
    placed = placed.select("*", tiles("at", long, 0, seconds).alias("tile_t"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        new = np.zeros(len(rows), bool)
        for name in tile:
            values = rows[name].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        x, y = (rows[c].to_numpy() - rows[f"tile_{c}"].to_numpy() * wide for c in ("x", "y"))
        at = rows["at"].to_numpy() - rows["tile_t"].to_numpy() * long
        asks = (x >= 0) & (x < wide) & (y >= 0) & (y < wide) & (at >= 0)
        asks, number, latest = _earlier_in_tiles(np.cumsum(new), x + distance, y + distance, at + seconds, asks, distance, seconds)
        asks, number, latest = (values[number > 0] for values in (asks, number, latest))
        found = rows.iloc[asks]
        return found[["id", "kind", "at"]].assign(n_earlier=number, last_earlier=latest - seconds + found["tile_t"].to_numpy() * long)

    def count_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= share:
                rows = pd.concat(held, ignore_index=True)
                last = (rows[tile] == rows[tile].iloc[-1]).all(axis=1).to_numpy()  # this tile may go on
                yield count(rows[~last]) if not last.all() else rows[["id", "kind", "at"]][:0].assign(n_earlier=0, last_earlier=0)
                held, size = [rows[last]], 0
        if held:
            yield count(pd.concat(held, ignore_index=True))

    kinds = dict(points.dtypes)
    schema = f"id {kinds['id']}, kind {kinds['kind']}, at long, n_earlier long, last_earlier long"
    return placed.repartition(*tile).sortWithinPartitions(*tile).mapInPandas(count_all, schema)
