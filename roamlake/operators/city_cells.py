"""A cell index of the cities: for each part of the globe, those that can be nearest there.

The globe is cut into wide cells by latitude and longitude.  The cells in a wide
one are quartered until few cities can be nearest in each, or until they are as
many as the cities listed for it, so the index grows with the cities.

Let ``n`` be the city nearest to the middle ``m`` of a cell, and ``r`` the greatest
distance of its points from ``m``.  A city ``c`` is farther than ``n`` from every
point of the cell if ``|m - c|^2 - |m - n|^2 > 2 r |n - c|``.  Distances are straight
lines between points of the unit sphere, so neither the poles nor the
antimeridian need care.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.operators.cities import CITY_COLUMNS, valid_cities

WIDE = 32               # rows of the widest cells; there are twice as many columns
NARROW = 1 << 13        # rows of the narrowest cells, about 2.5 km high
FEW = 12                # cells are quartered while more cities than this can be nearest in one
SLACK = 1e-9            # covers the rounding of coordinates (some millimetres)

ANYWHERE = -1           # a cell of its own for messages without a usable position


def _point(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(((one - other) ** 2).sum(axis=0))


def _possible(rows: int, cell: np.ndarray, city: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs of a cell and a city, sorted by cell, those whose city can be nearest in the cell."""
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    row, column = np.divmod(cell[starts], 2 * rows)
    side = np.pi / rows
    south, west = row * side - np.pi / 2, column * side - np.pi
    middle = _point(south + side / 2, west + side / 2)
    reach = np.maximum(_apart(middle, _point(south, west)), _apart(middle, _point(south + side, west)))
    held = np.diff(starts, append=len(cell))
    away = _apart(np.repeat(middle, held, axis=1), places[:, city])
    least = np.repeat(np.minimum.reduceat(away, starts), held)
    nearest = np.flatnonzero(away == least)
    nearest = nearest[np.searchsorted(nearest, starts)]
    from_nearest = _apart(np.repeat(places[:, city[nearest]], held, axis=1), places[:, city])
    near = away ** 2 - least ** 2 <= 2 * (np.repeat(reach, held) + SLACK) * from_nearest + SLACK ** 2
    return cell[near], city[near]


def possible_nearest(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells and the cities that can be nearest in them, from the cities' coordinates in radians.

    Returns the number of rows that the cells have in each widest cell, and
    pairs of a cell's key and a city's place, sorted by key.  At a number of
    rows, cells are numbered row by row; see :func:`_key` for the keys.
    """
    places = _point(lat, lon)
    cell, city = np.repeat([0, 1], len(lat)), np.tile(np.arange(len(lat)), 2)
    rows, rows_at, found = 1, np.full(2 * WIDE * WIDE, WIDE), []
    while len(cell):
        cell, city = _possible(rows, cell, city, places)
        if rows >= WIDE:
            row, column = np.divmod(cell, 2 * rows)
            wide = row // (rows // WIDE) * 2 * WIDE + column // (rows // WIDE)
            if rows == WIDE:
                listed = np.bincount(wide, minlength=len(rows_at))
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            crowded = np.zeros(len(rows_at), bool)
            crowded[wide[first[np.diff(first, append=len(cell)) > FEW]]] = rows < NARROW
            crowded &= 4 * (rows // WIDE) ** 2 <= listed
            rows_at[crowded] = 2 * rows
            done = ~crowded[wide]
            found.append((_key(rows, row[done], column[done]), city[done]))
            cell, city = cell[~done], city[~done]
        row, column = np.divmod(cell, 2 * rows)
        cell = np.concatenate([(2 * row + i) * 4 * rows + 2 * column + j for i in (0, 1) for j in (0, 1)])
        order = np.argsort(cell, kind="stable")
        cell, city, rows = cell[order], np.tile(city, 4)[order], 2 * rows
    key, city = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    order = np.argsort(key, kind="stable")
    return rows_at, key[order], city[order]


def _key(rows, row, column):
    """The key of a cell; for numbers, arrays and Spark columns alike."""
    return (rows * (2 * NARROW) + row) * (2 * NARROW) + column


def city_cells(cities: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The index of the valid cities: ``cell, cities``, and the rows of cells in each widest cell.

    Of cities at one place only the least can be chosen.  The cities pass
    through the driver: a gazetteer of 60,000 places takes about a second.
    """
    table = valid_cities(cities, distinct=False).select(*CITY_COLUMNS).toArrow()
    least = pc.sort_indices(table, [(c, "ascending") for c in CITY_COLUMNS], null_placement="at_start")
    table = table.take(least).combine_chunks()
    places = np.stack([table.column(c).to_numpy() for c in ("rad_latitude", "rad_longitude")])
    if table.num_rows:
        table = table.take(np.sort(np.unique(places, axis=1, return_index=True)[1]))
        places = np.stack([table.column(c).to_numpy() for c in ("rad_latitude", "rad_longitude")])
    rows_at, key, city = possible_nearest(*places)
    if table.num_rows:
        key, city = np.append(ANYWHERE, key), np.append(0, city)
    starts = np.flatnonzero(np.diff(key, prepend=-2))
    rows = pa.StructArray.from_arrays(
        [table.column(c).combine_chunks().take(pa.array(city)) for c in CITY_COLUMNS], CITY_COLUMNS)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(key)), pa.int32()), rows)
    index = cities.sparkSession.createDataFrame(pa.table({"cell": pa.array(key[starts], pa.int64()), "cities": lists}))
    return index, rows_at


def cell_of(lat: Column, lon: Column, rows_at: np.ndarray) -> Column:
    """The key of the cell that holds a position in radians; null without a usable position."""
    infinite = F.lit(float("inf"))
    usable = (F.abs(lat) < infinite) & (F.abs(lon) < infinite)
    # A latitude beyond a pole lies on the other side of the globe.
    beyond = F.abs(lat) > np.pi / 2
    north = F.when(beyond, F.asin(F.sin(lat))).otherwise(lat) / np.pi + 0.5
    turned = F.when(beyond & (F.cos(lat) < 0), lon + np.pi).otherwise(lon)
    east = F.pmod(turned / (2 * np.pi) + 0.5, F.lit(1.0))

    def place(share: Column, count: Column) -> Column:
        return F.least(F.floor(share * count), count - 1)

    counts = F.expr(f"array({', '.join(map(str, rows_at.tolist()))})")
    wide = place(north, F.lit(WIDE)) * (2 * WIDE) + place(east, F.lit(2 * WIDE))
    rows = F.get(counts, wide.cast("int")).cast("bigint")
    return F.when(usable, _key(rows, place(north, rows), place(east, 2 * rows)))
