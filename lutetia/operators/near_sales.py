"""Sales figures of the circle around a point, without listing the sales of each circle.

The sales of one map tile are sorted into small cells. A cell that lies wholly inside a circle
gives its stored counts by price class and its latest day; only sales in cells on the circle's
edge are measured one by one. The median is then ranked among the sales of its price class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

EARTH_RADIUS_M = 6_371_000.0
PRICE_CLASSES = 128
POINTS_AT_ONCE = 64
# Cells this close to a circle's edge are measured sale by sale, so rounding never decides.
EDGE_M = 1.0
NO_DAY = np.iinfo(np.int64).min
FIGURES_SCHEMA = "a_lat double, a_lon double, sales long, median_unit_price double, latest_day int"


def on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points in space, in metres from the earth's centre."""
    p, q = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_M * np.stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)], 1)


def metres(lat1: float, lon1: float, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Haversine distance."""
    a = (np.sin(np.radians(lat2 - lat1) / 2) ** 2
         + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def cell_numbers(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Cells so small that a circle's edge and its inside take about equal work."""
    side = int(np.ceil((2 * len(lat)) ** (1 / 3)))
    row, column = [np.minimum((v - v.min()) / max(np.ptp(v), 1e-12) * side, side - 1).astype(np.int64) for v in (lat, lon)]
    return row * side + column


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` up to ``ends``."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def tile_figures(points: pa.Table, sales: pa.Table, radius_m: float) -> pa.Table:
    """Number, median unit price and latest day of the ``sales`` within ``radius_m`` of each point; points without any are left out."""
    found = []
    if points.num_rows and sales.num_rows:
        a_lat, a_lon = points["a_lat"].to_numpy(), points["a_lon"].to_numpy()
        lat, lon = sales["p_lat"].to_numpy(), sales["p_lon"].to_numpy()
        cell = cell_numbers(lat, lon)
        order = np.argsort(cell, kind="stable")
        lat, lon = lat[order], lon[order]
        price = sales["unit_price"].to_numpy()[order].astype(float)
        day = sales["day"].cast(pa.int64()).fill_null(NO_DAY).to_numpy()[order]
        _, starts, cell, sizes = np.unique(cell[order], return_index=True, return_inverse=True, return_counts=True)
        ends = starts + sizes

        spots = on_sphere(lat, lon)
        centres = np.add.reduceat(spots, starts) / sizes[:, None]
        reach = np.maximum.reduceat(np.linalg.norm(spots - centres[cell], axis=1), starts)
        last_day = np.maximum.reduceat(day, starts)
        # Sales without a price come last, in a class of their own.
        by_price, priced = np.argsort(price, kind="stable"), int(np.count_nonzero(~np.isnan(price)))
        bounds = np.append(np.arange(PRICE_CLASSES + 1) * priced // PRICE_CLASSES, len(price))
        price_class = np.empty(len(price), np.int64)
        price_class[by_price] = np.repeat(np.arange(PRICE_CLASSES + 1), np.diff(bounds))
        width = PRICE_CLASSES + 1
        stored = np.bincount(cell * width + price_class, minlength=len(starts) * width).reshape(-1, width).astype(float)

        # The straight line between two points that lie radius_m apart on the ground.
        chord = 2 * EARTH_RADIUS_M * np.sin(min(radius_m / EARTH_RADIUS_M, np.pi) / 2)
        for first in range(0, len(a_lat), POINTS_AT_ONCE):
            some = slice(first, first + POINTS_AT_ONCE)
            here = on_sphere(a_lat[some], a_lon[some])
            gap = np.sqrt(np.maximum((here ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * here @ centres.T, 0))
            inside = gap + reach <= chord - EDGE_M
            edge = (gap - reach <= chord + EDGE_M) & ~inside
            whole = (inside.astype(float) @ stored).astype(np.int64)
            for i, (y, x) in enumerate(zip(a_lat[some], a_lon[some])):
                rows = spans(starts[edge[i]], ends[edge[i]])
                rows = rows[metres(y, x, lat[rows], lon[rows]) <= radius_m]
                counts = whole[i] + np.bincount(price_class[rows], minlength=width)
                if not counts.any():
                    continue
                latest = max(last_day[inside[i]].max(initial=NO_DAY), day[rows].max(initial=NO_DAY))
                upto, n, median = np.cumsum(counts[:-1]), counts[:-1].sum(), None
                if n:
                    low, high = (n - 1) // 2, n // 2
                    first_class, last_class = np.searchsorted(upto, [low, high], side="right")
                    rows = by_price[bounds[first_class]:bounds[last_class + 1]]
                    ranked = price[rows[metres(y, x, lat[rows], lon[rows]) <= radius_m]]
                    before = upto[first_class] - counts[first_class]
                    median = ranked[low - before] + (ranked[high - before] - ranked[low - before]) / 2
                found.append((y, x, int(counts.sum()), median, None if latest == NO_DAY else int(latest)))
    types = [pa.float64(), pa.float64(), pa.int64(), pa.float64(), pa.int32()]
    names = ["a_lat", "a_lon", "sales", "median_unit_price", "latest_day"]
    columns = list(zip(*found)) or [[]] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)
