"""Optional conjunctive filters over sales and listings.

A filter is a frozen dataclass whose unset fields impose nothing. ``to_column``
gives one Spark predicate, so the conditions reach the Parquet scan wherever
they touch stored columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IntChoice = int | Sequence[int] | None


def _eq(col: str, value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, (list, tuple, set, frozenset)):
        return F.col(col).isin(list(value))
    return F.col(col) == F.lit(value)


def _range(col: str, lo, hi) -> list[Column]:
    out = []
    if lo is not None:
        out.append(F.col(col) >= F.lit(lo))
    if hi is not None:
        out.append(F.col(col) <= F.lit(hi))
    return out


def _all(preds: list[Column | None]) -> Column:
    preds = [p for p in preds if p is not None]
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


@dataclass(frozen=True)
class SalesFilter:
    """Equality on district, year, month, rooms, postcode; inclusive ranges on the rest.

    A null value fails any predicate on it.
    """

    district: IntChoice = None
    year: IntChoice = None
    month: IntChoice = None
    rooms: IntChoice = None
    postcode: str | Sequence[str] | None = None
    year_min: int | None = None
    year_max: int | None = None
    price_min: float | None = None
    price_max: float | None = None
    unit_price_min: float | None = None
    unit_price_max: float | None = None
    surface_min: float | None = None
    surface_max: float | None = None
    lat_min: float | None = None
    lat_max: float | None = None
    lon_min: float | None = None
    lon_max: float | None = None

    def to_column(self) -> Column:
        return _all([
            _eq("district", self.district), _eq("sale_year", self.year), _eq("sale_month", self.month),
            _eq("rooms", self.rooms), _eq("postcode", self.postcode),
            *_range("sale_year", self.year_min, self.year_max),
            *_range("price", self.price_min, self.price_max),
            *_range("unit_price", self.unit_price_min, self.unit_price_max),
            *_range("surface", self.surface_min, self.surface_max),
            *_range("lat", self.lat_min, self.lat_max),
            *_range("lon", self.lon_min, self.lon_max),
        ])


@dataclass(frozen=True)
class ListingFilter:
    """District (as postcode '75' plus three digits), surface range, rooms and site."""

    district: IntChoice = None
    surface_min: float | None = None
    surface_max: float | None = None
    rooms: IntChoice = None
    source: str | Sequence[str] | None = None

    def to_column(self) -> Column:
        district = None
        if self.district is not None:
            values = self.district if isinstance(self.district, (list, tuple, set, frozenset)) else [self.district]
            district = F.col("postcode").isin([f"75{int(d):03d}" for d in values])
        return _all([
            district, *_range("surface", self.surface_min, self.surface_max),
            _eq("rooms", self.rooms), _eq("source", self.source),
        ])


def filter_sales(sales: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    return sales if flt is None else sales.where(flt.to_column())


def filter_listings(listings: DataFrame, flt: ListingFilter | None = None) -> DataFrame:
    return listings if flt is None else listings.where(flt.to_column())
