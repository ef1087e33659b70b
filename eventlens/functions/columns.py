"""Column expressions shared by the operators.  All run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.schema import REGION_UNKNOWN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """IEEE NaN becomes NULL: Spark sorts NaN above every number and ``NaN >= x``
    is true, while the catalogue treats NaN as a missing value."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def region(place: str | Column) -> Column:
    """Text after the last ``', '`` of place; place without it is its own region;
    a missing place is ``Desconhecido``.  No trimming or case folding."""
    return F.element_at(F.split(F.coalesce(col(place), F.lit(REGION_UNKNOWN)), ", ", -1), -1)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours between two timestamps, exact to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3.6e9)


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp; the session zone is pinned to UTC."""
    return F.to_date(col(ts))


# Magnitude classes of the dashboard: exclusive upper bound and label.
MAG_CLASSES = [
    (3.0, "Micro"),
    (4.0, "Pequeno"),
    (5.0, "Moderado"),
    (6.0, "Grande"),
    (7.0, "Muito grande"),
]
MAG_CLASS_TOP = "Terrível"

# Map marker colours by magnitude band: exclusive upper bound and colour.
MAG_COLORS = [
    (3.0, "blue"),
    (4.0, "green"),
    (5.0, "orange"),
    (6.0, "red"),
]
MAG_COLOR_TOP = "darkred"


def _banded(value: Column, bands: list[tuple[float, str]], top: str) -> Column:
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))


def mag_class(magnitude: str | Column) -> Column:
    return _banded(col(magnitude), MAG_CLASSES, MAG_CLASS_TOP)


def mag_color(magnitude: str | Column) -> Column:
    return _banded(col(magnitude), MAG_COLORS, MAG_COLOR_TOP)


def ingest_order(*prefix: str) -> Column:
    """Sortable struct of the ingestion order; copies share it."""
    return F.struct(*[F.col(c) for c in (*prefix, "fetched_at", "fetch_id", "pos")])
