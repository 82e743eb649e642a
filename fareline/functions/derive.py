"""Derived trip fields: duration, speed, calendar parts, distance band, tip ratio, airport flag.

Rounded values feed later steps on purpose: the rounded duration gives the
speed, and the rounded speed is what the speed rule tests.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start, end, places: int = 2) -> Column:
    """Difference of whole epoch seconds, in minutes, rounded; may be zero or negative."""
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(seconds / F.lit(60.0), places)


def speed_mph(miles, minutes, places: int = 1) -> Column:
    """Miles per hour from distance and (rounded) minutes; null unless the duration is positive."""
    m = _col(minutes)
    return F.when(m > 0, F.round(_col(miles) / (m / F.lit(60.0)), places))


def day_of_week(ts) -> Column:
    """Short English weekday name, Mon..Sun."""
    return F.date_format(_col(ts), "E")


def banded(value, edges, labels, null_label: str) -> Column:
    """Label a value by ascending edges: below edges[i] gives labels[i], the rest labels[-1].

    NaN orders above every number, so it falls in the last band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(v < F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def guarded_ratio(numerator, denominator) -> Column:
    """numerator / denominator as an unrounded fraction; null unless the denominator is positive."""
    d = _col(denominator)
    return F.when(d > 0, _col(numerator) / d)


def any_true(*conditions) -> Column:
    """OR of conditions where an unknown result counts as false."""
    expr = conditions[0]
    for c in conditions[1:]:
        expr = expr | c
    return F.coalesce(expr, F.lit(False))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c), "month")


def null_aware_hash(*cols) -> Column:
    """64-bit hash of a tuple where a null in one position differs from a null in another.

    Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide;
    adding a null flag per position keeps them apart.
    """
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(col.isNull())
        parts.append(col)
    return F.xxhash64(*parts)
