"""Order-independent sums and means of doubles.

Double addition depends on order, so a sum over many partitions can differ
between runs in the last bits and flip a rounding at a half-cent. These
helpers add the values as decimals (exact for the few decimal places that
amounts, durations and rounded speeds carry), so every run and every
partitioning gives the same result. Where a group holds a value too large for
that, not a number or infinite, or where the exact sum itself overflows, the
plain double result is given instead: no value is ever left out.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 10
DECIMAL = f"decimal(38,{SCALE})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_or_plain(x: Column, exact: Column, plain: Column) -> Column:
    """``exact`` unless a value of the group does not fit the decimal type or the result overflowed."""
    misfits = F.count_if(x.isNotNull() & x.try_cast(DECIMAL).isNull())
    return F.when(misfits > 0, plain).otherwise(F.coalesce(exact.cast("double"), plain))


def exact_sum(c) -> Column:
    """Sum of a double column, added exactly; null when every value is null."""
    x = _col(c)
    return _exact_or_plain(x, F.try_sum(x.try_cast(DECIMAL)), F.sum(x))


def exact_avg(c) -> Column:
    """Mean of the non-null values of a double column, added exactly."""
    x = _col(c)
    return _exact_or_plain(x, F.try_avg(x.try_cast(DECIMAL)), F.avg(x))


def exact_ratio_of_sums(num, den) -> Column:
    """sum(num) / sum(den), both added exactly; null when the denominator sum is 0 or null."""
    return F.try_divide(exact_sum(num), exact_sum(den))
