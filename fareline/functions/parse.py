"""Lenient parsing of API text into typed values.

The API delivers every field as text. Bad text must turn into null, never
into an error, so all parsing goes through ``try_*`` functions that work
under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java literal forms that Spark's cast would accept: a type suffix ("1d", "2.5F") or a binary exponent ("0x1p4").
JAVA_LITERAL = r"[pP]|[0-9.][dDfF] *\z"

# Pickup and dropoff times: ISO date and time, optional fraction of a second, no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c) -> Column:
    """Text to double; surrounding spaces ignored; NaN text gives not-a-number; anything else null.

    Spark's cast reads plain decimals, exponents, NaN and Infinity, and also
    Java literal forms, which are not numbers in the API's text; those are
    refused. One short pattern does that: typing a record parses 16 numbers in
    one generated method, and with longer expressions the JVM no longer
    compiles that method, which makes typing several times slower.
    """
    text = _col(c)
    return F.when(~text.rlike(JAVA_LITERAL), F.trim(text).try_cast("double"))


def parse_int(c) -> Column:
    """Text to int through double, truncating toward zero ("1.9" is 1); out of range or NaN gives null."""
    return parse_double(c).try_cast("int")


def parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text of the form yyyy-MM-ddTHH:mm:ss[.fff] to a timestamp in the session zone (UTC); else null."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt))


def parse_int_strict(c) -> Column:
    """Text that is exactly an integer (after trimming) to int; anything else null."""
    return F.trim(_col(c)).try_cast("int")
