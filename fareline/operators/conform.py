"""Conform raw all-string records to the expected fields and type them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.parse import parse_double, parse_int, parse_timestamp
from fareline.schemas import DOUBLE_FIELDS, INT_FIELDS, RAW_FIELDS


def conform_columns(df: DataFrame, names=RAW_FIELDS, keep=()) -> DataFrame:
    """Select exactly ``names`` (plus ``keep``), adding any missing one as a null string.

    Unexpected columns are dropped by the projection, so a batch with an extra
    key or a missing key reads the same way.
    """
    present = set(df.columns)
    cols = [F.col(n) if n in present else F.lit(None).cast("string").alias(n) for n in names]
    return df.select(*cols, *[F.col(k) for k in keep])


def type_trips(raw: DataFrame, keep=()) -> DataFrame:
    """Type the 19 raw fields: ids and counts to int, amounts to double, the two times to timestamps.

    One output row per input row. Bad text becomes null, never an error.
    ``keep`` names extra columns (such as batch_id) to carry through.
    """
    conformed = conform_columns(raw, RAW_FIELDS, keep)
    return conformed.select(
        *[parse_int(n).alias(n) for n in INT_FIELDS],
        *[parse_double(n).alias(n) for n in DOUBLE_FIELDS],
        parse_timestamp("tpep_pickup_datetime").alias("pickup_ts"),
        parse_timestamp("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.col("store_and_fwd_flag"),
        *[F.col(k) for k in keep],
    )


def month_window(df: DataFrame, month_start, ts_col: str = "pickup_ts") -> DataFrame:
    """Rows whose timestamp lies in [month_start, month_start + 1 month); null times are dropped.

    Written as a plain range filter on the column so it reaches a columnar scan.
    """
    start = F.to_timestamp(F.lit(str(month_start)))
    end = F.add_months(F.to_date(F.lit(str(month_start))), 1).cast("timestamp")
    return df.filter((F.col(ts_col) >= start) & (F.col(ts_col) < end))
