import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same_rows(spark_df, duck_rows):
    a = rows_of(spark_df.collect())
    b = rows_of(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        only_a = [r for r in a if r not in set(b)][:3]
        only_b = [r for r in b if r not in set(a)][:3]
        raise AssertionError(f"differ: spark-only {only_a} duck-only {only_b}")


def counted(df):
    """``df``, and an accumulator of the rows that were computed from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen
