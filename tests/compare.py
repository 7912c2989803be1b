"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime as dt
import math

from pyspark.sql import Row


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def key(row):
    return repr(row)


def same_rows(spark_rows, duck_rows):
    a = sorted((norm(r) for r in spark_rows), key=key)
    b = sorted((norm(tuple(r)) for r in duck_rows), key=key)
    return a, b
