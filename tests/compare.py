"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math
from collections import Counter


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_equal(spark_rows, duck_rows, places=6):
    a = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in duck_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return a == b, only_a, only_b
