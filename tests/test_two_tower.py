"""The two-tower model on small rows: gradients, falling loss, stops on broken numbers; and its negative pools."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from shelfrank.session import scratch_folder
EXAMPLE = "example_id long, pos_item string, history_items array<string>, history_ratings array<float>, negatives array<string>"


def two_tastes(spark, spoil=1.0):
    """Users like items of their own half of the catalogue; one positive is unknown."""
    items = [(f"i{n}", [float(n % 2) * spoil, float(n % 2 == 0), n / 20, 1.0]) for n in range(20)]
    rows = [(n, f"i{n % 20}", [None, f"i{(n + 2) % 20}", f"i{(n + 4) % 20}"], [0.0, 5.0, 4.0],
             [f"i{(n + k) % 20}" for k in (1, 3, 5, 7, 9, 11)]) for n in range(60)] + [(60, "unknown", [None] * 3, [0.0] * 3, [])]
    return spark.createDataFrame(rows, EXAMPLE), spark.createDataFrame(items, "parent_asin string, inputs array<float>")


def test_scratch_folder_goes_with_its_block(spark):
    with scratch_folder(spark, "short-lived") as path:
        spark.range(3).write.parquet(path)
        assert spark.read.parquet(path).count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)
