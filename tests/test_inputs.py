"""Parsing of malformed lines, and results that follow their input files."""

import json

import pytest
from shelfrank.plans.common import stage

#: Damaged lines made up for the test; none of them is one JSON object.
BROKEN = ['{"user_id": "U1"} tail', '{"user_id": "U1"},{"user_id": "U2"}', '{"user_id": "U1"}] more}', '{"user_id": "U1"',
          '[{"user_id": "U1"}]', "12", "null", "<html>502</html>", '{"user_id": "U1", "rating": NaN}']


def test_stage_is_built_anew_when_its_input_is_replaced(spark, tmp_path):
    folder = str(tmp_path)

    def total():
        return stage(spark, ("total", folder), lambda: spark.read.parquet(f"{folder}/t.parquet").groupBy().sum("id")).first()[0]

    spark.range(5).write.parquet(f"{folder}/t.parquet")
    assert total() == total() == 10
    spark.range(3).write.mode("overwrite").parquet(f"{folder}/t.parquet")
    assert total() == 3
