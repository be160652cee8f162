"""Ingest of raw lines: rows kept, counted and laid out by category; and a model served by another process."""

import json
import os
import subprocess
import sys

import pytest
from shelfrank.plans.ingest import infer_review_schemas, ingest_metadata_lines, ingest_review_lines
from shelfrank.sources.reviews import audit_counts, check_audit
from shelfrank.sources.tables import stored_table

LINES = "file string, value string, line_id long"


def raw_lines(spark):
    rows = [(f"{'Toys' if n % 3 else 'Books'}/a.jsonl", json.dumps({"user_id": f"u{n}", "rating": 4.0, "extra": n}), n) for n in range(30)]
    return spark.createDataFrame(rows + [("Toys/a.jsonl", " ", 30), ("Empty/a.jsonl", None, 31), ("Toys/a.jsonl", "{", 32)], LINES)


def test_reviews_are_stored_by_category_without_blank_lines(spark, tmp_path):
    out = str(tmp_path / "reviews")
    got = ingest_review_lines(raw_lines(spark), out)
    assert {r[0]: r[1] for r in got.groupBy("category").count().collect()} == {"Toys": 21, "Books": 10}
    assert got.filter("user_id is null").count() == 1
    assert sorted(map(repr, stored_table(spark, out).select(got.columns).collect())) == sorted(map(repr, got.collect()))


def test_ingest_of_no_lines_gives_an_empty_table(spark, tmp_path):
    assert ingest_review_lines(raw_lines(spark).limit(0), str(tmp_path / "none")).count() == 0


def test_metadata_lines_stay_unchanged_even_without_category(spark, tmp_path):
    rows = [("Toys", "{bad", 1), ("Toys", "{bad", 2), (None, "x", 3), ("Books", None, 4)]
    lines = spark.createDataFrame(rows, "category string, value string, line_id long")
    got = ingest_metadata_lines(lines, str(tmp_path / "meta")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(r[:2]) for r in rows)


def test_a_lost_row_is_reported(spark):
    rows = spark.createDataFrame([("Toys",), ("Toys",), ("Books",)], "category string")
    with pytest.raises(RuntimeError, match="Toys"):
        check_audit(audit_counts(rows, rows.distinct()), "ingest")


def test_inferred_schema_names_every_field_of_a_category(spark):
    rows = [("Toys/a", '{"rating": 1.5, "images": []}', 1), ("Toys/a", '{"rating": 2, "title": "x"}', 2), ("Books/a", '{"rating": "five"}', 3)]
    got = {(r.category, r.field): r.type for r in infer_review_schemas(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {("Toys", "rating"): "double", ("Toys", "images"): "array<string>", ("Toys", "title"): "string",
                   ("Books", "rating"): "string"}


SERVE = """
import sys
from shelfrank.plans.als_jobs import load_model, recommend
from shelfrank.session import build_session
spark = build_session("local[1]", 2)
users = spark.createDataFrame([(n,) for n in range(6)], "user_idx int")
print([tuple(r) for r in recommend(load_model(spark, sys.argv[1]), users, 3).orderBy("user_idx", "rank").collect()])
"""
