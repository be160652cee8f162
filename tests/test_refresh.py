"""Adding newly arrived reviews to a stored interaction table, and written tables with several users at once."""

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from shelfrank.plans.refresh import refresh, start_store
from shelfrank.sources.tables import append_table, stored_table, write_table

OLD = [("u1", "i1", 5.0, 1), ("u2", "i2", 4.0, 2), ("u2", "i2", 4.0, 2), ("u3", None, 3.0, 3)]


def line(n, user, item, rating, time, category="electronics"):
    """A raw review line made up for the test."""
    return n, f"{category}/a.jsonl", json.dumps({"user_id": user, "parent_asin": item, "rating": rating, "timestamp": time})


def arrived(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file string, value string")


def test_a_refresh_adds_new_rows_once_and_keeps_ids(spark, tmp_path):
    store = str(tmp_path / "store")
    start_store(spark.createDataFrame(OLD, "user_id string, parent_asin string, rating float, timestamp long"), store)
    before = {(r.kind, r.key): r.idx for r in stored_table(spark, f"{store}/ids").collect()}
    lines = [line(1, "u1", "i1", 5, 1), line(2, "a0", "i1", 4, 9), line(3, "a0", "i1", 4, 9), line(4, "u1", "b0", 2, 9),
             line(5, "U1", "i2 ", 1, 9), line(6, "u1", None, 1, 9), (7, "electronics/a.jsonl", '{"user_id": "u1"'),
             (8, "electronics/a.jsonl", "  "), line(9, "u9", "i9", 5, 5, "toys"), line(10, "u2", "i2", "five", 7)]
    added = refresh(arrived(spark, lines), store).collect()
    assert {tuple(r)[:4] for r in added} == {("a0", "i1", 4.0, 9), ("u1", "b0", 2.0, 9), ("U1", "i2 ", 1.0, 9)} and len(added) == 3

    ids = stored_table(spark, f"{store}/ids").collect()
    after = {(r.kind, r.key): r.idx for r in ids}
    assert len(ids) == len(after) and before.items() <= after.items()
    assert sorted(i for (kind, _), i in after.items() if kind == "user") == list(range(5))
    assert sorted(i for (kind, _), i in after.items() if kind == "item") == list(range(4))
    assert all((r.user_idx, r.item_idx) == (after["user", r.user_id], after["item", r.parent_asin]) for r in added)
    assert tuple(stored_table(spark, f"{store}/report").first()) == (8, 3, 2, 3)
    assert {r.line_id for r in stored_table(spark, f"{store}/rejected").collect()} == {6, 7, 10}

    assert refresh(arrived(spark, lines[::-1]), store).count() == 0
    assert stored_table(spark, f"{store}/interactions").count() == len(OLD) + 3
    assert stored_table(spark, f"{store}/ids").count() == len(ids)


def test_writers_and_readers_of_one_table_do_not_disturb_each_other(spark, tmp_path):
    path = str(tmp_path / "table")
    held = write_table(spark.range(10), path)
    with ThreadPoolExecutor(3) as pool:
        written = list(pool.map(lambda n: write_table(spark.range(n), path), (20, 30, 40)))
    assert [held.count(), *(w.count() for w in written)] == [10, 20, 30, 40]
    latest = stored_table(spark, path).count()
    assert latest in (20, 30, 40)
    append_table(spark.range(5).withColumn("id", F.col("id") + 100), path)
    assert stored_table(spark, path).count() == latest + 5
