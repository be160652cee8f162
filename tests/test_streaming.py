"""Streams that stop and start again end with what one look at all rows gives."""

import datetime
import json

import numpy as np
import pytest

from shelfrank.sources.reviews import parse_review_lines
from shelfrank.streaming import reviews as streams

SCHEMA = "user_id string, parent_asin string, rating float, timestamp long"
WEEK = 7 * 86_400_000


@pytest.fixture(scope="module")
def waves():
    """Reviews in the order they arrive: late rows, equal times, repeated rows, nulls, and times before 1970."""
    rng = np.random.default_rng(3)
    rows = [(f"u{min(int(rng.integers(12)), 8)}", f"i{int(rng.integers(6))}", float(rng.integers(1, 6)),
             int(rng.integers(-2 * WEEK, 6 * WEEK))) for _ in range(300)]
    rows += rows[:15] + [("tied", f"i{n}", 5.0, 10) for n in range(9)]
    rows += [(None, "i1", 5.0, 1), ("u1", None, 5.0, 2), ("u1", "i1", None, 3), ("u1", "i1", 5.0, None)]
    return [rows[:120], rows[120:130], rows[130:]]


def run(spark, tmp_path, waves, start):
    landing, sink, checkpoint = (str(tmp_path / x) for x in ("landing", "sink", "checkpoint"))
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).repartition(3).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
        start(stream, sink, checkpoint).awaitTermination()
    return sink


def test_latest_reviews_of_each_user(spark, tmp_path, waves):
    sink = run(spark, tmp_path, waves, lambda *a: streams.start_user_history(*a, n=7))
    got = {}
    for r in streams.read_user_history(spark, sink).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r)
    positive = [r for wave in waves for r in wave if None not in r and r[2] >= 3]
    assert set(got) == {r[0] for r in positive}
    for user, rows in got.items():
        mine = sorted((r for r in positive if r[0] == user), key=lambda r: -r[3])
        assert [r["rank"] for r in rows] == list(range(1, min(7, len(mine)) + 1))
        assert [r.timestamp for r in rows] == [r[3] for r in mine[:7]]
        left = mine.copy()
        for r in rows:
            left.remove((user, r.parent_asin, r.rating, r.timestamp))


def test_no_review_is_written_again_for_later_ones(spark, tmp_path, waves):
    sink = run(spark, tmp_path, waves, lambda *a: streams.start_user_history(*a, n=50))
    assert spark.read.parquet(sink).count() <= sum(None not in r and r[2] >= 3 for wave in waves for r in wave)


def test_weekly_counts_hold_late_rows(spark, tmp_path, waves):
    sink = run(spark, tmp_path, waves, streams.start_weekly_item_counts)
    want = {}
    for _, item, rating, time in (r for wave in waves for r in wave):
        if item is not None and time is not None:
            day = datetime.date(1970, 1, 1) + datetime.timedelta(days=time // 86_400_000)
            counts = want.setdefault((item, day - datetime.timedelta(days=day.weekday())), [0, 0])
            counts[0] += 1
            counts[1] += (rating or 0) > 2
    got = {(r.parent_asin, r.week_start): [r.reviews, r.positive] for r in streams.read_weekly_item_counts(spark, sink).collect()}
    assert got == want


def test_every_line_is_ingested_once(spark, tmp_path):
    # Reviews made up for the test, with a broken line, a blank one and a repeated one.
    landing, store, checkpoint = (str(tmp_path / x) for x in ("landing", "store", "checkpoint"))
    whole = None
    for wave in range(3):
        lines = [json.dumps({"user_id": f"u{n}", "parent_asin": f"i{wave}", "rating": 4.0, "timestamp": n}) for n in range(20)]
        lines += [lines[0], "{broken", " "]
        rows = [(wave * 100 + n, f"Toys_{wave}.jsonl", n, datetime.datetime(2024, 1, 1 + wave), line) for n, line in enumerate(lines)]
        rows = spark.createDataFrame(rows, streams.REVIEW_LINE_SCHEMA)
        rows.repartition(4).write.mode("append").parquet(landing)
        whole = rows if whole is None else whole.union(rows)
        streams.start_review_ingest(spark, landing, store, checkpoint, files_per_trigger=3).awaitTermination()
    got = streams.read_review_store(spark, store)
    want = parse_review_lines(whole).select(got.columns)
    assert got.count() == 66 and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
