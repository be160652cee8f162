"""Profiles of reviews and item features, against plain computations on small rows."""

import datetime
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfrank.plans import features, profiles
from shelfrank.sources.reviews import REVIEW_COLUMNS

TYPES = {"helpful_vote": "int", "rating": "float", "timestamp": "long", "verified_purchase": "boolean"}
DAY = 86_400_000


@pytest.fixture(scope="module")
def rows():
    """Uneven activity, repeated rows, and nulls in every column that a profile reads."""
    rng = np.random.default_rng(11)
    found = []
    for n in range(400):
        found.append(dict(
            category="Books" if n % 3 else "Toys", user_id=f"u{int(rng.integers(40) ** 2 / 40)}",
            parent_asin=f"i{int(rng.integers(30) ** 2 / 30)}", rating=float(rng.integers(1, 6)),
            timestamp=int(rng.integers(0, 90)) * DAY + int(rng.integers(DAY))))
    found += found[:20]
    for n, column in enumerate(("user_id", "parent_asin", "rating", "timestamp") * 3):
        found[n * 7] = found[n * 7] | {column: None}
    return found + [dict(category="Tiny", user_id=None, parent_asin=None, rating=None, timestamp=None)]


@pytest.fixture(scope="module")
def reviews(spark, rows):
    schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in REVIEW_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows], schema)


def activity(rows, key):
    return sorted(Counter(r[key] for r in rows if r[key] is not None).values())


def test_category_profile(reviews, rows):
    got = {(r.category, r.metric): r.value for r in profiles.category_profile(reviews).collect()}
    want = {}
    for category in ("Books", "Toys", "Tiny"):
        mine = [r for r in rows if r["category"] == category]
        want[category, "rows"] = len(mine)
        for rating, n in Counter(r["rating"] for r in mine).items():
            want[category, "rating_null" if rating is None else f"rating_{rating}"] = n
        for column in REVIEW_COLUMNS:
            want[category, f"null_{column}"] = sum(r.get(column) is None for r in mine)
        for kind, key in (("user", "user_id"), ("item", "parent_asin")):
            counts = activity(mine, key)
            if counts:
                at = {p: counts[math.ceil(p * len(counts)) - 1] for p in (0.25, 0.5, 0.75)}
                want |= {(category, f"{kind}s"): len(counts), (category, f"{kind}_min"): counts[0],
                         (category, f"{kind}_p25"): at[0.25], (category, f"{kind}_median"): at[0.5],
                         (category, f"{kind}_p75"): at[0.75], (category, f"{kind}_max"): counts[-1],
                         (category, f"{kind}_mean"): sum(counts) / len(counts)}
    # Without any user or item, only their number is known.
    want |= {("Tiny", "users"): 0, ("Tiny", "items"): 0}
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx(want)


def test_most_reviewed_items_and_their_share(reviews, rows):
    got = sorted(map(tuple, profiles.top_items_per_category(reviews, n=5).collect()))
    want = []
    for category in ("Books", "Toys"):
        mine = [r["parent_asin"] for r in rows if r["category"] == category]
        ranked = sorted((-n, item) for item, n in Counter(x for x in mine if x is not None).items())[:5]
        want += [(category, rank, item, -n, -n / len(mine)) for rank, (n, item) in enumerate(ranked, 1)]
    assert got == want


def test_description_of_review_counts(spark, reviews, rows):
    x = pd.Series(activity([r for r in rows if (r["rating"] or 0) > 2], "parent_asin"))
    want = x.describe().rename({"25%": "p25", "50%": "p50", "75%": "p75"}).to_dict() | {"median": x.median(), "skew": x.skew()}
    assert {r.statistic: r.value for r in profiles.describe_counts(reviews).collect()} == pytest.approx(want)
    one = reviews.filter("rating > 2 and parent_asin is not null").limit(1)
    alone = {r.statistic: r.value for r in profiles.describe_counts(one).collect()}
    assert (alone["count"], alone["std"], alone["skew"]) == (1, None, None)


def test_activity_quantiles(reviews, rows):
    got = {(r.kind, r.p): (r.value, r["keys"]) for r in profiles.activity_quantiles(reviews).collect()}
    positive = [r for r in rows if (r["rating"] or 0) > 2]
    want = {}
    for kind, key in (("user", "user_id"), ("item", "parent_asin")):
        counts = activity(positive, key)
        want |= {(kind, p): (counts[math.ceil(p * len(counts)) - 1], len(counts)) for p in profiles.QUANTILES}
    assert got == want


def test_distinct_users_and_items_by_month(reviews, rows):
    months = {}
    for r in rows:
        if r["timestamp"] is not None:
            month = datetime.datetime.fromtimestamp(r["timestamp"] / 1000, datetime.timezone.utc).strftime("%Y-%m")
            months.setdefault((r["category"], month), []).append(r)
    got = {(r.category, r.month): r for r in profiles.distinct_per_month(reviews).collect()}
    assert set(got) == set(months)
    for key, mine in months.items():
        assert got[key]["rows"] == len(mine)
        for column, name in (("users", "user_id"), ("items", "parent_asin")):
            assert got[key][column] == pytest.approx(len(activity(mine, name)), rel=0.05)


META = "parent_asin string, title string, price float, average_rating float, rating_number int, main_category string, store string"


@pytest.fixture(scope="module")
def parsed(spark):
    return spark.createDataFrame([
        ("a", "A", 10.0, 4.0, 3, "All Electronics", "Zeta"), ("a", "A again", None, 4.5, 7, "Books", "zeta"),
        ("b", "B", 30.0, None, 5, None, None), ("c", None, 20.0, 5.0, 0, "ELECTRONIC toys", "Zeta"),
        ("other", "O", 20.0, 1.0, 1, "Toys", "Alpha"), (None, None, None, None, None, None, None)], META)


def test_store_labels_follow_frequency_then_name(parsed):
    got = sorted(map(tuple, features.store_labels(parsed).collect()), key=lambda r: r[2])
    assert got == [("Zeta", 2, 0), ("unknown", 2, 1), ("Alpha", 1, 2), ("zeta", 1, 3)]


def test_item_attributes_and_dense_features(spark, parsed):
    items = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("without metadata",)], "parent_asin string")
    table = features.item_attributes(parsed, items)
    got = sorted(map(tuple, table.collect()), key=lambda r: (r[0], r[2], str(r[1])))
    assert got == [("a", "A", 10.0, 4.0, 3, 1, 0), ("a", "A again", 20.0, 4.5, 7, 0, 3), ("b", "B", 30.0, None, 5, 0, 1),
                   ("c", None, 20.0, 5.0, 0, 1, 0)]
    kept, rejected = features.dense_features(table)
    assert [r.parent_asin for r in rejected.collect()] == ["b"]
    dense = sorted((r.parent_asin, *r.features) for r in kept.collect())
    want = [("a", math.log(11), 0.8, math.log(4), 1), ("a", math.log(21), 0.9, math.log(8), 0), ("c", math.log(21), 1, 0, 1)]
    assert [r[0] for r in dense] == [r[0] for r in want]
    assert [x for r in dense for x in r[1:]] == pytest.approx([x for r in want for x in r[1:]], abs=1e-6)


def test_infinite_and_undefined_features_are_rejected(spark):
    rows = [("fine", 0.0, 0.0, 0, 0), ("endless", math.inf, 1.0, 1, 0), ("nan", 1.0, math.nan, 1, 0), ("below", -2.0, 1.0, 1, 0)]
    table = spark.createDataFrame(rows, "parent_asin string, price float, average_rating float, rating_number int, main_category int")
    kept, rejected = features.dense_features(table)
    assert [r.parent_asin for r in kept.collect()] == ["fine"] and rejected.count() == 3


VECTORS = "parent_asin string, chunk int, vec array<float>"


def test_title_vectors_are_assembled_and_scaled(spark):
    rows = spark.createDataFrame([("a", 2, [9.0, 9.0]), ("a", 1, [3.0, 4.0]), ("b", 1, [0.0, 0.0])], VECTORS)
    whole = features.assemble_vectors(rows, dim=2)
    assert sorted(map(tuple, whole.collect())) == [("a", [3.0, 4.0], 2), ("b", [0.0, 0.0], 1)]
    scaled = {r.parent_asin: (r.norm, *r.unit) for r in features.normalise_vectors(whole).collect()}
    assert scaled["a"] == pytest.approx((5, 0.6, 0.8)) and scaled["b"] == (0, 0, 0)
    for wrong in ([1.0], None):
        with pytest.raises(Exception, match="title vector of wrong length for c"):
            features.assemble_vectors(spark.createDataFrame([("c", 1, wrong)], VECTORS), dim=2).collect()


def test_coverage_of_items(spark, parsed):
    items = spark.createDataFrame([("a",), ("b",), ("b",), ("missing",), (None,)], "parent_asin string")
    vectors = spark.createDataFrame([("b", 1, [1.0]), ("b", 2, [1.0]), ("other", 1, [1.0])], VECTORS)
    got = {r.metric: r.value for r in features.coverage(items, parsed, vectors).collect()}
    assert got == {"items": 3, "with_metadata": 2, "without_metadata": 1, "multi_metadata": 1, "with_vector": 1,
                   "without_vector": 2, "multi_vector_rows": 1}
