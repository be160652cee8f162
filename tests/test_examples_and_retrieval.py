"""Training examples, minibatches, exact retrieval and its measures, against plain computations on small rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators.interactions import full_kcore
from shelfrank.operators.history import history_entries, training_examples

REVIEWS = "user_id string, parent_asin string, rating float, timestamp long"


def plain_examples(reviews, n, causal):
    """The last n entries without the positive, left-padded, by looking at every user's whole history."""
    found = []
    for user, positive, _, time in reviews:
        whole = sorted((r for r in reviews if r[0] == user), key=lambda r: (r[3], r[1]))
        past = [r for r in whole if r[3] < time] if causal else whole
        rest = [r for r in past if r[1] != positive][-n:]
        if (causal and rest) or (not causal and len(whole) > 1):
            pad = n - len(rest)
            found.append((user, positive, time, [None] * pad + [r[1] for r in rest], [0.0] * pad + [r[2] for r in rest],
                          [0.0] * pad + [1.0] * len(rest)))
    return found


@pytest.mark.parametrize("causal", [False, True])
def test_examples_equal_a_scan_of_whole_histories(spark, causal):
    rng = np.random.default_rng(5)
    reviews = [("busy", f"i{rng.integers(40)}", float(rng.integers(1, 6)), t) for t in range(150)]
    reviews += [("busy", "same", 3.0, t) for t in range(150, 290)]
    reviews += [("pair", "a", 1.0, 1), ("pair", "b", 2.0, 2), ("single", "a", 5.0, 1), ("again", "a", 5.0, 1), ("again", "a", 4.0, 2)]
    rows = spark.createDataFrame(reviews, REVIEWS)
    got = training_examples(rows, history_entries(rows), n=5, causal=causal).drop("example_id").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_examples(reviews, 5, causal)))


def test_full_core_is_the_largest_subset_that_holds(spark):
    # A chain that loses one link per round, beside a block of four users and four items that stays.
    rows = [(f"u{a}", f"i{b}") for a in range(4) for b in range(4)]
    rows += [(f"chain{n // 2}", f"link{(n + 1) // 2}") for n in range(40)] + [("u0", None), (None, "i0"), ("u1", "i1")]
    got = sorted(map(tuple, full_kcore(spark.createDataFrame(rows, "user_id string, parent_asin string"), 2, 2).collect()))
    left = [r for r in rows if None not in r]
    while True:
        kept = [r for r in left if all(sum(o[k] == r[k] for o in left) >= 2 for k in (0, 1))]
        if kept == left:
            break
        left = kept
    assert got == sorted(left) and len(left) == 17
