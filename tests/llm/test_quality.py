"""Policies on the ledger of quality rules, against judging every text rule by rule."""

import pytest

from shelfrank.llm import quality

# Texts made up for the test; the last four break single rules or several at once.
CLEAN = "The river was low that summer and the boats lay in the mud while people walked across to the other bank"
TEXTS = [
    CLEAN, CLEAN, None, "", "too short",
    " ".join(f"第{chr(0x4E00 + 37 * n)}天我们沿着河边继续向北走并且在村里过夜{chr(0x5000 + 41 * n)}" for n in range(25)),
    " ".join(f"{n:03}" + "kfjq8w7e" * 4 for n in range(30)),
    CLEAN.upper(), CLEAN + " no" * 40, "# $ % " * 3 + CLEAN,
]


@pytest.fixture(scope="module")
def rows(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    return quality.ledger(docs, keep=["doc_id"])


def test_long_words_count_only_where_words_are_spaced(rows):
    kept = {r.doc_id for r in rows.filter(quality.passes("strict-1")).collect()}
    assert kept == {0, 1, 5}
    too_long = quality.mask(["word_length"])
    assert {r.doc_id for r in rows.collect() if r.failed & too_long and r.n_words} == {6}


@pytest.mark.parametrize("policy", list(quality.POLICIES))
def test_cost_of_each_rule(rows, policy):
    names = quality.POLICIES[policy]
    failed = [{rule for rule in names if r.failed & quality.mask([rule])} for r in rows.collect()]
    want = {(rule, sum(rule in f for f in failed), sum(f == {rule} for f in failed)) for rule in names}
    got = {tuple(r) for r in quality.ablations(rows, policy).collect()}
    assert got == want
