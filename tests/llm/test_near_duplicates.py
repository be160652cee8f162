"""Components of near duplicates against a comparison of all pairs of sets."""

import random

import pytest

from shelfrank.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(docs, size, threshold):
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_those_of_all_pairs(spark, size):
    rng = random.Random(3)
    texts = [None, "", " \t\n ", "one", "One", "two words", "x" * 20_000, "word " * 3000]
    for length in (30, 150, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        texts += [edited(rng, base, rng.randrange(length // 12 + 2)) for _ in range(60)]
        texts += [" ".join(base)] * 5
    texts += [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(40)]
    docs = list(enumerate(texts, 10))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(frame, size).collect()}
    assert got == expected(docs, size, 80)


def test_rows_without_id_and_extra_columns(spark):
    rows = [(None, "a b c d e f g", 1), (4, "a b c d e f g", 2), (7, "A b c d e f g", 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = near_duplicates(frame).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got if r["doc_id"]) == [(4, 4), (7, 4)]
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert near_duplicates(frame.limit(0)).count() == 0
