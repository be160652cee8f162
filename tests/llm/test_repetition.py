"""Collocations, common lines and periodic runs against plain computations on small rows, odd ones among them."""

import collections
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import collocations, common_lines, periodic_runs

RNG = random.Random(11)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANK = " \t\n\v\f\r"


def frame(spark, rows):
    """Rows of doc_id, lang and text, with columns whose names the operators also use."""
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, lang string, text string, n_lines int, runs string").repartition(3)


def plain_runs(words):
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            shorter = any(all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not shorter:
                found.add((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    texts = [None, "", " \n", "a", "a a a a a", "A a a a a a a", "é  é\té é\né é "]
    for _ in range(300):
        letters = RNG.choice(["ab", "abcdéf"])
        words = [RNG.choice(letters) for _ in range(RNG.randrange(1, 60))]
        start, period = RNG.randrange(len(words)), RNG.randrange(1, 12)
        words[start:] = [(words[start:] + ["z"] * 12)[k % period] for k in range(len(words) - start)]
        texts.append(RNG.choice([" ", "  ", "\n"]).join(words + [RNG.choice(letters) for _ in range(RNG.randrange(4))]))
    return texts


def test_runs_equal_those_of_a_plain_search(spark):
    rows = [(i, "en", t) for i, t in enumerate(looping_texts())]
    found = periodic_runs.collapse_runs(frame(spark, rows + rows[:9])).collect()
    assert len(found) == len(rows) + 9
    for row in found:
        words = (rows[row.doc_id][2] or "").split()
        want = plain_runs(words)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == want
        assert (row.n_words, row.collapsed_text) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_report_names_the_longest_run(spark):
    rows = [(1, "en", "x " * 8 + "y " + "p q " * 4), (2, "en", "no run here"), (3, "en", None)]
    got = {r.doc_id: r for r in periodic_runs.run_report(frame(spark, rows)).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 8, 1, 8000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(frame(spark, rows).limit(0)).count() == 0


def test_wavelet_tree_finds_next_larger_values():
    rng = np.random.default_rng(2)
    values = rng.permutation(300)
    left = rng.integers(0, 300, 500)
    right = np.minimum(left + rng.integers(0, 40, 500), 300)
    limit = rng.integers(0, 300, 500)
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(left, right, limit)]
    assert periodic_runs.WaveletTree(values).successor(left, right, limit).tolist() == want


def test_common_lines_stay_in_the_last_document(spark):
    notice, other = "All rights reserved by the Écriture of this line", "É" * 40
    texts = [None, "", "\n", "short\n" * 3, *[f"own line {i}\n {notice.upper() if i % 2 else notice}\t\nend\r" for i in range(6)],
             f"{notice}\n{notice}", *[other] * 5, other.lower(), *["y" * 40] * 4]
    rows = [(i, "en", t) for i, t in enumerate(texts)]
    # Rows that repeat an id count once, and each keeps its own text.
    rows += [(len(texts) - 1, "en", "y" * 40), (len(texts) - 1, "en", "another text")]
    where = collections.defaultdict(set)
    for i, _, t in rows:
        for line in (t or "").split("\n"):
            key = line.strip(BLANK).translate(LOWER)
            if len(key) >= 40:
                where[key].add(i)
    last = {key: max(ids) for key, ids in where.items() if len(ids) >= 5}
    want = collections.Counter()
    for i, _, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if last.get(x.strip(BLANK).translate(LOWER), i) == i]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = common_lines.drop_common_lines(frame(spark, rows))
    assert collections.Counter(map(tuple, got.select("doc_id", "n_lines", "n_dropped", "kept_text").collect())) == want
    assert sum(r[2] * n for r, n in want.items()) >= 10
    assert common_lines.drop_common_lines(frame(spark, rows).limit(0)).count() == 0


def plain_collocations(rows, longest, min_count, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    result = set()
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 50 * found[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return result


@pytest.mark.parametrize("longest", [2, 3, 4])
@pytest.mark.parametrize("shard", [16 << 20, 500])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, shard):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
    vocabulary = "the The of and to in is New York city é 中文".split()
    texts = [None, "", " ,.\n", "one"] + [
        "".join(RNG.choice(vocabulary) + RNG.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(RNG.randrange(40))) for _ in range(150)]
    texts += ["new york city hall"] * 12
    rows = [(i, [None, "en", "de"][i % 3], t) for i, t in enumerate(texts)]
    got = collocations.collocations(frame(spark, rows), longest=longest, min_count=4, top=30).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, longest, 4, 30)


def test_collocations_of_empty_tables_and_huge_counts(spark):
    assert collocations.collocations(frame(spark, [(1, "en", None)])).count() == 0
    rows = frame(spark, [(1, "en", "a b")]).withColumn("text", F.repeat("text", F.lit(20000)))
    assert collocations.collocations(rows).filter("score > 1000000 or score < 0").count() == 0


def test_bits_of_frequent_phrases_reach_the_driver_packed(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CELLS_IN_PART", 16)
    phrases = spark.range(2000).selectExpr("if(id % 2 = 0, 'en', 'und') AS lang", "concat('w', id, ' x') AS phrase")
    parts = collocations._packed_bits(phrases, 512).collect()
    assert sorted(r.part for r in parts) == list(range(32)) and {len(r.bits) for r in parts} == {16 * 8}
    expected = np.zeros(512, np.uint64)
    for lang, phrase in phrases.collect():
        words = collocations._word_hashes(pa.array(phrase.split()))
        place = int(collocations._phrase_hash(words[None], lang)[0]) % (512 * 64)
        expected[place // 64] |= np.uint64(1 << place % 64)
    assert (collocations._bit_table(phrases) == expected).all()
