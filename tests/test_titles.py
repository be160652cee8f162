"""Title encoding against a plain encoder, and the check of stored vectors on changed and missing ones."""

import unicodedata

import numpy as np
import pytest

from shelfrank.operators.title_encoder import encode_titles, read_encoder
from shelfrank.plans.titles import compare_vectors, one_title_per_item

PIECES = {"red": [3, 0], "re": [9, 9], "##d": [9, 9], "cup": [0, 4], "##s": [0, 2], "##board": [1, 1], "uni": [1, 0], "9": [2, 2], "##5": [0, 1]}


def plain_vector(title):
    total = np.zeros(2)
    text = "".join(c for c in unicodedata.normalize("NFD", (title or "").lower()) if unicodedata.category(c) != "Mn")
    for word in "".join(c if c.isalnum() else " " for c in text).split():
        pieces, rest, mark = [], word, ""
        while rest:
            fits = [p for p in PIECES if p.startswith("##") == bool(mark) and rest.startswith(p.removeprefix("##"))]
            if not fits:
                pieces = []
                break
            best = max(fits, key=len)
            pieces.append(PIECES[best])
            rest, mark = rest[len(best.removeprefix("##")):], "##"
        total += np.sum(pieces, axis=0) if pieces else 0
    return total / (np.linalg.norm(total) or 1)


def test_titles_equal_a_plain_encoder(spark):
    titles = [None, "", "  ", "Red cup", "RED-cups!", "Cupboard, réd", "cupx red", "unknown", "95 uni_red", "##s", "red " * 3000, "杯 cup"]
    encoder = read_encoder(spark.createDataFrame([(k, [float(x) for x in v]) for k, v in PIECES.items()], "token string, vec array<float>"))
    frame = spark.createDataFrame([(f"i{n}", t, "old") for n, t in enumerate(titles)], "parent_asin string, title string, vec string")
    got = {r.parent_asin: r.vec for r in encode_titles(frame, encoder).collect()}
    assert len(got) == len(titles)
    for n, title in enumerate(titles):
        assert got[f"i{n}"] == pytest.approx(plain_vector(title), abs=1e-6), title
    assert encode_titles(frame.limit(0), encoder).count() == 0


def test_an_encoder_without_pieces_is_refused(spark):
    with pytest.raises(ValueError, match="word pieces"):
        read_encoder(spark.createDataFrame([], "token string, vec array<float>"))


def test_items_with_several_titles_keep_the_first(spark):
    rows = [("a", "zoom"), ("a", "atom"), ("a", None), ("b", None), (None, "lost")]
    assert sorted(map(tuple, one_title_per_item(spark.createDataFrame(rows, "parent_asin string, title string")).collect())) == [
        ("a", "atom"), ("b", None)]


def test_changed_and_missing_vectors_are_reported(spark):
    shape = "parent_asin string, vec array<float>"
    chunks = spark.createDataFrame([("same", [1.0, 2.0])] * 3 + [("either", [1.0, 2.0]), ("either", [1.5, 2.0]), ("changed", [1.0, 2.0]),
                                                                ("missing", [0.0, 1.0])], shape)
    stored = spark.createDataFrame([("same", [1.0, 2.0]), ("either", [1.5, 2.0]), ("changed", [1.0, -1.0]), ("extra", [5.0, 5.0])], shape)
    got = {r.parent_asin: tuple(r)[1:] for r in compare_vectors(chunks, stored).collect()}
    assert got == {"same": (3, 1, True, 0.0), "either": (2, 1, True, 0.5), "changed": (1, 1, False, 3.0),
                   "missing": (1, 0, False, 0.0), "extra": (0, 1, False, 0.0)}
