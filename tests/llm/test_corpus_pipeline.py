"""The stages from raw documents to token ids, on texts made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.llm import language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the river runs under a bridge and people walk along its bank every morning before work".split(),
         "de": "der fluss fließt unter einer brücke und menschen gehen jeden morgen vor der arbeit am ufer".split()}


def text(lang, seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA)


def test_language_stage_keeps_known_languages_and_names_them(spark):
    rows = [(n, text(lang, n), lang, "s") for n, lang in enumerate(["en", "de"] * 10)]
    rows += [(20, text("de", 99), None, None), (21, "река течёт под мостом " * 5, None, "s"), (22, None, "en", "s"), (23, "", "en", "s"),
             (24, "12 34", "de", "s"), (25, "qX7#zK9@vB2!" * 9, None, "s"), (26, text("en", 0), "en", "s")]
    kept = corpus_pipeline.keep_known_languages(spark, frame(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id: r.lang for r in kept.collect()} == {n: ("en", "de")[n % 2] for n in range(20)} | {20: "de", 26: "en"}


def test_language_stage_without_labels_keeps_texts_with_letters(spark):
    rows = frame(spark, [(1, "some words", None, "s"), (2, "12", None, "s"), (3, None, None, "s")])
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()] == [1]
    assert corpus_pipeline.keep_known_languages(spark, rows.limit(0), "").count() == 0


def test_held_out_texts_are_named_and_columns_of_the_same_name_replaced(spark):
    learned = language.learn(frame(spark, [(n, text(lang, n), lang, "s") for n, lang in enumerate(["en", "de"] * 20)]))
    fresh = [(n, text(lang, 1000 + n, 12), lang, "s") for n, lang in enumerate(["en", "de"] * 20)]
    got = language.identify(frame(spark, fresh).selectExpr("*", "'x' as lang_pred", "1 as bits_per_byte"), learned).collect()
    assert all(r.lang_pred == r.lang and 0 < r.bits_per_byte < 8 and r.score > 0.9 for r in got) and len(got) == 40


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_whole_pipeline(spark, tmp_path):
    rows = [(n, text(lang, n), lang, source) for n, (lang, source) in enumerate([("en", "a"), ("de", "b"), ("en", "c")] * 8)]
    rows += [(50, rows[0][1] + " today", "en", "a"), (51, rows[1][1], "de", "b"), (52, text("en", 52) + " ask jo.lee@example.org", "en", "a"),
             (53, None, None, None), (54, "река течёт под мостом " * 5, None, "b")]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} <= set(range(24)) | {52} and len({r.doc_id for r in got}) > 12
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    assert all((list(r.ids) == own[r.doc_id]) == (r.doc_id != 52) for r in got)
