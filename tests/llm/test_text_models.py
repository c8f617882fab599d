"""Language identification and toxicity on texts made up from small word lists."""

from __future__ import annotations

import random

from permway.llm import language_id, toxicity
from corpora import ODD, documents

WORDS = {"en": "the and house water think would street other morning people".split(),
         "de": "der und haus wasser denken würde straße andere morgen leute".split()}


def _text(rng, lang, n=30, more=()):
    return " ".join([*(rng.choice(WORDS[lang]) for _ in range(n)), *more])


def test_languages_are_told_apart_on_unseen_texts(spark, documents):
    rng = random.Random(1)
    model = language_id.train(documents([(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 40)]))
    label = language_id.predict(spark, model)
    unseen = documents([(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 20)], extra=["score"])
    assert unseen.where(label("text")["lang"] != unseen["lang"]).count() == 0


def test_texts_without_letters_have_no_language(spark, documents):
    label = language_id.predict(spark, language_id.train(documents([(1, "the house", "en")])))
    rows = documents([*ODD[:3], (8, "123 %%"), (9, "é")]).select("doc_id", label("text").alias("p")).collect()
    assert [r.p.lang for r in sorted(rows)] == ["und", "und", "und", "und", "en"]
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_marks_and_signs_are_no_letters(spark, documents):
    label = language_id.predict(spark, language_id.train(documents([(1, "the house", "en")])))
    rows = documents([(1, "❤️ 12"), (2, "1️⃣"), (3, "\u0301"), (4, "é ❤️")])
    assert {r.doc_id for r in rows.select("doc_id", label("text").alias("l")).where("l.lang = 'und'").collect()} == {1, 2, 3}


def test_texts_in_unknown_languages_go(documents):
    rng = random.Random(3)
    known = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    # the last one is made-up keyboard noise
    unknown = ["w szczebrzeszynie chrząszcz brzmi w trzcinie i szczebrzeszyn z tego słynie", "все люди рождаются свободными и равными в своем достоинстве",
               "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", "qwpox zxmvn qqpwk jfkdl xcvbq wpqoz mznxb vkqjx pqwzx"]
    rows = known + [(100, _text(rng, "en"), None)] + [(200 + i, t, None) for i, t in enumerate(unknown)]
    assert {r.doc_id for r in language_id.keep_identified(documents(rows)).collect()} == {*range(80), 100}


def test_unlabelled_and_empty_tables(documents):
    kept = language_id.keep_identified(documents([(1, "some words", None), (2, "", None)]))
    assert [r.doc_id for r in kept.collect()] == [1]
    assert language_id.keep_identified(documents([])).count() == 0


def test_toxic_texts_are_found_by_words_and_stems(spark, documents):
    rng = random.Random(2)
    # "zork" and "grumble" stand for insults
    bad = [("zork",), ("grumbleton",), ("grumblefish",), ("grumblewort", "zork")]
    rows = [(i, _text(rng, "en", more=rng.choice(bad) if i % 4 == 0 else ())) for i in range(400)]
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(300)), (300, None), (None, 1)], "doc_id long, toxic int")
    score = toxicity.score(spark, toxicity.train(documents(rows), labels))
    got = {r.doc_id: r.s for r in documents(rows, extra=["toxic"]).select("doc_id", score("text").alias("s")).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))


def test_toxicity_without_labels_keeps_everything(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.keep_civil(documents(ODD), none).count() == len(ODD)
    assert toxicity.keep_civil(documents([]), none).count() == 0
