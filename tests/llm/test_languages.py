"""Languages by letter-group ranks, against a plain count and on held-out documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from onhand.llm import languages
from onhand.llm.languages import document_languages, language_of, learn_profiles
from onhand.sources.tables import read_table

# Made-up sentences, repeated rows and odd characters for the test.
TRAINING = [
    ("the cat and the dog sat there, then they went to the other house", "en"),
    ("The weather this morning is better than the weather of yesterday", "en"),
    ("the cat and the dog sat there, then they went to the other house", "en"),
    ("der Hund und die Katze saßen dort und dann gingen sie in das andere Haus", "de"),
    ("das Wetter ist heute besser als gestern, und ÜBERALL scheint die Sonne", "de"),
    ("кошка и собака сидели там, а потом пошли в другой дом", "ru"),
    ("12 34 _ !", "xx"), (None, "yy"), ("the unlabelled text", None), ("", "en")]
ASKED = ["the dog and the other cat", "die Katze und der andere Hund", "собака и другой дом", None, "",
         "42 + 1 = _ ½", "x", "Zug 7", "漢字", "the " * 50_000 + "und"]


def _groups(text):
    found = Counter()
    blank = "".join(c if c.isalpha() else " " for c in f" {text or ''} ".lower())
    for n in (1, 2, 3):
        for i in range(len(blank) - n + 1):
            group = blank[i:i + n]
            if group.strip() and (n < 3 or group[1] != " "):
                found[group] += 1
    return found


def _ranked(counts, size):
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]


def _expected(text, training, size):
    total = {}
    for sample, lang in training:
        if lang and _groups(sample):
            total.setdefault(lang, Counter()).update(_groups(sample))
    ours = _ranked(_groups(text), size)
    distance = {}
    for lang, counts in total.items():
        ranks = {g: i for i, g in enumerate(_ranked(counts, size))}
        distance[lang] = sum(abs(ranks[g] - i) if g in ranks else size for i, g in enumerate(ours))
    if not ours:
        return {"und"}
    return {lang for lang, d in distance.items() if d == min(distance.values())}


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, score string")


@pytest.mark.parametrize("size", [20, 300])
def test_equals_a_plain_count(spark, monkeypatch, size):
    monkeypatch.setattr(languages, "HELD_GROUPS", 100)
    profiles = learn_profiles(_frame(spark, TRAINING).repartition(3), size=size)
    assert profiles.languages == ["en", "de", "ru"]
    got = _frame(spark, [(t, None) for t in ASKED]).select("text", language_of("text", profiles)).collect()
    assert len(got) == len(ASKED)
    for text, (lang, score) in got:
        assert lang in _expected(text, TRAINING, size) and 0 <= score <= 1, text
        assert lang != "und" or score == 0


def test_nothing_to_learn_or_to_ask(spark):
    nothing = learn_profiles(_frame(spark, []))
    assert _frame(spark, [("some text", "en")]).select(language_of("text", nothing)).first()[0] == ("und", 0.0)
    one = learn_profiles(_frame(spark, TRAINING[:1]))
    assert _frame(spark, [("the", "")]).select(language_of("text", one)).first()[0].lang == "en"
    assert _frame(spark, []).select(language_of("text", one)).count() == 0


def test_too_many_languages_are_refused(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(_frame(spark, TRAINING), size=5)


def test_held_out_documents_of_the_corpus(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "lang")
    found = document_languages(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    n, share = found.join(docs, "doc_id").where("held_out").agg(F.count("*"), right).first()
    assert n > 2000 and share > 0.99
    assert found.count() == docs.count()
