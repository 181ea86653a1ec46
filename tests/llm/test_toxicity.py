"""Toxicity scores: the automaton against edit distances, quotations, and held-out texts. All texts are made up."""

from __future__ import annotations

import random

from geoenrich.llm import toxicity
from geoenrich.llm.toxicity import LexiconAutomaton, Term


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else len(b) - len(a) == 1 and a[i:] == b[i + 1:]


def test_automaton_matches_edit_distances():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(3, 8)))
    terms = {word() for _ in range(40)}
    automaton = LexiconAutomaton([Term(t, 1, 0) for t in terms])
    for _ in range(3000):
        w = word()
        found = automaton.match(w)
        near = {t for t in terms if len(t) >= toxicity.FUZZY_LETTERS and within_one_edit(w, t)}
        if w in terms:
            assert (found[0].word, found[1]) == (w, 0)
        elif near:
            assert (found[0].word, found[1]) == (min(near), 1)
        else:
            assert found is None
    assert LexiconAutomaton([]).match("abc") is None


def test_quotations_count_less():
    text = 'you grumbly thing. She called him "a grumbly man" once.'
    weights = [toxicity.context_weight(text, i, i + 7) for i in (4, text.rindex("grumbly"))]
    assert weights == [1.0, toxicity.QUOTED_WEIGHT]


def test_learns_terms_and_catches_misspellings(spark):
    rng = random.Random(2)
    words = lambda: [f"{rng.choice(['river', 'stone', 'cloud', 'table'])}{rng.choice('abcdef') * 3}" for _ in range(30)]
    rows = []
    for i in range(400):
        text = words()
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["grumbly", "snotfaced", "blockhead"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3] + [(7000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert {t.word for t in model.terms} == {"grumbly", "snotfaced", "blockhead"}
    tests = spark.createDataFrame([(1, "what a Grumbly one"), (2, "a riveraaa stone"), (3, None), (4, ""),
                                   (5, "a bl0ckhead and a snotfacd fool"), (6, "fine words " * 50_000),
                                   (7, "such a bl0ckhead"), (8, "gr*mbly thing"), (9, "x" * 300_000 + "0y")], "n int, text string")
    got = {r.n: r.s for r in tests.select("n", toxicity.toxicity(tests, model).alias("s")).collect()}
    assert min(got[1], got[5], got[7], got[8]) >= toxicity.THRESHOLD
    assert max(got[2], got[3], got[4], got[6], got[9]) < 0.2


def test_without_labels_everything_is_clean(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("text") < 0.1
