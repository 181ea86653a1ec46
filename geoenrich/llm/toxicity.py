"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

Terms are words that labelled toxic texts hold far more often than clean ones. They stand in a
trie, and a Levenshtein automaton runs over it: one walk through a word's letters finds every term
within one edit. The intersection of the two is worked out lazily and remembered, so that most words
cost a few dictionary lookups before no term is in reach any more.

A hit counts less if its surroundings show that somebody else's words are reported: quotation marks
on both sides or a verb of saying just before it. A logistic regression over the evidence of a text
gives its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.frames import stored

MAX_LABELLED = 30_000   # labelled texts that a model is fitted on
MIN_TOXIC_TEXTS = 3     # texts that a term must occur in
MIN_LIFT = 8.0          # times more frequent in toxic than in clean texts
FUZZY_LETTERS = 5       # shorter terms only match exactly
FUZZY_WEIGHT = 0.6
QUOTED_WEIGHT = 0.3
CONTEXT_CHARS = 60
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISE = re.compile(r"[\d*@$!#](?=[^\W\d_])")
_OPENING, _CLOSING = re.compile("[\"“„«‘'][^\"”“»’'\n]*$"), re.compile("^[^\"“„«‘'\n]*[\"”“»’']")
# Verbs of saying and quoting in English, German, French and Spanish.
_SAYING = re.compile(r"\b(said|says|called|calls|quoted|quotes|wrote|writes|sagte|sagt|nannte|schrieb|zitiert|dit|disait|"
                     r"appelle|écrit|cite|dijo|dice|llamó|escribió|cita)\b[^.!?\n]*$", re.IGNORECASE)


@dataclass(frozen=True)
class Term:
    """A lexicon word and the labelled texts it occurs in."""

    word: str
    toxic: int
    clean: int


class LexiconAutomaton:
    """A trie of terms intersected with a Levenshtein automaton of one edit, determinised on demand."""

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[Term | None] = [None]
        for term in sorted(terms, key=lambda t: t.word):
            node = 0
            for letter in term.word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.reset()

    def reset(self) -> None:
        """Forget the states met so far."""
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._number({0: 0})

    def _number(self, edits: dict[int, int]) -> int:
        """The state of these trie nodes with the edits spent, closed under letters missing from the word."""
        for node in [n for n, e in edits.items() if e == 0]:
            for child in self.children[node].values():
                edits.setdefault(child, 1)
        key = frozenset(edits.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, spent in self.states[state]:
            same = self.children[node].get(letter)
            if same is not None:
                after[same] = min(spent, after.get(same, 2))
            if not spent:  # one letter too many, or a wrong one
                for other in (node, *self.children[node].values()):
                    after.setdefault(other, 1)
        return self._number(after) if after else -1

    def match(self, word: str) -> tuple[Term, int] | None:
        """The term that ``word`` is, or else the first one within one edit, with the number of edits."""
        if len(self.states) > 200_000:
            self.reset()
        state = self.start
        for letter in word:
            moves = self.moves[state]
            state = moves[letter] if letter in moves else moves.setdefault(letter, self._move(state, letter))
            if state < 0:
                return None
        found = [(spent, self.term[node].word, self.term[node]) for node, spent in self.states[state]
                 if self.term[node] and (not spent or len(self.term[node].word) >= FUZZY_LETTERS)]
        return (lambda best: (best[2], best[0]))(min(found, key=lambda x: x[:2])) if found else None


def disguised_words(text: str) -> Iterator[tuple[int, int]]:
    """Places of words that hold a digit or symbol in place of one letter.

    The search is for the few such signs before a letter; only around these are words looked at.
    """
    for sign in _DISGUISE.finditer(text):
        start = sign.start()
        while start and text[start - 1].isalpha():
            start -= 1
        if start < sign.start():
            yield start, _WORD.match(text, sign.end()).end()


def context_weight(text: str, start: int, end: int) -> float:
    """How much a hit counts: less where its window shows a quotation."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    quoted = (_OPENING.search(before) and _CLOSING.search(after)) or _SAYING.search(before)
    return QUOTED_WEIGHT if quoted else 1.0


@dataclass
class Model:
    """A lexicon, the numbers of toxic and clean texts behind it, and the weights of the text features."""

    terms: list[Term]
    toxic: int
    clean: int
    weights: np.ndarray

    def __post_init__(self):
        self.automaton = LexiconAutomaton(self.terms)
        self.seen: dict[str, tuple[Term, int] | None] = {}

    def lift(self, term: Term, label: int | None) -> float:
        """Log of how much likelier a toxic text holds the term; a labelled text's own share is left out."""
        toxic, clean = max(0, term.toxic - (label == 1)), max(0, term.clean - (label == 0))
        return math.log((toxic + 0.05) / (self.toxic + 1)) - math.log((clean + 0.5) / (self.clean + 1))

    def features(self, text: str, label: int | None = None) -> list[float]:
        """Evidence of a text: its strongest term, its three strongest, and all relative to its length."""
        if len(self.seen) > 500_000:
            self.seen = {}
        lowered = text.lower()
        words = _WORD.findall(lowered)
        hits = {}
        for word in {*words, *(lowered[a:b] for a, b in disguised_words(lowered))}:
            if word not in self.seen:
                self.seen[word] = self.automaton.match(word)
            if self.seen[word]:
                hits[word] = self.seen[word]
        if not hits:
            return [0.0, 0.0, 0.0, 1.0]
        context = dict.fromkeys(hits, 0.0)
        for start, end in chain((place.span() for place in _WORD.finditer(text)), disguised_words(text)):
            word = text[start:end].lower()
            if context.get(word, 1.0) < 1.0:
                context[word] = max(context[word], context_weight(text, start, end))
        found = sorted((max(0.0, self.lift(term, label)) * (FUZZY_WEIGHT if edits else 1.0) * (context[word] or 1.0)
                        for word, (term, edits) in hits.items()), reverse=True)
        return [found[0], sum(found[:3]), sum(found) / math.log(len(words) + 10), 1.0]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.features(text)))))


def learn_terms(texts: DataFrame) -> tuple[list[Term], int, int]:
    """The terms of labelled ``texts`` (``text``, ``toxic``), and the numbers of toxic and clean texts.

    All terms are kept: their number is bounded by the labelled texts, of which :func:`fit` takes a bounded sample.
    """
    total = texts.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = texts.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_clean"))
    lift = (F.col("in_toxic") * max(total["clean"], 1)) / ((F.col("in_clean") + 0.5) * max(total["toxic"], 1))
    best = counts.where((F.col("in_toxic") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT)).orderBy(
        F.desc(F.col("in_toxic") * F.log(lift)), "word")
    return [Term(*r) for r in best.collect()], total["toxic"], total["clean"]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + (penalty + 1e-9) * np.eye(x.shape[1])
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Model:
    """Fit a model on ``labels`` (id and 0/1 label; others are ignored) of texts in ``docs``.

    At most ``max_labelled`` rows are used, chosen by a hash of the id, and broadcast to find their
    texts. Without toxic or without clean rows every text gets the same low or high score.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("label_id"), F.col(label_col).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("label_id"), "label_id", "toxic").limit(max_labelled)
    texts = stored(docs.select(F.col(id_col).alias("label_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .join(F.broadcast(chosen), "label_id").select("text", "toxic"), "toxicity", "labelled")
    terms, toxic, clean = learn_terms(texts)
    model = Model(terms, toxic, clean, np.zeros(4))
    shared = docs.sparkSession.sparkContext.broadcast((terms, toxic, clean))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = Model(*shared.value, np.zeros(4))
        for batch in batches:
            rows = [[*local.features(t, y), float(y)] for t, y in
                    zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["x"])

    rows = np.array([r.x for r in texts.mapInArrow(evidence, "x array<double>").collect()]).reshape(-1, 5)
    if toxic and clean:
        model.weights = fit_logistic(rows[:, :4], rows[:, 4])
    else:
        model.weights[3] = 3.0 if toxic else -3.0
    return model


def toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """A score column for ``docs``, from 0 (clean) to 1 (toxic). Null and empty texts score as texts without terms."""
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.toxic, model.clean, model.weights))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local = Model(*shared.value)
        for texts in batches:
            yield pa.array([local.score(t.as_py() or "") for t in texts], pa.float64())

    return score.asNondeterministic()(F.col(text_col))
