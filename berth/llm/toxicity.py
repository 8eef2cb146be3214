"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled documents: words that occur in far more
toxic documents than clean ones.  It is kept as a trie, and texts are read
through the intersection of that trie with Levenshtein automata, so a term is
also found with one letter wrong (two in long terms).  The joint automaton is
made deterministic as texts need its states.  Each find counts by how surely
its term marks abuse and by the window of text around it: a term between
quotation marks is reported speech and counts less, one beside other terms
counts more.  A logistic model turns a document's finds into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, about; the sample goes by a hash of the id.
MAX_LABELLED = 20_000
MAX_TERMS = 5_000
#: Least logarithm of how much likelier a term is in toxic documents than in clean ones.
MIN_WEIGHT = 2.5
#: Shortest term that may be misspelled in one letter, and in two.
ONE_EDIT, TWO_EDITS = 5, 8
#: Characters on each side of a term that decide whether it is quoted, and that count as near another term.
WINDOW = 80
QUOTED_SHARE = 0.25
OPENING, CLOSING = "\"“„«‹‘", "\"”“»›’"
WORD = re.compile(r"[^\W\d_]+")
THRESHOLD = 0.7
STATES = 200_000


class FuzzyTrie:
    """Finds the lexicon term nearest to a word, within the edits its length allows.

    A state is a set of (trie node, edits so far), the states of all
    Levenshtein automata at once.  The first letter is taken as written.
    """

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        self.edits: list[int] = [0]
        for number, term in enumerate(terms):
            allowed = (len(term) >= ONE_EDIT) + (len(term) >= TWO_EDITS)
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(-1)
                    self.edits.append(0)
                node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], allowed)
            self.term[node] = number
        self.allowed = [(len(t) >= ONE_EDIT) + (len(t) >= TWO_EDITS) for t in terms]
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {frozenset(): 0}
        self.sets: list[frozenset] = [frozenset()]
        self.moves: list[dict[str, int]] = [{}]
        self.found: list[tuple[int, int] | None] = [None]
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state that holds ``nodes`` and all that missing letters lead to."""
        queue = list(nodes.items()) if 0 not in nodes else []
        for node, edits in queue:
            if edits < self.edits[node] and edits == nodes[node]:
                for child in self.children[node].values():
                    if edits + 1 < nodes.get(child, 9) and edits + 1 <= self.edits[child]:
                        nodes[child] = edits + 1
                        queue.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = [(e, self.term[n]) for n, e in key if self.term[n] >= 0 and e <= self.allowed[self.term[n]]]
            self.found.append(min(ends)[::-1] if ends else None)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.sets[state]:
            for other, child in self.children[node].items():
                cost = edits + (other != letter)
                if cost <= self.edits[child] and cost < after.get(child, 9) and (node or not cost):
                    after[child] = cost
            if node and edits < self.edits[node] and edits + 1 < after.get(node, 9):
                after[node] = edits + 1
        return self._state(after) if after else 0

    def find(self, word: str) -> tuple[int, int] | None:
        """(number of the nearest term, edits), or None."""
        state = self.start
        for letter in word:
            nearer = self.moves[state].get(letter)
            if nearer is None:
                if len(self.sets) > STATES:
                    self._reset()
                    return self.find(word)
                nearer = self.moves[state][letter] = self._move(state, letter)
            if not nearer:
                return None
            state = nearer
        return self.found[state]


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weight as written and misspelled."""

    terms: list[str]
    exact: list[float]
    near: list[float]


def features(text: str, lexicon: Lexicon, trie: FuzzyTrie) -> tuple[float, ...]:
    """What the logistic model sees of a text: its finds, weighed by their context, and how dense they are."""
    low = text.lower()
    words = WORD.findall(low)
    hits = {}
    for word in set(words):
        found = trie.find(word)
        if found:
            weight = lexicon.near[found[0]] if found[1] else lexicon.exact[found[0]]
            if weight > 0:
                hits[word] = weight
    if not hits:
        return 0.0, 0.0, 0.0, 0.0
    at = [(m.start(), m.end(), hits[m[0]]) for m in WORD.finditer(low) if m[0] in hits]
    scores = []
    for i, (start, end, weight) in enumerate(at):
        left, right = low[max(0, start - WINDOW) : start], low[end : end + WINDOW]
        opened = max((left.rfind(c) for c in OPENING), default=-1) > max((left.rfind(c) for c in CLOSING if c not in OPENING), default=-1)
        quoted = opened and any(c in right for c in CLOSING)
        company = (i > 0 and start - at[i - 1][1] < WINDOW) + (i + 1 < len(at) and at[i + 1][0] - end < WINDOW)
        scores.append(weight * (QUOTED_SHARE if quoted else 1) * (1 + 0.25 * company))
    total = sum(scores)
    return math.log1p(total), math.log1p(len(hits)), max(scores), math.log1p(1000 * total / len(words))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 50) -> np.ndarray:
    """Weights (the last is the constant) by Newton's method with a small quadratic penalty."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _odds(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    return F.log((toxic + 0.5) / (n_toxic + 1.0)) - F.log((clean + 0.5) / (n_clean + 1.0))


def build_lexicon(vocabulary: DataFrame, n_toxic: int, n_clean: int) -> Lexicon:
    """Lexicon of a vocabulary (word, toxic, clean), the documents of each kind that hold the word.

    A term's weight when misspelled comes from the vocabulary's own words
    near it: where those stand in clean documents too, misspellings of the
    term are other words and don't count.
    """
    least = max(2, math.ceil(0.01 * n_toxic))
    weight = _odds(F.col("toxic"), F.col("clean"), n_toxic, n_clean)
    chosen = vocabulary.filter(F.col("toxic") >= least).withColumn("weight", weight).filter(F.col("weight") >= MIN_WEIGHT)
    top = chosen.orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "word").limit(MAX_TERMS).select("word", "weight").collect()
    terms = [row["word"] for row in top]
    trie_terms = list(terms)

    @F.pandas_udf("int")
    def near_term(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = FuzzyTrie(trie_terms)
        for words in batches:
            found = map(trie.find, words)
            yield pd.Series([f[0] if f and f[1] else -1 for f in found], dtype="int32")

    near = [0.0] * len(terms)
    if terms:
        counts = vocabulary.withColumn("term", near_term("word")).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        known = {row["term"]: row["weight"] for row in counts.select("term", _odds(F.col("toxic"), F.col("clean"), n_toxic, n_clean).alias("weight")).collect()}
        unseen = math.log((n_clean + 1) / (n_toxic + 1))
        near = [known.get(i, unseen) for i in range(len(terms))]
        near = [w if w >= min(MIN_WEIGHT, unseen) else 0.0 for w in near]
    return Lexicon(terms, [row["weight"] for row in top], near)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray


def learn(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Model from rows (doc_id, text, toxic); rows without a label are left out.

    At most about ``max_labelled`` rows are used, chosen by a hash of the id.
    Half of them give a first lexicon and the other half, which that lexicon
    has not seen, the logistic model; the final lexicon comes from both.
    Without any labelled toxic document every score is near the share of toxic
    labels, zero.
    """
    known = labelled.filter("toxic IS NOT NULL")
    share = min(1.0, max_labelled / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set(WORD.findall(text.lower()))) if text else [] for text in texts])

    sample = known.filter(place < share * (1 << 20)).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))
    sizes = {(row["half"], row["toxic"] > 0): row["n"] for row in sample.groupBy("half", (F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()}
    count = lambda *test: F.count(F.when(F.expr(" AND ".join(test)), 1))
    vocabulary = (
        sample.select("half", "toxic", F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(count("toxic > 0", "half = 0").alias("toxic0"), count("toxic <= 0", "half = 0").alias("clean0"), count("toxic > 0").alias("toxic"), count("toxic <= 0").alias("clean"))
        .checkpoint()
    )
    n = lambda toxic, *halves: sum(sizes.get((half, toxic), 0) for half in halves)
    first = build_lexicon(vocabulary.select("word", F.col("toxic0").alias("toxic"), F.col("clean0").alias("clean")), n(True, 0), n(False, 0))
    seen = with_features(sample.filter("half = 1"), first).select("_finds", "toxic").toPandas()
    x = np.array(seen["_finds"].tolist(), float).reshape(-1, 4)
    weights = fit_logistic(x, (seen["toxic"].to_numpy() > 0).astype(float)) if len(x) else np.array([0.0] * 4 + [-5.0])
    return ToxicityModel(build_lexicon(vocabulary.select("word", "toxic", "clean"), n(True, 0, 1), n(False, 0, 1)), weights)


def with_features(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``_finds``, the features of every text; null counts as empty."""

    @F.pandas_udf("array<double>")
    def finds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = FuzzyTrie(lexicon.terms)
        for texts in batches:
            yield pd.Series([list(features(text or "", lexicon, trie)) for text in texts])

    return docs.withColumn("_finds", finds(F.col(text)))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add every row's toxicity, from 0 to 1, as ``out``.

    Whole texts are read; null and empty texts get the score of a text
    without any find.  All rows and other columns stay as they are.
    """
    w = model.weights.tolist()
    raw = sum((F.col("_finds")[i] * w[i] for i in range(len(w) - 1)), F.lit(w[-1]))
    return with_features(docs, model.lexicon, text).withColumn(out, 1 / (1 + F.exp(-raw))).drop("_finds")
