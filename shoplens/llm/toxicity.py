"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words. Words that begin alike and whose beginning
points to toxic examples are one dimension, which also catches inflected and made-up forms;
every other word has its own, with a tenth of the weight, as it says little about toxicity.

The exact nearest examples by cosine come from an inverted index of all examples. They vote
by their cosines and are returned as evidence.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.decontaminate import normal_words
from shoplens.llm.labelled import training_sample
from shoplens.llm.udf import each, text_column
from shoplens.session import ensure_checkpoint_dir

BEGINNINGS = range(3, 9)  # characters; whole words count too
GROUP = 64  # examples whose best cosine is taken first
TEXTS = 100  # searched together
OFTEN = 0.1  # words in more of the examples are kept as a matrix instead of lists
UNSEEN = -1  # the dimension of words that no example has; its weight is the last one
ORDINARY_WEIGHT = 0.1
DOUBT = 0.5  # the vote of a text's background: that of an example with this cosine
STEPS = 1_000_000  # cosines are compared in steps of a millionth


def word_counts(text: str) -> Counter:
    """How often each word occurs in ``text``."""
    return Counter(b" ".join(normal_words(text)).decode("utf-8").split())


def beginnings(words: Counter) -> set[str]:
    """Every beginning of every word, and the words."""
    return {word[:size] for word in words for size in BEGINNINGS} | set(words)


class Vocabulary:
    """Numbers the telling beginnings of words, and then all ``words`` without one."""

    def __init__(self, telling: list[str], words: Iterable[str] = ()):
        self.telling = {term: at for at, term in enumerate(telling)}
        self.short = {t[:BEGINNINGS[0]] for t in telling}
        self.words = {word: at for at, word in enumerate(words, len(telling))}

    def beginning(self, word: str) -> int:
        """The number of the shortest telling beginning of ``word``."""
        if word[:BEGINNINGS[0]] in self.short:
            for size in (*BEGINNINGS, len(word)):
                if word[:size] in self.telling:
                    return self.telling[word[:size]]
        return UNSEEN

    def vector(self, text: str) -> dict[int, float]:
        """Word count per term; for unseen words, the length of the vector of their counts."""
        counts: dict[int, float] = {}
        unseen = 0
        for word, n in word_counts(text).items():
            if (at := self.words.get(word)) is not None:
                counts[at] = n
            elif (at := self.beginning(word)) != UNSEEN:
                counts[at] = counts.get(at, 0) + n
            else:
                unseen += n * n
        return counts | ({UNSEEN: math.sqrt(unseen)} if unseen else {})


class NearestExamples:
    """Inverted index of labelled TF-IDF vectors.

    It goes to every executor, so it holds word counts in the smallest type that fits them;
    weights are worked out from them in the search.
    """

    def __init__(self, terms: list[str], idf: list[float], examples: Iterable[tuple[int, int, dict]],
                 background: float, nearest: int = 15, words: str = ""):
        self.terms, self.words, self.idf = terms, words, np.array(idf)
        self.background, self.nearest = background, nearest
        self.ids: list = []
        labels, lengths, sizes, found, counted = array("d"), array("d"), array("i"), array("i"), array("i")
        for name, label, counts in examples:
            _, weight = self._weighted(counts)
            self.ids.append(name)
            labels.append(label)
            lengths.append(math.sqrt(weight @ weight) or 1.0)
            sizes.append(len(counts))
            found.extend(counts)
            counted.extend(counts.values())
        self.size, self.labels = len(self.ids), np.array(labels)
        self.scale = (1 / np.array(lengths)).astype(np.float32)
        term, count = np.asarray(found), np.asarray(counted)
        order = np.argsort(term, kind="stable")
        self.at = np.repeat(np.arange(self.size, dtype=np.min_scalar_type(self.size)), sizes)[order]
        self.count = count.astype(np.min_scalar_type(count.max(initial=0)))[order]
        self.cuts = np.searchsorted(term[order], np.arange(len(idf) + 1, dtype=term.dtype)).astype(np.int32)

    @cached_property
    def often(self) -> tuple[np.ndarray, np.ndarray]:
        """The column of every term in many examples, else -1, and their counts as a matrix."""
        terms = np.flatnonzero(np.diff(self.cuts) > OFTEN * self.size)
        column = np.full(len(self.idf), -1)
        column[terms] = np.arange(len(terms))
        matrix = np.zeros((len(terms), self.size), np.float32)
        for row, term in zip(matrix, terms):
            part = slice(self.cuts[term], self.cuts[term + 1])
            row[self.at[part]] = self.count[part]
        return column, matrix

    def _weighted(self, counts: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of the TF-IDF vector."""
        at = np.fromiter(counts, np.int64, len(counts))
        return at, np.fromiter(counts.values(), float, len(counts)) * self.idf[at]

    def _unit(self, counts: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of the unit TF-IDF vector, without unseen words."""
        at, weight = self._weighted(counts)
        weight /= math.sqrt(weight @ weight) or 1.0
        return at[at != UNSEEN], weight[at != UNSEEN]

    def weights(self, counts: dict[int, float]) -> dict[int, float]:
        """Unit TF-IDF vector."""
        return dict(zip(*(part.tolist() for part in self._unit(counts))))

    def search(self, counts: dict[int, float]) -> list[tuple[float, int]]:
        """The nearest examples as (cosine, place), best first; the earlier one on ties."""
        return self.search_all([counts])[0]

    def search_all(self, texts: list[dict[int, float]]) -> list[list[tuple[float, int]]]:
        """``search`` for many texts."""
        if not self.size:
            return [[] for _ in texts]
        columns, matrix = self.often
        cosines = np.zeros((len(texts), GROUP * max(self.nearest, -(-self.size // GROUP))), np.float32)
        common = np.zeros((len(texts), len(matrix)), np.float32)
        for row, counts in enumerate(texts):
            terms, weight = self._unit(counts)
            weight *= self.idf[terms]
            column = columns[terms]
            common[row, column[column >= 0]] = weight[column >= 0]
            terms, weight = terms[column < 0], weight[column < 0]
            starts, ends = self.cuts[terms], self.cuts[terms + 1]
            parts = [slice(*c) for c in zip(starts.tolist(), ends.tolist())]
            if parts:
                own = np.repeat(weight, ends - starts)
                own *= np.concatenate([self.count[p] for p in parts])
                cosines[row, :self.size] = np.bincount(np.concatenate([self.at[p] for p in parts]), own, self.size)
        cosines[:, :self.size] += common @ matrix
        cosines[:, :self.size] *= self.scale
        # The best of as many groups as matches are wanted: no match is below the least of them.
        best = cosines.reshape(len(texts), -1, GROUP).max(axis=2)
        least = np.partition(best, -self.nearest, axis=1)[:, -self.nearest]
        return [self._best(*found) for found in zip(cosines, np.maximum(least - 1 / STEPS, 0.1 / STEPS))]

    def _best(self, cosines: np.ndarray, least: float) -> list[tuple[float, int]]:
        """The nearest of the examples with a cosine of ``least`` or more."""
        places = np.flatnonzero(cosines >= least)
        steps = np.rint(cosines[places] * STEPS)
        order = np.argsort(-steps, kind="stable")[:self.nearest]
        return [(step / STEPS, at) for step, at in zip(steps[order].tolist(), places[order].tolist()) if step]

    def scorer(self) -> Callable[[pd.Series], Iterator[tuple[float, list]]]:
        """Function from texts to their scores from 0 to 1 and the ids of their nearest examples."""
        vocabulary = Vocabulary(self.terms, self.words.split())

        def score(texts: pd.Series) -> Iterator[tuple[float, list]]:
            for start in range(0, len(texts), TEXTS):
                for found in self.search_all([vocabulary.vector(t) for t in texts[start:start + TEXTS]]):
                    votes = sum(cosine * self.labels[at] for cosine, at in found) + DOUBT * self.background
                    yield float(votes / (sum(cosine for cosine, _ in found) + DOUBT)), [self.ids[at] for _, at in found[:3]]

        return score


def _count_beginnings(batches):
    for batch in batches:
        found = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            found[label].update(beginnings(word_counts(text)))
        terms = list(found[0] | found[1])
        yield pd.DataFrame({"term": terms, "clean": [found[0][t] for t in terms], "toxic": [found[1][t] for t in terms]})


def _distinct_words(batches):
    for batch in batches:
        yield pd.DataFrame({"word": list(set().union(*map(word_counts, batch["text"])))})


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                 max_labelled: int, least: int = 3, purity: float = 0.96, nearest: int = 5) -> NearestExamples:
    """Index of at most ``max_labelled`` examples, each with all its words.

    A telling beginning stands in ``least`` different toxic texts, so that copies of one text
    make none but a small language or topic does, and toxic ones are a ``purity`` share of
    its examples, both classes weighted alike. Document frequencies are counted over all of
    ``docs``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = training_sample(docs, labels, label_col, max_labelled, id_col, text_col)
    sample = sample.withColumn("label", (F.col("label") > 0).cast("int")).checkpoint()
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return NearestExamples([], [1.0], [], 0.0)
    counted = sample.select("text", "label").distinct().mapInPandas(
        _count_beginnings, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / n_toxic
    telling = counted.where((F.col("toxic") >= least) & (
        share >= purity * (share + (F.col("clean") + 1) / max(1, n_clean))))
    known = {r["term"] for r in telling.select("term").collect()}  # bounded by the examples
    terms = sorted(t for t in known if not any(t[:size] in known for size in BEGINNINGS if size < len(t)))
    # So are their words, which are kept as one string: a list of them takes ten times the memory.
    seen = sample.select("text").mapInPandas(_distinct_words, "word string").distinct().toArrow()["word"]
    found = Vocabulary(terms)
    words = " ".join(sorted(w for w in seen.to_pylist() if found.beginning(w) == UNSEEN))
    del seen
    shared = docs.sparkSession.sparkContext.broadcast((terms, words))
    size = len(terms) + len(words.split())

    def vocabulary():
        telling, others = shared.value
        return Vocabulary(telling, others.split())

    def count_documents(batches):
        numbers, n = vocabulary(), np.zeros(size + 1, np.int64)  # unseen words come last
        for batch in batches:
            for text in batch["text"]:
                n[list(numbers.vector(text))] += 1
        yield pd.DataFrame({"t": np.flatnonzero(n[:size]), "n": n[:size][n[:size] > 0]})

    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    counts = texts.mapInPandas(count_documents, "t int, n long").groupBy("t").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(size + 1)
    frequency[counts["t"].to_numpy()] = counts["n"].to_numpy()
    idf = np.log((1 + docs.count()) / (1 + frequency)) + 1
    idf[len(terms):] *= ORDINARY_WEIGHT

    def vectors():
        numbers = vocabulary()
        return each(lambda text: (list(v := numbers.vector(text)), list(v.values())))

    vector = text_column(vectors, "terms array<int>, counts array<int>", "text")
    rows = sample.select("id", "label", vector.alias("v")).select(
        "id", "label", "v.*", (~F.exists("v.terms", lambda t: t < len(terms))).alias("plain")).orderBy(
        "id", "label", F.xxhash64("terms", "counts")).toArrow()
    shared.destroy()
    plain = rows["label"].to_numpy()[rows["plain"].to_numpy()]  # without telling words
    examples = ((name.as_py(), label.as_py(), dict(zip(own.values.to_numpy().tolist(), counts.values.to_numpy().tolist())))
                for name, label, own, counts in zip(*(rows[c] for c in ("id", "label", "terms", "counts"))))
    return NearestExamples(terms, idf, examples, float(plain.sum() / max(1, len(plain))), nearest, words)


def score_toxicity(docs: DataFrame, labels: DataFrame, name: str = "toxicity", id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", max_labelled: int = 20_000) -> DataFrame:
    """Add struct ``name`` (score, evidence) to every row of ``docs``.

    ``evidence`` lists the ids of the nearest examples. The less a text is like any example,
    the nearer its score is to the share of toxic ones among examples without telling words;
    a null or empty text gets that share. Without toxic examples every score is 0. Ids may
    have any type. Repeated rows score alike; an empty table gives no rows; other columns
    stay, but one called ``name`` is replaced.
    """
    index = fit_examples(docs, labels, id_col, text_col, label_col, max_labelled)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    ids = docs.schema[id_col].dataType.simpleString()
    return docs.withColumn(name, text_column(lambda: shared.value.scorer(), f"score double, evidence array<{ids}>", text_col))
