"""Find and remove benchmark text in documents with a generalised suffix automaton.

The words of benchmark items form one automaton. A document's words stream through it;
after each word it knows the longest run of words up to there that occurs in any item.
Runs of at least ``window`` words are hits, and so is a whole item that is shorter. The
automaton's states tell which items a run comes from. Words that occur in no item end
every run, so only stretches of known words that are long enough enter the automaton.

Items are cut into overlapping pieces and dealt into shards of bounded size. The driver
passes on one shard of text at a time, and the tasks build its automaton. The shards'
findings are united per text, so a benchmark of any size works; every shard after the
first reads the documents once more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import each, text_column

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_BYTES = 2_000_000  # an automaton of about 0.4 GB
PIECE_WORDS = 50_000
_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))


def normal_words(text: str) -> list[bytes]:
    """Words of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_KEEP).split()


class BenchmarkIndex:
    """Suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int = 10):
        self.window, self.words = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        texts = []
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in normal_words(text)]
            texts.append((item, ids))
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.shortest = min([window] + [len(ids) for _, ids in texts if ids])
        self._name_items(texts)

    def _name_items(self, texts: list[tuple[str, list[int]]]) -> None:
        """Note the items of every state that stands for a window.

        ``holder`` leads from any state to that of its last ``window`` words, or else to that
        of the longest whole item it ends with, or to 0.
        """
        self.items: dict[int, list[str]] = {}
        ends = {self._walk(ids) for _, ids in texts if 0 < len(ids) < self.window}
        self.holder = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.link[state]
            own = state in ends or self.length[above] < self.window <= self.length[state]
            self.holder[state] = state if own else self.holder[above]
        for item, ids in texts:
            state = 0
            for at, word in enumerate(ids, 1):
                state = self.next[state][word]
                if at >= min(self.window, len(ids)):
                    names = self.items.setdefault(self.holder[state], [])
                    if not names or names[-1] != item:
                        names.append(item)

    def _walk(self, ids: list[int]) -> int:
        state = 0
        for word in ids:
            state = self.next[state][word]
        return state

    def _state(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(0 if copied is None else self.link[copied])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the strings that ``state`` followed by ``word`` stands for."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, target)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._split(state, word, self.next[state][word])
        return new

    def find(self, text: str) -> tuple[int, list[list[int]], list[str]]:
        """Number of words, hit spans [first word, end) and the items found in ``text``."""
        words = normal_words(text)
        known = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known != 0, [0]))))
        spans: list[list[int]] = []
        items: set[str] = set()
        for first, end in edges.reshape(-1, 2).tolist():
            if end - first >= self.shortest:
                self._stream(known[first:end].tolist(), first, spans, items)
        return len(words), spans, sorted(items)

    def _stream(self, ids: list[int], offset: int, spans: list, items: set[str]) -> None:
        state = run = 0
        for at, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if word in self.next[state]:
                state, run = self.next[state][word], run + 1
            if run < self.shortest:
                continue
            # A run shorter than its state's words ends with the words of the linked state.
            whole = run >= min(self.length[state], self.window)
            holder = self.holder[state if whole else self.link[state]]
            if holder:
                first = offset + at + 1 - (run if run >= self.window else self.length[holder])
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, offset + at + 1])
            while holder:
                items.update(self.items[holder])
                holder = self.holder[self.link[holder]]


def pieces(text: str, window: int) -> tuple[list[str]]:
    """The words of ``text`` in pieces that together hold every window."""
    words = normal_words(text)
    return ([b" ".join(words[at:at + PIECE_WORDS + window - 1]).decode()
             for at in range(0, max(len(words) - window + 1, min(len(words), 1)), PIECE_WORDS)],)


def _shards(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark pieces in groups of about ``SHARD_BYTES`` bytes, one group at a time."""
    cut = text_column(lambda: each(lambda text: pieces(text, window)), "pieces array<string>", text_col)
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), cut.alias("p"))
    shard, filled = [], 0
    for item, text in rows.select(rows[0], F.explode("p.pieces")).toLocalIterator():
        shard.append((item, text))
        filled += len(text.encode())
        if filled >= SHARD_BYTES:
            yield shard
            shard, filled = [], 0
    if shard:
        yield shard


@lru_cache(maxsize=1)
def _index(shard: Broadcast, window: int) -> BenchmarkIndex:
    """The automaton of a shard, kept for the next task of the same Python worker."""
    return BenchmarkIndex(shard.value, window)


FOUND = "n_words long, spans array<array<int>>, items array<string>"


def _found(spark, shard: list[tuple[str, str]], window: int, text_col: str) -> Column:
    shared = spark.sparkContext.broadcast(shard)
    return text_column(lambda: each(_index(shared, window).find), FOUND, text_col)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str = "_found",
                        text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                        window: int = 10) -> DataFrame:
    """Add struct ``name`` (n_words, spans, items) to every row of ``docs``.

    ``spans`` holds word ranges [first, end) covered by benchmark text and ``items`` the
    ids of the items they come from. Null and empty texts have no words and no hits; so do
    all texts when the benchmark is empty. Items with null ids count as the empty id.
    Repeated rows are judged alike, an empty ``docs`` gives no rows, and all its columns stay
    but one called ``name``, which is replaced.
    """
    spark = docs.sparkSession
    shards = _shards(benchmark, item_id, item_text, window)
    first = docs.withColumn(name, _found(spark, next(shards, []), window, text_col))
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256)
    more = None
    for shard in shards:
        part = docs.select(digest.alias("_digest"), _found(spark, shard, window, text_col).alias("r"))
        part = part.where(F.size("r.items") > 0).groupBy("_digest").agg(F.first("r").alias("r"))
        more = part if more is None else more.unionByName(part)
    if more is None:
        return first
    more = more.groupBy("_digest").agg(F.flatten(F.collect_list("r.spans")).alias("_spans"),
                                       F.flatten(F.collect_list("r.items")).alias("_items"))
    none = F.array().cast("array<array<int>>")
    joined = first.withColumn("_key", digest).join(more, F.col("_key") == F.col("_digest"), "left")
    ordered = F.array_sort(F.concat(f"{name}.spans", F.coalesce("_spans", none)))
    united = F.aggregate(ordered, none, lambda out, s: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1)[1] >= s[0]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.array(
            F.element_at(out, -1)[0], F.greatest(F.element_at(out, -1)[1], s[1]))))
    ).otherwise(F.concat(out, F.array(s))))
    items = F.array_sort(F.array_distinct(F.concat(
        f"{name}.items", F.coalesce("_items", F.array().cast("array<string>")))))
    return joined.withColumn(name, F.struct(
        F.col(f"{name}.n_words").alias("n_words"), united.alias("spans"),
        items.alias("items"))).drop("_key", "_digest", "_spans", "_items")


def hit_words(name: str = "_found") -> Column:
    """Number of words inside the spans."""
    return F.aggregate(f"{name}.spans", F.lit(0).cast("long"), lambda n, s: n + (s[1] - s[0]))


def cut_spans(text: str, spans: list) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    if text is None or len(spans) == 0:
        return text
    at = [m.span() for m in WORD.finditer(text)]
    out, last = [], 0
    for first, end in spans:
        out.append(text[last:at[first][0]])
        last = at[end - 1][1]
    return "".join(out) + text[last:]


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                          max_covered: float = 0.5, window: int = 10) -> DataFrame:
    """Cut benchmark passages out of ``text_col`` and drop rows mostly made of them.

    A row goes when more than ``max_covered`` of its words are hits. Other rows, also
    those with null or empty texts, stay; texts without hits are unchanged. Repeated rows
    are treated alike, an empty table gives no rows, and all columns stay.
    """
    name = "_found"
    while name in docs.columns:
        name = f"_{name}"
    found = with_benchmark_hits(docs, benchmark, name, text_col, window=window)
    cut = text_column(lambda: lambda texts, spans: ((cut_spans(t, s),) for t, s in zip(texts, spans)),
                      "text string", text_col, F.col(f"{name}.spans"))
    kept = found.where(hit_words(name) <= F.lit(max_covered) * F.col(f"{name}.n_words"))
    return kept.withColumn(text_col, F.when(F.size(f"{name}.items") > 0, cut["text"])
                           .otherwise(F.col(text_col))).drop(name)
