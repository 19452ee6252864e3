"""Quality rules on repeated text, from a suffix array over words.

The texts of an Arrow batch share one suffix array; words of different texts never
compare equal. Suffixes are ranked by prefix doubling, and only those that still
share their first words with another are ranked further. The longest common prefix
of neighbours in the array gives the maximal repeated substrings; their spans are
united per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import text_column

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
CHUNK_WORDS = 400_000


def repeated_prefixes(ids: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``shortest`` (a power of two) words occur twice, and how many
    words each of them shares with its closest neighbour in the suffix array."""
    n = len(ids)
    _, group, count = np.unique(ids, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - count)[group]  # a group's rank is where it starts in the array
    levels, active, size = [], np.arange(n), 1
    while True:
        order = np.argsort(rank[active], kind="stable")
        active = active[order]
        value = rank[active]
        same = np.concatenate(([False], value[1:] == value[:-1], [False]))
        active = active[same[:-1] | same[1:]]
        levels.append((size, rank.copy()))
        if size == shortest:
            candidates = active
        if not len(active):
            break
        follow = np.where(active + size < n, rank[np.minimum(active + size, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[active]))
        active, follow = active[order], follow[order]
        old = rank[active]
        fresh = np.concatenate(([True], old[1:] != old[:-1]))
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(active)), 0))
        apart = fresh | np.concatenate(([True], follow[1:] != follow[:-1]))
        part = np.maximum.accumulate(np.where(apart, np.arange(len(active)), 0))
        rank[active] = old + part - start
        size *= 2
    if size < shortest:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    suffixes = candidates[np.argsort(rank[candidates], kind="stable")]
    if not len(suffixes):
        return suffixes, suffixes
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for size, ranks in reversed(levels):
        padded = np.append(ranks, -1)
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        common += size * ((padded[a] == padded[b]) & (a != b))
    longest = np.maximum(np.append(common, 0), np.append(0, common))
    return suffixes, longest


def _repeats(texts: list[list[bytes]], shortest: int, long: int) -> Iterator[tuple[int, int, int]]:
    """Per text: words in repeats of ``shortest`` and of ``long`` words or more, longest repeat."""
    lengths = np.array([len(t) for t in texts], np.int64)
    total = int(lengths.sum())
    if not total:
        return iter([(0, 0, 0)] * len(texts))
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), np.int64, total)
    owner = np.repeat(np.arange(len(texts)), lengths)
    at, size = repeated_prefixes(owner * len(known) + words, shortest)
    out = []
    for least in (shortest, long):
        edge = np.zeros(total + 1, np.int64)
        np.add.at(edge, at[size >= least], 1)
        np.add.at(edge, (at + size)[size >= least], -1)
        out.append(np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=len(texts)).tolist())
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, owner[at], size)
    return zip(*out, top.tolist())


def text_statistics(texts: pd.Series, shortest: int = 8, long: int = 16) -> Iterator[tuple]:
    """The columns of ``STATISTICS`` for every text."""
    rows, words, filled = [], [], 0

    def flush():
        return [row[:4] + found for row, found in zip(rows, _repeats(words, shortest, long))]

    for text in texts:
        raw = text.encode("utf-8", "replace")
        lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]
        own = raw.split()
        rows.append((len(own), len(raw.translate(None, SPACE + CONTINUATION)),
                     len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
        words.append(own)
        filled += len(own)
        if filled >= CHUNK_WORDS:
            yield from flush()
            rows, words, filled = [], [], 0
    yield from flush()


STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, n_long_repeat_words long, longest_repeat long")


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_words: int = 20, max_repeated: float = 0.3,
                     max_long_repeated: float = 0.2, max_repeat: int = 100) -> DataFrame:
    """Statistics and verdict for every text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of them
    in 8-word windows found twice. ``kept`` also needs at most ``max_long_repeated`` of the
    words in repeats of 16 words or more and no repeat longer than ``max_repeat`` words.
    Null and empty texts have no words and fail; repeated rows are judged alike; an empty
    table gives no rows; other columns are ignored.
    """
    stats = docs.select(F.col(id_col), text_column(lambda: text_statistics, STATISTICS, text_col)
                        .alias("_s")).select(id_col, "_s.*")
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * max_repeated))
    kept = ~failed & (F.col("n_long_repeat_words") <= F.col("n_words") * max_long_repeated) & (
        F.col("longest_repeat") <= max_repeat)
    return stats.withColumns({"base_failed": failed, "kept": kept})
