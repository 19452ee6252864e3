"""Find stretches of text that repeat with a fixed period, and collapse them.

The words of many texts form one array in which words of different texts never compare
equal. Periods up to ``SHORT`` words are found by comparing the array with itself that many
words on. For longer ones, each scale covers the periods from k/2 to k: inside a run, the
k words from each position on are all different within one period and return one period
later, so the smallest hash in a window of k/2 positions returns there too. Neighbouring
equal minima give the period, and comparing words from there gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import text_column

SHORT = 16
REPEATS = 4
LEAST_WORDS = 6
CHUNK_WORDS = 400_000
NOTHING = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, equal for equal ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row; windows may reach beyond the end."""
    n = len(values)
    blocks = np.full((n // width + 2, width), NOTHING)
    blocks.ravel()[:n] = values
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:n + width - 1])


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some window."""
    least = np.concatenate((np.zeros(width - 1, np.uint64), window_minima(values, width)))
    return np.flatnonzero(~window_minima(~least, width)[:len(values)] == values)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from the start."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        differ = a[done:min(n, done + step)] != b[done:min(n, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return n


def _short_runs(ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(ids) - 1) + 1):
        same = np.concatenate(([False], ids[period:] == ids[:-period], [False]))
        first, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - first + period >= max(LEAST_WORDS, REPEATS * period)
        yield from zip(first[long].tolist(), (end + period)[long].tolist(), [period] * int(long.sum()))


def _long_runs(ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    size, grams, place = 1, _mixed(ids.astype(np.uint64)), np.arange(len(ids))
    room = np.repeat(lengths, lengths)
    while True:
        grams = _mixed(grams * np.uint64(3) + np.roll(grams, -size))
        size *= 2
        if size <= SHORT:
            continue
        fits = room >= REPEATS * (size // 2 + 1)  # texts too short for these periods leave
        if not fits.any():
            return
        ids, grams, place, room = ids[fits], grams[fits], place[fits], room[fits]
        at = minimizers(grams, size // 2)
        at = at[np.argsort(grams[at], kind="stable")]
        lag = np.diff(at)
        pairs = (grams[at[1:]] == grams[at[:-1]]) & (lag > size // 2) & (lag <= size)
        reached: dict[int, int] = {}  # by period: where its last run ends
        for start, period in sorted(zip(at[:-1][pairs].tolist(), lag[pairs].tolist())):
            if start < reached.get(period, 0):
                continue
            end = start + period + _agreeing(ids[start:], ids[start + period:])
            first = start - _agreeing(ids[:start][::-1], ids[:start + period][::-1])
            reached[period] = end - period
            if end - first >= REPEATS * period:
                yield int(place[first]), int(place[first]) + end - first, period


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Per text its runs (start, length, period) in order: stretches of words with that
    smallest period, at least four periods and six words long, that can't be extended."""
    lengths = np.array([len(t) for t in texts], np.int64)
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for t in texts for w in t), np.int64, lengths.sum())
    owner = np.repeat(np.arange(len(texts)), lengths)
    ids = owner * len(known) + words
    found: dict[tuple[int, int], int] = {}
    if len(ids):
        for run in (_short_runs(ids), _long_runs(ids, lengths)):
            for first, end, period in run:  # a multiple of a run's period finds it again
                found[first, end] = min(period, found.get((first, end), period))
    offsets = np.cumsum(lengths) - lengths
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (first, end), period in found.items():
        text = int(owner[first])
        out[text].append((first - int(offsets[text]), end - first, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words, one space apart, with only the first period of each run."""
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")


def runs_of_texts(texts: pd.Series) -> Iterator[tuple[list[dict], str]]:
    """Runs and collapsed text of every text."""
    held, filled = [], 0

    def flush():
        for words, runs in zip(held, find_runs(held)):
            yield [dict(zip(("start", "length", "period"), r)) for r in runs], collapse(words, runs)

    for text in texts:
        held.append(text.encode("utf-8", "replace").split())
        filled += len(held[-1])
        if filled >= CHUNK_WORDS:
            yield from flush()
            held, filled = [], 0
    yield from flush()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's periodic runs, and its words with each run cut to one period.

    Returns (``id_col``, runs, collapsed); positions count words between ASCII white space
    from 0. Null and empty texts have no words; repeated rows are treated alike; an empty
    table gives no rows; other columns are ignored.
    """
    found = text_column(lambda: runs_of_texts,
                        "runs array<struct<start:long,length:long,period:long>>, collapsed string", text_col)
    return docs.select(F.col(id_col), found.alias("_r")).select(id_col, "_r.*")
