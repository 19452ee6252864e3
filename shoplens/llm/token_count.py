"""Token counts of a sentencepiece BPE model by merging arrays.

Texts are cut into pre-tokens, a run of spaces with the word behind it, and these again
between characters that stand side by side in no piece, so no merge crosses a cut. That
keeps the parts short in scripts without spaces as well. The parts of a batch lie in one
ragged array of symbols. In each turn every part merges its best pair, the one whose
joined piece has the highest score (leftmost on ties), until none can merge. What is left
are its tokens; a character that is no piece counts as its bytes.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import text_column

MARK = "▁"  # stands for a space in pieces
LONG = 200  # symbols; one merge a turn would take too many turns for longer parts, such as rows of dashes
REMEMBERED = 500_000  # pre-tokens
REMEMBERED_CHARS = 40  # longer pre-tokens seldom return
CHUNK_CHARS = 1_000_000
_PRE_TOKEN = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)


class PieceMerger:
    """Merge tables of a sentencepiece BPE model, and counts of recent pre-tokens."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [i for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        names = [model.id_to_piece(i) for i in pieces]
        scores = np.array([model.get_score(i) for i in pieces])
        order = np.unique(-scores, return_inverse=True)[1]
        self.symbols = {name: at for at, name in enumerate(names)}
        self.real = len(names)
        pairs = []
        for at, name in enumerate(names):
            for cut in range(1, len(name)):
                left, right = self._symbol(name[:cut]), self._symbol(name[cut:])
                pairs.append((left << 32 | right, int(order[at]), at))
        pairs.sort()
        self.pairs = np.array([p[0] for p in pairs] or [-1], np.int64)
        self.ranks = np.array([p[1] for p in pairs] or [0], np.int64)
        self.joined = np.array([p[2] for p in pairs] or [0], np.int64)
        self.merges = {p[0]: p[1:] for p in pairs}
        self.beside = np.unique(np.concatenate([self._neighbours(_codes(name)) for name in names]))
        self.counts: dict[str, int] = {}

    def _symbol(self, text: str) -> int:
        return self.symbols.setdefault(text, len(self.symbols))

    @staticmethod
    def _neighbours(codes: np.ndarray) -> np.ndarray:
        return codes[:-1] << 32 | codes[1:]

    def count_batch(self, texts: pd.Series) -> list[tuple[int, int]]:
        """(UTF-8 bytes, tokens) of every text."""
        if len(self.counts) > REMEMBERED:
            self.counts = {}
        split = [_PRE_TOKEN.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = list({p for parts in split for p in parts if p not in self.counts})
        ends = np.cumsum([len(p) for p in new])
        first = 0
        while first < len(new):
            last = 1 + int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_CHARS))
            self.counts.update(zip(new[first:last], self.count(new[first:last])))
            first = last
        get = self.counts.__getitem__
        out = [(len(t.encode("utf-8", "replace")), sum(map(get, parts))) for t, parts in zip(texts, split)]
        for part in new:
            if len(part) > REMEMBERED_CHARS:
                del self.counts[part]
        return out

    def count(self, tokens: list[str]) -> list[int]:
        """Number of tokens of every pre-token, none of them empty."""
        text = "".join(tokens)
        codes = _codes(text)
        starts = np.cumsum([0] + [len(t) for t in tokens[:-1]])
        cut = np.append(True, ~np.isin(self._neighbours(codes), self.beside))
        cut[starts] = True
        parts = np.flatnonzero(cut)
        sizes = np.diff(np.append(parts, len(text)))
        counts = np.zeros(len(parts), np.int64)
        for i in np.flatnonzero(sizes > LONG).tolist():
            counts[i] = self._count_long(text[parts[i]:parts[i] + sizes[i]])
        self._merge(text, np.repeat(np.arange(len(parts)), sizes), np.repeat(sizes <= LONG, sizes), counts)
        return np.add.reduceat(counts, np.searchsorted(parts, starts)).tolist()

    def _merge(self, text: str, owner: np.ndarray, chosen: np.ndarray, out: np.ndarray) -> None:
        """Add the tokens of the ``chosen`` characters to the counts ``out`` of their parts."""
        table = {c: self.symbols.get(c, -1) for c in set(text)}
        symbol = np.fromiter(map(table.__getitem__, text), np.int64, len(text))
        size = np.ones(len(text), np.int64)
        missing = np.flatnonzero((symbol < 0) | (symbol >= self.real))
        size[missing] = [len(text[i].encode("utf-8", "replace")) for i in missing]
        symbol, size, owner = symbol[chosen], size[chosen], owner[chosen]
        while len(symbol) > 1:
            key = np.where((owner[1:] == owner[:-1]) & (symbol[1:] >= 0) & (symbol[:-1] >= 0),
                           symbol[:-1] << 32 | np.maximum(symbol[1:], 0), -2)
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            can = np.flatnonzero(self.pairs[at] == key)
            if not len(can):
                break
            first = np.flatnonzero(np.append(True, owner[can[1:]] != owner[can[:-1]]))
            order = self.ranks[at[can]] * len(symbol) + can  # rank, then leftmost
            best = np.minimum.reduceat(order, first) % len(symbol)
            symbol[best], size[best] = self.joined[at[best]], 1
            stay = np.ones(len(symbol), bool)
            stay[best + 1] = False
            moving = np.zeros(len(out), bool)
            moving[owner[best]] = True  # a part without a merge is finished
            done = stay & ~moving[owner]
            np.add.at(out, owner[done], size[done])
            stay &= moving[owner]
            symbol, size, owner = symbol[stay], size[stay], owner[stay]
        np.add.at(out, owner, size)

    def _count_long(self, token: str) -> int:
        """The same merges for one long part, best pair first from a heap."""
        symbol = [self.symbols.get(c, -1) for c in token]
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < len(token) and symbol[a] >= 0 and symbol[b] >= 0:
                if found := self.merges.get(symbol[a] << 32 | symbol[b]):
                    heapq.heappush(heap, (found[0], a, symbol[a] << 32 | symbol[b], found[1]))

        for a in range(len(token)):
            offer(a)
        gone = [False] * len(token)
        while heap:
            _, a, pair, joined = heapq.heappop(heap)
            b = after[a]
            if gone[a] or b >= len(token) or symbol[a] << 32 | symbol[b] != pair:
                continue
            symbol[a], gone[b], after[a] = joined, True, after[b]
            if after[b] < len(token):
                before[after[b]] = a
            offer(before[a])
            offer(a)
        return sum(1 if 0 <= s < self.real else len(c.encode("utf-8", "replace"))
                   for s, c, g in zip(symbol, token, gone) if not g)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """(``id_col``, n_bytes, n_tokens, over_limit) for every row.

    ``model_file`` is read where the job starts and sent to the tasks. Null and empty texts
    have no tokens. Repeated rows are counted each; an empty table gives no rows; other
    columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]
    counts = text_column(lambda: PieceMerger(SparkFiles.get(name)).count_batch,
                         "n_bytes long, n_tokens long", text_col)
    return docs.select(F.col(id_col), counts.alias("_c")).select(id_col, "_c.*").withColumn(
        "over_limit", F.col("n_tokens") > limit)
