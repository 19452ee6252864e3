"""Plain Python versions of text operators, written for clarity and not for speed."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def without_shared_lines(docs: list[tuple], min_chars: int = 40, min_docs: int = 5) -> list[tuple]:
    """(id, lines before, text after) of every (id, text)."""
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run (start, length, period), by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def best_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits of (role initial, fault) turns, by searching all edit strings in order."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        state = cost, edits, at, last = heapq.heappop(queue)
        if state in seen:
            continue
        seen.add(state)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        ways = [(2, "I", at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            ways.append((3, "D", at + 1, None))
            if fault != "x":
                late = int(fault == "t")
                ways += [(2 + late, "R", at + 1, r) for r in "ua"] + [(late, "K", at + 1, initial)]
        for price, letter, to, role in ways:
            if role is None or role in NEXT[last]:
                heapq.heappush(queue, (cost + price, edits + letter, to, last if role is None else role))


def repaired(turns: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, edits and repaired turns of one
    conversation's (turn, role, text) rows."""
    turns = [(n, " " if r is None else r, " " if x is None else x) for n, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    numbers = {t[0] for t in turns if t[0] is not None}
    counts, seen, marks = Counter(), set(), []
    for _, role, text in turns:
        ink = WORD.findall(text)
        fault = ("blank" if not ink else "duplicate" if (role, text) in seen
                 else "truncated" if ink[-1][-1] not in ".!?" else "")
        seen.add((role, text))
        counts[fault] += 1
        marks.append((role[:1] or "-", "x" if fault in ("blank", "duplicate") else fault[:1]))
    cost, edits = best_edits(marks)
    out, at, last = [], 0, ""
    for edit in edits:
        if edit != "D":
            due = "assistant" if last == "u" else "user"
            out.append((turns[at][1] if edit == "K" else due, "" if edit == "I" else turns[at][2]))
            last = out[-1][0][0]
        at += edit != "I"
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"],
            counts["duplicate"], counts["truncated"],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:])), cost, edits, out)
