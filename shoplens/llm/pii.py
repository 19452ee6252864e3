"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over the text finds anchors: at-signs, plus signs, digits,
``://`` and words that announce an account or a secret. At each anchor a small parser
expands to the left and right, checks the value and reports its boundaries.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import each, text_column

KINDS = ("email", "ip", "card", "phone", "account", "secret", "url")
BASE_KINDS = KINDS[:4]
CUES = {"account": ("account", "acct", "iban", "username", "user id", "ssn"),
        "secret": ("password", "passwd", "pwd", "api_key", "api-key", "apikey", "secret", "token")}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = re.compile(r"[ \t]*(?:number|no\.?)?[ \t]*[:=#][ \t]*[\"']?([^\s\"',;<>]{4,})")
_URL_REST = re.compile(r"[^\s\"'<>]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for at, c in enumerate(reversed(digits)):
        value = int(c) * (1 + at % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def anchors() -> ahocorasick.Automaton:
    """Automaton from anchor to (kind, length); words also as Word and WORD."""
    machine = ahocorasick.Automaton()
    for c in "0123456789":
        machine.add_word(c, ("digit", 1))
    machine.add_word("@", ("email", 1))
    machine.add_word("+", ("phone", 1))
    machine.add_word("://", ("url", 3))
    for kind, words in CUES.items():
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                machine.add_word(form, (kind, len(form)))
    machine.make_automaton()
    return machine


def find_spans(text: str, machine: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind as in ``KINDS``, then start.

    Spans of one kind don't overlap. End is exclusive; both count code points.
    """
    free = dict.fromkeys(KINDS, 0)  # up to where each kind's last match reached
    found = {kind: [] for kind in KINDS}
    digit_end = -1
    for last, (anchor, length) in machine.iter(text):
        at = last - length + 1
        if anchor == "digit":
            new_run, digit_end = digit_end != at, at + 1
            for kind, pattern in (("ip", _IP), ("card", _CARD)):
                if (new_run or free[kind] == at) and at >= free[kind] and (m := pattern.match(text, at)):
                    free[kind] = m.end()
                    digits = _digits(m[0])
                    if (all(len(v := p.lstrip("0")) < 4 and int(v or 0) <= 255 for p in m[0].split("."))
                            if kind == "ip" else 16 <= len(digits) <= 19 and luhn(digits)):
                        found[kind].append((at, m.end()))
        elif anchor == "phone":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                free["phone"] = m.end()
                if 8 <= len(_digits(m[0])) <= 15:
                    found["phone"].append((at, m.end()))
        elif anchor == "email":
            start = at
            while start > free["email"] and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                free["email"] = m.end()
                found["email"].append((start, m.end()))
        elif anchor == "url":
            start = at
            while start > free["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _URL_REST.match(text, at + 3)):
                free["url"] = m.end()
                if "@" in m[0].split("/")[0]:  # only addresses that name a user
                    found["url"].append((start, m.end()))
        elif at >= free[anchor] and not text[max(0, at - 1):at].isalnum() and (
                m := _VALUE.match(text, last + 1)):
            if any("0" <= c <= "9" for c in m[1]):
                free[anchor] = m.end()
                found[anchor].append(m.span(1))
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in square brackets; of overlapping
    spans the one that starts first names the whole stretch."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join(out) + text[last:]


def personal_spans(text_col: str = "text") -> Column:
    """Column ``array<struct<kind,start,end>>`` of personal data; empty for null."""
    def prepare():
        machine = anchors()
        return each(lambda text: ([dict(zip(("kind", "start", "end"), s))
                                   for s in find_spans(text, machine)],))
    return text_column(prepare, "spans array<struct<kind:string,start:long,end:long>>", text_col)["spans"]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col``. Every row stays; null texts stay null."""
    def prepare():
        machine = anchors()
        return each(lambda text: (mask(text, find_spans(text, machine)),))
    masked = text_column(prepare, "text string", text_col)["text"]
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), masked))
