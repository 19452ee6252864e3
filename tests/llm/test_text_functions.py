"""Per-text functions against brute-force versions, on texts made up for the tests."""

import os
import pickle
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash

from shoplens.llm import decontaminate
from shoplens.llm.decontaminate import BenchmarkIndex, cut_spans
from shoplens.llm.page_text import common_lines, main_text, text_lines
from shoplens.llm.pii import BASE_KINDS, anchors, find_spans, luhn, mask
from shoplens.llm.quality_model import tree_rules
from shoplens.llm.repetition import text_statistics
from shoplens.llm.simhash import block_links, fingerprint
from shoplens.llm.token_count import PieceMerger
from shoplens.llm.toxicity import NearestExamples


def made_up(letters: str, n: int, longest: int, join: str = "") -> list[str]:
    rng = random.Random(5)
    return [join.join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_token_counts_equal_the_library():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", "  two  spaces ", "a" * 700, "日本語 ﬁ", "▁▁a ▁", "\n\ta\x00b", " " * 40 + "z",
             "<s> </s> <0x41>", "é" * 300, "ab" * 151, "😀 👩‍👧", "-" * 900 + "=" * 301,
             "x" * 230 + "人民大会"] + made_up("abeht ▁\nñé", 200, 400) + made_up("的人在中国有大学生、。不是一", 60, 900)
    got = [n for _, n in PieceMerger(model).count_batch(pd.Series(texts))]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert got == [len(ids) for ids in library.encode(texts, num_threads=1)]


def longest_repeat(words: list[str]) -> int:
    return max((k for k in range(1, len(words))
                if len({tuple(words[i:i + k]) for i in range(len(words) - k + 1)}) < len(words) - k + 1),
               default=0)


def test_repetition_statistics():
    texts = ["", "a", "x " * 50, "# a\n# a\n\n b| "] + made_up("ab", 80, 60, " ") + made_up("abcdef", 40, 90, " ")
    for text, row in zip(texts, text_statistics(pd.Series(texts))):
        words = text.split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        longest = longest_repeat(words)
        assert row[0] == len(words) and row[1] == sum(map(len, words))
        assert row[4] == len(repeated) and row[6] == (longest if longest >= 8 else 0)
    assert list(text_statistics(pd.Series(["# a\n# a\n\n b| "])))[0][2:4] == (3, 1)


def test_personal_data_equals_plain_patterns():
    def plain(text):
        out = [("email", *m.span()) for m in
               re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, sizes in (("card", r"[0-9]([ -]?[0-9])+", range(16, 20)),
                                     ("phone", r"\+[0-9][ ().0-9-]+[0-9]", range(8, 16))):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if len(digits) in sizes and (kind == "phone" or luhn(digits)):
                    out.append((kind, *m.span()))
        return out

    machine = anchors()
    texts = ["", "4111 1111 1111 1111", "a@b.c@d.e", "1.2.3.4.5.6.7.8 +1 (555) 010-9999"]
    for text in texts + made_up("a1234.@+ -()5", 3000, 80):
        assert [s for s in find_spans(text, machine) if s[0] in BASE_KINDS] == plain(text)
    text = "Mail jo@x.org, password=abc123 or http://u:p1@host/x"  # made up
    assert mask(text, find_spans(text, machine)) == "Mail [EMAIL], password=[SECRET] or [URL]"


@pytest.mark.parametrize("window", [3, 5])
def test_benchmark_words(monkeypatch, window):
    rng = random.Random(3)
    for _ in range(150):
        items = [(str(i), " ".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))) for i in range(5)]
        words = [rng.choice("abcd") for _ in range(60)]
        owners = defaultdict(set)
        for item, text in items:
            own = text.split()
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                owners[tuple(own[i:i + size])].add(item)
        hit, found = set(), set()
        for run, who in owners.items():
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i:i + len(run)]) == run:
                    found |= who
                    hit |= set(range(i, i + len(run)))
        monkeypatch.setattr(decontaminate, "PIECE_WORDS", rng.choice((2, 100)))
        cut = [(item, piece) for item, text in items for piece in decontaminate.pieces(text, window)[0]]
        n, spans, named = BenchmarkIndex(cut, window).find(" ".join(words).upper())
        assert (n, {w for a, b in spans for w in range(a, b)}, named) == (60, hit, sorted(found))


def test_cut_spans_keeps_the_rest():
    assert cut_spans("One, two three! Four.", [[1, 3]]) == "One, ! Four."
    assert cut_spans("I: A Word. LEFT", [[0, 3]]) == ". LEFT"
    assert cut_spans("", []) == ""


def test_fingerprint_equals_bit_counts():
    for text in ["", "one", "A b c d e f", "é ß  x\ty z " * 9]:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert fingerprint(text) == bits


def components(n, links):
    group = list(range(n))
    for a, b in links:
        group = [group[b] if g == group[a] else g for g in group]
    return len(set(group)), [group.index(g) for g in group]


def test_block_links_connect_what_all_pairs_connect():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) % 2**64
                     for c in centres for _ in range(12)})
    pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    links = block_links(np.array(values, np.uint64), 4)
    assert components(len(values), links) == components(len(values), pairs)
    assert len(links) < len(values)


PAGE = """<html><head><title>t</title><script>var x="</p>";</script></head><body><div class="top-menu">
<a>Home</a></div><div>Site slogan</div>{}<div>All rights kept</div></body>"""  # made up


def test_page_lines_and_template():
    marked = text_lines(PAGE.format("<article><h1>A&amp;B</h1><p>one<br>two <b>x</b>y<p>three"
                                    "<p class='ad'>buy<p>four<footer>end</footer></article>"))
    assert main_text(marked, []) == "A&B\none two xy\nthree\nfour"
    one, two = (text_lines(PAGE.format(f"<div>{t}</div>")) for t in ("First long story", "Another tale, quite long"))
    assert main_text(one, [two]) == "First long story"
    assert main_text(one, [one]) == "Site slogan\nFirst long story\nAll rights kept"  # a copy shows no template
    assert main_text(text_lines(""), []) == ""


def test_common_lines_are_longest():
    for left, right in zip(made_up("abc", 100, 9), made_up("abcd", 200, 9)[100:]):
        best = {(-1, -1): 0}
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                get = lambda x, y: best.get((x, y), 0)
                best[i, j] = max(get(i - 1, j), get(i, j - 1), get(i - 1, j - 1) + (a == b))
        found = "".join(left[i] for i in sorted(common_lines(list(left), list(right))))
        assert len(found) == best.get((len(left) - 1, len(right) - 1), 0)
        assert re.search(".*".join(found), right)


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    draw = lambda: {t: rng.randint(1, 3) for t in rng.sample(range(30), rng.randint(1, 5))}
    examples = [(i, i % 2, draw()) for i in range(400)]
    index = NearestExamples([str(t).encode() for t in range(30)], [1 + t / 9 for t in range(30)], examples, 0.1)
    for _ in range(50):
        query = index.weights(counts := draw())
        cosines = [sum(w * index.weights(e[2]).get(t, 0) for t, w in query.items()) for e in examples]
        want = sorted((-round(c, 6) for c in cosines if c))[:15]
        assert np.allclose([-s for s, _ in index.search(counts)], want, atol=1e-5)


def test_index_of_examples_is_small():
    rng = random.Random(5)
    examples = [(i, i % 2, {t: 1 for t in rng.sample(range(20_000), 100)}) for i in range(3000)]
    index = NearestExamples(["a"], [1.0] * 20_001, examples, 0.1)
    assert len(pickle.dumps(index)) < 5 * 3000 * 100
    assert index.search(examples[7][2])[0][0] == 1.0


def test_building_the_index_takes_little_memory():
    rng = random.Random(6)
    terms = [rng.sample(range(20_000), 200) for _ in range(2000)]
    tracemalloc.start()
    NearestExamples(["a"], [1.0] * 20_001, ((i, i % 2, dict.fromkeys(t, 1)) for i, t in enumerate(terms)), 0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 34 * 2000 * 200


def test_tree_rules_are_paths():
    tree = ("Tree\n  If (feature 0 <= 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n   Else (feature 1 > 2.0)\n"
            "    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n")
    assert tree_rules(tree) == [((0, "<=", 1.5), (1, "<=", 2.0)), ((0, "<=", 1.5), (1, ">", 2.0)), ((0, ">", 1.5),)]
