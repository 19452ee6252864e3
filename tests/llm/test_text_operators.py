"""Text operators over small tables made up for the tests, odd rows included."""

import random
from importlib.resources import files

import pytest

import corpus_pipeline
from shoplens.llm import decontaminate, queries
from shoplens.llm.labelled import held_out
from shoplens.llm.license_scan import known_licenses, scan_licenses
from shoplens.llm.mixing import mix_sources
from shoplens.llm.page_text import extract_pages
from shoplens.llm.quality_model import score_quality
from shoplens.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from shoplens.llm.toxicity import score_toxicity
from shoplens.operators.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, label string, r string"
LABELS = "doc_id long, quality int, toxic int"


def docs(spark, texts, sources=("b", None, "a")):
    rows = [(i, t, None, sources[i % len(sources)], None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    table = docs(spark, [words(rng, rng.randint(1, 40)) for _ in range(900)] + [None, ""])
    rows = mix_sources(table).collect()
    assert len(rows) == 902 and {r.doc_id for r in rows} == set(range(902))
    for size in {r.source_size for r in rows}:
        own = [r for r in rows if r.source_size == size]
        assert sum(r["size"] for r in own) == size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
        assert all(r.taken <= 3 * r["size"] for r in own)
    total = sum(r["size"] for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(total)
    assert sorted(rows) == sorted(mix_sources(table.repartition(5)).collect())
    assert mix_sources(table.limit(0)).count() == 0


def test_mix_does_not_depend_on_partitions(spark):
    rng = random.Random(6)  # words made up; ids are missing or repeated, and many texts full of symbols
    rows = [(rng.choice([None, 1, 2, i]), words(rng, rng.randint(1, 30)) + rng.choice(["", " #" * 40]),
             rng.choice("aab")) for i in range(600)]
    table = spark.createDataFrame(rows + rows[:50], "doc_id int, text string, source string")
    results = [sorted(map(str, mix_sources(table.repartition(n)).collect())) for n in (1, 3, 13)]
    assert len(results[0]) == 650 and results[0] == results[1] == results[2]


def test_mixed_documents_keep_their_columns(spark):
    mixed = corpus_pipeline.mix(spark, docs(spark, ["a b", "c"]), "").collect()
    assert mixed and all(r["size"] == "x" and r.mix_size in (1, 2) and r.epochs > 0 for r in mixed)


def test_one_row_of_each_group_stays(spark, tmp_path):
    rng = random.Random(8)  # made-up words
    long, other = words(rng, 80), words(rng, 80)
    rows = [(None, long, 1), (7, long, 2), (7, long, 3), (9, long + " end", 4), (None, other, 5), (None, other, 6),
            (3, words(rng, 80), 7), (3, words(rng, 80), 8), (4, None, 9), (5, "", 10)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, _row int").coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(r["_row"] for r in kept.collect()) == [2, 5, 7, 8, 9]
    assert corpus_pipeline.drop_near_duplicates(spark, table.limit(0), "").count() == 0


def test_benchmark_stage_keeps_clashing_columns(spark, tmp_path):
    rng = random.Random(9)  # made-up words
    item, clean = words(rng, 12), words(rng, 40, "klmnop")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, clean, 1, "x"), (2, f"{clean} {item}", 1, "y"), (3, item, 1, "z"), (4, None, 1, "n")]
    table = spark.createDataFrame(rows, "doc_id int, text string, n_chars int, _found string")
    kept = corpus_pipeline.drop_benchmark_text(spark, table, str(tmp_path)).collect()
    assert sorted((r.doc_id, (r.text or "").strip(), r["_found"]) for r in kept) == [
        (1, clean, "x"), (2, clean, "y"), (4, "", "n")]
    assert {r.doc_id: r.n_chars for r in kept}[1] == len(clean)


def test_small_source_stops_at_three_epochs(spark):
    table = docs(spark, ["w " * 10] * 3 + ["w " * 500] * 40, sources=("a",)).selectExpr(
        "doc_id", "text", "if(doc_id < 3, 'z', 'a') AS source")
    taken = {r.doc_id: r.taken for r in mix_sources(table).collect()}
    assert [taken[i] for i in range(3)] == [30, 30, 30]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(8)
    base = words(rng, 300)
    texts = [None, "", "one", "one", base, base + " more", base + " more words", words(rng, 300), words(rng, 50)]
    prints = [fingerprint(t or "") for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    rows = {r.doc_id: r for r in near_duplicates(docs(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == least
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_large_blocks_link_like_small_ones(spark):
    rng = random.Random(6)
    near = {7 ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(40)}
    table = spark.createDataFrame([(v,) for v in near | {1 << 61, (1 << 62) - 5}], "fp long")
    small, large = ({tuple(r) for r in connected_components(fingerprint_links(table, 4, n)).collect()}
                    for n in (4096, 3))
    assert small == large and small


def test_benchmark_text_is_removed(spark, monkeypatch):
    rng = random.Random(2)
    items = [words(rng, 15) for _ in range(3)]
    clean = words(rng, 60, "klmnop")
    table = docs(spark, [clean, f"{clean} {items[0]} {clean}", items[1], None, "", f"{items[2]} {items[0]} {clean}"])
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(None, None)], "item_id int, text string")
    for limit in (10**6, 50):  # one shard, then a shard for each item
        monkeypatch.setattr(decontaminate, "SHARD_BYTES", limit)
        found = {r.doc_id: r["_found"] for r in decontaminate.with_benchmark_hits(table, bench).collect()}
        assert found[1]["spans"] == [[60, 75]] and found[1]["items"] == ["0"]
        assert found[5]["spans"] == [[0, 30]] and found[5]["items"] == ["0", "2"]
        kept = {r.doc_id: r.text for r in decontaminate.remove_benchmark_text(table, bench).collect()}
        assert set(kept) == {0, 1, 3, 4, 5}
        assert kept[0] == clean and kept[1].split() == (clean + " " + clean).split()


def test_licences(spark):
    known = {r.license: r.text for r in known_licenses(spark).collect()}
    mit = "Copyright (c) 2020 Jo\n\n" + known["MIT"].replace("sublicense", "sub-license").upper()
    rows = scan_licenses(docs(spark, [mit, known["ISC"], known["MIT"] + " More.", None, ""]), known_licenses(spark))
    assert {r.doc_id: r.license for r in rows.collect()} == {0: "MIT", 1: "ISC", 2: None, 3: None, 4: None}


def test_licence_files_as_projects_have_them(spark):
    folder = files("shoplens.llm") / "license_texts"
    text = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir()}
    apache = text["Apache-2.0"]
    cases = {"MIT": "MIT License\n\nCopyright (c) 2020 Jo\n\n" + text["MIT"], "Apache-2.0": apache,
             "GPL-3.0": text["GPL-3.0"], "LGPL-2.1": text["LGPL-2.1"].split("\n\n", 1)[1],
             "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, Jo\nAll rights reserved.\n\n" + text["BSD-3-Clause"],
             "MPL-2.0": text["MPL-2.0"], "CC0-1.0": text["CC0-1.0"]}
    table = docs(spark, [*cases.values(), apache[:apache.index("   APPENDIX")]])
    found = {r.doc_id: r.license for r in scan_licenses(table, known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(found))] == [*cases, "Apache-2.0"]


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(600):
        text, toxic, good = words(rng, 40), i % 4 == 0, i % 3 > 0
        text = f"{text} nastyword{'s' * (i % 3)} {words(rng, 9)}" if toxic else text
        texts.append(text if good else text.upper().replace(" ", "!! "))
        labels.append((i, int(good), int(toxic)))
    table = docs(spark, texts + [None, ""])
    marks = spark.createDataFrame(labels + [(None, 1, 1), (5000, None, None)], LABELS)
    quality = {r.doc_id: r.score for r in score_quality(table, marks).collect()}
    assert all((quality[i] >= 0.5) == bool(good) for i, good, _ in labels) and len(quality) == 602
    toxic = {r.doc_id: r.toxicity.score for r in score_toxicity(table, marks).collect()}
    assert all((toxic[i] >= 0.5) == bool(bad) for i, _, bad in labels) and toxic[600] < 0.1
    none = marks.limit(0)
    assert {r.score for r in score_quality(table, none).collect()} == {0.5}
    assert {r.toxicity.score for r in score_toxicity(table, none).collect()} == {0.0}


def test_toxic_words_of_a_small_language(spark):
    rng = random.Random(3)  # words made up; one toxic text in 40 is in the small language
    rare = set(range(0, 2400, 160))
    texts = [words(rng, 30, "klmnopqr") + " schlimmwort" if i in rare
             else words(rng, 30) + (" nastyword" if i % 4 == 0 else "") for i in range(2400)]
    marks = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(2400)], LABELS)
    fresh = docs(spark, texts + [words(rng, 30, "klmnopqr") + " schlimmwort"])
    scores = {r.doc_id: r.toxicity.score for r in score_toxicity(fresh, marks).collect()}
    assert all(scores[i] >= 0.5 for i in [*rare, 2400])


def test_one_toxic_word_in_a_long_text(spark):
    rng = random.Random(4)  # words made up; ids are text
    texts = [words(rng, 60) + (" nastyword" * 3 if i % 5 == 0 else "") for i in range(400)]
    texts += [f"{words(rng, 25_000)} nastyword {words(rng, 25_000)}", f"{words(rng, 60)} nastywords nastyword"]
    table = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc_id string, text string")
    marks = spark.createDataFrame([(f"d{i}", int(i % 5 == 0)) for i in range(400)], "doc_id string, toxic int")
    found = {r.doc_id: r.toxicity for r in score_toxicity(table, marks).collect()}
    assert found["d400"].score < 0.5 < found["d401"].score
    assert {int(i[1:]) % 5 for i in found["d401"].evidence} == {0}
    assert all((found[f"d{i}"].score >= 0.5) == (i % 5 == 0) for i in range(400))


def test_ordinary_words_find_the_examples_that_share_them(spark):
    rng = random.Random(8)  # words made up
    texts = [words(rng, 40) + (" nastyword" if i % 4 == 0 else "") for i in range(200)]
    table = docs(spark, texts + [" ".join(reversed(texts[i].split())) for i in (1, 2, 3)])
    marks = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], LABELS)
    found = {r.doc_id: r.toxicity for r in score_toxicity(table, marks).collect()}
    learned = {r.doc_id for r in table.where(~held_out("doc_id")).collect()}
    pairs = [(200 + n, i) for n, i in enumerate((1, 2, 3)) if i in learned]
    assert pairs and all(found[copy].evidence[0] == i and found[copy].score < 0.5 for copy, i in pairs)


def test_pages(spark):
    page = "<nav>Menu</nav><div>Slogan of the site</div><div>{}</div>"  # made up
    rows = [(1, "http://a.org/x/1", page.format("A first story of some length")),
            (2, "http://www.a.org/x/2", page.format("Quite another story, also long")),
            (3, None, page.format("alone")), (4, "http://b.org", None), (4, "http://b.org", None)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    got = sorted((r.page_id, r.text) for r in extract_pages(table).collect())
    assert [t for _, t in got[2:]] == ["Slogan of the site\nalone", "", ""]
    assert "first story" in got[0][1] and "another story" in got[1][1]
    assert extract_pages(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_jobs_take_odd_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    for job in (queries.document_personal_data, queries.document_repetition, queries.document_token_counts,
                queries.document_benchmark_overlap, queries.document_mix, queries.document_near_duplicates):
        assert job(spark, tables).count() == n
    mixed = corpus_pipeline.run(spark, tables)
    assert 0 < mixed.count() < n
