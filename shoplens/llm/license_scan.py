"""Recognise documents that are a known licence text.

A text is reduced to a canonical form: copyright lines go, letters become lower case,
punctuation and white space become single spaces, and words with two spellings get one.
Its SHA-256 digest is looked up among those of the known texts with a hash join. Each known
text counts with and without its title, and with and without the advice after its terms.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use alike, after punctuation became spaces.
SPELLINGS = {"licence": "license", "licences": "licenses", "sub license": "sublicense",
             "non infringement": "noninfringement", "favour": "favor", "organisation": "organization",
             "organisations": "organizations", "acknowledgement": "acknowledgment",
             "authorisation": "authorization", "recognised": "recognized", "https": "http",
             "copyright holders": "copyright holder", "analogue": "analog", "whilst": "while"}

# Titles in use for the texts that are stored without one; the others begin with theirs.
TITLES = {"0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"),
          "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"),
          "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"),
          "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
          "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
          "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License")}


def text_forms(license: str, text: str) -> list[str]:
    """The forms in which a licence text is in use: with or without title, closing advice and clause numbers."""
    text = text.strip()
    terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)\s", text, maxsplit=1)[0]
    forms = []
    unnumbered = re.sub(r"(?m)^\d\. ", "", text)
    for form in dict.fromkeys((unnumbered, terms, text)):
        if license in TITLES:
            forms += [f"{title}\n\n{form}" for title in TITLES[license]] + [form]
        else:
            forms += [form, re.split(r"\n\s*\n", form, maxsplit=1)[1]]
    return forms


def canonical_text(text: Column) -> Column:
    """Canonical form of a licence text; empty for null."""
    out = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?im)^[^\w\n]*(?:copyright\b(?! notice)|\(c\)|©|all rights reserved\b)[^\n]*$", " ")
    out = F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "))
    usual = out
    for spelled, other in SPELLINGS.items():
        usual = F.regexp_replace(usual, rf"\b{spelled}\b", other)
    return F.when(out.rlike(rf"\b(?:{'|'.join(SPELLINGS)})\b"), usual).otherwise(out)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the texts that come with this package, one row for each form in use.

    What follows a plus sign in a file's name tells apart wordings of one licence.
    """
    folder = files("shoplens.llm") / "license_texts"
    texts = sorted((f.name.removesuffix(".txt").partition("+")[0], f.read_text(encoding="utf-8"))
                   for f in folder.iterdir() if f.name.endswith(".txt"))
    rows = [(name, form) for name, text in texts for form in text_forms(name, text)]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(``id_col``, digest, license) for every row; ``license`` is null if the text isn't known.

    ``known`` has columns license and text; of equal texts the first name counts, and texts
    without words are left out. Null and empty documents match nothing; repeated rows match
    alike; an empty table gives no rows; other columns are ignored.
    """
    canon = canonical_text(F.col("text"))
    digests = known.where(canon != "").groupBy(F.sha2(canon, 256).alias("_digest")).agg(
        F.min("license").alias("license"))
    marked = docs.select(F.col(id_col), F.sha2(canonical_text(F.col(text_col)), 256).alias("digest"))
    return marked.join(digests, F.col("digest") == F.col("_digest"), "left").select(id_col, "digest", "license")
