"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees are grown on a bounded labelled sample. Every path from a root to a leaf
is a rule, a conjunction of comparisons of statistics. A lasso logistic regression
weighs the rules and drops most. The rest compile into one Spark column expression.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import training_sample
from shoplens.llm.udf import each, text_column
from shoplens.session import ensure_checkpoint_dir

STATISTICS = ("n_words", "mean_word", "upper", "digits", "symbols", "bars", "exclamations",
              "stops", "distinct", "repeated_lines")
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&@^~=_+<>{}[]\\", b"|", b"!?", b".,;:")


def text_statistics(text: str) -> tuple[list[float]]:
    """The values of ``STATISTICS``, most of them per word; zeros for a text without words."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return ([0.0] * len(STATISTICS),)
    n, size = len(words), len(raw)
    shares = [(size - len(raw.translate(None, chars))) / n for chars in _CLASSES]
    lines = [line for line in raw.split(b"\n") if line]
    return ([float(n), size / n, *shares, len(set(words)) / n, 1 - len(set(lines)) / max(1, len(lines))],)


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(tree: str) -> list[Rule]:
    """Root-to-leaf paths in the printed form of a decision tree."""
    rules, path = [], []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < len(found[1])]
            path.append((len(found[1]), (int(found[2]), found[3], float(found[4]))))
        elif "Predict:" in line and path:
            depth = len(line) - len(line.lstrip())
            rules.append(tuple(p[1] for p in path if p[0] < depth))
    return rules


def rule_column(rule: Rule, stats: str) -> Column:
    """Whether the statistics in array column ``stats`` meet every condition of ``rule``."""
    tests = [F.col(stats)[at] <= value if sign == "<=" else F.col(stats)[at] > value
             for at, sign, value in rule]
    return reduce(lambda a, b: a & b, tests)


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.002,
              seed: int = 7) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules fitted to (stats, label) rows.

    Without rows there are no rules and the score is one half; with one class only, the
    score is near that class.
    """
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (4.0 if 1 in counts else -4.0 if 0 in counts else 0.0), []
    data = sample.select("stats", F.col("label").cast("double").alias("label"),
                         array_to_vector("stats").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    minInstancesPerNode=max(1, sum(counts.values()) // 500)).fit(data)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return 0.0, []
    matrix = data.select("label", array_to_vector(F.array(*[
        rule_column(rule, "stats").cast("double") for rule in rules])).alias("features"))
    model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60).fit(matrix)
    weights = model.coefficients.toArray().tolist()
    return float(model.intercept), [(r, w) for r, w in zip(rules, weights) if abs(w) > 1e-9]


def score_column(intercept: float, rules: list[tuple[Rule, float]], stats: str) -> Column:
    """Probability of label 1 as an expression over array column ``stats``."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total = total + F.when(rule_column(rule, stats), weight).otherwise(0.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """(``id_col``, stats, score) for every row; a higher score means label 1 is likelier.

    The rules are fitted to at most ``max_labelled`` labelled documents that aren't held
    out. Null and empty texts have zero statistics and a score; repeated rows score alike;
    an empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def stats() -> Column:
        return text_column(lambda: each(text_statistics), "stats array<double>", "text")["stats"]

    sample = training_sample(docs, labels, label_col, max_labelled, id_col, text_col)
    sample = sample.select(stats().alias("stats"), "label").checkpoint()
    intercept, rules = fit_rules(sample)
    scored = docs.select(F.col(id_col), F.col(text_col).alias("text")).select(id_col, stats().alias("stats"))
    return scored.withColumn("score", score_column(intercept, rules, "stats"))
