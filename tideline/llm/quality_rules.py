"""Score the quality of texts with a sparse ensemble of rules.

Shallow trees over statistics of the text propose rules: every path from a root is a
conjunction of comparisons.  A logistic regression with an L1 penalty keeps the few rules
that matter and weighs them.  The model is then a Spark column expression, which needs
no Python to apply and can be read as text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.labelled import training_sample
from tideline.session import materialize

_BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def with_statistics(docs: DataFrame, text_column: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` with statistics of the whole text, and their column names; null reads as empty.

    Shares are of all characters, words or lines, and 0 where there are none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.withColumn("__words", F.filter(F.split(text, r"\s+"), lambda w: w != "")) \
        .withColumn("__lines", F.split(text, "\n")).withColumn("__chars", F.length(text))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    chars, words = F.col("__chars"), F.size("__words")
    without = lambda kind: chars - F.length(F.regexp_replace(text, kind, ""))
    statistics = {
        "chars": chars.cast("double"),
        "word_chars": share(chars, words),
        "distinct_words": share(F.size(F.array_distinct("__words")), words),
        "distinct_lines": share(F.size(F.array_distinct("__lines")), F.size("__lines")),
        "words_per_line": share(words, F.size("__lines")),
        "capitals": share(without(r"\p{Lu}+"), chars),
        "digits": share(without("[0-9]+"), chars),
        "stops": share(without("[.,;:?]+"), chars),
        "marks": share(without(r"[^\p{L}\p{N}\s.,;:?]+"), chars),
    }
    names = [f"__{n}" for n in statistics]
    return docs.withColumns(dict(zip(names, statistics.values()))).drop("__words", "__lines"), names


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each rule is a tuple of (statistic, ``<=`` or ``>``, bound)."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, str, float], ...]], ...]

    def score(self) -> Column:
        """The probability of good quality as an expression over the statistics."""
        total = reduce(lambda a, r: a + F.when(_holds(r[1]), F.lit(r[0])).otherwise(F.lit(0.0)), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule) -> Column:
    return reduce(and_, [F.col(s) <= b if sign == "<=" else F.col(s) > b for s, sign, b in rule])


def tree_paths(description: str, names: list[str]) -> set[tuple]:
    """The conjunctions along all paths of a tree, from its printed form, in which deeper branches are indented further."""
    paths, open_ = set(), []
    for indent, feature, sign, bound in _BRANCH.findall(description):
        open_ = [x for x in open_ if x[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(bound)))]
        paths.add(tuple(sorted({x[1] for x in open_})))
    return paths


def fit(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit the ensemble to a ``sample`` (text, label); without both labels it scores the share of good ones."""
    rows, names = with_statistics(sample)
    rows = materialize(rows.select("label", *names), "quality-sample")
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleModel({None: 0.0, 0.0: -5.0, 1.0: 5.0}[share], ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, minInstancesPerNode=5).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = sorted(set().union(*[tree_paths(t.toDebugString, names) for t in forest.trees]))
    if not rules:
        return RuleModel(0.0, ())
    marked = rows.select("label", *[_holds(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=marked.columns[1:], outputCol="features").transform(marked))
    return RuleModel(float(lasso.intercept), tuple(
        (float(w), r) for w, r in zip(lasso.coefficients.toArray(), rules) if w))


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> RuleModel:
    """Fit on a sample of at most ``rows`` labelled documents."""
    return fit(training_sample(docs, labels, "quality", rows))


def with_score(docs: DataFrame, model: RuleModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that the whole text is of good quality."""
    rows, names = with_statistics(docs)
    return rows.withColumn(column, model.score()).drop("__chars", *names)
