"""Text quality by a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root is a rule, a conjunction of thresholds; a logistic model with a lasso
penalty weighs the rules and drops most of them.  What is left is compiled
into one Spark column expression, so scoring runs no model code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that a model is fitted on at most; they are chosen by a hash of their ids.
MOST_EXAMPLES = 20_000
TREES, DEPTH = 20, 3
LASSO = 0.002


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text that its language and topic hardly change."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    count = F.greatest(F.size(words), F.lit(1))
    # What is left of a text without its letters, of letters without capitals, and so on.
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return {
        "log_chars": F.log1p(F.length(text)),
        "letters": letters / chars,
        "capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / F.greatest(letters, F.lit(1)),
        "digits": F.length(F.regexp_replace(text, r"[^0-9]+", "")) / chars,
        "signs": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'-]+", "")) / chars,
        "line_ends": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))) / chars,
        "word_chars": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(count),
        "distinct_share": F.size(F.array_distinct(words)) / count,
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that all hold, as (statistic, above, value), and the weight of that."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(and_, (F.col(name) > value if above else F.col(name) <= value for name, above, value in self.conditions))


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules over text statistics; scores run from 0 to 1, higher for better texts."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The score as an expression over the columns of ``statistics_columns``."""
        fired = (F.when(rule.column(), rule.weight).otherwise(0.0) for rule in self.rules)
        return 1 / (1 + F.exp(-sum(fired, F.lit(self.intercept))))


def statistics_columns(text: Column) -> list[Column]:
    return [column.cast("double").alias(name) for name, column in text_statistics(text).items()]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Rows of doc_id and the statistics of each text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *statistics_columns(F.col("text")))


def tree_rules(dump: str, names: list[str]) -> set[Rule]:
    """Every path from a root to an inner or last branch in the printed trees of a forest."""
    rules, path = set(), []
    for line in dump.splitlines():
        branch = re.match(r"(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if branch:
            depth = len(branch[1])
            path = [entry for entry in path if entry[0] < depth]
            path.append((depth, (names[int(branch[3])], branch[4] == ">", float(branch[5]))))
            rules.add(Rule(tuple(condition for _, condition in path)))
    return rules


def fit_quality(statistics: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> QualityModel:
    """Fit rules to rows (doc_id, quality 0 or 1); unlabelled texts are left out.

    With labels of one kind only the model gives that kind's share to every
    text; without any it gives 0.5.
    """
    names = [name for name in statistics.columns if name != "doc_id"]
    marked = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label"))
    joined = statistics.join(marked, F.col("doc_id") == F.col("labelled"))
    examples = joined.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples).select("label", *names)
    examples = VectorAssembler(inputCols=names, outputCol="statistics").transform(examples).repartition(8).checkpoint()
    shares = {row.label: row.n for row in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    if len(shares) < 2:
        # A constant score with one half observation of each kind.
        good = (shares.get(1.0, 0) + 0.5) / (total + 1)
        return QualityModel(float(math.log(good / (1 - good))), ())
    # Both kinds weigh the same, whatever their numbers.
    weight = F.when(F.col("label") == 1, total / (2 * shares[1.0])).otherwise(total / (2 * shares[0.0]))
    examples = examples.withColumn("weight", weight)
    forest = RandomForestClassifier(featuresCol="statistics", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(examples)
    rules = sorted(tree_rules(forest.toDebugString, names), key=lambda rule: rule.conditions)
    fired = examples.select("label", "weight", *(rule.column().cast("double").alias(f"rule_{n}") for n, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=[f"rule_{n}" for n in range(len(rules))], outputCol="rules").transform(fired).select("label", "weight", "rules").checkpoint()
    lasso = LogisticRegression(featuresCol="rules", weightCol="weight", elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(table)
    weights = lasso.coefficients.toArray().tolist()
    return QualityModel(float(lasso.intercept), tuple(Rule(rule.conditions, weight) for rule, weight in zip(rules, weights, strict=True) if weight))
