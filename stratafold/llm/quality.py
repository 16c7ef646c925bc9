"""Text quality by a sparse rule ensemble (Friedman and Popescu, 2008).

A forest of shallow trees proposes rules: every path from a root is a conjunction of bounds on text
statistics. Lasso logistic regression keeps the few that matter. The model is a short list that a
person can read, and it compiles to one column expression.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, expr, xxhash64

from stratafold.llm.frames import Counted
from stratafold.llm.text_statistics import STATISTICS, text_statistics
from stratafold.scratch import stage, stage_with_totals

_TRAINING_TASKS = 4
_BRANCH_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Bound(NamedTuple):
    """One statistic lies above `low` and at most at `high`."""

    statistic: str
    low: float = -math.inf
    high: float = math.inf

    def sql(self, statistics: str) -> str:
        """The test on the struct of statistics in the named column."""
        value = f"`{statistics}`.{self.statistic}"
        sides = ((">", self.low), ("<=", self.high))
        return " AND ".join(
            f"{value} {sign} {at!r}D" for sign, at in sides if math.isfinite(at)
        )

    def __str__(self) -> str:
        low = f"{self.low:.4g} < " if math.isfinite(self.low) else ""
        high = f" <= {self.high:.4g}" if math.isfinite(self.high) else ""
        return low + self.statistic + high


Rule = tuple[Bound, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of good quality: an intercept plus the weight of every rule that holds."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: str = "statistics") -> Column:
        """The chance of label 1, as a built-in expression on the named struct of statistics."""
        terms = [
            f"if({_rule_to_sql(rule, statistics)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Learn from `labels`, and return every document's id, `statistics` and `score` of 0 to 1.

    The ensemble is fitted on the at most `max_examples` labels whose ids hash lowest. Labels other
    than 0 and 1, null included, and those of unknown documents are ignored. A score depends on the
    text alone, so equal texts tie.

    Null and empty texts are scored on statistics of 0, and texts of any length are measured whole.
    Every row gets a row, even if its id is null or repeated. An empty table gives an empty result,
    and without labels every score is 0.5. Other columns are ignored, whatever their names.
    """
    statistics = text_statistics(col(text_column)).alias("statistics")
    measured = stage(docs.select(col(id_column).alias("id"), statistics))
    sample = Counted.stage(
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .join(measured, "id", "left_semi")
        .orderBy(xxhash64("id"), "label")
        .limit(max_examples)
    )
    model = fit_ensemble(measured.join(sample.for_join("id", "label"), "id"))
    return measured.select(
        col("id").alias(id_column), "statistics", model.score().alias("score")
    )


def fit_ensemble(
    examples: DataFrame,
    trees: int = 16,
    depth: int = 4,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules and weights to a bounded set of rows with `statistics` and a 0 or 1 `label`.

    `penalty` is the lasso's: the larger, the fewer rules. If no tree finds a split, as when only
    one label occurs, the model is the smoothed share of label 1.
    """
    # Copies become weights. A fixed layout then makes the forest's random draws repeatable.
    staged = stage_with_totals(
        examples.groupBy("statistics", "label")
        .agg(count("*").alias("copies"))
        .repartition(_TRAINING_TASKS, "statistics")
        .sortWithinPartitions("statistics", "label"),
        good="coalesce(sum(copies * label), 0)",
        bad="coalesce(sum(copies * (1 - label)), 0)",
    )
    good = staged.totals["good"]
    bad = staged.totals["bad"]

    def training_set(features: list[str]) -> DataFrame:
        values = expr(f"array({', '.join(features)})").cast("array<double>")
        return staged.rows.select(
            array_to_vector(values).alias("features"), "label", "copies"
        )

    rules: list[Rule] = []
    if good and bad:
        learner = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=128, weightCol="copies", seed=seed
        )
        forest = learner.fit(
            training_set([f"statistics.{name}" for name in STATISTICS])
        )
        rules = sorted(set(parse_tree_paths(forest.toDebugString)))
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)), {})

    # The rules are evaluated once, so that the solver's many short jobs do not each carry them.
    indicators = stage(
        training_set([_rule_to_sql(rule, "statistics") for rule in rules])
    )
    # Without standardisation a rule pays the same however rarely it holds, so rare ones drop out.
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        weightCol="copies",
    ).fit(indicators)
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_paths(description: str) -> Iterator[Rule]:
    """The path to every node below a root, from the indented text that MLlib gives for trees."""
    path: dict[int, Bound] = {}
    for indent, feature, comparison, limit in _BRANCH_PATTERN.findall(description):
        side = "high" if comparison == "<=" else "low"
        path = {level: bound for level, bound in path.items() if level < len(indent)}
        path[len(indent)] = Bound(STATISTICS[int(feature)], **{side: float(limit)})
        tightest: dict[str, Bound] = {}
        for name, low, high in path.values():
            known = tightest.get(name, Bound(name))
            tightest[name] = Bound(name, max(low, known.low), min(high, known.high))
        yield tuple(sorted(tightest.values()))


def _rule_to_sql(rule: Rule, statistics: str) -> str:
    return " AND ".join(bound.sql(statistics) for bound in rule)


def _balanced_sum(terms: list[str]) -> str:
    """A shallow expression, which the planner can walk however many terms there are."""
    if half := len(terms) // 2:
        return f"({_balanced_sum(terms[:half])} + {_balanced_sum(terms[half:])})"
    return terms[0]
