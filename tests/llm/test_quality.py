"""Tests for text statistics, rule extraction and quality scoring of unseen documents."""

import math

import pytest
from pyspark.sql.functions import col

from stratafold.llm.quality import Bound, RuleEnsemble, score_quality, parse_tree_paths
from stratafold.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, get_physical_plan, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, [(0, "Go go go go!\n#1 é.\n#1 é."), (1, None), (2, "")])
    stats = dict(rows_of(docs_df.select("doc_id", text_statistics(col("text")))))
    counts = dict(
        lower_case=7, upper_case=1, digits=2, white_space=7, full_stops=2, commas=0
    )
    counts |= dict(exclamations=1, brackets=0, symbols=2, non_ascii=4)
    assert stats[0] == pytest.approx(
        {name: count / 26 for name, count in counts.items()}
        | dict(
            words=8, bytes_per_word=26 / 8, words_per_line=8 / 3, repeated_words=4 / 8
        )
        | dict(repeated_neighbours=2 / 8, repeated_trigrams=0, repeated_lines=1 / 3)
    )
    assert stats[1] == stats[2] == dict.fromkeys(STATISTICS, 0)


def test_parses_each_tree_path_into_rule_with_tightest_bounds():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     If (feature 2 <= 0.25)
      Predict: 1.0"""
    assert list(parse_tree_paths(debug_string)) == [
        (Bound("lower_case", high=0.5),),
        (Bound("lower_case", high=1e-4),),
        (Bound("lower_case", 1e-4, 0.5),),
        (Bound("lower_case", low=0.5),),
        (Bound("digits", high=0.25), Bound("lower_case", low=0.5)),
    ]


def test_rules_compile_to_built_in_expressions(spark):
    model = RuleEnsemble(
        -1, {(Bound("words", 1, 3),): 2, (Bound("words", low=2),): 0.5}
    )
    features_df = spark.range(1, 5).selectExpr("id", "struct(id AS words) AS figures")
    scored_df = features_df.select("id", model.score("figures"))
    expected = [1 / (1 + math.exp(-log_odds)) for log_odds in (-1, 1, 1.5, -0.5)]
    assert [score for _, score in rows_of(scored_df)] == pytest.approx(expected)
    assert "Python" not in get_physical_plan(scored_df)
    assert str(model) == "-1.000\n+2.000 if 1 < words <= 3\n+0.500 if 2 < words"


def test_detects_unseen_low_quality_text_and_scores_edge_cases(spark):
    # The three kinds of low-quality text are synthetic.
    def make_text(doc_id, num_words):
        clean = random_text(doc_id, num_words)
        return [
            clean,
            clean.upper(),
            clean,
            clean.replace(" ", " ### "),
            clean,
            "buy " * 40,
        ][doc_id % 6]

    rows = [(doc_id, make_text(doc_id, 20 + doc_id % 40)) for doc_id in range(300)]
    rows += [
        (300, make_text(0, 40_000)),
        (301, make_text(1, 40_000)),
        rows[7],
        (None, rows[0][1]),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 400)
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(240)] + [
        (1, None),
        (2, 7),
        (999, 1),
    ]
    scored_df = score_quality(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels), max_examples=200
    )
    actual = rows_of(scored_df.select("doc_id", "score"))
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 < score < 1 for score in scores.values())
    assert all(
        (scores[doc_id] > 0.5) == (doc_id % 2 == 0) for doc_id in range(240, 302)
    )
    assert scores[None] == scores[0]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    labels_df = make_df(spark, LABELS_SCHEMA, labels)
    scored_df = score_quality(documents(spark, [(0, "a"), (1, "b c")]), labels_df)
    assert rows_of(scored_df.select("score")) == [(pytest.approx(score),)] * 2
    assert score_quality(documents(spark, []), labels_df).count() == 0
