"""Words that set bad reviews apart, on a few made-up reviews."""

from types import SimpleNamespace

from mercato.plans.insights import complaint_terms

SCHEMA = "review_score int, review_comment_title string, review_comment_message string"


def terms(spark, rows):
    return {r[0]: tuple(r[1:]) for r in complaint_terms(SimpleNamespace(order_reviews=spark.createDataFrame(rows, SCHEMA))).collect()}


def test_words_count_once_for_each_review(spark):
    rows = [(1, None, "Não veio"), (5, "veio", "VEIO!"), (None, "veio", None), (1, None, None), (2, None, "10 :)")]
    assert terms(spark, rows) == {"não": (1, 1, 1.0, 2.0), "veio": (2, 1, 0.5, 1.0)}


def test_no_bad_reviews(spark):
    assert terms(spark, [(5, "bom", "produto")]) == {"bom": (1, 0, 0.0, None), "produto": (1, 0, 0.0, None)}
    assert terms(spark, []) == {}
