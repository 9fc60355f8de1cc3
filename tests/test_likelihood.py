"""The review-likelihood model is scored on the held-out fifth of answered fixes."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from backtrack.plans.likelihood import answer_labels, done_likelihood
from backtrack.sources.tables import read_table


def test_one_probability_per_fix(spark, sf01):
    p = done_likelihood(spark, sf01)
    ledger = read_table(spark, sf01, "fix_ledger")
    assert p.count() == ledger.count() == p.select("id").distinct().count()
    assert p.filter((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0


def test_held_out_auc(spark, sf01):
    p = done_likelihood(spark, sf01)
    labels = answer_labels(read_table(spark, sf01, "review_decisions"))
    held = p.join(labels, "id").filter(F.col("id") % 5 == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(held)
    assert auc >= 0.6
