"""How likely an open fix is to be taken, learned from past review answers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import FIX_TRAILER, STABLE_VIA, is_no, is_yes
from backtrack.operators.commits import distinct_commits, resolve_prefixes
from backtrack.sources.tables import Tables

CATEGORICAL = ["branch", "subsys", "via_kind", "status"]
NUMERIC = ["n_files", "n_dirs", "has_fixes", "cc_stable", "is_revert", "body_lines", "patch_kb"]


def fix_features(fix_ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per fix with features from its ledger row and its commit (never from
    review answers, and not the done flag, which answers set)."""
    via_kind = (
        F.when(F.col("via").isNull(), "none")
        .when(F.col("via").rlike(STABLE_VIA), "stable")
        .when(F.col("via").rlike("^[0-9a-f]{12}"), "fix_of")
        .otherwise(F.lower(F.substring_index("via", " ", 1)))
    )
    r = resolve_prefixes(fix_ledger.select("id", "sha", "branch", "subsys", "via"), commits, "sha")
    c = distinct_commits(commits).select(
        F.col("sha").alias("full_sha"),
        F.size("files").alias("n_files"),
        F.size(F.array_distinct(F.transform("files", lambda f: F.substring_index(f, "/", 2)))).alias("n_dirs"),
        F.col("body").rlike(r"(?m)" + FIX_TRAILER).cast("int").alias("has_fixes"),
        F.col("body").rlike(r"(?i)cc:.*stable").cast("int").alias("cc_stable"),
        F.col("subject").startswith("Revert").cast("int").alias("is_revert"),
        F.size(F.split("body", "\n")).alias("body_lines"),
        (F.coalesce(F.length("patch"), F.lit(0)) / 1024.0).alias("patch_kb"),
    )
    out = r.join(c, "full_sha", "left").withColumn("via_kind", via_kind)
    return out.fillna(0, subset=NUMERIC).fillna("none", subset=["via_kind"])


def answer_labels(decisions: DataFrame) -> DataFrame:
    """``(id, label)`` for fixes with a yes or no answer; 1 when any answer is yes."""
    d = decisions.dropDuplicates(["seq"]).filter(is_yes("answer") | is_no("answer"))
    return d.groupBy(F.col("fix_id").alias("id")).agg(F.max(is_yes("answer").cast("int")).alias("label"))


def held_out(col="id"):
    """Fixes whose id is a multiple of five are kept out of training for evaluation."""
    return F.col(col) % 5 == 0


def likelihood_model(features: DataFrame, labels: DataFrame):
    train = features.join(labels, "id").filter(~held_out())
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="x"))
    stages.append(LogisticRegression(featuresCol="x", labelCol="label", regParam=0.05, elasticNetParam=0.0))
    return Pipeline(stages=stages).fit(train)


def done_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """``(id, p)`` for every fix: the estimated chance that review answers yes.

    A logistic regression over ledger and commit features, trained on answered fixes
    outside the held-out fifth. Training and scoring are distributed Spark ML jobs.
    """
    t = Tables(spark, root)
    feats = fix_features(t.fix_ledger, t.commit_log)
    model = likelihood_model(feats, answer_labels(t.review_decisions))
    scored = model.transform(feats)
    return scored.select("id", vector_to_array("probability")[1].alias("p"))
