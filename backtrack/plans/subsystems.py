"""Which subsystem reviews a commit, learnt from the ledger."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.operators.commits import distinct_commits, resolve_abbreviations
from backtrack.sources.store import materialize
from backtrack.sources.tables import Tables

#: Slots for the hashed features.
FEATURES = 1 << 16


def commit_tokens(commits: DataFrame) -> DataFrame:
    """(sha, tokens): every folder of the changed files, and the words of the subject before its
    last colon, where the subsystem usually stands, twice as often as the others."""
    folders = F.flatten(F.transform("files", lambda f: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(F.split(f, "/")) - 1, F.lit(1))),
        lambda n: F.concat(F.lit("in "), F.array_join(F.slice(F.split(f, "/"), F.lit(1), n), "/")))))
    words = lambda text: F.filter(F.split(F.lower(text), r"[^a-z0-9_]+"), lambda w: w != "")
    topic = F.transform(words(F.regexp_extract("subject", r"(?s)^(.*):", 1)), lambda w: F.concat(F.lit("topic "), w))
    return distinct_commits(commits, "files", "subject").select(
        "sha", F.concat(folders, topic, topic, words(F.col("subject"))).alias("tokens"))


def commit_labels(fix_ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """(sha, subsys): the subsystems under which the ledger has a commit, by hashes that name just one."""
    named = fix_ledger.select(F.col("sha").alias("abbr"), "subsys").distinct()
    found = resolve_abbreviations(named.select("abbr").distinct(), commits).filter("n = 1")
    return named.join(found, "abbr").select(F.col("one").alias("sha"), "subsys").distinct()


def held_out(sha: str = "sha") -> Column:
    """Commits whose 12th digit is 0, 1 or 2 never teach, so they can tell how good the model is."""
    return F.substring(sha, 12, 1).isin("0", "1", "2")


def subsystem_model(tokens: DataFrame, labels: DataFrame) -> PipelineModel:
    """Naive Bayes over hashed tokens: one pass over the labelled commits, whatever the number
    of subsystems. A commit with several labels teaches each of them."""
    return Pipeline(stages=[
        StringIndexer(inputCol="subsys", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES),
        NaiveBayes(smoothing=0.1),
    ]).fit(labels.filter(~held_out()).join(tokens, "sha"))


def commit_subsystem(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest subsystem of every upstream commit, and how sure that is."""
    t = Tables(spark, root)
    tokens = materialize(commit_tokens(t.commit_log), "commit-tokens")
    model = subsystem_model(tokens, commit_labels(t.fix_ledger, t.commit_log))
    indexer, hashing, bayes = model.stages
    scored = bayes.transform(hashing.transform(tokens))
    named = IndexToString(inputCol="prediction", outputCol="subsys", labels=indexer.labels).transform(scored)
    return named.select("sha", "subsys", F.array_max(vector_to_array("probability")).alias("p"))
