"""The subsystem of a commit is found for at least four fifths of the held-out commits."""

from pyspark.sql import functions as F

from backtrack.plans.subsystems import commit_labels, commit_subsystem, held_out
from backtrack.sources.tables import read_table


def test_held_out_commits_get_one_of_their_subsystems(spark, sf01):
    labels = commit_labels(read_table(spark, sf01, "fix_ledger"), read_table(spark, sf01, "commit_log"))
    known = labels.filter(~held_out()).select("subsys").distinct()
    found = commit_subsystem(spark, sf01).select("sha", F.col("subsys").alias("guess"), "p")
    assert found.count() == found.select("sha").distinct().count() == read_table(spark, sf01, "commit_log").select("sha").distinct().count()
    assert not found.filter("p < 0 OR p > 1 OR p IS NULL").count()
    assert not found.join(known.withColumnRenamed("subsys", "guess"), "guess", "left_anti").count()
    asked = labels.filter(held_out()).join(known.withColumn("taught", F.lit(1)), "subsys", "left").groupBy("sha").agg(
        F.max("taught").alias("taught"), F.collect_set("subsys").alias("own")).filter("taught = 1")
    right, n = asked.join(found, "sha").agg(F.avg(F.array_contains("own", F.col("guess")).cast("int")), F.count("*")).first()
    assert n > 20 and right >= 0.8
