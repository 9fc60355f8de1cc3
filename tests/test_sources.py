"""Raw text readers round-trip the line tables, and report/tree layouts are honoured."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from backtrack.sources.history import read_commits
from backtrack.sources.tables import read_table
from backtrack.sources.text import missing_reports, read_report_lines, read_tree_lines, split_lines, tree_file_path
from tests.compare import assert_same

BREAKS = re.compile("[\r\n\x0b\x0c\x1c\x1d\x1e\x85  ]")


def test_split_lines_like_python(spark):
    texts = ["a\nb\r\nc\rd", "x\n", "", "\n\n", "one", "p q\x1cr\x0bs"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.l for r in df.select(split_lines(F.col("t")).alias("l")).collect()]
    assert got == [t.splitlines() for t in texts]


def _small(root):
    return f"{root}/sf0.001"


def test_reports_round_trip(spark, data_dir):
    lines = read_table(spark, _small(data_dir), "digest_lines").dropDuplicates(["doc_id", "line_no"]).toPandas()
    out = tempfile.mkdtemp(prefix="reports-")
    paths, expected = [], []
    for i, (doc, g) in enumerate(sorted(lines.groupby("doc_id"), key=lambda kv: kv[1].doc_seq.min())):
        g = g.sort_values("line_no")
        if any(BREAKS.search(x) for x in g.line) or list(g.line_no) != list(range(1, len(g) + 1)):
            continue
        path = os.path.join(out, f"report-{i:04d}.txt")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(g.line) + "\n")
        paths.append(path)
        expected += [(path, len(paths) - 1, int(n), x) for n, x in zip(g.line_no, g.line)]
    gone = os.path.join(out, "never-written.txt")
    got = read_report_lines(spark, paths[:3] + [gone] + paths[3:])
    assert missing_reports(spark, [paths[0], gone]) == [gone]
    seq = {p: i for i, p in enumerate(paths[:3] + [gone] + paths[3:])}
    expected = [(p, seq[p], n, x) for p, _, n, x in expected]
    assert_same(got.collect(), expected)


def test_trees_round_trip(spark, data_dir):
    t = read_table(spark, _small(data_dir), "tree_lines").toPandas()
    root = tempfile.mkdtemp(prefix="trees-")
    expected = []
    for (repo, ref, path), g in t.groupby(["repo", "ref", "path"]):
        g = g.sort_values("line_no")
        if any(BREAKS.search(x) for x in g.line) or list(g.line_no) != list(range(1, len(g) + 1)):
            continue
        target = tree_file_path(root, repo, ref, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(g.line) + "\n")
        expected += [(repo, ref, path, int(n), x) for n, x in zip(g.line_no, g.line)]
    assert any("/" in r for _, r, _, _, _ in expected)
    assert_same(read_tree_lines(spark, root).collect(), expected)


def test_commits_json_round_trip(spark, data_dir):
    c = read_table(spark, _small(data_dir), "commit_log")
    out = tempfile.mkdtemp(prefix="commits-") + "/json"
    c.write.json(out)
    assert_same(read_commits(spark, out, "json").collect(), c.collect())
