"""Graph walks over the commit history as iterated DataFrame joins.

History is deep (a mostly linear first-parent chain of every commit), so a walk that moves
one edge per round would need as many rounds as there are commits. Walks double instead:
release labels also travel along jump edges to each commit's 2nd, 4th, 8th, ... first-parent
ancestor, and generations are measured along chosen parents by pointer doubling. Walks over
history have numbers for commits and labels, which take a fraction of the room of hashes.

Every round's result is written below the session's checkpoint folder, so lineage stays
short and a lost executor recomputes one round, not the whole walk. Those tables are deleted
when the walk ends. No walk has a limit on its rounds: each ends on any history, and only a
cycle among parents is refused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backtrack.operators.commits import distinct_commits
from backtrack.sources.store import materialize, scratch_tables

# Rounds of improvements kept as separate tables before they are compacted into one.
COMPACT_AFTER = 8

Writer = Callable[[DataFrame], DataFrame]


class CyclicHistory(ValueError):
    """Commits are their own ancestors."""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def number_commits(commits: DataFrame, write: Writer) -> tuple[DataFrame, DataFrame]:
    """``(sha, id)`` with a number for each commit, and ``(child, parent, pos)`` in those numbers
    for the parents that the history has."""
    c = write(distinct_commits(commits, "parents").withColumn("id", F.monotonically_increasing_id()))
    parents = c.select(F.col("id").alias("child"), F.posexplode("parents").alias("pos", "sha"))
    return c.select("sha", "id"), write(
        parents.join(c.select("sha", F.col("id").alias("parent")), "sha").select("child", "parent", "pos"))


def first_parents(edges: DataFrame) -> DataFrame:
    """``(child, parent)``: the first parent of each child that the history has."""
    return edges.groupBy("child").agg(F.min_by("parent", "pos").alias("parent"))


def jump_edges(edges: DataFrame, write: Writer) -> DataFrame:
    """``(child, ancestor)``: every parent edge, plus jumps over 2^k first parents for every
    k that still lands on a commit."""
    levels = [edges.select("child", F.col("parent").alias("ancestor"))]
    cur = write(first_parents(edges).select("child", F.col("parent").alias("ancestor"), F.lit(0).alias("k")))

    def square(df):
        return df.alias("a").join(df.alias("b"), F.col("a.ancestor") == F.col("b.child")).select(
            F.col("a.child").alias("child"), F.col("b.ancestor").alias("ancestor"), (F.col("a.k") + 1).alias("k")
        )

    # Two doublings per written table. Jumps of 2^62 commits exist only in a cycle.
    for top in range(2, 64, 2):
        once = square(cur)
        block = write(once.unionByName(square(once)))
        if block.isEmpty():
            return write(_union(levels))
        levels.append(block.select("child", "ancestor"))
        cur = block.filter(F.col("k") == top)
    raise CyclicHistory("first parents form a cycle")


def least_labels(seeds: DataFrame, edges: DataFrame, write: Writer) -> DataFrame:
    """``(node, v)``: the least label among ``seeds(node, v)`` that reaches each node over
    ``edges(src, dst)``. Labels only fall, to one of the seeds', so the walk ends."""
    # The labels are the least value per node over every round's improvements. Each
    # round writes only its improvements; the union of those written tables grows by
    # one scan per round and is compacted into one table every few rounds.
    delta = write(seeds.groupBy("node").agg(F.min("v").alias("v")))
    parts = [delta]
    while not delta.isEmpty():
        labels = _union(parts).groupBy("node").agg(F.min("v").alias("v"))
        moved = delta.join(edges, delta["node"] == edges["src"]).groupBy(F.col("dst").alias("node")).agg(
            F.min("v").alias("nv"))
        delta = write(
            moved.join(labels, "node", "left").filter(F.col("v").isNull() | (F.col("nv") < F.col("v")))
            .select("node", F.col("nv").alias("v"))
        )
        parts.append(delta)
        if len(parts) > COMPACT_AFTER:
            parts = [write(_union(parts).groupBy("node").agg(F.min("v").alias("v")))]
    return _union(parts).groupBy("node").agg(F.min("v").alias("v"))


def chain_ends(steps: DataFrame, fold: Callable[[Column, Column], Column], write: Writer) -> DataFrame:
    """``(node, far, x)``: the end of each node's chain of ``steps(node, far, x)``, each node having
    one, and ``x`` folded along it. Pointers double, so a chain of n takes log2(n) steps; more
    than the number of nodes allows mean a cycle."""
    cur = write(steps)

    def double(df):
        ahead = df.select(F.col("node").alias("far"), F.col("far").alias("next"), F.col("x").alias("more"))
        moved = F.col("next").isNotNull()
        return df.join(ahead, "far", "left").select(
            "node", F.coalesce("next", "far").alias("far"),
            F.when(moved, fold(F.col("x"), F.col("more"))).otherwise(F.col("x")).alias("x"), moved.alias("moved"))

    for _ in range(cur.count().bit_length() // 2 + 2):
        cur = write(double(double(cur)))
        if cur.filter("moved").isEmpty():
            return cur.select("node", "far", "x")
    raise CyclicHistory("parents form a cycle")


def spread_labels(commits: DataFrame, seeds: DataFrame, write: Writer) -> DataFrame:
    """``(node, v)``: the least label among ``seeds(node, v)`` that reaches each commit through
    parents; commits without one are left out. Seeds on absent commits count nothing.

    Most commits have one child and one parent. They are taken out first: such a chain hands its
    least seed and what comes from the child at its top down to the parent at its end. The walk
    is over forks and merges only, and the chains get their labels from it at last.
    """
    ids, edges = number_commits(commits, write)
    # Numbers in the order of the labels: a sort deals out ranges to ascending partitions.
    ranks = write(seeds.select("v").distinct().orderBy("v").withColumn("rank", F.monotonically_increasing_id()))
    own = write(seeds.join(ranks, "v").join(ids.withColumnRenamed("sha", "node"), "node").groupBy(
        F.col("id").alias("node")).agg(F.min("rank").alias("v")))

    def single(side: str) -> DataFrame:
        return edges.groupBy(F.col(side).alias("node")).agg(F.count(F.lit(1)).alias("n")).filter("n = 1").select("node")

    steps = edges.select(F.col("parent").alias("node"), F.col("child").alias("far"), "pos").join(
        single("parent").join(single("child"), "node"), "node", "left_semi").join(own, "node", "left")
    chains = chain_ends(
        steps.select("node", "far", F.struct("v", "pos").alias("x")),
        lambda x, more: F.struct(F.least(x["v"], more["v"]).alias("v"), more["pos"].alias("pos")), write)
    above = chains.select(F.col("node").alias("child"), "far", "x")
    rest = write(edges.join(chains.select(F.col("node").alias("parent")), "parent", "left_anti").join(above, "child", "left").select(
        F.coalesce("far", "child").alias("child"), "parent", F.coalesce("x.pos", "pos").alias("pos"), F.col("x.v").alias("v")))
    handed = rest.filter("v IS NOT NULL").select(F.col("parent").alias("node"), "v")
    jumps = jump_edges(rest.select("child", "parent", "pos"), write)
    labels = write(least_labels(
        own.join(chains, "node", "left_anti").unionByName(handed),
        jumps.select(F.col("child").alias("src"), F.col("ancestor").alias("dst")), write))
    inside = chains.join(labels.select(F.col("node").alias("far"), "v"), "far", "left").select(
        "node", F.least("x.v", "v").alias("v"))
    return labels.unionByName(inside).select(F.col("node").alias("id"), F.col("v").alias("rank")).join(ranks, "rank").join(
        ids, "id").select(F.col("sha").alias("node"), "v")


def containing_tag(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """``(sha, tag)``: the earliest tag by (tag_ts, tag) whose commit reaches the commit
    through parents; 'no tag yet' when none does. Tags on absent commits count nothing."""
    shas = commits.select("sha").distinct()
    seeds = tags.select(F.col("sha").alias("node"), F.struct("tag_ts", "tag").alias("v"))
    with scratch_tables(commits.sparkSession, "tag-walk") as write:
        labels = spread_labels(commits, seeds, write)
        return materialize(
            shas.join(labels.withColumnRenamed("node", "sha"), "sha", "left").select(
                "sha", F.coalesce(F.col("v.tag"), F.lit("no tag yet")).alias("tag")), "containing-tags")


def commit_generation(commits: DataFrame) -> DataFrame:
    """``(sha, generation)``: the longest parent path down to a root.

    Every commit chooses one parent, at first its first one. Path lengths along the choices
    are exact; each commit then turns to its parent with the longest path, until none gains
    by it. All merges choose at once, so their number doesn't set the number of rounds.
    """
    with scratch_tables(commits.sparkSession, "generation-walk") as write:
        ids, edges = number_commits(commits, write)
        merges = write(edges.join(edges.filter("pos > 0").select("child").distinct(), "child", "left_semi"))
        chosen = write(first_parents(edges))
        while True:
            lengths = chain_ends(
                chosen.select(F.col("child").alias("node"), F.col("parent").alias("far"), F.lit(1).cast("bigint").alias("x")),
                lambda x, more: x + more, write).select(F.col("node").alias("child"), F.col("x").alias("d"))
            ahead = lengths.select(F.col("child").alias("parent"), F.col("d").alias("up"))
            best = merges.join(ahead, "parent", "left").groupBy("child").agg(
                F.max(F.struct(F.coalesce("up", F.lit(0)).alias("up"), "parent")).alias("best"))
            turned = write(best.join(lengths, "child").filter(F.col("best.up") + 1 > F.col("d")).select(
                "child", F.col("best.parent").alias("turned")))
            if turned.isEmpty():
                break
            chosen = write(chosen.join(turned, "child", "left").select(
                "child", F.coalesce("turned", "parent").alias("parent")))
        return materialize(
            ids.join(lengths.withColumnRenamed("child", "id"), "id", "left").select(
                "sha", F.coalesce("d", F.lit(0)).cast("bigint").alias("generation")), "generations")


def transitive_closure(edges: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """``(src, dst, depth)`` for every dst reachable from src over one or more of the
    ``edges(src, dst)``, with the fewest edges; with ``ends(dst)``, for those dst only.

    Breadth first and backwards from each dst, one level per round, so nothing is written
    that the result doesn't hold. Pairs already found are never extended again, so cycles end.
    """
    with scratch_tables(edges.sparkSession, "closure-walk") as write:
        e = write(edges.select("src", "dst").distinct())
        before = e.select(F.col("dst").alias("mid"), F.col("src").alias("start"))
        level = write((e if ends is None else e.join(ends, "dst", "left_semi")).select("src", "dst", F.lit(1).alias("depth")))
        parts, depth = [level], 1
        while not level.isEmpty():
            depth += 1
            step = level.select(F.col("src").alias("mid"), "dst").join(before, "mid").select(
                F.col("start").alias("src"), "dst").distinct()
            level = write(step.join(_union(parts).select("src", "dst"), ["src", "dst"], "left_anti").select(
                "src", "dst", F.lit(depth).alias("depth")))
            parts.append(level)
            if len(parts) > COMPACT_AFTER:
                parts = [write(_union(parts))]
        return materialize(_union(parts), "closure")


def skipping_edges(edges: DataFrame, write: Writer) -> DataFrame:
    """``edges(src, dst)`` and jumps over 2, 4, 8, ... steps along one chosen edge per node.

    A long chain is then walked in a few rounds. Nodes that lead on are chosen before ends.
    Cycles are no matter: no jump is longer than the number of chosen edges.
    """
    on = edges.select(F.col("src").alias("dst")).distinct().withColumn("on", F.lit(0))
    chosen = write(edges.join(on, "dst", "left").groupBy("src").agg(
        F.min_by("dst", F.struct(F.coalesce("on", F.lit(1)), "dst")).alias("dst")))
    levels, cur = [edges], chosen
    for _ in range(chosen.count().bit_length()):
        cur = write(cur.join(cur.select(F.col("src").alias("dst"), F.col("dst").alias("far")), "dst").select(
            "src", F.col("far").alias("dst")))
        if cur.isEmpty():
            break
        levels.append(cur)
    return write(_union(levels).distinct())


def reachable(seeds: DataFrame, edges: DataFrame, write: Writer) -> DataFrame:
    """``(label, node)``: every node that is a seed of the label or that ``edges(src, dst)`` lead
    to from one, however long the way. ``seeds`` has label and node."""
    steps = skipping_edges(write(edges.select("src", "dst").distinct()), write)
    new = write(seeds.select("label", "node").distinct())
    parts = [new]
    while not new.isEmpty():
        ahead = new.join(steps, new["node"] == steps["src"]).select("label", F.col("dst").alias("node")).distinct()
        new = write(ahead.join(_union(parts), ["label", "node"], "left_anti"))
        parts.append(new)
        if len(parts) > COMPACT_AFTER:
            parts = [write(_union(parts))]
    return write(_union(parts))
