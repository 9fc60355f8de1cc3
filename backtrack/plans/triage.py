"""Triage of open fixes: resolved commits, configs, stable dependencies and verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backtrack.functions.filters import probable
from backtrack.functions.patterns import STABLE_DEP, STABLE_VIA, extract
from backtrack.operators import commits as cops, graph
from backtrack.operators.release_labels import first_releases, label_history
from backtrack.sources.store import materialize
from backtrack.sources.tables import Tables

#: Dependencies are looked up by this many leading digits, or all they have.
KEY_DIGITS = 12


def resolved_open_fixes(t: Tables, subsys: str | None = None, branch: str | None = None) -> DataFrame:
    """Open fixes with ``full_sha`` and ``status`` of their abbreviated hash.

    ``subsys`` and ``branch`` narrow them to one subsystem or branch. The table is written
    once, as the steps of a triage all start from it.
    """
    open_ = t.fix_ledger.filter(~F.col("done"))
    if subsys is not None:
        open_ = open_.filter(F.col("subsys") == subsys)
    if branch is not None:
        open_ = open_.filter(F.col("branch") == branch)
    return materialize(cops.resolve_prefixes(open_, t.commit_log, "sha"), "open-fixes")


def commits_of(resolved: DataFrame, commits: DataFrame, *columns: str) -> DataFrame:
    """``sha`` and ``columns`` of the commits that ``resolved`` fixes name, one row each.

    Messages and patches are long, so most other commits are dropped before the join.
    """
    wanted = resolved.select(F.col("full_sha").alias("sha")).filter("sha IS NOT NULL").distinct()
    return probable(commits.select("sha", *columns), "sha", wanted).join(wanted, "sha", "left_semi").dropDuplicates(["sha"])


def pending_oneline(spark: SparkSession, root: str, subsys: str | None = None, branch: str | None = None) -> DataFrame:
    """Open fixes, of one subsystem or branch if given, with full hash and subject;
    unresolvable hashes are reported."""
    t = Tables(spark, root)
    r = resolved_open_fixes(t, subsys, branch)
    subj = commits_of(r, t.commit_log, "subject").withColumnRenamed("sha", "full_sha")
    return r.join(subj, "full_sha", "left").select("id", "sha", "full_sha", "status", "subject").orderBy("id")


def impact(resolved: DataFrame, commits: DataFrame, config_files: DataFrame, config_values: DataFrame) -> DataFrame:
    """``(id, branch, file_no, config, arch, flavor, value, label)`` per resolved open fix."""
    r = resolved.filter(F.col("status") == "ok").select("id", "branch", "full_sha")
    files = cops.changed_files(commits_of(r, commits, "files")).withColumnRenamed("sha", "full_sha")
    fx = r.join(files, "full_sha").join(config_files, ["branch", "dir", "file"])
    fx = fx.join(config_values, ["branch", "config"], "left")
    label = F.concat(F.col("arch"), F.lit("/"), F.col("flavor"), F.lit(":"), F.col("config"), F.lit("="), F.col("value"))
    return fx.select("id", "branch", "file_no", "config", "arch", "flavor", "value", label.alias("label"))


def config_impact(spark: SparkSession, root: str) -> DataFrame:
    """Build options covering the files each open fix changes, with their values."""
    t = Tables(spark, root)
    return impact(resolved_open_fixes(t), t.commit_log, t.config_files, t.config_values).drop("branch")


def hot_configs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per branch, the ``k`` build options touched by the most open fixes."""
    t = Tables(spark, root)
    imp = impact(resolved_open_fixes(t), t.commit_log, t.config_files, t.config_values)
    g = imp.groupBy("branch", "config").agg(F.countDistinct("id").alias("fixes"))
    w = Window.partitionBy("branch").orderBy(F.col("fixes").desc(), F.col("config"))
    return g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "branch", "rank", "config", "fixes"
    )


def approx_hot_files(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` files most often touched by open fixes (counts are exact here)."""
    t = Tables(spark, root)
    r = resolved_open_fixes(t).filter(F.col("status") == "ok").select("id", "full_sha")
    files = commits_of(r, t.commit_log, "files").select(
        F.col("sha").alias("full_sha"), F.explode("files").alias("file")
    )
    counts = r.join(files, "full_sha").groupBy("file").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("file")).limit(k)


def stable_patch_series(tree: DataFrame) -> DataFrame:
    """``(series, path)`` for every stable-queue file: 'queue-<series>/...' serves that
    series; 'releases/<x>...' serves every prefix of x's leading digits-and-dots run
    that is followed by '.', so 'releases/5.10.3/' serves '5' and '5.10', never '5.1'."""
    files = tree.filter(F.col("repo") == "stable").select("ref", "path").distinct()
    queue = files.filter(F.col("path").rlike("^queue-[^/]*/")).select(
        "ref", "path", F.regexp_extract("path", "^queue-([^/]*)/", 1).alias("series")
    )
    rel = files.filter(F.col("path").startswith("releases/")).withColumn(
        "_run", F.regexp_extract("path", r"^releases/([0-9.]*)", 1)
    )
    rel = rel.withColumn(
        "_cuts",
        F.expr("filter(sequence(1, greatest(length(_run), 1)), i -> substring(_run, i + 1, 1) = '.')"),
    ).select("ref", "path", F.explode(F.expr("transform(_cuts, i -> substring(_run, 1, i))")).alias("series"))
    return queue.unionByName(rel).filter(F.col("series") != "")


def hex_runs(lines: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``run``: the distinct lower-case hex runs of ``line``. A hex string lies in
    a line exactly when it lies in one of its runs."""
    return lines.select(*keep, F.explode(F.regexp_extract_all("line", F.lit("[0-9a-f]+"), 0)).alias("run")).distinct()


def windows(run: str, width: str) -> Column:
    """All parts of ``run`` that are ``width`` long; ``run`` must have that length."""
    return F.expr(f"transform(sequence(1, length({run}) - {width} + 1), i -> substring({run}, i, {width}))")


def dependencies(resolved: DataFrame, tree: DataFrame) -> DataFrame:
    """``(id, branch, series, dep_lines, dep)`` for the resolved open fixes that came through
    a stable series whose patches carry dependency lines."""
    sf = resolved.withColumn("series", extract("via", STABLE_VIA)).filter(
        F.col("series").isNotNull() & (F.col("status") == "ok")).select("id", "branch", "series", "full_sha")
    stable_lines = tree.filter(F.col("repo") == "stable")
    # only files of a series some open fix came through are searched for hashes
    files = stable_patch_series(tree).join(sf.select("series").distinct(), "series", "left_semi")
    searched = stable_lines.filter(F.col("line").rlike("[0-9a-f]{40}")).select("ref", "path", "line").join(
        files.select("ref", "path").distinct(), ["ref", "path"], "left_semi")
    mentions = hex_runs(searched, "ref", "path").filter(F.length("run") >= 40).select(
        "ref", "path", F.explode(windows("run", "40")).alias("full_sha")).distinct()
    carrying = sf.join(files.join(mentions, ["ref", "path"]), ["series", "full_sha"]).select(
        "id", "branch", "series", "ref", "path"
    ).distinct()
    dep_lines = stable_lines.filter(F.col("line").contains("Stable-dep-of")).select("ref", "path", "line_no", "line")
    j = carrying.join(dep_lines, ["ref", "path"])
    g = j.groupBy("id", "branch", "series").agg(F.sort_array(F.collect_list(F.struct("path", "line_no", "line"))).alias("_l"))
    first = F.col("_l")[0]["line"]
    return materialize(g.select(
        "id", "branch", "series",
        F.expr("transform(_l, x -> x.line)").alias("dep_lines"),
        F.nullif(F.regexp_extract(first, STABLE_DEP, 1), F.lit("")).alias("dep"),
    ), "stable-dependencies")


def stable_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Dependency lines of the stable patches carrying each open stable fix."""
    t = Tables(spark, root)
    return dependencies(resolved_open_fixes(t), t.tree_lines).select("id", "series", "dep_lines", "dep")


def verdicts(dependencies: DataFrame, fix_ledger: DataFrame, tree: DataFrame) -> DataFrame:
    """``(id, branch, dep, blacklist, reason)``: recommend blacklisting a fix whose
    stable dependency the branch neither tracks nor mentions."""
    deps = dependencies.filter(F.col("dep").isNotNull()).select("id", "branch", "dep")
    # ledger: some fix of the branch has a hash that starts with the dependency
    lengths = deps.select("branch", F.length("dep").alias("digits")).distinct()
    starts = fix_ledger.select("branch", "sha").join(lengths, "branch").filter(F.length("sha") >= F.col("digits")).select(
        "branch", F.expr("substring(sha, 1, digits)").alias("dep")).distinct()
    in_ledger = deps.join(starts, ["branch", "dep"], "left_semi").select("id")
    # tree: it occurs in a line under patches.own/ or in blacklist.conf of the branch. Only
    # branches with a dependency to look for are searched, by windows as long as its key.
    src = tree.filter(
        (F.col("repo") == "source") & (F.col("path").startswith("patches.own/") | (F.col("path") == "blacklist.conf"))
    ).select(F.col("ref").alias("branch"), "line").join(deps.select("branch").distinct(), "branch", "left_semi")
    keyed = deps.withColumn("key", F.substring("dep", 1, KEY_DIGITS))
    widths = keyed.select("branch", F.length("key").alias("width")).distinct()
    found = hex_runs(src, "branch").join(widths, "branch").filter(F.length("run") >= F.col("width")).select(
        "branch", F.explode(windows("run", "width")).alias("key"),
        # the run itself is needed only to find what is longer than a key
        F.when(F.col("width") == KEY_DIGITS, F.col("run")).alias("run"))
    # a run has dozens of windows, and hardly any is a key
    found = probable(found, "key", keyed.select("key")).distinct()
    in_tree = keyed.join(found, ["branch", "key"]).filter(
        (F.length("dep") <= KEY_DIGITS) | F.col("run").contains(F.col("dep"))).select("id")
    present = in_ledger.unionByName(in_tree).distinct().withColumn("_p", F.lit(True))
    out = deps.join(present, "id", "left")
    bl = F.col("_p").isNull()
    return out.select(
        "id", "branch", "dep", bl.alias("blacklist"),
        F.when(bl, F.concat(F.lit("Stable-dep-of: "), F.col("dep"), F.lit(" not included"))).alias("reason"),
    )


def dependency_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Open stable fixes recommended for blacklisting, with the reason."""
    t = Tables(spark, root)
    deps = dependencies(resolved_open_fixes(t), t.tree_lines)
    return verdicts(deps, t.fix_ledger, t.tree_lines).select("id", "dep", "blacklist", "reason")


def verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: open fixes, via stable, with a stable dependency, to blacklist."""
    t = Tables(spark, root)
    open_ = resolved_open_fixes(t)
    found = dependencies(open_, t.tree_lines)
    deps = found.filter(F.col("dep").isNotNull()).select("id", F.lit(True).alias("_dep"))
    vs = verdicts(found, t.fix_ledger, t.tree_lines).filter("blacklist").select("id", F.lit(True).alias("_bl"))
    j = open_.join(deps, "id", "left").join(vs, "id", "left")
    return j.groupBy("branch").agg(
        F.count(F.lit(1)).alias("open"),
        F.count(F.when(F.col("via").rlike(STABLE_VIA), 1)).alias("via_stable"),
        F.count("_dep").alias("with_dep"),
        F.count("_bl").alias("blacklist"),
    )


def triage_report(spark: SparkSession, root: str, subsys: str | None = None, branch: str | None = None,
                  label_dir: str | None = None) -> DataFrame:
    """The full review sheet, one row per open fix, of one subsystem or branch if given.

    verdict is 'blacklist' when stable took the fix only as a prerequisite of a change
    the branch lacks, else 'review'; a blacklist row carries only its reason. Review
    rows show the commit, the configs it touches, the release that first contained it,
    the commits it says it fixes with their releases, its via and dependency lines.
    With ``label_dir``, releases are kept there from one report to the next.
    """
    t = Tables(spark, root)
    r = resolved_open_fixes(t, subsys, branch).select("id", "subsys", "branch", "sha", "via", "full_sha", "status")
    c = materialize(commits_of(r, t.commit_log, "subject", "body", "patch", "files"), "open-commits")
    tags = first_releases(label_history(spark, t.commit_log, t.release_tags, label_dir)) if label_dir else \
        graph.containing_tag(t.commit_log, t.release_tags)
    found = dependencies(r, t.tree_lines)
    v = verdicts(found, t.fix_ledger, t.tree_lines).select("id", "blacklist", "reason")
    deps = found.select("id", "dep_lines")
    imp = impact(r, c, t.config_files, t.config_values).filter(F.col("label").isNotNull())
    cfg = imp.groupBy("id").agg(F.sort_array(F.collect_set("label")).alias("configs"))
    tr = cops.resolve_prefixes(cops.fix_trailers(c), t.commit_log, "abbrev", "fixed_sha").join(
        tags.select(F.col("sha").alias("fixed_sha"), F.col("tag").alias("ftag")), "fixed_sha", "left"
    )
    tr = tr.select(
        F.col("sha").alias("full_sha"), "line_no",
        F.concat(F.col("abbrev"), F.lit(" ("),
                 F.when(F.col("status") == "ok", F.coalesce("ftag", F.lit("no tag yet")))
                 .otherwise(F.concat(F.lit("SHA "), F.col("abbrev"), F.lit(" not known"))), F.lit(")")).alias("fx"),
    ).groupBy("full_sha").agg(F.sort_array(F.collect_list(F.struct("line_no", "fx"))).alias("_f"))
    tr = tr.select("full_sha", F.expr("transform(_f, x -> x.fx)").alias("fixes"))
    # The long texts come last, so that no later join shuffles them again.
    j = (
        r.join(v, "id", "left")
        .join(cfg, "id", "left")
        .join(deps, "id", "left")
        .join(tags.select(F.col("sha").alias("full_sha"), F.col("tag").alias("present_in")), "full_sha", "left")
        .join(tr, "full_sha", "left")
        .join(c.select(F.col("sha").alias("full_sha"), "subject", "body", "patch"), "full_sha", "left")
    )
    is_bl = F.coalesce(F.col("blacklist"), F.lit(False))

    def keep(name):
        return F.when(~is_bl, F.col(name)).alias(name)

    return j.select(
        "id", "subsys", "branch", "full_sha", "status",
        F.when(is_bl, "blacklist").otherwise("review").alias("verdict"),
        F.when(is_bl, F.col("reason")).alias("reason"),
        keep("subject"), keep("body"), keep("patch"), keep("configs"), keep("present_in"), keep("fixes"),
        keep("via"), keep("dep_lines"),
    )
