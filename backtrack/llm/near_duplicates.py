"""Texts whose word n-grams overlap, joined by prefix trees.

A text can be similar to another only if other texts have three quarters of its n-grams, which
few do. The n-grams of those are put in one order for all, the rarest first. Similar sets
share one of the first few of each, so texts with such an n-gram in common form groups, and
the links within a group are found by walking a prefix tree of its sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from backtrack.llm.common import numbered, pack, probable, read, unpack, without
from backtrack.llm.components import components
from backtrack.llm.prefix_tree import SetTree
from backtrack.llm.word_hashes import mix, word_hashes
from backtrack.sources.store import materialize

#: Texts are cut into n-grams in blocks of about so many bytes.
BLOCK = 1 << 22
#: Bytes of text whose n-grams one task counts.
COUNT_BYTES = 1 << 24
#: Sets, and their members together, that one task puts into a tree; larger groups are split.
TREE_SETS, TREE_MEMBERS = 5_000, 4_000_000


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Numbers and texts (A-Z lower-cased) in blocks of bounded size."""
    rows, texts, size = [], [], 0
    for b in batches:
        for row, text in zip(b["row"].to_pylist(), b["text"], strict=True):
            rows.append(row)
            texts.append((text.as_py() or "").encode().lower())
            size += len(texts[-1])
            if size >= BLOCK or len(rows) == 1 << 16:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def gram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text; fewer than n words count as one."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    words, start, _ = word_hashes(b"\n".join(texts))
    bound = np.concatenate([[0], np.searchsorted(start, ends)])
    grams = words[:max(len(words) - n + 1, 0)]
    for i in range(1, n):
        grams = mix(grams * np.uint64(3) + words[i:i + len(grams)])
    out = []
    for a, b in zip(bound[:-1], bound[1:], strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        else:
            whole = words[a:b][:1]
            for w in words[a + 1:b]:
                whole = mix(whole * np.uint64(3) + w)
            # Short sequences are no n-grams, even if the numbers should agree.
            out.append(mix(whole + np.uint64(b - a)))
    return out


def shared_members(texts: DataFrame, n: int) -> DataFrame:
    """(row, size, shared): how many n-grams each text has, and how many of them others have too.

    Hashes are dealt out by their leading bits; the next 32 are sent, so ``shared`` may be a
    little too high, never too low. An n-gram that several texts of a block have is sent once.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, ceil(np.log2(max(size, 1) / COUNT_BYTES)))

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            sets = gram_sets(block, n)
            sizes = np.array([len(s) for s in sets])
            grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="u2"), sizes)
            order = np.argsort(grams)
            key, owner = grams[order] >> np.uint64(32 - bits), owner[order]
            new = np.diff(key, prepend=key[:1] + np.uint64(1)) != 0
            once = new & np.append(new[1:], True)
            local = np.bincount(owner[~once], minlength=len(sets))
            messages = []
            for part, x in enumerate(np.split(np.arange(len(key)), np.searchsorted(
                    key >> np.uint64(32), np.arange(1, 1 << bits, dtype="u8")))):
                facts = [np.array(rows, "i8").tobytes(), pack(sizes), pack(local)] if not part else [None] * 3
                one, more = x[once[x]], x[(new & ~once)[x]]
                steps = [pack(np.diff(key[at], prepend=np.uint64(part << 32))) for at in (one, more)]
                if not part or len(x):
                    messages.append([part, rows[0], *facts, *steps, pack(owner[one])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*messages, strict=True), types, strict=True)], list(columns))

    def counted(messages: pa.Table) -> pa.Table:
        """Answers each block with the number of n-grams that each of its texts shares."""
        once, several = ([np.cumsum(unpack(x), dtype="u8") for x in messages[c].to_pylist()] for c in ("once", "several"))
        key = np.concatenate(once + several)
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        shared = np.zeros(len(key), bool)
        shared[order[1:]] = same
        shared[order[:-1]] |= same
        counts, at = [], 0
        for keys, owner in zip(once, messages["owner"].to_pylist(), strict=True):
            counts.append(pack(np.bincount(unpack(owner)[shared[at:at + len(keys)]])))
            at += len(keys)
        return messages.select(["block", "rows", "sizes", "local"]).append_column("counts", pa.array(counts, pa.binary()))

    def summed(answers: pa.Table) -> pa.Table:
        facts = next(x for x in answers.to_pylist() if x["rows"] is not None)
        shared = unpack(facts["local"]).astype("i8")
        for x in answers["counts"].to_pylist():
            count = unpack(x)
            shared[:len(count)] += count
        return pa.table({"row": np.frombuffer(facts["rows"], "i8"), "size": unpack(facts["sizes"]).astype("i8"),
                         "shared": shared})

    columns = {"part": "INT", "block": "BIGINT", "rows": "BINARY", "sizes": "BINARY", "local": "BINARY",
               "once": "BINARY", "several": "BINARY", "owner": "BINARY"}
    types = [{"INT": pa.int32(), "BIGINT": pa.int64(), "BINARY": pa.binary()}[t] for t in columns.values()]
    return materialize(
        texts.mapInArrow(told, ", ".join(map(" ".join, columns.items())))
        .groupBy("part").applyInArrow(counted, "block BIGINT, rows BINARY, sizes BINARY, local BINARY, counts BINARY")
        .groupBy("block").applyInArrow(summed, "row BIGINT, size BIGINT, shared BIGINT"), "shared-members")


def _sets(texts: DataFrame, n: int) -> DataFrame:
    """``texts`` (row, text) as (row, grams)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = gram_sets([(t.as_py() or "").encode().lower() for t in b["text"]], n)
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            grams = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view("i8")))
            yield pa.RecordBatch.from_arrays([b["row"], grams], ["row", "grams"])

    return materialize(texts.select("row", "text").mapInArrow(cut, "row BIGINT, grams ARRAY<BIGINT>"), "gram-sets")


def _tree_links(sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links (a, b) within each tree. ``sets`` has tree, row, grams and asked.

    Rows that are asked are linked with all similar ones of their tree. ``parts`` tasks
    share the trees.
    """
    def linked(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("tree", "ascending"), ("row", "ascending")]).combine_chunks()
        tree, row, asked = (rows[c].to_numpy() for c in ("tree", "row", "asked"))
        grams = rows["grams"].to_numpy()
        a, b = [], []
        starts = np.flatnonzero(np.concatenate([[True], tree[1:] != tree[:-1]])) if len(tree) else []
        for at, end in zip(starts, [*starts[1:], len(tree)], strict=True):
            sets = SetTree(list(grams[at:end]), percent)
            if asked[at:end].all():
                sets.link_all()
            else:
                sets.walk(np.flatnonzero(asked[at:end]))
            a.append(row[at:end])
            b.append(row[at:end][sets.label])
        a, b = (np.concatenate(x) if x else np.empty(0, "i8") for x in (a, b))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    part = F.pmod(F.xxhash64("tree"), F.lit(parts)).alias("part")
    return sets.select(part, "tree", "row", "asked", "grams").groupBy("part").applyInArrow(linked, "a BIGINT, b BIGINT")


def similar_rows(texts: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sizes (row, size) of all sets, and links (a, b) that connect all similar ones.

    ``texts`` has row and text. Rows that are linked through others need no link of their own.
    """
    facts = shared_members(texts, n)
    some = facts.where((F.col("size") > 0) & (F.col("shared") * 100 >= F.col("size") * percent)).select("row")
    # Few texts qualify, so the others aren't shuffled to find out.
    sets = _sets(probable(texts, "row", some).join(some.hint("merge"), "row"), n)
    copies, sets = _without_copies(sets)
    sets = materialize(sets.join(candidate_groups(sets, percent), "row"), "grouped-sets")
    sizes = _group_sizes(sets)
    parts = ceil((sizes.agg(F.sum("members")).first()[0] or 0) / TREE_MEMBERS) * 4 + 1
    links = copies.unionByName(_group_links(sets, sizes, percent, parts))
    large = sizes.where("split > 1").select("grp", "split")
    if not large.isEmpty():
        links = links.unionByName(_split_links(sets, large, percent, parts))
    return facts.select("row", "size"), links


def _group_sizes(sets: DataFrame) -> DataFrame:
    """(grp, split, members): how many blocks each group needs, and its sets' members."""
    members = F.sum(F.size("grams"))
    split = F.greatest(F.ceil(F.count(F.lit(1)) / TREE_SETS), F.ceil(members / TREE_MEMBERS)).cast("int")
    return materialize(sets.groupBy("grp").agg(split.alias("split"), members.alias("members")), "group-sizes")


def _group_links(sets: DataFrame, sizes: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links within the groups that fit one tree each."""
    whole = sets.join(sizes.where("split = 1").select("grp"), "grp")
    return materialize(
        _tree_links(whole.withColumn("tree", F.col("grp")).withColumn("asked", F.lit(True)), percent, parts), "links")


def _without_copies(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) from each set to the first equal one, and the sets without such copies."""
    marks = materialize(sets.select(
        "row", F.xxhash64("grams").alias("mark"), F.xxhash64(F.lit(1), F.col("grams")).alias("other_mark")), "set-marks")
    first = materialize(marks.groupBy("mark", "other_mark").agg(F.min("row").alias("b")), "first-copies")
    copies = materialize(
        marks.join(first, ["mark", "other_mark"]).where("row <> b").select(F.col("row").alias("a"), "b"), "copies")
    return copies, sets.join(copies.select(F.col("a").alias("row")), "row", "left_anti")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(row, grp): rows of different groups can't be similar.

    Members that only one set has are left out, the others ordered by how many sets have
    them. A set whose remaining members are too few for any pair drops out.
    """
    members = sets.select("row", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    shared = materialize(members.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-grams")
    least = F.ceil(F.lit(percent) * F.col("size") / 100)
    first = (
        members.join(shared, "gram").groupBy("row", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("grams"))
        .withColumn("want", (F.size("grams") - least + 1).cast("int")).where("want > 0")
        .select("row", F.explode(F.slice("grams", F.lit(1), F.col("want"))).alias("m")).select("row", "m.gram"))
    pairs = first.select(F.col("row").alias("a"), F.min("row").over(W.partitionBy("gram")).alias("b"))
    return components(pairs).select(F.col("node").alias("row"), F.col("component").alias("grp"))


def _split_links(sets: DataFrame, large: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links within groups too large for one tree.

    A group is cut into ``split`` blocks. The first block is held against all of them,
    which links most of a group of near copies. Then every row that is still apart from
    the largest set of linked rows is held against all blocks, one block of such rows at a time.
    """
    rows = materialize(
        sets.join(large, "grp").withColumn("block", F.pmod(F.xxhash64("row"), F.col("split")).cast("int")), "blocks")

    def against_all(asked: DataFrame) -> DataFrame:
        asked = asked.select("grp", "row", "grams", "split", F.col("block").alias("from_block"), F.lit(True).alias("asked"))
        froms = asked.select("grp", "from_block").distinct()
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("split") - 1)))
        held = rows.join(froms, "grp").select(
            "grp", "row", "grams", "split", "from_block", F.lit(False).alias("asked"), "block")
        both = asked.unionByName(held)
        # A row may be in both; it is asked then.
        both = both.groupBy("grp", "from_block", "block", "row").agg(
            F.max("asked").alias("asked"), F.first("grams").alias("grams"))
        both = both.withColumn("tree", F.xxhash64("grp", "from_block", "block"))
        return materialize(_tree_links(both, percent, parts * 2), "links")

    links = against_all(rows.where("block = 0"))
    linked = components(links).withColumnRenamed("node", "row")
    linked = materialize(
        rows.select("grp", "row").join(linked, "row", "left")
        .select("grp", "row", F.coalesce("component", "row").alias("component")), "linked")
    counts = linked.groupBy("grp", "component").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("grp").agg(F.max_by("component", F.struct("n", "component")).alias("most"))
    apart = linked.join(most, "grp").where("component <> most").select("row")
    return links.unionByName(against_all(rows.join(apart, "row", "left_semi")))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: id_col, n_shingles and component_id.

    Words are separated by ASCII white space, with A-Z lower-cased. Rows are linked when the
    distinct word ``n``-grams that they share are at least ``percent`` of those that either
    has; a text of fewer words is one n-gram. component_id is the smallest id that links lead
    to. Null and empty texts have no n-grams and are linked with nothing. Rows with null or
    repeated ids are compared like others; among rows without any id it is null.
    """
    texts, row = numbered(docs)
    texts = texts.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes, links = similar_rows(texts.select("row", "text"), n, percent)
    groups = components(links).withColumnRenamed("node", "row")
    ids = materialize(
        texts.select("row", "id").join(sizes, "row").join(groups, "row", "left"), "near-duplicate-groups")
    least = ids.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return ids.join(materialize(least, "component-ids"), "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of near duplicates.

    Null and empty texts all stay, whatever their ids.
    """
    rows, row = numbered(docs)
    texts = rows.select(F.col(row).alias("row"), F.col(text_col).alias("text"))
    groups = components(similar_rows(texts, n, percent)[1])
    gone = materialize(groups.where("component <> node").select(F.col("node").alias(row)), "near-copies")
    return without(rows, row, gone).drop(row)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read(spark, folder, "documents"))
