"""Approximate nearest neighbours by inner product.

Vectors are dealt out by chance to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, stored as flat arrays in one row. Queries search every shard in
blocks, and the best of all shards are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import read
from backtrack.llm.neighbour_graph import Graph, build, search
from backtrack.sources.store import materialize

#: Vectors in a shard, about; a graph of these takes some 10 MB and a few seconds to build.
SHARD_ROWS = 8192
#: Queries that one task takes through one shard.
BLOCK_ROWS = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and one of them not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard: size, shard, ids, vectors, levels and links.

    ``size`` is the number of components; vectors of different sizes lie in different
    shards. Equal vectors are one node with their ``copies`` smallest ids, as no more of
    them can be among the nearest ``copies``. Unusable vectors and null ids are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    # Spark applies the limit before it shuffles, so a vector with very many copies is no burden.
    nth = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    nodes = materialize(
        rows.withColumn("nth", nth).where(F.col("nth") <= copies).groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids")), "vector-nodes")
    shards = max(1, ceil(nodes.count() / SHARD_ROWS))

    def graph(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("first")
        vectors = np.stack(nodes["vector"].to_numpy())
        g = build(vectors)
        row = {
            "size": nodes["size"][0].as_py(), "shard": nodes["shard"][0].as_py(), "ids": nodes["ids"].to_pylist(),
            "vectors": vectors.tobytes(), "levels": [x.astype("i4").tobytes() for x in g.levels],
            "links": [g.links[0].tobytes()] + [x[n].tobytes() for x, n in zip(g.links[1:], g.levels[1:], strict=True)],
        }
        return pa.Table.from_pylist([row], schema=pa.schema([
            ("size", pa.int32()), ("shard", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))),
            ("vectors", pa.binary()), ("levels", pa.list_(pa.binary())), ("links", pa.list_(pa.binary()))]))

    dealt = nodes.withColumn("first", F.get("ids", F.lit(0))).withColumn("size", F.size("vector")).withColumn(
        "shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("size", "shard").applyInArrow(
        graph, "size INT, shard INT, ids ARRAY<ARRAY<BIGINT>>, vectors BINARY, levels ARRAY<BINARY>, "
        "links ARRAY<BINARY>"), "vector-graphs")


def load_graph(row: dict) -> tuple[Graph, np.ndarray]:
    """A shard's graph and its original vectors."""
    from backtrack.llm.neighbour_graph import lifted

    vectors = np.frombuffer(row["vectors"]).reshape(len(row["ids"]), row["size"])
    levels = [np.frombuffer(x, "i4") for x in row["levels"]]
    links = []
    for nodes, flat in zip(levels, row["links"], strict=True):
        links.append(np.full((len(vectors), len(flat) // 4 // len(nodes)), -1, "i4"))
        links[-1][nodes] = np.frombuffer(flat, "i4").reshape(len(nodes), -1)
    return Graph(lifted(vectors), levels, links), vectors


def nearest(queries: DataFrame, index: DataFrame, k: int, effort: int = 160, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest found for each query.

    The index needs ``k`` + 1 copies or more, as a query isn't its own neighbour. ``effort``
    nodes of each shard are kept in sight during the search. Scores are exact; equal ones
    rank by smaller id. Queries with null ids or unusable vectors have no result, repeated
    ones one.
    """
    queries = queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    queries = materialize(
        queries.where(F.col("query_id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["query_id"])
        .withColumn("size", F.size("vector")), "vector-queries")
    blocks = max(1, ceil(queries.count() / BLOCK_ROWS))

    def best(queries: pa.Table, shard: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if queries.num_rows and shard.num_rows:
            row = shard.drop_columns("block").to_pylist()[0]
            graph, vectors = load_graph(row)
            wanted = np.stack(queries["vector"].to_numpy())
            for query, q, found in zip(
                    queries["query_id"].to_pylist(), wanted, search(graph, wanted, max(effort, k + 1)), strict=True):
                found = found[found >= 0]
                score = (vectors[found] * q).sum(1)
                # Whatever ties with the last one stays, so that ids decide among them.
                least = np.sort(score)[-(k + 1):][:1]
                near = sorted(
                    (-score[i], x) for i in np.flatnonzero(score >= least) for x in row["ids"][found[i]] if x != query)
                out += [(query, x, -s) for s, x in near[:k]]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    shards = index.select("size", "shard")
    asked = queries.join(shards, "size").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    offered = index.select(
        F.col("size").alias("of_size"), F.col("shard").alias("of_shard"), "ids", "vectors", "levels", "links",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).withColumn("size", F.col("of_size"))
    found = asked.groupBy("size", "shard", "block").cogroup(offered.groupBy("of_size", "of_shard", "block")).applyInArrow(
        best, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all of them."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), build_index(vectors, copies=21), k=20)
