"""Stored ledgers: the fixes and the tables of names they use.

Every version of a ledger has the same tables. The fixes are readable rows; beside them each
table of names lists the subsystems, hashes, branches and so on that were ever seen, with
ids by first appearance, also those that no fix uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.operators.ids import upsert_dimension
from backtrack.sources.store import LedgerStore, materialize, new_run_dir

#: Tables of names, and the column of the fixes that has these names.
FIX_NAMES = {"subsys": "subsys", "shas": "sha", "branch": "branch", "via": "via"}
CVE_NAMES = {"branch": "branch", "shas": "sha", "refs": "ref", "products": "fixed_by"}
NAME_SCHEMA = "dimension STRING, id BIGINT, name STRING, kver INT"


@dataclass(frozen=True)
class Ledger:
    """Fixes, and ``names(dimension, id, name, kver)`` for the tables that ``columns`` lists.

    Only branches of the CVE ledger have a kver.
    """

    fixes: DataFrame
    names: DataFrame
    columns: dict[str, str]

    def add_names(self, seen: DataFrame) -> Ledger:
        """Names of ``seen(dimension, name, kver, doc_seq, line_no)`` that are new get the next ids."""
        names = upsert_dimension(self.names, seen, "name", ["doc_seq", "line_no"], ("dimension",))
        return replace(self, names=materialize(names, "ledger-names"))

    def used_names(self) -> DataFrame:
        """(dimension, name) of the names that some fix uses."""
        return names_in(self.fixes, self.columns).select("dimension", "name").distinct()


def names_in(rows: DataFrame, columns: dict[str, str], kver: str = "NULL") -> DataFrame:
    """(dimension, name, kver) for every value of ``columns`` (dimension: column), with its
    doc_seq and line_no if ``rows`` have them. ``kver`` says where branches have theirs."""
    named = [F.struct(F.lit(d).alias("dimension"), F.col(c).alias("name"),
                      F.expr(kver if d == "branch" else "NULL").cast("int").alias("kver")) for d, c in columns.items()]
    kept = [c for c in rows.columns if c in ("doc_seq", "line_no")]
    return rows.select(*kept, F.inline(F.array(*named))).filter(F.col("name").isNotNull())


def new_ledger(fixes: DataFrame, columns: dict[str, str]) -> Ledger:
    """A ledger that was never stored; its names get ids in the order of the fixes."""
    kver = "kver" if "kver" in fixes.columns else "NULL"
    rows = fixes.select(*columns.values(), *(["kver"] if kver == "kver" else []),
                        F.col("id").alias("doc_seq"), F.lit(0).alias("line_no"))
    none = fixes.sparkSession.createDataFrame([], NAME_SCHEMA)
    return Ledger(fixes, none, columns).add_names(names_in(rows, columns, kver))


def newest_ledger(spark: SparkSession, store_dir: str | None, exported: Callable[[], DataFrame],
                  columns: dict[str, str]) -> Ledger:
    """The newest version in ``store_dir``; if it has none, a new ledger of the exported fixes."""
    store = LedgerStore(spark, store_dir) if store_dir else None
    if not store or not store.latest():
        return new_ledger(exported(), columns)
    names = [store.read(d).select(F.lit(d).alias("dimension"), "id", "name", "kver") for d in columns]
    out = names[0]
    for n in names[1:]:
        out = out.unionByName(n)
    return Ledger(store.read("fixes"), out, columns)


def write_ledger(spark: SparkSession, store_dir: str | None, ledger: Ledger, batch_id: int | None = None,
                 step: str | None = None, reports: dict[str, DataFrame] | None = None) -> LedgerStore:
    """Write the next version, in a new store if none is named."""
    store = LedgerStore(spark, store_dir or new_run_dir(spark, "ledger"))
    names = {d: ledger.names.filter(F.col("dimension") == d).select("id", "name", "kver") for d in ledger.columns}
    store.write({**names, "fixes": ledger.fixes}, batch_id, step, reports)
    return store


def keyed_rows(ledger: Ledger) -> DataFrame:
    """All tables of names and the fixes, as (table_name, id, name, kver, ...): a fix has the ids
    of its names in place of the names."""
    fixes = ledger.fixes.select("*", F.lit("fixes").alias("table_name"), F.lit(None).cast("string").alias("name"))
    for dimension, column in ledger.columns.items():
        ids = ledger.names.filter(F.col("dimension") == dimension).select(
            F.col("name").alias(column), F.col("id").alias("_id"))
        fixes = fixes.join(ids, column, "left").drop(column).withColumnRenamed("_id", column)
    names = ledger.names.withColumnRenamed("dimension", "table_name")
    return names.unionByName(fixes, allowMissingColumns=True)
