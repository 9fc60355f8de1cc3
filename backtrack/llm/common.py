"""Small helpers shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backtrack.functions.filters import probable, unused
from backtrack.sources.store import materialize


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number for each row, and the name of that column.

    The numbers identify rows even where ids are null or repeated, and never change: they are
    the places of rows in the Parquet files that ``df`` reads. What isn't read straight from
    such files is written once with its numbers.
    """
    row, path = unused(df, "row_number"), unused(df, "file_path")
    try:
        placed = df.withColumns({path: F.col("_metadata.file_path"), row: F.col("_metadata.row_index")})
    except AnalysisException:
        return materialize(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row
    files = materialize(placed.select(path).distinct().withColumn("nth", F.row_number().over(Window.orderBy(path))), "files")
    files = files.select(F.col(path).alias(path + "_"), F.col("nth").alias(path + "nth"))
    # One short row for each file.
    found = placed.join(F.broadcast(files), F.col(path) == F.col(path + "_"))
    return found.withColumn(row, F.col(path + "nth").cast("long") * (1 << 36) + F.col(row)).select(*df.columns, row), row


def without(df: DataFrame, row: str, gone: DataFrame) -> DataFrame:
    """``df`` without the rows whose number ``row`` is in ``gone``, a written table of that column.

    Only rows that may be in it are shuffled; the others stay where they are.
    """
    checked = probable(df, row, gone).join(gone, row, "left_anti")
    return probable(df, row, gone, how="left_anti").unionByName(checked.select(*df.columns))


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Arrow lists of integers from their little-endian 32-bit forms."""
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def pack(numbers: np.ndarray, level: int = 9) -> bytes:
    """Whole numbers below 2**32, compressed byte by byte: first all lowest bytes, then the next."""
    planes = np.ascontiguousarray(np.asarray(numbers, "<u4").view("u1").reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(planes, asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], 4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, n).T).view("<u4").ravel()
