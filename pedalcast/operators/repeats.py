"""Telling rows of repeated keys from the rest, without moving the rows.

Of delivered rides few share their id with another one. Comparing whole rows
per id would shuffle and sort all of them; here only the ids' hashes are, and
the rows to compare are found by a lookup whose size is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places to which the hashes of repeated keys fall; 64 share a row of the lookup,
#: so it never has more than a million rows.
PLACES = 1 << 26


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` no other row has, and the others.

    All rows of a repeated key are in the second part. It also has the rows whose
    key shares its place with a repeated one, so it may hold single rows as well.
    """
    code = F.xxhash64(key)
    repeated = df.groupBy(code.alias("_code")).count().where("count > 1")
    place = F.pmod("_code", F.lit(PLACES))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    places = repeated.select(place.alias("_place"))
    lookup = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))

    placed = df.withColumn("_place", F.pmod(code, F.lit(PLACES)))
    marked = placed.join(F.broadcast(lookup), F.shiftright("_place", 6) == F.col("_word"), "left")
    taken = F.coalesce(F.getbit("_bits", (F.col("_place") % 64).cast("int")), F.lit(0)) == 1
    return marked.where(~taken).select(*df.columns), marked.where(taken).select(*df.columns)


def in_many_files(df: DataFrame) -> bool:
    """Whether ``df`` is read from at least as many files as there are cores.

    Only then do its rows keep all cores busy where they are read; the rows of
    few files are better dealt out anew.
    """
    return len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism
