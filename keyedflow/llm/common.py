"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import job_folder

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back.

    This cuts the lineage: later jobs start from the files, also after a lost
    executor, and nothing upstream is computed twice.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES, -1), "")


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """One hash per run of ``width`` words.

    A shorter text is one shingle of all its words; a text without words has
    none.
    """

    def runs(h: Column) -> Column:
        last = F.size(h) - width
        return (
            F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[h[i + k] for k in range(width)])))
            .when(F.size(h) > 0, F.array(F.xxhash64(h)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), runs)
