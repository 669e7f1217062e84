"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import checkpoint_root

# ASCII white space: the characters that separate words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, base: str, table: str = "documents") -> DataFrame:
    """One corpus table by its path, local or remote."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files.

    Later steps then start from storage that every executor sees, so a lost
    executor costs a reread and not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
