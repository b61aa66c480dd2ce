"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.session import shared_dir

#: The ASCII white space that separates words, as a Java character class.
SPACES = r"[\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared checkpoint folder.

    Later steps read the stored rows, also after executors were lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
