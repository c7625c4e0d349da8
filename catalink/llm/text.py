"""Column expressions and table access that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import table_path

#: The ASCII white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A capital or title-case letter outside A-Z.
OTHER_CAPITALS = r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files instead of computing the rows again, also
    after an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is.

    ``lower`` is much faster than ``translate`` and gives the same string
    unless other capital letters occur.
    """
    return F.when(text.rlike(OTHER_CAPITALS), F.translate(text, CAPITALS, CAPITALS.lower())).otherwise(F.lower(text))
