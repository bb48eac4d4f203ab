"""Small tables with rows that often break code."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, id long, host string, fp string, doc string, n long"

WORDS = ("the quick brown fox jumps over the lazy dog while seven grey geese fly south and every river in the "
         "valley freezes before the first snow of winter covers all the fields").split()


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and
    columns named like ones that the operators make."""
    long = " ".join(f"{w}{i}" for i in range(3000) for w in WORDS[:10])
    rows = [(1, " ".join(WORDS), "en", "a"), (2, " ".join(WORDS), "en", "a"), (3, None, "en", None),
            (4, "", None, "a"), (5, " \n\t ", "en", ""), (6, long, None, "b"), (7, "word", "en", "b"),
            (8, "12 34 ...", "en", "c"), (None, "no id here", None, None), (9, "a\n\nb\na", "en", "c"),
            (9, "a\n\nb\na", "en", "c")]
    return spark.createDataFrame([(*r, r[0], "x", "y", "z", 0) for r in rows], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
