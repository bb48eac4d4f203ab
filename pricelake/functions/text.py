"""Text clean-up expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricelake.schemas import UNKNOWN_CODE

# Unicode white space plus the ASCII separators \x1c-\x1f, the characters a
# Python-style strip() removes.  Spark's trim() only removes spaces.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (Unicode, tabs and newlines)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Strip, then turn an empty result into NULL."""
    s = strip(c)
    return F.when(s != "", s)


def normalize_name(c) -> Column:
    """Commodity name as stored: stripped, upper-cased, ``UNKNOWN`` if blank."""
    return F.coalesce(F.upper(blank_to_null(c)), F.lit(UNKNOWN_CODE))


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    """Accented letters as a letter and its marks; Spark has no function for it."""
    return texts.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def folded(c) -> Column:
    """The text's letters and digits in upper case without accents, one space
    between words.  Meant for short lists of names: it runs in Python."""
    bare = F.regexp_replace(_decomposed(F.upper(_col(c))), r"\p{M}+", "")
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))
