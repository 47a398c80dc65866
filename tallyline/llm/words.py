"""What counts as a word: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the same with underscores behind it where ``df`` has such a column."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_or_empty(column: str) -> Column:
    """The column as text, with NULL read as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def without_blanks(text: Column) -> Column:
    """The text with every ASCII white-space character deleted."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")
