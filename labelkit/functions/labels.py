"""Label strings <-> arrays of class codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_labels(s: Column) -> Column:
    """Split a label string on runs of white space (blank, tab, newline, ...).

    Written order and repeats are kept and no empty token is produced; a null, empty or all-blank
    string gives an empty array, never null. (``split`` would keep empty edge tokens.)
    """
    return F.coalesce(F.regexp_extract_all(s, F.lit(r"\S+"), 0), F.array().cast("array<string>"))


def format_labels(labels: Column) -> Column:
    """Join an array of codes with single blanks; an empty or null array gives ''."""
    return F.coalesce(F.array_join(labels, " "), F.lit(""))
