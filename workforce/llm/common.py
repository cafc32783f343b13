"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, leaving every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def text_or_empty(docs: DataFrame, column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(docs[column], F.lit(""))


def each(values: Column) -> Column:
    """``explode`` for arrays that are costly to compute; an empty array gives one null.

    For a plain ``explode`` the optimizer adds a check for empty arrays, which
    repeats the whole expression, once for every element where it is nested.
    """
    return F.explode_outer(values)
