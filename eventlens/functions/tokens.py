"""Splitting text lines into words the way the word-count jobs define it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column) -> Column:
    """The tokens of a line: trailing spaces (U+0020) removed, then split on each single
    space. Leading and inner empty tokens are kept, an empty line gives one empty token
    and a line of only spaces gives none. Tabs, punctuation and case stay in tokens."""
    stripped = F.rtrim(line)
    only_spaces = (F.length(line) > 0) & (F.length(stripped) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))
