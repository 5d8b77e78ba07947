"""Line and word splitting with the single-space rule.

A line splits at each single space; trailing empty tokens are removed, so
'a  b  ' gives a, '', b and ' a' gives '', a; an empty line gives one empty
token and a line of only spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def split_line(line: Column) -> Column:
    """Tokens of one line under the single-space rule."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def split_lines(text: Column) -> Column:
    """Lines of a text split at '\\n' (a null text has none)."""
    return F.when(text.isNotNull(), F.split(text, "\n")).otherwise(F.array().cast("array<string>"))
