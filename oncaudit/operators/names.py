"""Matching names that differ by one typing error, without comparing all pairs.

A typing error is one character added, left out or replaced, or two neighbours
swapped. Two such names always have a form in common once each has lost at most
one character, so an equality join on those forms finds every pair; the few that
share a form without being close enough are told apart afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: str) -> Column:
    """Lower case, with single spaces between the parts and none around."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \\t\\r\\n]+", " "))


def _rest(name: str, at: Column | int) -> Column:
    return F.substring(name, at, F.length(name))


def without_character(name: str, at: Column) -> Column:
    """The name without its character at position ``at``, counted from 1."""
    return F.concat(F.substring(name, F.lit(1), at - 1), _rest(name, at + 1))


def swapped(name: str, at: Column) -> Column:
    """The name with its characters at ``at`` and the next position swapped."""
    return F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.lit(1)),
                    F.substring(name, at, F.lit(1)), _rest(name, at + 2))


def _forms(names: DataFrame, name: str) -> DataFrame:
    places = F.sequence(F.lit(0), F.length(name))
    form = F.transform(places, lambda i: F.xxhash64(F.when(i == 0, F.col(name)).otherwise(without_character(name, i))))
    return names.select(name, F.explode(F.array_distinct(form)).alias("_form"))


def names_one_typo_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a name of ``left`` and one of ``right`` with at most one typing error between them.

    Each side has one text column, and the names of the columns differ; NULLs
    match nothing.  Adds ``typos``, 0 or 1.
    """
    a, b = left.columns[0], right.columns[0]
    pairs = _forms(left.dropna().distinct(), a).join(_forms(right.dropna().distinct(), b), "_form").select(a, b).distinct()
    one_swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(a, i) == F.col(b))
    return pairs.filter((F.levenshtein(a, b) <= 1) | one_swap).withColumn("typos", (F.col(a) != F.col(b)).cast("int"))
