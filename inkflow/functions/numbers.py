"""Strict reads of numbers and flags held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def digits_epoch(c: Column | str) -> Column:
    """Epoch seconds from text that is digits only after trimming spaces, else null.

    Values too large for a bigint are null rather than an error.
    """
    t = _trim_spaces(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike("^[0-9]+\\z"), t.try_cast("bigint"))


def signed_integer(c: Column | str) -> Column:
    """A bigint from text that is an optional minus and digits after trimming spaces."""
    t = _trim_spaces(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike("^-?[0-9]+\\z"), t.try_cast("bigint"))


def text_flag(c: Column | str) -> Column:
    """True or False in any letter case as a boolean; anything else is null."""
    t = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
