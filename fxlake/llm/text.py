"""Column helpers shared by the corpus operators.

They are built-in Spark functions only, so text stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Without this the optimizer may copy an expensive expression into each
    element of a lambda that refers to it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def positions(count: Column) -> Column:
    """The array 0, 1, .. count - 1; empty for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(
        F.array().cast("array<int>"))


def spaced_words(text: Column) -> Column:
    """The maximal runs of anything but ASCII white space; none for NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)  # ASCII only, where the fast general function does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


