"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space separates words; every other character belongs to one.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, in order; a NULL or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def scanned(values: Column, combine=lambda a, b: a + b) -> Column:
    """Running totals of a numeric array (or running `combine`), in log2(n) passes.

    Pass r combines each element with the one 2^r places before it, so an
    array of any length costs n log n steps instead of one growing copy per
    element.
    """
    passes = F.when(F.size(values) > 1, F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )

    def one_pass(acc: Column, r: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), r)
        return F.transform(acc, lambda x, i: F.when(i >= step, combine(x, F.get(acc, i - step))).otherwise(x))

    return F.aggregate(passes, values, one_pass)


def crc32_of(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes; a NULL text counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
