"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def whole(text: str = "text") -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def running_totals(values: Column) -> Column:
    """Running totals of a non-empty array of numbers, in blocks of its root so that long arrays stay affordable."""
    zero, none = F.lit(0).cast("long"), F.array().cast("array<long>")

    def block(items: Column, start: Column) -> Column:
        return F.aggregate(
            items,
            F.struct(start.alias("total"), none.alias("all")),
            lambda a, v: F.struct(
                (a["total"] + v).cast("long").alias("total"), F.concat(a["all"], F.array((a["total"] + v).cast("long"))).alias("all")
            ),
        )

    def over(v: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(v))).cast("int")
        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.size(v) / step).cast("int") - 1),
            F.struct(zero.alias("total"), F.array().cast("array<array<long>>").alias("all")),
            lambda a, b: let(
                block(F.slice(v, b * step + 1, step), a["total"]),
                lambda r: F.struct(r["total"].alias("total"), F.concat(a["all"], F.array(r["all"])).alias("all")),
            ),
            lambda a: F.flatten(a["all"]),
        )

    return let(values, over)
