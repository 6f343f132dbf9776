"""Filter on computed columns without re-evaluating their expressions.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting each column by its expression. For cheap columns that is
what we want; for a parsed JSON document it means parsing the text again for
every reference in the predicate (filters get no common-subexpression
elimination). Routing the rows through a generator stops the substitution:
the flag is computed once in the projection, each row becomes a one-element
array kept or emptied by the flag, and ``inline`` emits the survivors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it.

    A lambda variable holds its value; a plain column expression may be evaluated
    anew for every reference.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def where_computed(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows of ``df`` where ``predicate`` (over already computed columns) is true."""
    cols = df.columns
    flagged = df.select(F.struct(*cols).alias("_row"), F.coalesce(predicate, F.lit(False)).alias("_keep"))
    kept = flagged.select(F.inline(F.filter(F.array(F.col("_row")), lambda _: F.col("_keep"))))
    return kept.select(*cols)
