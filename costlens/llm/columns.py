"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once per row, however often `use` reads it.

    The optimizer may copy an expression into every place that reads it, also
    inside lambdas; the argument of a lambda is computed before it runs.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
