"""An optimizer barrier that ensures expensive columns are evaluated exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline

from wickwatch.functions.columns import record


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like `withColumns`, but prevent the optimizer from duplicating their expressions.

    Predicate pushdown inlines a regular column's expression into the filter, so a document would be parsed
    once per reference. Generator output is never inlined, so the columns are wrapped in a single-row generator.
    """
    return rows.select("*", inline(array(record(**columns))))
