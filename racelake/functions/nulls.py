"""Null checks across multiple columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def missing_flags(*columns: str) -> dict[str, Column]:
    """Return a ``<column>_was_missing`` null indicator for each column, for use with ``withColumns``."""
    return {f"{column}_was_missing": expr(f"`{column}` IS NULL") for column in columns}
