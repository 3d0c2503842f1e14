"""General helpers for writing DataFrame transformations as Spark SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each defined by a SQL expression over the existing columns of ``df``."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_sql_columns_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace expensive columns like ``with_sql_columns``, evaluating each exactly once per row.

    Spark inlines a regular column's expression into every downstream filter on it, and into the loop of a downstream
    explode or join. It does neither with the output of a generator.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    struct_fields = ", ".join(f"{sql} AS `{name}`" for name, sql in columns.items())
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({struct_fields})))")


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )


def text(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def double(value: float) -> str:
    """Return a double literal. Spark would parse a bare ``0.05`` as a decimal."""
    return f"{float(value)!r}D"


def decimal_literal(value: float) -> str:
    """Return a decimal literal, so a count can be compared with a fraction of another without rounding error."""
    return f"{value!r}BD"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above all numbers, so it passes ``>`` filters."""
    return f"IF(abs({expr}) < double('Infinity'), {expr}, NULL)"


def concat_distinct(array: str, separator: str) -> str:
    """Concatenate the distinct non-null elements of ``array`` in sorted order; null if there are none."""
    return f"nullif(array_join(sort_array(array_distinct({array})), {text(separator)}), '')"


def bins(start: str, end: str, width: int) -> str:
    """Return the indices of the bins of size ``width`` that overlap a non-empty half-open interval.

    Exploding intervals to bins turns an interval join into an equi-join.
    """
    return f"sequence(greatest({start}, 0) DIV {width}, ({end} - 1) DIV {width})"
