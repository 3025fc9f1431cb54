"""Helpers for building column expressions as SQL strings.

Most expressions here are generated once per feature. A SQL string takes a single JVM call,
whereas a tree of ``Column`` objects takes several per node.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it can contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def comma_separated(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """Return a SQL string literal. Escapes ``$`` too, or Spark would expand ``${setting}``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array(items: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of expressions that keeps its type even when empty."""
    return f"cast(array({', '.join(items)}) AS array<{element_type}>)"


def struct(fields: Mapping[str, str]) -> str:
    """Return SQL for a struct of named expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"


def evaluate_once(value: str) -> str:
    """Wrap an expression so that it is evaluated once per row, not inlined into each filter."""
    return f"explode(array({value}))"


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(rows: DataFrame, by: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the named columns and compute SQL aggregates."""
    aggregates = [expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items()]
    return rows.groupBy(*map(quoted, by)).agg(*aggregates)


def enforce_max_group_size(
    rows: DataFrame, limit: int, by: Sequence[str], message: str
) -> DataFrame:
    """Fail with ``message`` (a SQL expression) if a group is too large to collect into an array."""
    with_counts = derive(rows, _n=f"count(*) OVER (PARTITION BY {comma_separated(by)})")
    return with_counts.where(f"assert_true(_n <= {limit}, {message}) IS NULL").drop(
        "_n"
    )


def cross_join_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add a single-value global aggregate to every row using a scalar subquery."""
    return rows.withColumn(summary.columns[0], summary.scalar())
