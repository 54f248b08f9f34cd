"""Order-independent aggregate expressions over string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_values_sql(column: str) -> str:
    """Return SQL for a group's distinct non-null values, sorted and comma-separated, or null if there are none."""
    return f"CASE WHEN count(`{column}`) > 0 THEN array_join(sort_array(collect_set(`{column}`)), ',') END"


def exact_mean(column: str) -> Column:
    """Compute the mean of a column of numeric strings as a struct of ``value`` (double) and ``exact`` (decimal).

    Decimal sums avoid floating-point error, so 89.9 and 90.1 average to exactly 90 in any order. They have a scale
    of 18; ``value`` also accounts for digits beyond that. Sums of 1e20 or more overflow the decimal type, and only
    then is ``exact`` null and ``value`` the floating-point mean. The structs sort by mean, nulls first.
    """
    decimal = f"try_cast({column} AS DECIMAL(38, 18))"
    total = f"CASE WHEN count({decimal}) = count({column}) THEN try_sum({decimal}) END"
    exact = f"try_divide({total}, count({column}))"
    residual = f"sum(double({column}) - double({decimal}))"
    value = f"IF(abs({exact}) >= 0.01, double({exact}), try_divide(double({total}) + {residual}, count({column})))"
    return F.expr(
        f"struct(coalesce({value}, avg(double({column}))) AS value, {exact} AS exact)"
    )


def mean_meets_threshold(mean: str, threshold: int) -> Column:
    """Return whether an :func:`exact_mean` is at least ``threshold``, or null if the mean is null."""
    return F.expr(f"coalesce({mean}.exact >= {threshold}, {mean}.value >= {threshold})")


def format_mean(mean: str) -> Column:
    """Format an :func:`exact_mean` for storage: fixed-point, one to six decimals, rounded half away from zero."""
    rounded = f"coalesce(string(round({mean}.exact, 6)), format_string('%.6f', round({mean}.value, 6)))"
    return F.expr(
        f"CASE WHEN {mean}.value IS NOT NULL THEN regexp_replace({rounded}, '0{{1,5}}$', '') END"
    )
