"""Helpers for missing values, numeric parsing and salaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Stated pay below this threshold is treated as an hourly or monthly rate, not an annual salary.
MIN_YEARLY_PAY = 10_000


def is_nan_text(text: Column | str) -> Column:
    """Check whether `text` equals 'nan' (case-insensitive), the placeholder for missing values in exports."""
    return F.when(F.octet_length(text) == 3, F.lower(text) == "nan").otherwise(False)


def nullify_nan(df: DataFrame) -> DataFrame:
    """Replace NaN values and 'nan' strings with null in every column."""
    nan_checks = {"string": is_nan_text, "double": F.isnan, "float": F.isnan}
    return df.withColumns(
        {
            name: F.when(~nan_checks[dtype](name), F.col(name))
            for name, dtype in df.dtypes
            if dtype in nan_checks
        }
    )


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column through a generator, so that downstream filters reuse its value instead of re-evaluating `expr`."""
    return df.withColumn(col_name, F.explode(F.array(expr)))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for text such as 'negotiable', 'nan' or 'Infinity'."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite. False for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def stated_pay() -> Column:
    """Return the midpoint of a posting's salary range, or null unless its bounds are finite, positive and ordered."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    return F.when(
        (salary_min > 0) & (salary_min <= salary_max) & is_finite(salary_max),
        salary_min / 2 + salary_max / 2,
    )


def yearly_pay() -> Column:
    """Return `stated_pay` if it is at least `MIN_YEARLY_PAY`, otherwise null."""
    pay = stated_pay()
    return F.when(pay >= MIN_YEARLY_PAY, pay)
