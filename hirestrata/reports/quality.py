"""Data quality checks: missing values, implausible values and reconciliation across layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.times import format_year_month
from hirestrata.functions.titles import has_usable_title, is_tech
from hirestrata.functions.values import is_finite, is_nan_text
from hirestrata.plans.reclassify import apply_published_labels
from hirestrata.plans.silver import is_withdrawn, rejects
from hirestrata.schemas import BATCH_SCHEMA, BRONZE_SCHEMA, DOUBLE, TEXT, require_schema
from hirestrata.sources.inputs import create_small_dataframe
from hirestrata.sources.lakehouse import Lakehouse

# The search API truncates descriptions to this many characters.
DESCRIPTION_LIMIT = 500


def batch_column_profile(batch: DataFrame) -> DataFrame:
    """Count null, 'nan', blank and distinct values for each text and salary column of a flat extraction batch.

    Each column's values are counted in one pass, so heavily skewed values are partially aggregated before the
    shuffle.
    """
    text_columns = [field.name for field in BATCH_SCHEMA if field.dataType == TEXT]
    numeric_columns = [field.name for field in BATCH_SCHEMA if field.dataType == DOUBLE]
    # Adding zero normalizes -0.0 to 0.0, so each number has a unique string representation. NaN casts to 'NaN'.
    as_text = batch.select(
        *text_columns,
        *((F.col(name) + 0.0).cast(TEXT).alias(name) for name in numeric_columns),
    )
    value_counts = (
        as_text.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null row per column so every column is reported even if the batch is empty.
    value_counts = value_counts.union(
        create_small_dataframe(
            batch.sparkSession,
            [(name, None, 0) for name in as_text.columns],
            value_counts.schema,
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_value = F.isnotnull("value") & ~is_nan_text("value")
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        count_rows_where(F.isnull("value")).alias("null_rows"),
        count_rows_where(is_nan_text("value")).alias("nan_rows"),
        count_rows_where(F.trim("value") == "").alias("blank_rows"),
        F.count_if(has_value).alias("distinct_values"),
        F.max(
            F.when(
                has_value & F.col("column_name").isin(text_columns), F.length("value")
            )
        ).alias("max_length"),
    )


def bronze_validation(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each of eight quality checks. Raises `SchemaError` on a Bronze schema mismatch."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    row_checks = {
        "null_id": F.isnull("job_id"),
        "bad_title": ~has_usable_title(),
        "null_created": F.isnull("created"),
        "created_after_extraction": F.col("created") > F.col("extracted_at"),
        "bad_salary": ~is_finite(salary_min)
        | (salary_min <= 0)
        | ~is_finite(salary_max)
        | (salary_max <= 0),
        "swapped_salary": is_finite(salary_min)
        & is_finite(salary_max)
        & (salary_min > salary_max),
        "cut_description": F.length("description") >= DESCRIPTION_LIMIT,
    }
    by_job_id = require_schema(bronze, BRONZE_SCHEMA).groupBy("job_id")
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in row_checks.items()
    )
    counts_per_id = by_job_id.agg(F.count("*").alias("copies"), *failure_counts)
    totals = counts_per_id.agg(
        F.sum("copies").alias("total_rows"),
        F.expr(
            "sum(copies) FILTER (WHERE copies > 1 AND job_id IS NOT NULL) AS repeated_id"
        ),
        *(F.sum(name).alias(name) for name in row_checks),
    )
    check_results = totals.fillna(0).unpivot(
        "total_rows", None, "check_name", "failing_rows"
    )
    return check_results.selectExpr(
        "check_name", "failing_rows", "total_rows", "failing_rows = 0 AS passed"
    )


def layer_reconciliation(
    bronze: DataFrame, rejected: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile monthly row counts, computed independently for each layer. Evaluating the result fails on a mismatch."""
    month = format_year_month("created").alias("year_month")
    layer_counts = [
        bronze.groupBy(month).agg(F.count("*").alias("bronze_rows")),
        rejected.groupBy(month).agg(F.count("*").alias("dropped_rows")),
        silver.groupBy("year_month").agg(
            F.count("*").alias("silver_rows"),
            F.count_if(~is_tech()).alias("non_tech_rows"),
        ),
        gold.groupBy("year_month").agg(F.sum("job_count").alias("gold_jobs")),
    ]
    combined = layer_counts[0]
    for counts in layer_counts[1:]:
        combined = combined.unionByName(counts, allowMissingColumns=True)
    aggregations = (
        F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]
    )
    monthly_counts = combined.groupBy("year_month").agg(*aggregations)
    is_reconciled = F.expr(
        "bronze_rows = dropped_rows + silver_rows AND silver_rows = non_tech_rows + gold_jobs"
    )
    error_message = F.concat(
        F.lit("The layers do not add up: "),
        F.to_json(F.struct(*monthly_counts.columns)),
    )
    return monthly_counts.filter(F.assert_true(is_reconciled, error_message).isNull())


def reconcile(lake: Lakehouse) -> DataFrame:
    """Reconcile all stored Bronze rows, failing if Silver or Gold counts differ from what reprocessing would produce."""
    rejected = rejects(lake.bronze.read(origin=True), is_withdrawn(lake))
    return layer_reconciliation(
        lake.bronze.read(),
        rejected,
        apply_published_labels(lake, lake.silver.read()),
        lake.gold.read(),
    )
