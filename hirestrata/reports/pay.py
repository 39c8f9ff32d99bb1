"""Salary reports computed from Silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.values import stated_pay, yearly_pay
from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.linear import iterate_linear
from hirestrata.operators.quantiles import exact_quantiles
from hirestrata.scratch import materialize

ROLE_KEY = ("capability_domain", "seniority")
QUARTILES = {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75}
OUTLIER_IQR_MULTIPLIER = 1.5

# Pay model factors in fitting order, each mapped to its regularization strength: the number of
# pseudo-observations that shrink its effects toward zero.
PAY_FACTORS = {"role": 0, "city": 5, "company": 5}
BACKFITTING_ITERATIONS = 10


def with_pay(silver: DataFrame) -> DataFrame:
    """Add a `pay` column and drop postings with no stated pay."""
    return silver.withColumn("pay", stated_pay()).filter(F.col("pay").isNotNull())


def salary_bands(silver: DataFrame) -> DataFrame:
    """Compute exact pay quartiles, mean pay and the number of postings with stated pay per domain and seniority."""
    pay_counts = materialize(
        silver.groupBy(*ROLE_KEY, stated_pay().alias("pay")).agg(
            F.count("*").alias("copies")
        )
    )
    stated_pay_count = F.sum(
        F.when(F.col("pay").isNotNull(), F.col("copies")).otherwise(0)
    )
    role_stats = pay_counts.groupBy(*ROLE_KEY).agg(
        F.sum("copies").alias("postings"),
        stated_pay_count.alias("paid_postings"),
        F.try_divide(F.sum(F.col("pay") * F.col("copies")), stated_pay_count).alias(
            "pay_mean"
        ),
    )
    bands = join_null_safe(
        role_stats,
        exact_quantiles(pay_counts, ROLE_KEY, "pay", "copies", QUARTILES),
        ROLE_KEY,
        "left",
    )
    return bands.select(*ROLE_KEY, "postings", "paid_postings", *QUARTILES, "pay_mean")


def salary_outliers(silver: DataFrame) -> DataFrame:
    """Find postings whose pay is an outlier for their role by the IQR rule, such as hourly rates or extra digits."""
    postings_with_pay = materialize(
        with_pay(silver).select("job_id", "company_clean", *ROLE_KEY, "pay")
    )
    pay_counts = postings_with_pay.groupBy(*ROLE_KEY, "pay").agg(
        F.count("*").alias("copies")
    )
    bands = materialize(
        exact_quantiles(pay_counts, ROLE_KEY, "pay", "copies", QUARTILES)
    )
    margin = (F.col("pay_p75") - F.col("pay_p25")) * OUTLIER_IQR_MULTIPLIER
    pay = F.col("pay")
    direction = F.when(pay < F.col("pay_p25") - margin, "low").when(
        pay > F.col("pay_p75") + margin, "high"
    )
    return (
        join_null_safe(postings_with_pay, bands, ROLE_KEY)
        .select(*postings_with_pay.columns, "pay_median", direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def company_pay_index(
    silver: DataFrame, passes: int = BACKFITTING_ITERATIONS
) -> DataFrame:
    """Compute each company's pay index, controlling for role and city. Values over 1 mean above-market pay.

    An additive model of log pay is fitted by backfitting: each step refits one factor's effects to the residuals of
    the other two. The updates depend only on per-level totals and level co-occurrence counts, so the iterations run
    on those aggregates and the postings are scanned once.
    """
    levels = {
        "role": _factor_level_key("role", *ROLE_KEY),
        "city": _factor_level_key("city", "city"),
        "company": _factor_level_key("company", "company_clean"),
    }
    postings_with_pay = silver.withColumn("pay", yearly_pay()).filter(
        F.col("pay").isNotNull()
    )
    group_stats = postings_with_pay.groupBy(*ROLE_KEY, "city", "company_clean").agg(
        F.count("*").alias("postings"), F.sum(F.log("pay")).alias("log_pay")
    )
    group_stats = materialize(
        group_stats.withColumns(levels).select(
            *PAY_FACTORS, "company_clean", "postings", "log_pay"
        )
    )
    initial_effects = group_stats.select(
        F.col("role").alias("node"), F.lit(0.0).alias("value")
    ).limit(0)
    effects = iterate_linear(
        _backfitting_steps(group_stats), initial_effects, list(PAY_FACTORS) * passes
    )
    companies = group_stats.groupBy(
        "company_clean", F.col("company").alias("node")
    ).agg(F.sum("postings").alias("paid_postings"))
    return companies.join(effects, "node").select(
        "company_clean", "paid_postings", F.exp("value").alias("pay_index")
    )


def _factor_level_key(factor: str, *columns: str) -> Column:
    """Build a unique key for a factor level, with no collisions even for null or empty values."""
    return F.to_json(F.array(F.lit(factor), *columns))


def _backfitting_steps(group_stats: DataFrame) -> DataFrame:
    """Build one linear update step per factor, which refits that factor's effects and leaves the others unchanged."""
    factors = F.lit(list(PAY_FACTORS))
    targets = group_stats.select(
        "*",
        F.explode(F.map_from_arrays(factors, F.array(*PAY_FACTORS))).alias(
            "factor", "target"
        ),
    )
    shrinkage = F.map_from_arrays(factors, F.lit(list(PAY_FACTORS.values())))[
        F.col("factor")
    ]
    totals = targets.groupBy("factor", "target").agg(
        (F.sum("postings") + shrinkage).alias("divisor"),
        F.sum("log_pay").alias("log_pay"),
    )
    cooccurrences = (
        targets.withColumn("source", F.explode(F.array(*PAY_FACTORS)))
        .filter("source <> target")
        .groupBy("target", "source")
        .agg(F.sum("postings").alias("postings"))
    )
    other_effects = join_null_safe(cooccurrences, totals, ["target"]).selectExpr(
        "factor AS step",
        "source",
        "target",
        "-postings / divisor AS weight",
        "0d AS offset",
    )
    own_effect = totals.withColumn("step", F.explode(factors)).selectExpr(
        "step",
        "target AS source",
        "target",
        "if(step = factor, 0d, 1d) AS weight",
        "if(step = factor, log_pay / divisor, 0d) AS offset",
    )
    return other_effects.unionByName(own_effect)
