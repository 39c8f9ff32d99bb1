"""Forecast each company's tech postings as its market share times the forecast market total.

Most companies have too few postings to estimate trend or seasonality, but both are visible at the market level.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.times import to_month_index, shift_month
from hirestrata.reports.trends import with_month_index
from hirestrata.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12
# Decay factors: a month's weight in a company's market share, relative to the next month. Selected by backtesting.
DECAY_CANDIDATES = (0.9, 1.0, 0.8, 0.65, 0.5)


def forecast_hiring(
    gold: DataFrame, last_known: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast the `horizon` months after `last_known` for each company seen by then, alongside actuals from Gold.

    Months are indexed by `step`, where 0 is `last_known`. Only steps up to and including 0 are used for training.
    """
    step = (F.col("month_no") - to_month_index(F.lit(last_known))).alias("step")
    history = (
        with_month_index(gold)
        .select("company_clean", step, F.col("total_tech_jobs").alias("jobs"))
        .distinct()
    )
    history = materialize(history.filter(F.col("step") <= horizon))
    train_df = history.filter("step <= 0")
    market_jobs = Counter(dict(train_df.groupBy("step").sum("jobs").collect()))
    decay = _select_best_decay(train_df, market_jobs, horizon)
    log.info("Forecasting with a monthly decay of %s", decay)

    forecasts = [
        F.struct(
            F.lit(shift_month(last_known, step)).alias("year_month"),
            _sum_jobs_at_step(step).alias("actual_jobs"),
            F.round(
                _decayed_market_share(market_jobs, decay, 0)
                * _forecast_market(market_jobs, step),
                6,
            ).alias("forecast_jobs"),
        )
        for step in range(1, horizon + 1)
    ]
    companies = history.groupBy("company_clean").agg(
        F.min("step").alias("since"), F.array(*forecasts).alias("months")
    )
    return companies.filter("since <= 0").select("company_clean", F.inline("months"))


def _forecast_market(market_jobs: Counter, step: int) -> float:
    """Return a seasonal naive forecast scaled by year-over-year growth, or the recent mean if history is too short."""
    recent_months = [
        month for month in range(-5, 1) if month >= min(market_jobs, default=0)
    ]
    yoy_months = [
        month for month in recent_months if market_jobs[month - MONTHS_PER_YEAR]
    ]
    if yoy_months and market_jobs[step - MONTHS_PER_YEAR]:
        growth = sum(market_jobs[month] for month in yoy_months) / sum(
            market_jobs[month - MONTHS_PER_YEAR] for month in yoy_months
        )
        return market_jobs[step - MONTHS_PER_YEAR] * growth
    return sum(market_jobs[month] for month in recent_months) / len(recent_months)


def _select_best_decay(
    train_df: DataFrame, market_jobs: Counter, horizon: int
) -> float:
    """Select the decay factor with the lowest absolute error in a backtest on the last `horizon` training months."""
    abs_errors = [
        sum(
            F.abs(
                _sum_jobs_at_step(step)
                - _decayed_market_share(market_jobs, decay, -horizon)
                * market_jobs[step]
            )
            for step in range(1 - horizon, 1)
        )
        for decay in DECAY_CANDIDATES
    ]
    company_errors = train_df.groupBy("company_clean").agg(
        F.array(*abs_errors).alias("errors")
    )
    total_errors = company_errors.agg(
        *(F.sum(F.col("errors")[i]) for i in range(len(DECAY_CANDIDATES)))
    ).first()
    return min(
        zip(DECAY_CANDIDATES, total_errors),
        key=lambda candidate: round(candidate[1] or 0, 3),
    )[0]


def _decayed_market_share(market_jobs: Counter, decay: float, last_step: int) -> Column:
    """Build an aggregate expression for a company's exponentially weighted market share through `last_step`."""
    weighted_total = sum(
        jobs * decay ** (last_step - step)
        for step, jobs in sorted(market_jobs.items())
        if step <= last_step
    )
    return F.expr(
        f"sum(if(step <= {last_step}, jobs * pow({decay}, {last_step} - step), 0))"
    ) / (weighted_total or 1)


def _sum_jobs_at_step(step: int) -> Column:
    return F.expr(f"sum(if(step = {step}, jobs, 0))")
