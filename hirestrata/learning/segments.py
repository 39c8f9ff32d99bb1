"""Cluster companies into strategy segments by the distribution of their tech postings across domains."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.functions.titles import TECH_DOMAINS
from hirestrata.learning.training import SEED, in_fixed_order
from hirestrata.scratch import materialize

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5
NUM_INITIALIZATIONS = 2
MAX_ITERATIONS = 60
CONVERGENCE_TOLERANCE = 1e-3


def segment_companies(gold: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each company's `tech_jobs`, `mix` (domain shares in `TECH_DOMAINS` order) and `segment`.

    K-means runs on the distinct mixes, weighted by company count. The lowest-cost of several initializations is kept.
    """
    total_jobs = F.sum("job_count")
    shares = (
        F.expr(f"sum(if(capability_domain = '{domain}', job_count, 0))") / total_jobs
        for domain in TECH_DOMAINS
    )
    companies = materialize(
        gold.groupBy("company_clean").agg(
            total_jobs.alias("tech_jobs"), F.array(*shares).alias("mix")
        )
    )
    count = companies.count()
    if not count:
        return companies.withColumn("segment", F.lit(0))

    features = array_to_vector(F.col("mix"))
    kmeans = KMeans(
        k=segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    with in_fixed_order(
        companies.groupBy("mix").count().withColumn("features", features),
        count,
        ["mix"],
    ) as train_df:
        models = [
            kmeans.setSeed(SEED + run).fit(train_df)
            for run in range(NUM_INITIALIZATIONS)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segmented = best_model.transform(companies.withColumn("features", features)).drop(
        "features"
    )
    for profile in segment_profiles(segmented).collect():
        log.info("Segment: %s", profile.asDict())
    return segmented


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's company count and mean share of every tech domain."""
    mean_shares = (
        F.avg(F.col("mix")[index]).alias(domain)
        for index, domain in enumerate(TECH_DOMAINS)
    )
    return segmented.groupBy("segment").agg(
        F.count("*").alias("companies"), *mean_shares
    )
