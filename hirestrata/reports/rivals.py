"""Reports on which companies compete for the same talent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestrata.operators.joins import join_null_safe
from hirestrata.operators.linear import iterate_linear
from hirestrata.operators.neighbours import nearest_neighbours
from hirestrata.scratch import materialize

MARKET_KEY = ("capability_domain", "seniority", "city")
RESTART_PROBABILITY = 0.15
WALK_LENGTH = 10
PEER_COUNT = 5
PEER_TOLERANCE = 0.049
# At this value, about 99% of companies get peers within the tolerance; see `nearest_neighbours`.
PEER_DETOUR = 2.5


def company_peers(
    silver: DataFrame, count: int = PEER_COUNT, tolerance: float = PEER_TOLERANCE
) -> DataFrame:
    """Find each company's nearest neighbours by cosine similarity of posting counts per domain and seniority."""
    role = F.concat_ws("/", "capability_domain", "seniority").alias("role")
    counts = materialize(silver.groupBy("company_clean", role).count())
    profiles = counts.groupBy("company_clean").pivot("role").sum("count")
    vector = F.array(
        *(F.zeroifnull(f"`{name}`") for name in profiles.columns[1:])
    ).cast("array<double>")
    company_vectors = profiles.select(
        F.col("company_clean").alias("id"), vector.alias("vector")
    )
    peers = nearest_neighbours(company_vectors, count, tolerance, PEER_DETOUR)
    return peers.toDF("company_clean", "peer_rank", "peer", "similarity")


def talent_rivals(
    silver: DataFrame, company: str, walk_length: int = WALK_LENGTH
) -> DataFrame:
    """Score every company by how closely it competes with `company`; the scores sum to 1.

    Uses personalized PageRank on a bipartite graph of companies and markets (domain, seniority, city). The random
    walk alternates between the two, weighted by posting count, and restarts at `company` with `RESTART_PROBABILITY`.
    """
    market = F.to_json(F.array(*MARKET_KEY)).alias("market")
    counts = (
        silver.filter(F.col("city") != "")
        .groupBy("company_clean", *MARKET_KEY)
        .agg(F.count("*").alias("postings"))
    )
    edges = materialize(counts.select("company_clean", market, "postings"))
    seed_company = (
        edges.filter(F.col("company_clean") == company)
        .select("company_clean")
        .distinct()
    )
    restart_term = seed_company.selectExpr(
        "'to_companies'",
        "company_clean",
        "company_clean",
        "0d",
        f"{RESTART_PROBABILITY}d",
    )
    steps = (
        _build_transition_step(edges, "to_markets", "company_clean", "market", 1.0)
        .union(
            _build_transition_step(
                edges,
                "to_companies",
                "market",
                "company_clean",
                1 - RESTART_PROBABILITY,
            )
        )
        .union(restart_term)
    )
    initial_scores = seed_company.selectExpr("company_clean AS node", "1d AS value")
    scores = iterate_linear(
        steps, initial_scores, ["to_markets", "to_companies"] * walk_length
    )
    return scores.toDF("company_clean", "score").filter("score > 0")


def _build_transition_step(
    edges: DataFrame, step: str, source_col: str, target_col: str, damping: float
) -> DataFrame:
    """Build one step's transition weights: posting counts normalized per source node and scaled by `damping`."""
    totals = edges.groupBy(source_col).agg(F.sum("postings").alias("total"))
    return join_null_safe(edges, totals, [source_col]).select(
        F.lit(step).alias("step"),
        F.col(source_col).alias("source"),
        F.col(target_col).alias("target"),
        (F.col("postings") / F.col("total") * damping).alias("weight"),
        F.lit(0.0).alias("offset"),
    )
