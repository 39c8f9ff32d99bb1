"""Registry of library functions exposed as CLI commands, keyed by group and name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from hirestrata.learning import forecast, roles, salary, segments, themes, titles
from hirestrata.learning import queries as model_queries
from hirestrata.plans import (
    backfill,
    bronze,
    compaction,
    drill,
    extract,
    gold,
    latest,
    medallion,
    reclassify,
    rollout,
    silver,
    withdrawal,
)
from hirestrata.plans import queries as job_queries
from hirestrata.reports import (
    derivations,
    employers,
    extraction,
    history,
    lifetimes,
    pay,
    quality,
    rivals,
    rules,
    serving,
    sketches,
    skills,
    trends,
    workforce,
)
from hirestrata.reports import queries as report_queries
from hirestrata.sources import search
from hirestrata.streaming import layers, monitors
from hirestrata.streaming import queries as stream_queries


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


JOBS = {
    "fetch": search.fetch_run,
    "run": medallion.run,
    "recovery_drill": drill.run_with_stops,
    "publication_drill": drill.reprocess_with_stops,
    "reprocess": medallion.reprocess,
    "inspect_pages": bronze.inspect_pages,
    "bronze_adopt": bronze.adopt_history,
    "bronze_ingest": bronze.ingest,
    "bronze_load_batch": bronze.load_batch,
    "silver_incremental": silver.run_incremental,
    "silver_rebuild": silver.rebuild,
    "silver_catch_up": silver.catch_up,
    "silver_backfill": backfill.backfill,
    "silver_rejects": silver.quarantine_rejects,
    "silver_compact": compaction.compact_silver,
    "withdraw": withdrawal.withdraw,
    "latest_start": latest.start_from,
    "latest_merge": latest.merge_batch,
    "gold_publish": gold.publish,
    "gold_refresh": gold.refresh_months,
    "gold_refresh_load": gold.refresh_load,
    "gold_roll_out": rollout.roll_out,
    "gold_roll_back": rollout.roll_back,
    "dashboard_extract": extract.refresh_extract,
    "breadth_summaries": sketches.store_breadth_summaries,
}

STREAMS = {
    "bronze": layers.start_bronze,
    "silver": layers.start_silver,
    "gold": layers.start_gold,
    "fetch_health": monitors.start_fetch_health,
    "sliding_demand": monitors.start_sliding_demand,
    "hiring_bursts": monitors.start_hiring_bursts,
}

REPORTS = _index_by_name(
    serving.sql,
    serving.primary_focus,
    serving.company_focus_history,
    serving.domain_demand,
    serving.domain_leaders,
    serving.domain_totals,
    serving.domain_trend,
    serving.strongest_companies,
    serving.gold_profile,
    trends.focus_shifts,
    trends.domain_growth,
    trends.rolling_tech_mix,
    trends.hiring_surges,
    trends.intensity_rank_movers,
    trends.new_capability_entries,
    trends.company_specialization,
    trends.domain_concentration,
    trends.restatements,
    workforce.company_scorecard,
    workforce.seniority_mix,
    workforce.remote_share_trend,
    workforce.city_hubs,
    workforce.hiring_subtotals,
    pay.salary_bands,
    pay.salary_outliers,
    pay.company_pay_index,
    skills.skill_demand,
    skills.skill_pairs,
    rivals.company_peers,
    rivals.talent_rivals,
    employers.employer_mismatch,
    employers.employer_near_matches,
    employers.employer_name_groups,
    employers.family_tech_mix,
    employers.companies_to_track,
    history.posting_versions,
    history.repost_chains,
    history.vacancy_tech_mix,
    history.month_completeness,
    silver.domain_breakdown,
    derivations.title_seniorities,
    derivations.title_capabilities,
    derivations.company_spellings,
    derivations.cities_and_remote,
    reclassify.built_in_rules,
    rules.rule_change_impact,
    rules.keyword_audit,
    rules.rule_accuracy,
    rules.unclassified_title_words,
    extraction.paging_cutoff,
    extraction.searches_to_retry,
    extraction.ingest_run_metrics,
    extraction.extraction_profile,
    extraction.tracked_company_coverage,
    extraction.listing_churn,
    lifetimes.posting_lifetimes,
    extraction.search_overlap,
    quality.batch_column_profile,
    quality.bronze_validation,
    quality.reconcile,
    medallion.layer_census,
    medallion.unused_folders,
    backfill.run_log,
    sketches.market_breadth,
    sketches.salary_quantiles,
    sketches.frequent_titles,
    monitors.hiring_bursts,
    titles.label_titles,
    salary.estimate_pay,
    forecast.forecast_hiring,
    segments.segment_companies,
    themes.discover_themes,
    roles.canonical_roles,
)

QUERIES = {
    name: function
    for module in (job_queries, report_queries, stream_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

GROUPS = {
    "job": ("batch jobs that fill and maintain a lakehouse", JOBS),
    "stream": ("streams that keep a lakehouse current as files arrive", STREAMS),
    "report": ("reports over the tables of a lakehouse", REPORTS),
    "query": ("ready-made runs over a folder of input tables", QUERIES),
}
