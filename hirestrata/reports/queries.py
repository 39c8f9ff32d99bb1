"""Query entry points that run each report against a directory of input tables.

Each takes `(spark, data_dir)` and derives the layer it needs from the inputs. If a lakehouse is available, pass
its stored tables to the report functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestrata.plans import gold, reclassify, silver
from hirestrata.plans.trials import materialize_gold_inputs, gold_rows, derive_silver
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
from hirestrata.scratch import materialize
from hirestrata.sources.inputs import read_raw_input, read_input
from hirestrata.sources.lakehouse import Lakehouse
from hirestrata.sources.tables import with_origin

DEFAULT_MONTH = "2026-03"
DEFAULT_COMPANY = "quorvexa systems"
DEFAULT_DOMAIN = "data_ai"


def primary_focus(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return each company's top tech domain for a month, showing where it is currently investing."""
    return serving.primary_focus(gold_rows(spark, data_dir), month)


def company_focus_history(
    spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return a company's monthly tech mix, showing how its strategy has changed."""
    return serving.company_focus_history(gold_rows(spark, data_dir), company)


def domain_demand(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """List tech domains by posting count for a month, showing which skills are most in demand."""
    return serving.domain_demand(gold_rows(spark, data_dir), month)


def domain_leaders(
    spark: SparkSession,
    data_dir: str,
    domain: str = DEFAULT_DOMAIN,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """List the companies hiring in a domain and month, ordered by posting count descending."""
    return serving.domain_leaders(gold_rows(spark, data_dir), domain, month)


def domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time posting count, share and rank per tech domain for the dashboard's headline metrics."""
    return serving.domain_totals(gold_rows(spark, data_dir))


def domain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and hiring companies per tech domain and month for the dashboard's trend chart."""
    return serving.domain_trend(gold_rows(spark, data_dir))


def strongest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by posting count in each tech domain for the dashboard's leaderboard."""
    return serving.strongest_companies(gold_rows(spark, data_dir))


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, months and companies in Gold as a sanity check before publishing."""
    return serving.gold_profile(gold_rows(spark, data_dir))


def capability_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver postings per capability domain, including non-tech, to monitor how many are unclassified."""
    return silver.domain_breakdown(derive_silver(spark, data_dir))


def focus_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a company's dominant capability changes, an early sign of a new strategy."""
    return trends.focus_shifts(gold_rows(spark, data_dir))


def domain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per tech domain to separate trend from seasonality."""
    return trends.domain_growth(gold_rows(spark, data_dir))


def rolling_tech_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rolling three-month tech mix, since a single month is noisy for small companies."""
    return trends.rolling_tech_mix(gold_rows(spark, data_dir))


def hiring_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a company's tech hiring spikes above its recent baseline, e.g. for a new project."""
    return trends.hiring_surges(gold_rows(spark, data_dir))


def intensity_rank_movers(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Report which companies moved up, moved down, entered or left the tech hiring ranking in a month."""
    return trends.intensity_rank_movers(gold_rows(spark, data_dir), month)


def new_capability_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when a company enters a new tech domain, with follow-up counts to distinguish one-off hires from new teams."""
    return trends.new_capability_entries(gold_rows(spark, data_dir))


def company_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's quarterly tech mix with the market's to separate specialization from market trends."""
    return trends.company_specialization(gold_rows(spark, data_dir))


def domain_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand concentration per domain and month, so a few large employers are not mistaken for the market."""
    return trends.domain_concentration(gold_rows(spark, data_dir))


def gold_restatements(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01"
) -> DataFrame:
    """Report how late-arriving postings fetched after `cutoff` changed the months that had ended by then."""
    postings = materialize_gold_inputs(spark, data_dir)
    return trends.restatements(
        gold.compute_tech_mix(silver.as_of(postings, cutoff)),
        gold.compute_tech_mix(postings),
        cutoff[:7],
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row of hiring metrics per company for side-by-side comparison."""
    return workforce.company_scorecard(derive_silver(spark, data_dir))


def seniority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seniority mix per company and domain to distinguish starting a team from staffing an existing one."""
    return workforce.seniority_mix(derive_silver(spark, data_dir))


def remote_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of remote postings per domain and month to track remote work trends."""
    return workforce.remote_share_trend(derive_silver(spark, data_dir))


def city_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities for on-site hiring per domain, with the top employer in each."""
    return workforce.city_hubs(derive_silver(spark, data_dir))


def hiring_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals by domain, seniority, remote flag and employment type for dashboard filters."""
    return workforce.hiring_subtotals(derive_silver(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pay quartiles per domain and seniority as a benchmark for offers."""
    return pay.salary_bands(derive_silver(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose pay is an outlier among similar jobs, mostly due to hourly rates and typos."""
    return pay.salary_outliers(derive_silver(spark, data_dir))


def company_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's pay relative to the market, controlling for role and city."""
    return pay.company_pay_index(derive_silver(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly postings that mention each skill in `skill_terms`, a more granular signal than titles."""
    return skills.skill_demand(
        derive_silver(spark, data_dir), read_input(spark, data_dir, "skill_terms")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skills that co-occur in postings, showing the tech stacks that employers use."""
    return skills.skill_pairs(
        derive_silver(spark, data_dir), read_input(spark, data_dir, "skill_terms")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how labels would change if `title_rules` replaced the built-in rules, before rolling them out."""
    return rules.rule_change_impact(
        derive_silver(spark, data_dir), read_input(spark, data_dir, "title_rules")
    )


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rule in `title_rules` as live, shadowed or unused, so ineffective rules can be removed."""
    return rules.keyword_audit(
        derive_silver(spark, data_dir), read_input(spark, data_dir, "title_rules")
    )


def built_in_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each built-in keyword as live, shadowed or unused, and count its substring-only matches."""
    return rules.keyword_audit(
        derive_silver(spark, data_dir), reclassify.built_in_rules(spark)
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the built-in rules and `title_rules` against `title_labels` to compare their accuracy."""
    return rules.rule_accuracy(
        read_input(spark, data_dir, "title_labels"),
        read_input(spark, data_dir, "title_rules"),
    )


def unclassified_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in unclassified titles as candidates for new rules."""
    return rules.unclassified_title_words(derive_silver(spark, data_dir))


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup from each raw title to the seniority level assigned by the built-in keywords."""
    return derivations.title_seniorities(_read_bronze(spark, data_dir))


def classify_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup from each raw title to the capability domain assigned by the built-in keywords."""
    return derivations.title_capabilities(_read_bronze(spark, data_dir))


def standardize_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each searched company name to its standardized form, showing which spellings are merged."""
    return derivations.company_spellings(_read_bronze(spark, data_dir))


def city_and_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and remote flag that Silver derives from each raw title and location."""
    return derivations.cities_and_remote(_read_bronze(spark, data_dir))


def paging_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's accepted pages and why pagination stopped, since a bad page excludes all later pages."""
    return extraction.paging_cutoff(_pages(spark, data_dir))


def searches_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tracked companies whose latest search was interrupted or that have never been searched."""
    return extraction.searches_to_retry(
        _pages(spark, data_dir), _read_tracked_companies(spark, data_dir)
    )


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, duplicate, skipped and loaded postings per extraction run to measure each run's yield."""
    return extraction.ingest_run_metrics(
        _pages(spark, data_dir),
        _read_tracked_companies(spark, data_dir),
        _read_bronze(spark, data_dir),
    )


def extraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the company coverage and ten most frequent categories of `posting_batch`."""
    return extraction.extraction_profile(read_input(spark, data_dir, "posting_batch"))


def tracked_company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracked companies with no postings, and postings for companies that are no longer tracked."""
    return extraction.tracked_company_coverage(
        _read_tracked_companies(spark, data_dir), _read_bronze(spark, data_dir)
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postings each company opened and closed between extraction dates, which Bronze does not capture."""
    return extraction.listing_churn(_pages(spark, data_dir))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of searches that return the same postings, where attribution depends only on list order."""
    return extraction.search_overlap(_pages(spark, data_dir))


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of `posting_batch` for review before loading."""
    return quality.batch_column_profile(read_input(spark, data_dir, "posting_batch"))


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Bronze against its schema and eight expectations, since the loader never rejects rows."""
    return quality.bronze_validation(
        read_raw_input(spark, data_dir, "raw_job_postings")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts from Bronze to Gold. Fails if a row is lost or duplicated."""
    bronze = _read_bronze(spark, data_dir)
    postings = materialize(silver.transform_to_silver(bronze).select(*gold.GRAIN))
    return quality.layer_reconciliation(
        bronze,
        silver.rejects(with_origin(bronze)),
        postings,
        gold.compute_tech_mix(postings),
    )


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each posting's title, location and pay. Silver keeps only the first version."""
    return history.posting_versions(_read_bronze(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies reposted under new IDs, which inflate a company's hiring signal."""
    return history.repost_chains(derive_silver(spark, data_dir))


def vacancy_tech_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's tech mix after deduplicating reposted vacancies."""
    return history.vacancy_tech_mix(derive_silver(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each month's postings fetched so far, based on historical ingestion lag."""
    return history.month_completeness(derive_silver(spark, data_dir))


def employer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a company's postings name a different employer, indicating how reliable its metrics are."""
    return employers.employer_mismatch(derive_silver(spark, data_dir))


def employer_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled employer names to the closest tracked company so they can be attributed to it."""
    return employers.employer_near_matches(
        derive_silver(spark, data_dir), _read_tracked_companies(spark, data_dir)
    )


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group searched and returned company names into corporate families for group-level reporting."""
    return employers.employer_name_groups(derive_silver(spark, data_dir))


def family_tech_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each corporate family's tech hiring per domain and month, ranked against other families."""
    return employers.family_tech_mix(derive_silver(spark, data_dir))


def companies_to_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers whose tech postings appear in other companies' searches, as candidates for the search list."""
    return employers.companies_to_track(
        derive_silver(spark, data_dir), _read_tracked_companies(spark, data_dir)
    )


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long postings stay listed per company and domain to identify hard-to-fill roles."""
    return lifetimes.posting_lifetimes(read_input(spark, data_dir, "api_page_archive"))


def talent_rivals(
    spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY
) -> DataFrame:
    """Score how closely each company competes with `company` for the same talent in the same cities."""
    return rivals.talent_rivals(derive_silver(spark, data_dir), company)


def company_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five most similar peers by hiring profile, for benchmarking."""
    return rivals.company_peers(derive_silver(spark, data_dir))


def approx_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and titles per domain from monthly sketches, merged for all-time counts."""
    lake = Lakehouse.temporary(spark)
    sketches.store_breadth_summaries(lake, derive_silver(spark, data_dir))
    return sketches.market_breadth(lake)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, median and p90 pay per domain and month to track pay without a full sort."""
    return sketches.salary_quantiles(derive_silver(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that account for a significant share of their domain, showing each domain's composition."""
    return sketches.frequent_titles(derive_silver(spark, data_dir))


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_job_postings")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_pages")


def _read_tracked_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "tracked_companies")
