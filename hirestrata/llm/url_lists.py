"""Point-in-time matching of captures against URL blocklists and allowlists, as of each capture's fetch time.

A list is a changelog with the columns `pattern`, `action`, `effective_at` and `expires_at`. A pattern is a host with
an optional path, such as "example.com/forum". It matches all subdomains, and all subpaths on segment boundaries. The
action is "block", "allow" or "remove". An entry is valid from its `effective_at` (inclusive) until it expires or is
superseded by the next entry for its pattern (exclusive), so reprocessing a past crawl gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from hirestrata.functions.times import to_epoch_seconds
from hirestrata.llm.frames import pack_row_struct
from hirestrata.operators.dedup import keep_first
from hirestrata.operators.joins import join_null_safe
from hirestrata.scratch import materialize

_MICROSECONDS_PER_DAY = 86_400_000_000
_UNBOUNDED_MICROSECONDS = 1 << 62
_AUTHORITY_AND_PATH_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?([^/\\?#\s]*)([^?#\s]*)"
)
_URL_KEY = ["host", "path"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's `host`, `path`, `action` and interval [`valid_from`, `valid_to`) in epoch microseconds.

    An entry without a start time has no lower bound, and one without an expiry is valid until superseded. Ties on
    pattern and start time are broken by action (block, then allow, then remove) and then by latest expiry. Entries
    without a host or with an unknown action are dropped. The intervals of a pattern never overlap.

    `day` is the day of `valid_from`. That day's entries are the most recent ones from `day_from` until `day_to`.
    Each window partition holds one day of a pattern or one row per day, so a long history does not cause skew.
    """
    entries = entries.select(
        *_host_and_path("pattern"),
        F.lower(F.trim("action")).alias("action"),
        F.nvl(
            _to_epoch_microseconds(entries, "effective_at"),
            F.lit(-_UNBOUNDED_MICROSECONDS),
        ).alias("valid_from"),
        F.nvl(
            _to_epoch_microseconds(entries, "expires_at"),
            F.lit(_UNBOUNDED_MICROSECONDS),
        ).alias("expiry"),
    )
    priority = F.expr("array_position(array('remove', 'allow', 'block'), action)")
    entries = entries.filter((priority > 0) & (F.col("host") != ""))
    entries = keep_first(
        entries, [*_URL_KEY, "valid_from"], [priority.desc(), F.desc("expiry")]
    )
    entries = entries.withColumn(
        "day", F.expr(f"valid_from DIV {_MICROSECONDS_PER_DAY}")
    )
    day_ranges = entries.groupBy(*_URL_KEY, "day").agg(
        F.min("valid_from").alias("day_from")
    )
    day_ranges = day_ranges.withColumn(
        "day_to",
        F.lead("day_from", 1, _UNBOUNDED_MICROSECONDS).over(
            Window.partitionBy(*_URL_KEY).orderBy("day")
        ),
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*_URL_KEY, "day").orderBy("valid_from")
    )
    valid_to = F.least(next_valid_from, "day_to", "expiry")
    return (
        entries.join(day_ranges, [*_URL_KEY, "day"])
        .withColumn("valid_to", valid_to)
        .drop("expiry")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the matching `rule` and `action` for each capture's `url` as of `fetched_at`.

    Among the entries valid at that time, the longest host wins, then the longest path. Host matching ignores case,
    port, user info and a trailing dot. Path matching is case-sensitive and ignores the query and fragment. Captures
    with no matching entry, or with a null or unparseable URL or time, are not blocked and have a null rule. Times
    without a zone are treated as UTC. All rows, including duplicates, and all columns are preserved, except that
    existing `blocked`, `rule` and `action` columns are replaced.

    The as-of join runs in two steps, first to the latest day with an entry and then to the entry itself, to avoid
    comparing a capture with a pattern's full history. Both are equi-joins, so adaptive query execution (AQE) can
    split the partitions of skewed hosts.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_depths = intervals.selectExpr(
        r"max(size(split(host, '\\.')))", "max(size(split(path, '/')))"
    ).first()
    max_labels, max_segments = (depth or 1 for depth in max_depths)
    captures = captures.select(
        pack_row_struct(captures, without=["blocked", "rule", "action"]),
        *_host_and_path("url"),
        _to_epoch_microseconds(captures, "fetched_at").alias("at"),
    )
    # Truncate hosts and paths to the maximum depth of any entry, since the rest of a URL cannot affect matching.
    site_expr = f"struct(substring_index(host, '.', -{max_labels}) AS host, substring_index(path, '/', {max_segments}) AS path)"
    captures = captures.selectExpr("row", "at", f"{site_expr} AS site")
    lookup_keys = (
        captures.select("site", "at")
        .distinct()
        .selectExpr(
            "*", r"explode(sequence(1, size(split(site.host, '\\.')))) AS labels"
        )
        .selectExpr(
            "*", "explode(sequence(1, size(split(site.path, '/')))) AS segments"
        )
        .withColumn("host", F.expr("substring_index(site.host, '.', -labels)"))
        .withColumn("path", F.expr("substring_index(site.path, '/', segments)"))
    )
    day_ranges = intervals.filter("valid_from = day_from").select(
        *_URL_KEY, "day", "day_from", "day_to"
    )
    rules = intervals.filter("action != 'remove'").select(
        *_URL_KEY, "day", "action", "valid_from", "valid_to"
    )
    day_matches = lookup_keys.join(day_ranges, _URL_KEY).filter(
        "at >= day_from AND at < day_to"
    )
    matches = day_matches.join(rules, [*_URL_KEY, "day"]).filter(
        "at >= valid_from AND at < valid_to"
    )
    best_matches = keep_first(
        matches, ["site", "at"], [F.desc("labels"), F.desc("segments")]
    )
    best_matches = best_matches.selectExpr(
        "site", "at", "host || path AS rule", "action"
    )
    captures_with_rules = join_null_safe(captures, best_matches, ["site", "at"], "left")
    return captures_with_rules.selectExpr(
        "row.*", "action <=> 'block' AS blocked", "rule", "action"
    )


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL or pattern, stripping user info, port, a leading "*." and outer dots."""
    authority = F.substring_index(
        F.regexp_extract(url, _AUTHORITY_AND_PATH_PATTERN, 1), "@", -1
    )
    return F.btrim(F.lower(F.regexp_replace(authority, r":\d*$", "")), F.lit("*."))


def _host_and_path(url_col: str) -> list[Column]:
    """Return `host` and `path` columns, normalizing the path to single slashes with no trailing slash."""
    path = F.regexp_replace(
        F.regexp_extract(url_col, _AUTHORITY_AND_PATH_PATTERN, 2), r"[/\\]+", "/"
    )
    return [url_host(url_col).alias("host"), F.rtrim(path, F.lit("/")).alias("path")]


def _to_epoch_microseconds(df: DataFrame, time_col: str) -> Column:
    """Convert a timestamp, date or string column to UTC epoch microseconds, regardless of the session time zone."""
    if isinstance(df.select(time_col).schema[0].dataType, TimestampType):
        return F.unix_micros(time_col)
    return (
        to_epoch_seconds(F.col(time_col).try_cast("timestamp_ntz")) * 1_000_000
    ).cast("long")
