"""Point-in-time matching of web captures against a URL blocklist, as of each fetch date.

A blocklist is a changelog of dated entries with these columns:

- ``pattern``: a domain, which also matches its subdomains, with an optional path prefix;
- ``action``: ``block``, ``allow`` (an exception to a broader block) or ``remove`` (a delisting);
- ``listed_on``: the UTC date on which the entry takes effect;
- ``expires_on`` (optional): the first date on which it no longer applies.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.llm import urls
from bandcast.llm.rows import unnest_columns, nest_columns
from bandcast.operators.joins import salted_join
from bandcast.operators.ranges import RANGE, assign_ranges, compute_range_boundaries
from bandcast.sources.workspace import materialize, staged

# In ascending priority. The highest priority wins among a pattern's entries on the same day.
ACTIONS = ("remove", "allow", "block")

_ADDED_COLUMNS = ("blocked", "matched_pattern", "valid_from", "valid_to")
_SORT_COLUMNS = ("pattern", "day", "tie")
_MAX_EPOCH_DAY = 2**31 - 1
_SECONDS_PER_DAY = 86_400


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a changelog to (pattern, action, valid_from, valid_to) intervals.

    An entry is valid until it expires or the next entry for its pattern takes effect, so a
    pattern's intervals never overlap. A null ``valid_to`` means open-ended. Entries without a host,
    a date or a known action are ignored. Entries are first deduplicated per pattern and day, and
    the window is partitioned by month to bound its size for frequently updated patterns.
    """
    pattern = F.col("pattern")
    expiry = F.col("expires_on") if "expires_on" in entries.columns else F.lit(None)
    priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    daily = (
        entries.filter(
            (urls.host(pattern) != "") & (priority > 0) & F.col("listed_on").isNotNull()
        )
        .groupBy(
            _build_pattern(
                urls.host_labels(pattern), urls.path_segments(pattern)
            ).alias("pattern"),
            F.col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(
            F.max(
                F.struct(priority, _to_epoch_day(expiry).alias("expiry"), "action")
            ).alias("entry")
        )
    )
    daily = daily.withColumn("month", F.trunc("valid_from", "month"))
    next_month_valid_from = F.lead(F.min("valid_from")).over(
        Window.partitionBy("pattern").orderBy("month")
    )
    monthly = daily.groupBy("pattern", "month").agg(
        next_month_valid_from.alias("next_month")
    )
    month_window = Window.partitionBy("pattern", "month").orderBy("valid_from")
    next_valid_from = F.coalesce(F.lead("valid_from").over(month_window), "next_month")
    end_day = F.nullif(
        F.least(_to_epoch_day(next_valid_from), F.col("entry.expiry")),
        F.lit(_MAX_EPOCH_DAY),
    )
    intervals = daily.join(monthly, ["pattern", "month"]).select(
        "pattern",
        "entry.action",
        "valid_from",
        F.date_from_unix_date(end_day).alias("valid_to"),
    )
    is_non_empty = _to_epoch_day(F.col("valid_from")) < _to_epoch_day(F.col("valid_to"))
    return intervals.filter((F.col("action") != "remove") & is_non_empty)


def apply_url_list(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture (``url``, ``fetched_at``) against the blocklist as of its fetch time.

    The most specific active entry takes precedence: the longest domain, then the longest path.
    Adds ``blocked``, plus that entry's ``matched_pattern``, ``valid_from`` and ``valid_to``, which
    are null if no entry matches.

    Captures without a host or fetch time never match and are not blocked. An empty list blocks
    nothing. Duplicate captures are preserved, and empty input gives empty output. All input
    columns are preserved, except those replaced by an added column of the same name.
    """
    with staged(build_validity_intervals(entries)) as intervals:
        # Truncate URLs to the maximum pattern depth, since deeper parts cannot affect a match.
        max_labels, max_segments = intervals.agg(
            F.coalesce(F.max(F.size(urls.host_labels(F.col("pattern")))), F.lit(1)),
            F.coalesce(F.max(F.size(urls.path_segments(F.col("pattern")))), F.lit(0)),
        ).first()
        url = F.col("url")
        visit_key = F.struct(
            F.reverse(F.slice(F.reverse(urls.host_labels(url)), 1, max_labels)).alias(
                "labels"
            ),
            F.slice(urls.path_segments(url), 1, max_segments).alias("segments"),
            F.floor(
                F.col("fetched_at").cast("timestamp").cast("long") / _SECONDS_PER_DAY
            )
            .cast("int")
            .alias("day"),
        )
        nested = nest_columns(captures, _ADDED_COLUMNS, visit=visit_key)
        with staged(nested.select("visit").distinct()) as visits:
            best_matches = materialize(
                _as_of_join(_expand_candidate_patterns(visits), intervals)
                .groupBy("visit")
                .agg(F.max_by("interval", "specificity").alias("interval"))
            )
    annotated = salted_join(nested, best_matches, ["visit"]).withColumns(
        {
            "blocked": F.col("interval.action").eqNullSafe("block"),
            "matched_pattern": F.col("interval.pattern"),
            "valid_from": F.col("interval.valid_from"),
            "valid_to": F.col("interval.valid_to"),
        }
    )
    return unnest_columns(annotated, _ADDED_COLUMNS)


def _expand_candidate_patterns(visits: DataFrame) -> DataFrame:
    """Explode each visit into candidate patterns: every domain suffix with every path prefix."""
    labels = F.col("visit.labels")
    segments = F.col("visit.segments")
    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")
    candidate_pattern = _build_pattern(
        F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
    )
    return (
        visits.filter(labels.isNotNull() & F.col("visit.day").isNotNull())
        .withColumn("n_labels", F.explode(F.sequence(F.lit(1), F.size(labels))))
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .select(
            candidate_pattern.alias("pattern"),
            "visit.day",
            F.xxhash64("visit").alias("tie"),
            "visit",
            F.struct(n_labels, n_segments).alias("specificity"),
        )
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the interval valid for its pattern and day, in one sort and scan.

    Rows are evenly range-partitioned by (pattern, day) and a tiebreaker, so a skewed domain is
    spread across many tasks, even within one day. Each interval is replicated to every range it
    spans. Intervals don't overlap, so this adds at most one copy per range.
    """
    # A null tiebreaker sorts an interval before the candidates on its first day.
    interval_starts = intervals.select(
        "pattern",
        _to_epoch_day(F.col("valid_from")).alias("day"),
        F.lit(None).cast("long").alias("tie"),
        F.struct("*").alias("interval"),
    )
    end_day = _to_epoch_day(F.col("interval.valid_to"))
    boundaries = compute_range_boundaries(
        candidates.select(*_SORT_COLUMNS).union(interval_starts.select(*_SORT_COLUMNS)),
        _SORT_COLUMNS,
    )
    replicated_intervals = (
        assign_ranges(interval_starts, _SORT_COLUMNS, boundaries)
        .withColumnRenamed(RANGE, "first_range")
        .transform(assign_ranges, ["pattern", end_day, "tie"], boundaries)
        .withColumn(RANGE, F.explode(F.sequence("first_range", RANGE)))
        .drop("first_range")
    )
    forward_fill_window = (
        Window.partitionBy(RANGE, "pattern")
        .orderBy("day", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        assign_ranges(candidates, _SORT_COLUMNS, boundaries)
        .unionByName(replicated_intervals, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, RANGE)
        .withColumn(
            "interval", F.last("interval", ignorenulls=True).over(forward_fill_window)
        )
        .filter(
            F.col("tie").isNotNull()
            & F.col("interval").isNotNull()
            & (F.col("day") < end_day)
        )
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _to_epoch_day(date: Column) -> Column:
    """Convert a date to days since the Unix epoch. Null maps to the maximum, so it sorts last."""
    return F.coalesce(F.unix_date(date.cast("date")), F.lit(_MAX_EPOCH_DAY))
