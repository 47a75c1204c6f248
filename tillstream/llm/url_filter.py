"""Judging each captured URL by the block and allow lists as they stood when it was fetched.

A list is a log of dated entries: `list_name`, `pattern`, `action` (`block`, `allow` or `remove`),
`entry_date` and optionally `expiry_date`. A pattern is a host, which covers its subdomains, with an
optional path, which covers everything below it. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    date_from_unix_date,
    element_at,
    explode,
    flatten,
    floor,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    split,
    struct,
    transform,
    unix_date,
    unix_seconds,
)

from tillstream.llm.corpus import column_named, indices
from tillstream.llm.working import stored_result
from tillstream.plans.scratch import materialize

# From the weakest to the strongest.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "list_name", "rule", "valid_from")
# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
_PERIOD_DAYS = 32
_MAX_DATE = "9999-12-31"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """When each `rule` of each list blocked or allowed: from `valid_from` to the day before `valid_to`.

    An entry holds until its expiry or the rule's next entry. Of a rule's entries on one day, the
    strongest action counts, with its latest expiry. Entries without a list, a host, a date or a known
    action are ignored. After this aggregation a rule has at most one row per day, however often it is listed.
    """
    expiry = col("expiry_date") if "expiry_date" in entries.columns else lit(None)
    dated = _with_url_parts(entries, "pattern").select(
        "list_name",
        _format_rule(col("labels"), col("segments")).alias("rule"),
        F.size("labels").alias("n_labels"),
        F.size("segments").alias("n_segments"),
        col("entry_date").cast("date").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        coalesce(expiry.cast("date"), lit(_MAX_DATE).cast("date")).alias("expiry"),
    )
    usable = dated.filter("n_labels > 0 AND strength > 0").dropna()
    daily = usable.groupBy(
        "list_name", "rule", "n_labels", "n_segments", "valid_from"
    ).agg(F.max(struct("strength", "expiry")).alias("entry"))
    next_entry = lead("valid_from").over(
        Window.partitionBy("list_name", "rule").orderBy("valid_from")
    )
    action = element_at(lit(list(ACTIONS)), col("entry.strength").cast("int"))
    intervals = daily.withColumns(
        {"valid_to": least(next_entry, "entry.expiry"), "action": action}
    ).drop("entry")
    return intervals.filter("action <> 'remove' AND valid_from < valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to every capture (`url`, `fetched_at`) whether it is `blocked`, and by which entry that was decided.

    Of the rules that were valid on the day of the fetch (UTC), the one with the longest host decides, then
    that with the longest path; between equals, blocking wins, then the last list name. Its `list_name`,
    `rule` and `valid_from` are added, and replace columns of those names. Hosts match in any case.

    A capture that no rule covers is not blocked, nor is one with a null or empty URL or a null time.
    Long URLs are matched whole, repeated rows each get their verdict, and empty lists block nothing.
    """
    verdicts = _verdicts(captures.select("url", _fetch_day()), entries)
    kept = [name for name in captures.columns if name.lower() not in VERDICT_COLUMNS]
    rows = captures.select(
        "url", _fetch_day(), struct(*map(column_named, kept)).alias("capture")
    )
    judged = rows.join(verdicts, ["url", "day"], "left").withColumn(
        "blocked", coalesce("blocked", lit(False))
    )
    return judged.select("capture.*", *VERDICT_COLUMNS)


@stored_result
def _verdicts(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """The as-of join: the deciding rule for each `url` and `day` that has one.

    Intervals are repeated for each period with captures, and joined on rule and period. A capture thus
    meets at most one interval per day of the period and list, and a hot host can be split over tasks.
    """
    intervals = materialize(build_validity_intervals(entries), "intervals")
    distinct = materialize(fetches.dropna().distinct(), "fetches")
    most_labels, most_segments = (
        size or 0
        for size in intervals.agg(F.max("n_labels"), F.max("n_segments")).first()
    )
    periods = lit(distinct.agg(collect_set(_period("day"))).first()[0]).cast(
        "array<long>"
    )

    def rules_of_host(count: Column) -> Column:
        host = F.slice("labels", -count - 1, count + 1)
        depths = indices(least(F.size("segments"), lit(most_segments)) + 1)
        return transform(
            depths, lambda depth: _format_rule(host, F.slice("segments", 1, depth))
        )

    rules = flatten(
        transform(indices(least(F.size("labels"), lit(most_labels))), rules_of_host)
    )
    dated = _with_url_parts(distinct, "url").withColumn("period", _period("day"))
    probes = dated.select("url", "day", "period", explode(rules).alias("rule"))
    touched = F.filter(
        periods,
        lambda period: period.between(_period("valid_from"), _period("valid_to")),
    )
    met = probes.join(
        intervals.withColumn("period", explode(touched)).hint("merge"),
        ["rule", "period"],
    )
    active = met.filter("valid_from <= day AND day < valid_to").withColumn(
        "blocked", col("action") == "block"
    )
    deciding = active.groupBy("url", "day").agg(
        F.max(struct("n_labels", "n_segments", *VERDICT_COLUMNS)).alias("deciding")
    )
    return deciding.select(
        "url", "day", *(f"deciding.{name}" for name in VERDICT_COLUMNS)
    )


def _fetch_day() -> Column:
    seconds = unix_seconds(col("fetched_at").cast("timestamp"))
    return date_from_unix_date(floor(seconds / 86400).cast("int")).alias("day")


def _period(day: str) -> Column:
    return floor(unix_date(day) / _PERIOD_DAYS)


def _with_url_parts(rows: DataFrame, url: str) -> DataFrame:
    """Add the `labels` of the host and the `segments` of the path."""
    labels = array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")
    segments = array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")
    return rows.withColumns({"labels": labels, "segments": segments})


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)
