"""Point-in-time matching of captures against the blocklists and allowlists in effect at fetch time.

Domain ownership changes, so today's list is wrong for last year's crawl. Lists are supplied as a change log of
``(list_name, pattern, action, changed_at)``, where the action is ``add`` or ``remove``. A pattern such as
``example.com/forum`` matches that host and its subdomains, and that path and everything below it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.rows import packed, unpack_columns
from tablewright.llm.urls import extract_host, extract_path_segments
from tablewright.operators.joins import join_groups
from tablewright.operators.ordering import with_running_totals
from tablewright.runtime import materialize_with_size

_MICROS_PER_DAY = 86_400 * 10**6
# Widths of the time buckets used to index intervals, in microseconds; 0 means a single unbounded bucket.
BUCKET_WIDTHS = (_MICROS_PER_DAY, 64 * _MICROS_PER_DAY, 0)
_ENTRY_KEY_COLUMNS = ("list_name", "labels", "steps")


def validity_intervals(history: DataFrame) -> DataFrame:
    """Return each pattern's half-open validity intervals as ``(list_name, labels, steps, valid_from, valid_to)``.

    ``labels`` holds the host labels and ``steps`` the path segments. ``valid_to`` is null if it is still listed.
    Adding a listed pattern or removing an unlisted one is a no-op, and an add overrides a remove at the same time.
    Rows with a null, no host or an unknown action are ignored.
    """
    changes = (
        history.where("action in ('add', 'remove')")
        .select(
            "list_name",
            *_split_url("pattern"),
            F.col("changed_at").cast("timestamp"),
            "action",
        )
        .dropna()
        .groupBy(*_ENTRY_KEY_COLUMNS, "changed_at")
        .agg(F.bool_and(F.col("action") == "remove").cast("int").alias("removals"))
    )
    # All changes since the previous removal form one interval. Counting removals over range partitions instead of
    # a window avoids skew by spreading the history of a frequently changed pattern over many tasks.
    with_removal_counts = with_running_totals(
        changes, ["changed_at"], ["removals"], _ENTRY_KEY_COLUMNS
    )
    intervals = with_removal_counts.groupBy(
        *_ENTRY_KEY_COLUMNS, F.expr("removals_running - removals")
    ).agg(
        F.expr("min(changed_at) filter (where removals = 0) as valid_from"),
        F.expr("min(changed_at) filter (where removals = 1) as valid_to"),
    )
    return intervals.where("valid_from is not null").select(
        *_ENTRY_KEY_COLUMNS, "valid_from", "valid_to"
    )


def flag_blocked_captures(
    captures: DataFrame,
    history: DataFrame,
    allow_lists: Collection[str] = (),
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, ``n_active`` and the highest-precedence entry to each capture, using only built-in functions.

    ``n_active`` counts the entries that matched the URL at fetch time. Precedence goes to the longest path, then
    the longest host, then block over allow, then the list name that sorts last. The selected entry is returned
    as ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. Lists not in ``allow_lists`` are blocklists.

    A capture with no host or fetch time matches nothing and is not blocked. Duplicate rows and input columns are
    preserved, except that the added columns replace any of the same name.
    """
    packed_captures = packed(
        captures, url=col(url), time=col(fetched_at).cast("timestamp")
    )
    active_entries = _join_active_entries(
        packed_captures.select("url", "time").dropna().distinct(),
        validity_intervals(history),
    )
    precedence = F.struct(
        F.size("steps"),
        F.size("labels"),
        (~F.col("list_name").isin(*allow_lists)).alias("blocked"),
        "list_name",
        F.concat_ws("/", F.array_join("labels", "."), "steps").alias("pattern"),
        "valid_from",
        "valid_to",
    )
    best_matches = active_entries.groupBy("url", "time").agg(
        F.max(precedence).alias("entry"), F.count("*").alias("n_active")
    )
    result_columns = {
        "blocked": F.expr("entry.blocked is true"),
        "n_active": F.zeroifnull("n_active"),
    }
    entry_columns = {
        name: F.col("entry")[name]
        for name in ("list_name", "pattern", "valid_from", "valid_to")
    }
    return unpack_columns(
        join_groups(packed_captures, best_matches, ["url", "time"]),
        result_columns | entry_columns,
    )


def _split_url(url: str) -> tuple[Column, Column]:
    return F.split(extract_host(url), r"\.").alias("labels"), extract_path_segments(
        url
    ).alias("steps")


def _time_bucket(time_col: str) -> Column:
    return F.expr(f"if(period = 0, 0, unix_micros({time_col}) div period)")


def _join_active_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Run the as-of join as an equi-join on pattern and time bucket, matching at most one row per lookup.

    Each interval uses the smallest bucket width that covers its duration, so it spans at most two buckets, and a
    bucket holds few intervals per list however often the list changed. A URL is looked up once for each combination
    of host length, path length and bucket width that occurs in the lists.
    """
    duration = F.unix_micros("valid_to") - F.unix_micros("valid_from")
    bucket_width = F.coalesce(
        *(F.when(duration <= width, width) for width in BUCKET_WIDTHS[:-1]),
        F.lit(BUCKET_WIDTHS[-1]),
    )
    join_keys = ["labels", "steps", "period", "number"]
    bucketed_intervals = materialize_with_size(
        intervals.withColumn("period", bucket_width)
        .withColumn(
            "number",
            F.explode(F.sequence(_time_bucket("valid_from"), _time_bucket("valid_to"))),
        )
        .groupBy(join_keys)
        .agg(
            F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias(
                "entries"
            )
        )
    )
    key_shapes = bucketed_intervals.rows.selectExpr(
        "collect_set(struct(size(labels) n_labels, size(steps) n_steps, period)) as shapes"
    )
    lookups = (
        join_groups(fetches.select("*", *_split_url("url")), key_shapes, [])
        .select("url", "time", "labels", "steps", F.inline("shapes"))
        .where("n_labels <= size(labels) and n_steps <= size(steps)")
        .withColumns(
            {
                "labels": F.expr("slice(labels, -n_labels, n_labels)"),
                "steps": F.slice("steps", 1, "n_steps"),
            }
        )
        .withColumn("number", _time_bucket("time"))
    )
    active_entries = F.expr(
        "inline(filter(entries, it -> it.valid_from <= time and (time >= it.valid_to) is not true))"
    )
    return join_groups(lookups, bucketed_intervals, join_keys, "inner").select(
        "url", "time", "labels", "steps", active_entries
    )
