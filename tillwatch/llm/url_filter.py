"""Flag page captures against the blocklist that was in effect at their fetch time.

The blocklist is a changelog of timestamped entries. Each entry's pattern is a domain, which also
matches its subdomains, with an optional path prefix. Its action is ``block``, ``allow`` or
``remove`` and applies until the pattern's next entry. Only Spark's built-in expressions are used.

A large site may account for a third of the captures and have a long blocklist history, so an as-of
join keyed on the pattern alone would be skewed. Instead, each interval is assigned to time buckets
(``cell``) at a resolution (``grid``) close to its own duration, and each capture is joined to its
bucket at every resolution the pattern uses. A pattern's intervals do not overlap, so each bucket
holds fewer than twenty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_url_decode,
    when,
)

from tillwatch.functions.columns import (
    ColumnOrName,
    with_pushdown_barrier,
    alias_columns,
    make_struct,
)
from tillwatch.functions.times import epoch_micros
from tillwatch.llm.steps import join_results, materialize
from tillwatch.operators.frames import lookup
from tillwatch.operators.timeline import Timeline

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port, and the path.
_URL_REGEX = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^:/?#\s]*)[^/?#]*([^?#\s]*)"
)
_IP_ADDRESS_REGEX = r"^(?:[0-9.]+|\[.*\])$"
# Sentinel in epoch microseconds, later than any timestamp.
_MAX_TIME_MICROS = 1 << 60


def validity_intervals(
    entries: DataFrame,
    pattern_col: str = "pattern",
    action_col: str = "action",
    effective_at: str = "effective_at",
    expires_at: str | None = None,
) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals in which each ``pattern`` had an ``action``.

    An interval ends at the pattern's next entry or its own expiry; ``valid_to`` is null if it is
    open-ended. Patterns are normalised like the URLs in :func:`flag_blocked_captures`. Timestamp
    ties are broken by action (``block``, then ``allow``, then ``remove``) and then by latest expiry.
    Duplicate rows count once. Entries without a host, a timestamp or a known action are ignored, as
    are extra columns. An empty blocklist yields no intervals.
    """
    action = lower(trim(action_col))
    expiry = (
        _to_timestamp(expires_at) if expires_at else lit(None).cast("timestamp_ntz")
    )
    priority = array_position(lit(list(ACTIONS)), action)
    rule = make_struct(
        strength=priority, lasts=isnull(expiry), expiry=expiry, action=action
    )
    entry_cols = alias_columns(
        parts=_parse_url(pattern_col),
        valid_from=_to_timestamp(effective_at),
        ruling=rule,
    )
    parsed = entries.select(entry_cols)
    labels = col("parts.labels")
    segments = col("parts.segments")
    depths = {"labels": size(labels), "segments": size(segments)}
    pattern_cols = alias_columns(pattern=_build_pattern(labels, segments), **depths)
    changes = materialize(
        parsed.select(*pattern_cols, "valid_from", "ruling")
        .filter("labels > 0 AND valid_from IS NOT NULL AND ruling.strength > 0")
        .groupBy("pattern", "labels", "segments", "valid_from")
        .agg(F.max("ruling").alias("ruling"))
        .withColumn("age", -epoch_micros("valid_from"))
    )
    latest_first = Timeline.of(
        changes, ["pattern"], ["age"], previous=["valid_from"]
    ).rows
    return (
        latest_first.withColumn(
            "valid_to", least("previous_valid_from", "ruling.expiry")
        )
        .select(
            "pattern", "labels", "segments", "ruling.action", "valid_from", "valid_to"
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def flag_blocked_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url_col: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and ``listing``, the best matching interval or null if none matches.

    Among the intervals that match a capture's URL and fetch time, the longest domain takes
    precedence, then the longest path. Matching ignores scheme, user, port, query, fragment, host
    case, percent-encoding and empty path segments. Timestamps are timezone-naive.

    Captures with a null URL, no host or a null fetch time are not blocked. All rows are preserved,
    including duplicates. Existing ``blocked`` and ``listing`` columns are replaced and all others
    are preserved. Empty input yields empty output, and an empty blocklist blocks nothing.
    """
    bucketed = materialize(_bucket_intervals(intervals))
    # Safe to collect: d distinct depths require about d * d characters of patterns in total.
    depths = bucketed.agg(
        collect_set("listing.labels"), collect_set("listing.segments")
    ).first()
    resolutions = bucketed.groupBy("pattern").agg(collect_set("grid").alias("grids"))

    join_keys = {"url": col(url_col), "time": epoch_micros(_to_timestamp(fetched_at))}
    candidates = (
        captures.select(alias_columns(**join_keys))
        .withColumn("parts", with_pushdown_barrier(_parse_url("url")))
        .withColumn("pattern", _candidate_patterns(col("parts"), *depths))
    )
    candidate_buckets = (
        lookup(candidates, resolutions, "pattern", how="inner")
        .select("url", "time", "pattern", explode("grids").alias("grid"))
        .withColumn("cell", _time_bucket(col("time")))
    )
    best_matches = (
        lookup(candidate_buckets, bucketed, "pattern", "grid", "cell", how="inner")
        .filter(col("time").between(col("first"), col("last")))
        .groupBy("url", "time")
        .agg(F.max("listing").dropFields("labels", "segments").alias("listing"))
    )
    joined = join_results(captures, best_matches, **join_keys)
    return joined.withColumn("blocked", col("listing.action").eqNullSafe("block"))


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the time buckets it overlaps, at the smallest size that fits it.

    A bucket with ``grid`` g spans 2^g microseconds, where g is a multiple of four.
    """
    first, last = col("first"), col("last")
    listing = struct(
        "labels", "segments", "pattern", "action", "valid_from", "valid_to"
    )
    end = coalesce(epoch_micros("valid_to"), lit(_MAX_TIME_MICROS))
    return (
        intervals.withColumns({"first": epoch_micros("valid_from"), "last": end - 1})
        .select("pattern", listing.alias("listing"), first, last)
        .withColumn("grid", least(4 * length(F.hex(last - first)), lit(60)))
        .withColumn("cell", explode(sequence(_time_bucket(first), _time_bucket(last))))
    )


def _candidate_patterns(
    parts: Column, domain_depths: list[int], path_depths: list[int]
) -> Column:
    """Generate the patterns that match a URL, limited to the depths present in the blocklist.

    Enumerating every depth takes memory quadratic in URL length, which is costly for crawler traps.
    """
    labels = parts["labels"]
    segments = parts["segments"]

    def filter_depths(depths: list[int], components: Column) -> Column:
        sorted_depths = lit(sorted(depths)).cast("array<int>")
        return F.filter(sorted_depths, lambda depth: depth <= size(components))

    def expand_paths(label_count: Column) -> Column:
        domain = F.slice(labels, -label_count, label_count)
        depths = filter_depths(path_depths, segments)
        return transform(
            depths, lambda depth: _build_pattern(domain, F.slice(segments, 1, depth))
        )

    return explode(
        flatten(transform(filter_depths(domain_depths, labels), expand_paths))
    )


def _parse_url(url: ColumnOrName) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``. An IP address is a single label."""
    host = lower(regexp_extract(url, _URL_REGEX, 1))
    path = regexp_extract(url, _URL_REGEX, 2)
    labels = when(host.rlike(_IP_ADDRESS_REGEX), array(host)).otherwise(
        split(host, r"\.")
    )
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = split(decoded, "/")
    return make_struct(
        labels=array_remove(labels, ""), segments=array_remove(segments, "")
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_timestamp(column: str) -> Column:
    return col(column).try_cast("timestamp_ntz")


def _time_bucket(micros: Column) -> Column:
    return call_function("shiftright", micros, col("grid"))
