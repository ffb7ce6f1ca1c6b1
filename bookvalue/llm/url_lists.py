"""Point-in-time URL filtering against a blocklist that changes over time.

The list is a change log with columns ``pattern``, ``action``, ``category`` and ``effective_at``. A
pattern is a domain, which also matches its subdomains, plus an optional path, which also matches
its subpaths: ``example.org`` or ``example.org/forum``. The action is ``block``, ``allow`` or
``remove``. An entry is valid until the next entry for the same pattern, and each capture is checked
against the entries valid at its fetch time. Only built-in DataFrame operations are used.

The as-of join is implemented as an equi-join. Each interval is indexed by the one or two cells it
overlaps on a time grid just coarser than its duration, and each capture probes one cell on every
grid that its domain uses. A pattern's intervals do not overlap, so each cell contains only a few,
regardless of the length of the pattern's history or the number of captures for its host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    least,
    length,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_micros,
)

from bookvalue.llm.corpus import bind_once, unique_column_name
from bookvalue.operators.joins import broadcast_if_small
from bookvalue.operators.ordering import with_row_number
from bookvalue.sources.scratch import materialize

# In order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")

# Optional scheme and credentials, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
# Cells at grid level g span 2 ** (4 * g) microseconds; a top-level cell spans about 36,000 years.
_GRID_BITS = 4
_MAX_GRID_LEVEL = 15
# Maximum number of labels in a domain name.
_MAX_LABELS = 127


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to ``[valid_from, valid_to)`` intervals.

    Each row also has ``domain``, ``path``, ``action`` and ``category``. ``valid_to`` is null for
    current entries. Entries without a domain, a timestamp or a known action are dropped, and
    duplicates are removed. Ties are broken by the order of ``ACTIONS``, then by category. The log
    is sorted in range partitions, so one pattern's history does not have to fit in a single task.
    """
    precedence = array_position(lit(list(ACTIONS)), lower(trim("action")))
    changes = (
        entries.select(
            _extract_host(col("pattern")).alias("domain"),
            array_join(_extract_path_segments(col("pattern")), "/").alias("path"),
            col("effective_at").cast("timestamp").alias("valid_from"),
            struct(precedence.cast("int").alias("precedence"), "category").alias(
                "change"
            ),
        )
        .filter("domain != '' AND valid_from IS NOT NULL AND change.precedence > 0")
        .groupBy("domain", "path", "valid_from")
        .agg(F.min("change").alias("change"))
    )
    change_log = with_row_number(changes, ["domain", "path", "valid_from"])
    end_times = change_log.selectExpr(
        "domain", "path", "position - 1 AS position", "valid_from AS valid_to"
    )
    action = element_at(lit(list(ACTIONS)), col("change.precedence")).alias("action")
    return (
        change_log.join(end_times, ["domain", "path", "position"], "left")
        .select("domain", "path", action, "change.category", "valid_from", "valid_to")
        .filter("action != 'remove'")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture (``url``, ``fetched_at``) against the list as of its fetch time.

    Among the valid matching entries, the longest domain takes precedence, then the longest path.
    Adds or replaces ``blocked`` and the selected entry's ``pattern``, ``category``, ``valid_from``
    and ``valid_to``, which are null if nothing matches. Hosts are case-insensitive and paths are
    case-sensitive; scheme, port, query and fragment are ignored. A capture without a URL or a
    timestamp matches nothing and is not blocked. Duplicate captures are preserved.
    """
    match_col = unique_column_name(captures, "verdict")
    best_match = col(match_col)
    fetched_at = col("fetched_at").cast("timestamp")
    fetches = captures.select("url", fetched_at.alias("fetched_at"))
    matches = _find_best_matching_entries(fetches, build_validity_intervals(entries))
    join_condition = (col("url") == best_match["url"]) & (
        fetched_at == best_match["fetched_at"]
    )
    match_structs = broadcast_if_small(matches.select(struct("*").alias(match_col)))
    output_cols = ("pattern", "category", "valid_from", "valid_to")
    return (
        captures.join(match_structs, join_condition, "left")
        .withColumn("blocked", best_match["entry"]["action"].eqNullSafe("block"))
        .withColumns({name: best_match["entry"][name] for name in output_cols})
        .drop(match_col)
    )


def _find_best_matching_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    interval_index = materialize(_explode_to_grid_cells(intervals))
    lookup_keys = interval_index.select("domain", "depth", "grid").distinct()
    probes = (
        fetches.withColumn(
            "domain", explode(bind_once(_extract_host(col("url")), _parent_domains))
        )
        .join(broadcast_if_small(lookup_keys), "domain")
        .withColumn(
            "path",
            array_join(
                F.slice(_extract_path_segments(col("url")), 1, col("depth")), "/"
            ),
        )
        .withColumn("cell", _grid_cell(unix_micros("fetched_at")))
    )
    fetched_at = col("fetched_at")
    is_valid_at_fetch = (col("valid_from") <= fetched_at) & (
        col("valid_to").isNull() | (fetched_at < col("valid_to"))
    )
    pattern = concat_ws("/", "domain", nullif(col("path"), lit(""))).alias("pattern")
    entry = struct(
        length("domain"),
        "depth",
        pattern,
        "action",
        "category",
        "valid_from",
        "valid_to",
    )
    return (
        probes.join(
            broadcast_if_small(interval_index),
            ["domain", "path", "depth", "grid", "cell"],
        )
        .filter(is_valid_at_fetch)
        .groupBy("url", "fetched_at")
        .agg(F.max(entry).alias("entry"))
    )


def _explode_to_grid_cells(intervals: DataFrame) -> DataFrame:
    first_micros = unix_micros("valid_from")
    last_micros = unix_micros("valid_to") - 1
    grid_level = coalesce(
        ceil(log2(last_micros - first_micros + 1) / _GRID_BITS), lit(_MAX_GRID_LEVEL)
    )
    depth = size(array_remove(split("path", "/"), ""))
    cells = sequence(
        _grid_cell(first_micros), coalesce(_grid_cell(last_micros), lit(0))
    )
    with_grid = intervals.withColumns({"grid": grid_level.cast("int"), "depth": depth})
    return with_grid.withColumn("cell", explode(cells))


def _grid_cell(microseconds: Column) -> Column:
    return call_function("shiftright", microseconds, col("grid") * _GRID_BITS)


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _parent_domains(host: Column) -> Column:
    """Return the host's domain suffixes, e.g. ``c``, ``b.c`` and ``a.b.c`` for ``a.b.c``."""
    n_labels = least(size(split(host, r"\.")), lit(_MAX_LABELS))
    return transform(
        sequence(lit(1), n_labels),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
