"""Maintain slowly changing dimension (SCD) Type 2 history for one or more nightly batches.

Each load joins every incoming member to all current parents matching its parent name. It closes
each current row whose business key arrives with a different name or parent key, and then inserts
each incoming row that does not match a row that is still current.

Whether a batch closes a row depends only on the row's values and that batch's incoming rows. Each
row's closing date can therefore be computed directly, without looping over a backlog: identical
rows with the same closing date collapse into one version that starts on their earliest load date.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_literal
from martwright.model import OPEN_END
from martwright.operators.joins import lookup
from martwright.operators.keys import assign_keys_from_positions, add_sort_positions

_VALUE_COLUMNS = ("business_key", "member_name", "parent_key")

# Sentinel load date for rows stored before the batches being processed.
_MIN_DATE = date_literal(date.min)

# Point-in-time join condition: matches rows with a load_date to the rows of
# ``get_versions_current_since`` that were current after that load.
CURRENT_AT_LOAD = (
    "current_from <= load_date AND (current_to IS NULL OR load_date < current_to)"
)


def get_versions_current_since(
    versions: DataFrame, first_load_date: date, *columns: str
) -> DataFrame:
    """Return versions current after any load from ``first_load_date`` on, with validity ranges."""
    return versions.filter(
        f"is_current OR closed_on > {date_literal(first_load_date)}"
    ).selectExpr(
        *columns,
        f"coalesce(added_on, {_MIN_DATE}) AS current_from",
        "IF(is_current, NULL, closed_on) AS current_to",
    )


def join_parent_keys(
    members: DataFrame, parents: DataFrame, first_load_date: date
) -> DataFrame:
    """Join each member to all current parents by name; ``parent_key`` is null if none match."""
    current_parents = get_versions_current_since(
        parents,
        first_load_date,
        "member_name AS parent_name",
        "surrogate_key AS parent_key",
    )
    joined = lookup(members, current_parents, "parent_name", where=CURRENT_AT_LOAD)
    return joined.drop("current_from", "current_to")


def find_new_members(
    stored: DataFrame, members: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return the changes to an insert-only dimension, with the same schema as ``find_changes``."""
    incoming = members.selectExpr(
        "*", "bigint(NULL) AS parent_key", "'added' AS action"
    )
    observations = _build_observations(stored, incoming).selectExpr(
        "*", "date(NULL) AS closed_on"
    )
    return _changes(observations, null_safe)


def find_changes(
    stored: DataFrame, incoming: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Compute the changes from applying the incoming rows to the stored versions in date order.

    ``action`` is 'closed' for a stored row that ends on ``closed_on``, 'added' for a version that
    starts on ``load_date`` and may already have a ``closed_on``, and 'ignored' for a member
    without a parent. Comparisons follow SQL null semantics (neither equal nor unequal) unless
    ``null_safe`` is set.
    """
    candidates = incoming.selectExpr(
        "*", "IF(parent_key IS NULL, 'ignored', 'added') AS action"
    )
    resolved = incoming.filter("parent_key IS NOT NULL")
    observations = _with_closing_dates(
        _build_observations(stored, candidates), resolved, null_safe
    )
    return _changes(observations, null_safe)


def close_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all stored versions, end-dating those marked 'closed' in ``changes``."""
    end_dates = changes.filter("action = 'closed'").selectExpr(
        "surrogate_key", "closed_on AS ends"
    )
    return stored.join(end_dates, "surrogate_key", "left").selectExpr(
        "surrogate_key",
        *_VALUE_COLUMNS,
        "eff_start_date",
        "coalesce(ends, eff_end_date) AS eff_end_date",
        "is_current AND ends IS NULL AS is_current",
        "added_on",
        "coalesce(ends, closed_on) AS closed_on",
    )


def order_changes(changes: DataFrame) -> DataFrame:
    """Sort changes for surrogate key assignment: inserts first, by load date and then by value."""
    return add_sort_positions(changes, ("action", "load_date", *_VALUE_COLUMNS))


def build_new_versions(
    changes: DataFrame, last_key: int, *extra_columns: str
) -> DataFrame:
    """Build new versions from sorted, materialized changes, assigning keys after ``last_key``."""
    inserts = changes.filter("action = 'added'").drop("surrogate_key")
    keyed = assign_keys_from_positions(inserts, "surrogate_key", last_key)
    return keyed.selectExpr(
        "surrogate_key",
        *_VALUE_COLUMNS,
        "load_date AS eff_start_date",
        f"coalesce(closed_on, {OPEN_END}) AS eff_end_date",
        "closed_on IS NULL AS is_current",
        "load_date AS added_on",
        "closed_on",
        *extra_columns,
    )


def aggregate_value_bounds(
    incoming: DataFrame, *group_columns: str, name: str = "member_name"
) -> DataFrame:
    """Return the minimum and maximum name and parent key of each group.

    A group contains a row that differs from a value if and only if its minimum or maximum does,
    so one row can summarize any number of incoming rows for a business key.
    """
    return incoming.groupBy(*group_columns).agg(
        F.expr(f"min({name}) AS min_name"),
        F.expr(f"max({name}) AS max_name"),
        F.expr("min(parent_key) AS min_parent"),
        F.expr("max(parent_key) AS max_parent"),
    )


def _build_observations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union current stored rows with incoming rows, dated by when their values were observed."""
    current = stored.filter("is_current").selectExpr(
        "'added' AS action",
        "surrogate_key",
        *_VALUE_COLUMNS,
        f"{_MIN_DATE} AS load_date",
    )
    return current.unionByName(incoming, allowMissingColumns=True)


def _with_closing_dates(
    observations: DataFrame, incoming: DataFrame, null_safe: bool
) -> DataFrame:
    """Add ``closed_on``: the next load date on which the business key has different values.

    Stored rows whose business key appears in no batch cannot change, and are dropped here.
    """
    # Wrapping the name in a struct makes Spark's comparison null-safe.
    name_expr = "struct(member_name)" if null_safe else "member_name"
    # The collected array is bounded: at most one entry per load date for each key.
    bounds_by_key = (
        aggregate_value_bounds(incoming, "business_key", "load_date", name=name_expr)
        .groupBy("business_key")
        .agg(
            F.expr(
                """collect_list(
                struct(load_date, min_name, max_name, min_parent, max_parent)) AS nights"""
            )
        )
    )
    has_changed = f"""night.min_name != {name_expr} OR night.max_name != {name_expr}
        OR night.min_parent != parent_key OR night.max_parent != parent_key"""
    change_date = (
        f"IF(night.load_date > load_date AND ({has_changed}), night.load_date, NULL)"
    )
    closed_on = f"IF(action = 'added', array_min(transform(nights, night -> {change_date})), NULL)"
    return (
        lookup(observations, bounds_by_key, "business_key", null_safe=null_safe)
        .filter("nights IS NOT NULL OR surrogate_key IS NULL")
        .selectExpr("* EXCEPT (nights)", f"{closed_on} AS closed_on")
    )


def _changes(observations: DataFrame, null_safe: bool) -> DataFrame:
    """Deduplicate observations into added, closed and ignored change records.

    Each version is added on its earliest load date unless it is already stored. Closed rows and
    ignored members go through the same aggregation as separate groups, so that the stored rows
    are read and joined only once.
    """
    is_closing = "surrogate_key IS NOT NULL AND closed_on IS NOT NULL"
    # Rows with a null key or name never match, so each load date produces a separate version.
    has_null = "false" if null_safe else "business_key IS NULL OR member_name IS NULL"
    return (
        observations.selectExpr(
            "* EXCEPT (action)",
            f"explode(IF({is_closing}, array(action, 'closed'), array(action))) AS action",
        )
        .groupBy(
            "action",
            F.expr("IF(action = 'closed', surrogate_key, NULL) AS surrogate_key"),
            *_VALUE_COLUMNS,
            F.expr("IF(action = 'ignored', parent_name, NULL) AS missing_parent"),
            F.expr(
                f"IF(action = 'ignored' OR {has_null}, load_date, NULL) AS own_night"
            ),
            "closed_on",
        )
        .agg(F.expr(f"nullif(min(load_date), {_MIN_DATE}) AS load_date"))
        .filter("action = 'closed' OR load_date IS NOT NULL")
        .drop("own_night")
    )
