"""Replace the natural keys of sales lines with date keys and current surrogate keys.

A line joins to every matching combination of current customer, product, city and ship mode rows,
so a business key with two current rows duplicates its lines. Null keys never match.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_key, date_literal
from martwright.model import (
    CITY,
    CUSTOMER,
    DERIVED_MEASURES,
    EXPORT_COLUMNS,
    FACT_COLUMNS,
    FACT_LOOKUPS,
    PRODUCT,
    SHIP_MODE,
    Dimension,
)
from martwright.operators.calendar import Calendar
from martwright.operators.joins import lookup
from martwright.operators.layouts import DimensionReader, union_dimensions
from martwright.operators.staging import derived_measures, trim_lines, type_lines
from martwright.operators.versioning import CURRENT_AT_LOAD, get_versions_current_since
from martwright.session import run_concurrently
from martwright.sources.snapshots import materialize, materialize_partitions

# The reject reasons for a line, in evaluation order.
DATE_REJECT_REASONS = ("order_date", "ship_date")
UNMATCHED_REASONS = tuple(dimension.name for dimension in FACT_LOOKUPS)

_LOOKUP_COLUMNS = [
    dim.attributes[key] for dim, keys in FACT_LOOKUPS.items() for key in keys
]
_LOOKUP_KEYS_EXPR = f"array({', '.join(_LOOKUP_COLUMNS)})"

# Each lookup replaces string keys with an integer. Ship mode is small enough to broadcast and city
# has the longest strings, so this order minimizes the shuffle size.
_KEY_LOOKUP_ORDER = (SHIP_MODE, CITY, CUSTOMER, PRODUCT)


def keyed_facts(
    lines: DataFrame, read_dimension: DimensionReader, calendar: Calendar
) -> DataFrame:
    """Join loadable lines to the current dimension rows and return one fact per match."""
    dated_lines = lines.selectExpr("*", f"{date_literal(date.max)} AS load_date")
    key_maps = _build_key_maps(read_dimension, date.max)
    return _add_surrogate_keys(
        _get_loadable_lines(dated_lines, calendar), key_maps, "inner"
    ).select(*FACT_COLUMNS)


def join_dimension_keys(
    lines: DataFrame,
    read_dimension: DimensionReader,
    calendar: Calendar,
    first_load_date: date,
) -> DataFrame:
    """Join each loadable line to the dimension rows current after the load on its ``load_date``.

    Matched rows have a null ``reason``. Unmatched rows have a reject reason and their missing
    natural keys in ``sought``. The raw line is not carried through the joins;
    ``add_reject_reasons`` finds it by those keys.
    """
    # Materialize the key maps so Spark plans with their actual size, not that of the full history.
    write_tasks = [
        partial(materialize, key_map, "key-map")
        for key_map in _build_key_maps(read_dimension, first_load_date)
    ]
    key_maps = run_concurrently(lines.sparkSession, write_tasks)
    extra_columns = [column for column in lines.columns if column not in EXPORT_COLUMNS]
    match_rules = {dim.name: f"{dim.key} IS NOT NULL" for dim in FACT_LOOKUPS}
    return (
        _add_surrogate_keys(_get_loadable_lines(lines, calendar), key_maps, "left")
        .selectExpr("*", _reject_reason_expr(match_rules))
        .selectExpr(
            *extra_columns,
            *FACT_COLUMNS,
            "reason",
            f"IF(reason IS NULL, NULL, {_LOOKUP_KEYS_EXPR}) AS sought",
        )
    )


def add_reject_reasons(
    lines: DataFrame, joined_lines: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return every raw line, with a ``reason`` if ``join_dimension_keys`` produced no fact for it.

    Lines are joined only to the distinct keys missing from each dimension. These are far fewer than
    the failed lookups and are materialized first, so no line is shuffled as long as Spark can
    broadcast them.
    """
    extra_columns = [column for column in lines.columns if column not in EXPORT_COLUMNS]
    read_missing_keys = materialize_partitions(
        _missing_keys(joined_lines), "missing-keys", by="reason"
    )
    typed_lines = type_lines(lines)
    for dimension in FACT_LOOKUPS:
        missing_keys = read_missing_keys(dimension.name).selectExpr(
            "*", f"true AS lacks_{dimension.name}"
        )
        typed_lines = _lookup_natural_key(
            typed_lines, dimension, missing_keys, "load_date"
        )
    match_rules = {dim.name: f"lacks_{dim.name} IS NULL" for dim in FACT_LOOKUPS}
    return typed_lines.selectExpr(
        *extra_columns,
        _reject_reason_expr(_validation_rules(calendar) | match_rules),
        "landed.*",
    )


def count_matches(
    lines: DataFrame, read_dimension: DimensionReader, calendar: Calendar
) -> DataFrame:
    """Parse the lines and count the facts each would produce, without running the full joins.

    ``matches`` is 0 if and only if the line has a reject ``reason``. Most keys have one current
    row, so only missing or duplicate keys are joined, and no line is shuffled while those are few.
    """
    read_key_counts = materialize_partitions(
        _find_missing_or_duplicate_keys(lines, read_dimension),
        "key-counts",
        by="dimension",
    )
    typed_lines = type_lines(lines)
    for dimension in FACT_LOOKUPS:
        typed_lines = _lookup_natural_key(
            typed_lines, dimension, read_key_counts(dimension.name)
        ).selectExpr(
            "* EXCEPT (current_rows)",
            f"nullif(coalesce(current_rows, 1), 0) AS {dimension.name}_rows",
        )
    match_rules = {dim.name: f"{dim.name}_rows IS NOT NULL" for dim in FACT_LOOKUPS}
    match_count_expr = " * ".join(
        f"{dimension.name}_rows" for dimension in FACT_LOOKUPS
    )
    return typed_lines.selectExpr(
        "*", _reject_reason_expr(_validation_rules(calendar) | match_rules)
    ).selectExpr("*", f"IF(reason IS NULL, {match_count_expr}, 0) AS matches")


def _get_loadable_lines(lines: DataFrame, calendar: Calendar) -> DataFrame:
    return type_lines(lines).filter(" AND ".join(_validation_rules(calendar).values()))


def _natural_key_exprs(dimension: Dimension) -> dict[str, str]:
    """Map each join key's export name to SQL that aliases the dimension column to that name."""
    return {
        dimension.attributes[column]: f"{column} AS {dimension.attributes[column]}"
        for column in FACT_LOOKUPS[dimension]
    }


def _lookup_natural_key(
    typed_lines: DataFrame, dimension: Dimension, lookup_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left join a table that stores a dimension's natural key as the array ``natural_key``."""
    keyed_lines = typed_lines.withColumn(
        "natural_key", F.array(*_natural_key_exprs(dimension))
    )
    return lookup(keyed_lines, lookup_df, *extra_keys, "natural_key").drop(
        "natural_key"
    )


def _missing_keys(joined_lines: DataFrame) -> DataFrame:
    """Return each unmatched ``natural_key`` per ``load_date``, with its dimension in ``reason``."""
    cases = " ".join(
        f"WHEN '{dim.name}' THEN "
        f"array({', '.join(f'sought[{_LOOKUP_COLUMNS.index(key)}]' for key in _natural_key_exprs(dim))})"
        for dim in FACT_LOOKUPS
    )
    return (
        joined_lines.filter("reason IS NOT NULL")
        .selectExpr("load_date", f"CASE reason {cases} END AS natural_key", "reason")
        .distinct()
    )


def _find_missing_or_duplicate_keys(
    lines: DataFrame, read_dimension: DimensionReader
) -> DataFrame:
    """Return the lines' natural keys that have zero or multiple current rows, per ``dimension``."""
    trimmed_lines = trim_lines(lines)

    def count_current_rows(dimension: Dimension) -> DataFrame:
        keys = _natural_key_exprs(dimension)
        current_rows = read_dimension(dimension).filter("is_current")
        existing_keys = current_rows.selectExpr(
            *keys.values(), "true AS is_stored"
        ).dropna()
        return (
            existing_keys.unionByName(
                trimmed_lines.selectExpr(*keys, "false AS is_stored")
            )
            .groupBy(*keys)
            .agg(
                F.expr("count_if(is_stored) AS current_rows"),
                F.expr("bool_or(NOT is_stored) AS is_sought"),
            )
            .filter("is_sought AND current_rows != 1")
            .select(F.array(*keys).alias("natural_key"), "current_rows")
        )

    return union_dimensions(FACT_LOOKUPS, count_current_rows)


def _build_key_maps(
    read_dimension: DimensionReader, first_load_date: date
) -> list[DataFrame]:
    """Return the surrogate and natural keys current since ``first_load_date``, in lookup order."""
    return [
        get_versions_current_since(
            read_dimension(dim),
            first_load_date,
            dim.key,
            *_natural_key_exprs(dim).values(),
        )
        for dim in _KEY_LOOKUP_ORDER
    ]


def _add_surrogate_keys(
    typed_lines: DataFrame, key_maps: list[DataFrame], how: str
) -> DataFrame:
    """Add surrogate keys, null out matched natural keys, then derive measures and date keys."""
    for dimension, key_map in zip(_KEY_LOOKUP_ORDER, key_maps, strict=True):
        keys = _natural_key_exprs(dimension)
        joined_lines = lookup(
            typed_lines, key_map, *keys, how=how, where=CURRENT_AT_LOAD
        )
        unmatched_keys = {
            key: F.expr(f"IF({dimension.key} IS NULL, {key}, NULL)") for key in keys
        }
        typed_lines = joined_lines.drop("current_from", "current_to").withColumns(
            unmatched_keys
        )
    return typed_lines.drop(*DERIVED_MEASURES).selectExpr(
        "*",
        *derived_measures(),
        f"bigint({date_key('order_date')}) AS order_date_key",
        f"bigint({date_key('ship_date')}) AS ship_date_key",
    )


def _validation_rules(calendar: Calendar) -> dict[str, str]:
    """Return the predicates a line must satisfy before the lookups, keyed by reject reason."""
    return {"malformed": "well_formed"} | {
        column: calendar.holds(column) for column in DATE_REJECT_REASONS
    }


def _reject_reason_expr(rules: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'" for reason, condition in rules.items()
    )
    return f"CASE {cases} END AS reason"
