"""Incrementally maintain tables from incoming lines, however they are split into micro-batches.

A duplicate or correction may arrive years later and must still be detected, so state cannot be
expired with a watermark. The streams therefore keep their state in warehouse tables rather than in
Spark, and each trigger rewrites only the folders, keys and days affected by its lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import date_key, quarter_from_date_key
from martwright.model import (
    COUNTING_LINES,
    DAILY_REVENUE,
    DISTINCT_LINES,
    EXPORT_COLUMNS,
    DIMENSIONS_WITH_IDENTIFIER,
    NEW_MEMBERS,
)
from martwright.operators.joins import lookup
from martwright.operators.layouts import union_dimensions
from martwright.operators.merge import upsert_rows
from martwright.operators.staging import trim_lines, type_lines
from martwright.sources.snapshots import Snapshot, materialize
from martwright.sources.warehouse import Metric, Warehouse
from martwright.streaming.inbox import replay_backlog
from martwright.streaming.sink import Changes, start_idempotent_stream, ensure_tables

_MEMBER_KEY_COLUMNS = ["dimension", "business_key"]


def start_new_members_stream(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``new_members``: customers, products and postal codes missing from the dimensions.

    Lines are aggregated before the dimension lookup, so a hot key is looked up only once.
    """
    ensure_tables(warehouse, NEW_MEMBERS)
    stack_args = ", ".join(
        f"'{dimension.name}', trim({dimension.identifier})"
        for dimension in DIMENSIONS_WITH_IDENTIFIER
    )
    member_keys_df = lines_df.selectExpr(
        f"stack({len(DIMENSIONS_WITH_IDENTIFIER)}, {stack_args}) AS ({', '.join(_MEMBER_KEY_COLUMNS)})",
        "batch_date AS first_batch",
        "batch_date AS last_batch",
        "1L AS line_count",
    ).filter("business_key IS NOT NULL")

    def write_micro_batch(batch_df: DataFrame) -> Changes:
        staged = warehouse.write(
            f"stg_{NEW_MEMBERS}",
            _aggregate_member_counts(batch_df),
            {Metric(NEW_MEMBERS, None, "checked"): "true"},
        )
        existing_df = union_dimensions(
            DIMENSIONS_WITH_IDENTIFIER, warehouse.versions
        ).select(*_MEMBER_KEY_COLUMNS)
        matched_df = lookup(
            existing_df, staged.read(), *_MEMBER_KEY_COLUMNS, how="left_semi"
        ).distinct()
        unmatched_df = materialize(
            staged.read().join(matched_df, _MEMBER_KEY_COLUMNS, "left_anti"),
            "new-members",
        )
        affected_paths = warehouse.folders_with(
            NEW_MEMBERS, unmatched_df, *_MEMBER_KEY_COLUMNS
        )
        merged_df = _aggregate_member_counts(
            warehouse.read_paths(NEW_MEMBERS, affected_paths).unionByName(unmatched_df)
        )
        unchanged_paths = warehouse.paths_without(NEW_MEMBERS, affected_paths)
        return {
            NEW_MEMBERS: [
                *unchanged_paths,
                warehouse.write(NEW_MEMBERS, merged_df).path,
            ]
        }, staged.counts

    return start_idempotent_stream(
        member_keys_df, warehouse, NEW_MEMBERS, write_micro_batch, interval
    )


def start_deduplication_stream(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate trimmed lines, appending the first occurrence of each to ``distinct_lines``.

    Lines are matched on their SHA-256 ``digest``, the only column read from the table.
    """
    ensure_tables(warehouse, DISTINCT_LINES)
    digest_expr = (
        f"unhex(sha2(to_json(array({', '.join(EXPORT_COLUMNS)})), 256)) AS digest"
    )

    def write_micro_batch(batch_df: DataFrame) -> Changes:
        new_lines_df = (
            batch_df.groupBy(*EXPORT_COLUMNS)
            .agg(F.expr("min(batch_date) AS first_batch"))
            .selectExpr("*", digest_expr)
            .join(
                warehouse.read(DISTINCT_LINES).select("digest"), "digest", "left_anti"
            )
        )
        snapshot = warehouse.write(
            DISTINCT_LINES,
            new_lines_df,
            {Metric(DISTINCT_LINES, None, "added"): "true"},
        )
        return {
            DISTINCT_LINES: [*warehouse.paths(DISTINCT_LINES), snapshot.path]
        }, snapshot.counts

    return start_idempotent_stream(
        trim_lines(lines_df), warehouse, DISTINCT_LINES, write_micro_batch, interval
    )


def start_daily_revenue_stream(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_revenue`` using only the latest line for each row_id.

    A correction must retract the line it replaces, which a streaming sum cannot do. The latest
    lines are therefore stored in a table partitioned by quarter, and affected days are recomputed.
    Subtracting instead would leave floating-point errors that depend on arrival order.
    """
    ensure_tables(warehouse, COUNTING_LINES, DAILY_REVENUE)
    valid_df = (
        type_lines(lines_df)
        .filter("well_formed AND row_id IS NOT NULL AND order_date IS NOT NULL")
        .selectExpr("row_id", "struct(batch_date, order_date, sales) AS line")
    )

    def write_micro_batch(batch_df: DataFrame) -> Changes:
        existing_df = warehouse.read(COUNTING_LINES).withColumnRenamed(
            "line", "replaced"
        )
        joined_df = _get_latest_lines(batch_df).join(existing_df, "row_id", "left")
        updates = warehouse.write(
            f"stg_{COUNTING_LINES}",
            joined_df.filter("replaced IS NULL OR line > replaced"),
            {Metric(COUNTING_LINES, None, "staged"): "true"},
        )
        partition_paths = _upsert_latest_lines(
            warehouse, updates.read().select("row_id", "line")
        )
        affected_days_expr = "explode(array_compact(array(line.order_date, replaced.order_date))) AS order_day"
        totals = _recompute_daily_totals(
            warehouse,
            partition_paths,
            updates.read().selectExpr(affected_days_expr).distinct(),
        )
        table_paths = {COUNTING_LINES: partition_paths, DAILY_REVENUE: [totals.path]}
        return table_paths, updates.counts | totals.counts

    return start_idempotent_stream(
        valid_df, warehouse, DAILY_REVENUE, write_micro_batch, interval
    )


def stream_new_members(
    spark: SparkSession, source: str, target: str | None = None, num_deliveries: int = 2
) -> DataFrame:
    """Stream the pending batches and return the business keys missing from the dimensions."""
    warehouse = Warehouse(spark, source).branch(target)
    replay_backlog(
        warehouse,
        lambda inbox: start_new_members_stream(warehouse, inbox.lines()),
        num_deliveries,
    )
    return warehouse.read(NEW_MEMBERS)


def stream_drop_repeated_lines(
    spark: SparkSession, source: str, target: str | None = None, num_deliveries: int = 2
) -> DataFrame:
    """Stream the pending batches and return each distinct line with its first batch date."""
    warehouse = Warehouse(spark, source).branch(target)
    replay_backlog(
        warehouse,
        lambda inbox: start_deduplication_stream(warehouse, inbox.lines()),
        num_deliveries,
    )
    return warehouse.read(DISTINCT_LINES).drop("digest")


def stream_daily_revenue(
    spark: SparkSession, source: str, target: str | None = None, num_deliveries: int = 2
) -> DataFrame:
    """Stream the pending batches and return the line count and revenue per order day."""
    warehouse = Warehouse(spark, source).branch(target)
    replay_backlog(
        warehouse,
        lambda inbox: start_daily_revenue_stream(warehouse, inbox.lines()),
        num_deliveries,
    )
    return warehouse.read(DAILY_REVENUE)


def _aggregate_member_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*_MEMBER_KEY_COLUMNS).agg(
        F.expr("min(first_batch) AS first_batch"),
        F.expr("max(last_batch) AS last_batch"),
        F.expr("sum(line_count) AS line_count"),
    )


def _upsert_latest_lines(warehouse: Warehouse, updates_df: DataFrame) -> list[str]:
    """Upsert the lines by row_id and return the table's partition paths."""
    affected_paths = warehouse.folders_with(
        COUNTING_LINES, updates_df.select("row_id"), "row_id"
    )
    merged_df = upsert_rows(
        warehouse.read_paths(COUNTING_LINES, affected_paths), updates_df, "row_id"
    )
    with_quarter_df = merged_df.selectExpr(
        "*", quarter_from_date_key(date_key("line.order_date"))
    )
    snapshot = warehouse.write(COUNTING_LINES, with_quarter_df, partition_by="quarter")
    return [
        *warehouse.paths_without(COUNTING_LINES, affected_paths),
        *snapshot.partitions(),
    ]


def _recompute_daily_totals(
    warehouse: Warehouse, partition_paths: list[str], days_df: DataFrame
) -> Snapshot:
    """Write the totals with the given days recomputed, reading only their quarter partitions."""
    quarters = (
        days_df.selectExpr(quarter_from_date_key(date_key("order_day")))
        .distinct()
        .collect()
    )
    suffixes = tuple(f"/quarter={quarter}" for (quarter,) in quarters)
    lines_df = warehouse.read_paths(
        COUNTING_LINES, [path for path in partition_paths if path.endswith(suffixes)]
    )
    sales_df = lines_df.selectExpr("line.order_date AS order_day", "line.sales")
    recomputed_df = (
        lookup(sales_df, days_df, "order_day", how="left_semi")
        .groupBy("order_day")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("coalesce(sum(sales), 0) AS revenue"),
        )
    )
    unchanged_df = warehouse.read(DAILY_REVENUE).join(days_df, "order_day", "left_anti")
    totals_df = unchanged_df.unionByName(
        recomputed_df.selectExpr("*", "true AS fresh"), allowMissingColumns=True
    )
    return warehouse.write(
        DAILY_REVENUE, totals_df, {Metric(DAILY_REVENUE, None, "summed"): "fresh"}
    )


def _get_latest_lines(df: DataFrame) -> DataFrame:
    """Return the latest line per row_id by batch date, breaking ties by order date, then sales."""
    return df.groupBy("row_id").agg(F.expr("max(line) AS line"))
