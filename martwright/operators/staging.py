"""Transform raw landing data into dimension members and typed sales lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import PARSE_EXPRESSIONS
from martwright.model import EXPORT_COLUMNS, Dimension
from martwright.operators.layouts import union_all


def member_columns(dimension: Dimension) -> list[str]:
    """Return SQL expressions for the dimension name and an export line's trimmed member columns."""
    parent = dimension.parent
    parent_name = (
        f"trim({parent.attributes[parent.label]})" if parent else "string(NULL)"
    )
    return [
        f"'{dimension.name}' AS dimension",
        f"trim({dimension.attributes[dimension.business_key]}) AS business_key",
        f"trim({dimension.attributes[dimension.label]}) AS member_name",
        f"{parent_name} AS parent_name",
    ]


def extract_members(lines: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return one row per line and dimension, passing through any non-export columns.

    Each dimension scans only the one to three export columns it needs.
    """
    extra_columns = _other_columns(lines)
    return union_all(
        lines.selectExpr(*extra_columns, *member_columns(dimension))
        for dimension in dimensions
    )


def distinct_members(lines: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return the distinct members of each dimension. Nulls are kept and compare as equal."""
    return extract_members(lines, dimensions).distinct()


def trim_lines(lines: DataFrame) -> DataFrame:
    trim_exprs = (f"trim({column}) AS {column}" for column in EXPORT_COLUMNS)
    return lines.selectExpr(*_other_columns(lines), *trim_exprs)


def derived_measures(sales: str = "sales", discount: str = "discount") -> list[str]:
    """Return SQL expressions for the measures derived from a line's typed sales and discount."""
    return [f"{sales} * {discount} AS discount_amount", f"{sales} AS revenue"]


def type_lines(lines: DataFrame) -> DataFrame:
    """Trim the string columns, parse the dates and numbers and compute the two derived measures.

    No lines are dropped. ``well_formed`` is false if any value fails to parse, and ``landed``
    preserves the raw line so that callers can quarantine it.
    """
    fields = ", ".join(
        f"{expr} AS {column}" for column, expr in PARSE_EXPRESSIONS.items()
    )
    # Filters are not pushed through a generator, so each value is parsed once, not once per use.
    parsed = lines.selectExpr("*", f"explode(array(struct({fields}))) AS typed")
    parse_checks = (
        f"({column} IS NULL OR typed.{column} IS NOT NULL)"
        for column in PARSE_EXPRESSIONS
    )
    return parsed.selectExpr(
        *_other_columns(lines),
        *(
            (
                f"typed.{column}"
                if column in PARSE_EXPRESSIONS
                else f"trim({column}) AS {column}"
            )
            for column in EXPORT_COLUMNS
        ),
        *derived_measures("typed.sales", "typed.discount"),
        f"{' AND '.join(parse_checks)} AS well_formed",
        f"struct({', '.join(EXPORT_COLUMNS)}) AS landed",
    )


def summarize_malformed_lines(lines: DataFrame) -> DataFrame:
    """Count the malformed lines per ``load_date``, with one example of an unparseable value."""
    failure_exprs = ", ".join(
        f"""IF({column} IS NULL AND landed.{column} IS NOT NULL,
            struct('{column}' AS column_name, landed.{column} AS value, row_id), NULL)"""
        for column in PARSE_EXPRESSIONS
    )
    return (
        type_lines(lines)
        .filter("NOT well_formed")
        .groupBy("load_date")
        .agg(
            F.expr("count(*) AS malformed_lines"),
            F.expr(f"min(coalesce({failure_exprs})) AS example"),
        )
        .select("load_date", "malformed_lines", "example.*")
    )


def _other_columns(lines: DataFrame) -> list[str]:
    return [column for column in lines.columns if column not in EXPORT_COLUMNS]
