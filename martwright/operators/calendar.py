"""The calendar dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults
from martwright.functions.dates import calendar_attributes, date_literal
from martwright.functions.parsing import DATE_COLUMNS, parse_date


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range ``first`` to ``last``. Sales lines outside it are not loaded."""

    first: date = defaults.CALENDAR_START
    last: date = defaults.CALENDAR_END

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before its start {self.first}"
            )

    def spanning(self, first: date, last: date) -> "Calendar":
        """Return a copy of this calendar, extended to cover ``first`` through ``last``."""
        return Calendar(min(self.first, first), max(self.last, last))

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether a date is in the calendar (false for null).

        The range has no gaps, so no join is needed.
        """
        bounds = f"{date_literal(self.first)} AND {date_literal(self.last)}"
        return f"coalesce({date_expr} BETWEEN {bounds}, false)"

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with its date key and attributes."""
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        days = offsets.selectExpr(
            f"date_add({date_literal(self.first)}, int(id)) AS calendar_day"
        )
        return days.selectExpr(*calendar_attributes("calendar_day"))

    def attach(
        self, df: DataFrame, key: str, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Join calendar attributes on the date key column ``key``."""
        days = self.days(df.sparkSession).selectExpr(
            f"bigint(date_key) AS {key}", *attributes
        )
        return df.join(days, key, how)


def count_lines_by_date(lines: DataFrame) -> DataFrame:
    """Return the calendar attributes and line count for each order or ship date."""
    dates_expr = f"array_distinct(array({', '.join(map(parse_date, DATE_COLUMNS))}))"
    return (
        lines.selectExpr(f"explode({dates_expr}) AS named_day")
        .filter("named_day IS NOT NULL")
        .groupBy("named_day")
        .count()
        .selectExpr(*calendar_attributes("named_day"), "count AS line_count")
    )
