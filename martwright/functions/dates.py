"""SQL expressions for date literals, date keys and calendar attributes."""

from datetime import date


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def date_key(day: str) -> str:
    """Convert a date expression to an integer key in yyyymmdd format."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def quarter_from_date_key(key: str) -> str:
    """Derive an integer ``quarter`` column in yyyyq format from a date key."""
    return f"{key} div 10000 * 10 + ({key} div 100 % 100 + 2) div 3 AS quarter"


def valid_on(day: date) -> str:
    """Return a predicate matching the dimension rows that are effective on ``day``."""
    return f"(eff_start_date <= {date_literal(day)} AND {date_literal(day)} < eff_end_date)"


def calendar_attributes(day: str) -> list[str]:
    """Return the calendar dimension columns. Weeks follow ISO 8601, and Sunday is day 0."""
    return [
        f"{date_key(day)} AS date_key",
        f"{day} AS full_date",
        f"year({day}) AS year",
        f"quarter({day}) AS quarter",
        f"month({day}) AS month",
        f"monthname({day}) AS month_name",
        f"weekofyear({day}) AS week",
        f"day({day}) AS day",
        f"dayofweek({day}) - 1 AS day_of_week",
        f"dayname({day}) AS day_name",
        f"weekday({day}) >= 5 AS is_weekend",
    ]
