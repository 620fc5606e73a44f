"""Parse the date and numeric columns of an export.

Each parser takes the name of a string column and returns a SQL expression for its typed value, or
null if the input is null or malformed. Leading and trailing spaces are ignored. Input is validated
with a regex first, because Spark's casts also accept strings such as ``1.5d``, ``NaN`` or a tab.
"""

_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def parse_date(column: str) -> str:
    """Parse a valid Gregorian date in month/day/year format, with optional leading zeros."""
    text = f"trim({column})"
    iso_date = f"concat(right({text}, 4), '-', replace(substring_index({text}, '/', 2), '/', '-'))"
    return f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({iso_date} AS date) END"


def parse_number(column: str) -> str:
    """Parse a finite decimal number with an optional sign and exponent as a double."""
    text = f"trim({column})"
    number = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite(number)} THEN {number} END"


def parse_quantity(column: str) -> str:
    """Parse a number as a bigint, rounding half away from zero. Overflow yields null.

    Rounding uses a decimal to avoid floating-point error. The double cast only screens out extreme
    exponents, which the decimal cast would expand digit by digit.
    """
    text = f"trim({column})"
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN NOT {text} RLIKE r'{_NUMBER_PATTERN}' THEN NULL
        WHEN {magnitude} < 0.1D THEN 0L
        WHEN {magnitude} < 1E19D THEN try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)
    END"""


def is_finite(number: str) -> str:
    """Return a predicate that rejects infinities and NaN, which Spark orders above infinity."""
    return f"abs({number}) < double('infinity')"


DATE_COLUMNS = ("order_date", "ship_date")

# Parse expression for each non-string export column.
PARSE_EXPRESSIONS = {
    "order_date": parse_date("order_date"),
    "ship_date": parse_date("ship_date"),
    "sales": parse_number("sales"),
    "quantity": parse_quantity("quantity"),
    "discount": parse_number("discount"),
    "profit": parse_number("profit"),
}
