"""Safe casts for raw feed strings. Missing and malformed values become null instead of raising.

Spark's built-in casts also accept ``Infinity``, ``1d``, hexadecimal floats and control characters
as padding, so every cast here is guarded by a regex for the formats the feeds allow.

Each function takes its input as a SQL expression string, usually just a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_to_date

from fleetloom.settings import FEED_DATE_FORMAT

_BLANK = r"(?i)\A *+(?:nan)? *+\z"
_DIGITS = r"\A-?[0-9]+\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A *+{_MANTISSA}(?:[eE][+-]?[0-9]++)? *+\z"
_ZERO = rf"\A(?![^eE]*[1-9]){_NUMBER}"
_FEED_DATE = r"\A *+[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2} *+\z"

# Zero-padding strings indexed by length, up to the maximum number of trailing zeros in a bigint.
_ZEROS = f"array({', '.join(repr('0' * count) for count in range(19))})"


def is_missing(expr: str) -> Column:
    """Return true if the value is null, empty or ``nan``, ignoring surrounding spaces."""
    return F.expr(f"{expr} IS NULL OR {expr} RLIKE r'{_BLANK}'")


def is_malformed(raw_expr: str, parsed_expr: str) -> Column:
    """Return true where the raw value is present but the parsed value is null."""
    return F.expr(
        f"({parsed_expr} IS NULL AND {raw_expr} NOT RLIKE r'{_BLANK}') IS TRUE"
    )


def to_double(expr: str) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    number = f"IF({expr} RLIKE r'{_NUMBER}', try_cast({expr} AS double), NULL)"
    return F.expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def to_integer(expr: str, sql_type: str = "bigint") -> Column:
    """Parse an integer that fits ``sql_type``: ``16``, ``16.0`` and ``1.6e1`` all yield 16.

    The decimal point is shifted with string operations to avoid losing precision on long numbers
    or large exponents.
    """
    # Use plain string functions, because each regex adds a lot of generated code.
    number = f"translate({expr}, 'E ', 'e')"
    mantissa = f"substring_index({number}, 'e', 1)"
    significant = f"rtrim('0', replace({mantissa}, '.'))"
    integer_part = f"substring_index({mantissa}, '.', 1)"
    exponent = f"try_cast(split_part({number} || 'e0', 'e', 2) AS int)"
    num_zeros = f"try_cast(bigint({exponent}) + length({integer_part}) - length({significant}) AS int)"
    digits = f"""
        CASE WHEN {expr} RLIKE r'{_DIGITS}' THEN {expr}
             WHEN {expr} RLIKE r'{_ZERO}' THEN '0'
             WHEN {expr} RLIKE r'{_NUMBER}' THEN {significant} || get({_ZEROS}, {num_zeros})
        END"""
    return F.expr(f"try_cast({digits} AS {sql_type})")


def to_date(expr: str, date_format: str = FEED_DATE_FORMAT) -> Column:
    """Parse a valid calendar date, by default formatted like ``04-NOV-23`` (case-insensitive)."""
    if date_format == FEED_DATE_FORMAT:
        expr = f"IF({expr} RLIKE r'{_FEED_DATE}', {expr}, NULL)"
    return try_to_date(F.expr(f"trim({expr})"), date_format)


def to_type(expr: str, sql_type: str, date_format: str = FEED_DATE_FORMAT) -> Column:
    """Parse a string as a ``date``, ``double``, ``int`` or ``bigint``."""
    if sql_type == "date":
        return to_date(expr, date_format)
    if sql_type == "double":
        return to_double(expr)
    return to_integer(expr, sql_type)
