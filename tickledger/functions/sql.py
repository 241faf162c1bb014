"""DuckDB equivalents of the column expressions, used in each query's reference SQL.

Each package keeps its reference SQL in `sql.py`, written for clarity rather than scale;
the tests compare Spark results against it. Timestamps are in UTC, without a time zone.
"""

_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_DATE = r" *\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_decimal(text: str, places: int = 4) -> str:
    """Return SQL that parses a string as a decimal, or null if invalid."""
    cast = f"TRY_CAST(trim({text}) AS DECIMAL(18, {places}))"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN {cast} END"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO string as a UTC timestamp, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({text}, '{_DATE}{_TIME}{_ZONE} *')
            THEN {to_utc(f"TRY_CAST(trim({text}) AS TIMESTAMPTZ)")}
        WHEN regexp_full_match({text}, '{_DATE}({_TIME})? *')
            THEN TRY_CAST(trim({text}) AS TIMESTAMP) END"""


def to_utc(timestamp_tz: str) -> str:
    """Return SQL that converts a TIMESTAMPTZ to a TIMESTAMP in UTC."""
    return f"make_timestamp(epoch_us({timestamp_tz}))"


def round_to_cents(factor: str, price: str) -> str:
    """Return SQL for `factor * price` rounded to two decimal places."""
    return f"round(({factor})::DECIMAL(28, 4) * ({price}), 2)::DECIMAL(38, 2)"


def ratio(dividend: str, divisor: str, places: int) -> str:
    """Return SQL for a quotient rounded half away from zero. Uses integers, as `/` uses doubles."""
    a, b = (
        f"(({term})::DECIMAL(32, 4) * 10000)::HUGEINT" for term in (dividend, divisor)
    )
    magnitude = f"((2 * abs({a}) * {10**places} + abs({b})) // nullif(2 * abs({b}), 0))"
    unit = f"{10**-places:.{places}f}"
    return f"((sign({a}) * sign({b}) * {magnitude})::DECIMAL(32, 0) * {unit})::DECIMAL(38, {places})"
