"""Column expressions shared across analyses. Arguments are columns or SQL expression strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_column(value: Expression) -> Column:
    """Convert a SQL expression string to a column; return a column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def evaluate_once(**columns: Column) -> Column:
    """Wrap the given columns in a single-row generator that acts as an optimizer barrier.

    The optimizer inlines a regular column's expression into every filter on it, and prunes the
    column when it is unused. It does neither to a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def n_choose_2(n: Expression) -> Column:
    """Return the number of unordered pairs among `n` items, without intermediate overflow."""
    n = as_column(n).cast("bigint")
    return F.shiftright(n, 1) * (n - 1 + n % 2)


def median_of_three(x: str, y: str, z: str) -> Column:
    """Return the median of three columns using comparisons, since summing ids could overflow."""
    return F.expr(f"greatest(least({x}, {y}), least(greatest({x}, {y}), {z}))")


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient as a double, or 0 if the denominator is 0."""
    quotient = F.try_divide(as_column(numerator).cast("double"), as_column(denominator))
    return F.coalesce(quotient, F.lit(0.0))


def floor_div(dividend: Expression, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity rather than zero."""
    dividend = as_column(dividend)
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def deterministic_uniform(seed: int, *keys: Expression) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `seed` and `keys`.

    Unlike `rand`, the value is stable across duplicate rows, row orderings and task retries.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(as_column, keys)), 11)
        / 2.0**53
    )


def utc_month(timestamp: Expression) -> Column:
    """Return the first day of a timestamp's UTC month, regardless of the session time zone."""
    epoch_day = floor_div(F.unix_micros(as_column(timestamp)), MICROS_PER_DAY)
    return F.trunc(F.date_from_unix_date(epoch_day.cast("int")), "month")


def floor_power_of_two(n: Expression) -> Column:
    """Round an integer down to the nearest power of two; 0 maps to 0."""
    n = as_column(n)
    power = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(n)) - 1
    )
    return F.when(n > 0, power).otherwise(0)
