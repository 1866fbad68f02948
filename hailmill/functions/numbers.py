"""Numeric expressions, including order-independent sums and rounding for published metrics."""


def exact_sum(amount: str) -> str:
    """Sum doubles as the decimal values they represent and return the total as a double.

    A plain floating-point sum depends on row order, which can change a rounded total by a cent
    between runs. Decimal arithmetic is several times slower, so each amount is split into parts.
    Integer parts sum exactly as doubles up to nine quadrillion, and do not overflow beyond that.
    Ten-thousandths are summed as integers and the residual separately, so no precision is lost.
    Results can be re-aggregated with this function.
    """
    integer_part = f"rint({amount})"
    fraction = f"nanvl(({amount}) - {integer_part}, 0D)"
    scaled_fraction = f"floor({fraction} * 1e4 + 0.5D)"
    residual = f"IF({scaled_fraction} = 0, {fraction}, ({amount}) - ({integer_part} * 1e4 + {scaled_fraction}) / 1e4)"
    decimal_sum = f"try_cast(sum({integer_part}) AS decimal(30, 0)) + sum({scaled_fraction}) * 0.0001BD"
    return f"(coalesce(double({decimal_sum}), sum({integer_part})) + sum({residual}))"


def exact_mean(amount: str) -> str:
    """Divide the exact sum by the non-null count, returning null if there are no values."""
    return safe_divide(exact_sum(amount), f"count({amount})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null when the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null when the total is zero."""
    return f"({safe_divide(part, total)} * 100)"


def round_two_places(value: str) -> str:
    """Round a double's binary value to two decimal places, ties to even, so 2.675 gives 2.67.

    This matches Python's ``round``. Spark's ``round`` and ``bround`` use the shortest decimal
    representation and give 2.68. This uses string formatting, so apply it after aggregation.
    """
    return f"coalesce(try_cast(format_number({value}, '0.00') AS double), {value})"


def is_not_null_or_nan(value: str) -> str:
    """Build a predicate that is true when a number is neither null nor NaN."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def or_zero(amount: str) -> str:
    """Cast an amount to double, replacing null and NaN with zero."""
    return f"IF({is_not_null_or_nan(amount)}, CAST({amount} AS double), 0D)"


def nan_to_null(amount: str) -> str:
    """Replace NaN with null so that aggregates ignore it."""
    return f"IF(isnan({amount}), NULL, {amount})"


def to_exact_bigint(value: str) -> str:
    """Cast a fractional type to bigint, returning null unless it is an integer that fits in 64 bits."""
    in_range = f"{value} >= -pow(2, 63) AND {value} < pow(2, 63)"
    return f"IF({in_range} AND {value} % 1 = 0, try_cast({value} AS bigint), NULL)"
