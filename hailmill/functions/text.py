"""SQL quoting, code normalisation and locale-independent number formatting."""


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or a null string for ``None``."""
    if text is None:
        return "CAST(NULL AS string)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalise_code(code: str) -> str:
    """Trim and uppercase a licence or base number, using ``UNKNOWN`` if it is null or blank."""
    return f"coalesce(upper(nullif(trim({code}), '')), 'UNKNOWN')"


OPERATOR = normalise_code("hvfhs_license_num")


def format_thousands(count: str) -> str:
    """Format a count as ``1,234``."""
    return f"format_number({count}, 0)"


def format_dollars(amount: str, *, commas: bool = False) -> str:
    """Format an amount as ``$1234.50``, or ``$1,234.50`` if ``commas`` is set."""
    pattern = "#,##0.00" if commas else "0.00"
    return f"concat('$', format_number({amount}, '{pattern}'))"


def miles(distance: str) -> str:
    """Format a distance as ``4.20 mi``."""
    return f"concat(format_number({distance}, '0.00'), ' mi')"


def minutes(duration: str) -> str:
    """Format a duration as ``18.5 min``."""
    return f"concat(format_number({duration}, '0.0'), ' min')"


def format_percentage(value: str) -> str:
    """Format a percentage as ``12.3%``."""
    return f"concat(format_number({value}, '0.0'), '%')"


def format_hour(hour: str) -> str:
    """Format an hour of the day as ``08:00``."""
    return f"format_string('%02d:00', {hour})"
