"""SQL expression builders for arithmetic that must avoid floating-point error.

A double represents integers exactly, but not most decimal fractions. Values are therefore scaled to
integers for addition and multiplication, and divided only once at the end.
"""

_ROUNDING_FACTOR = 1 + 2**-51


def round_half_up(expr: str) -> str:
    """Round a ratio of integers, or its square root, to the nearest integer with ties away from zero.

    `rint` alone rounds ties to even, and `round()` converts to a decimal for every row. Scaling the
    value up by its last two bits moves exact ties away from zero; any other ratio of integers below
    10^14 is too far from a tie to be affected.
    """
    return f"rint(({expr}) * {_ROUNDING_FACTOR!r}D)"


def to_tenths(expr: str) -> str:
    """Scale a value with one decimal place, such as a score, to an integer."""
    return f"bigint(rint({expr} * 10))"


def to_hundredths(expr: str) -> str:
    """Scale a value with two decimal places, such as a signal, to an integer."""
    return f"bigint(rint({expr} * 100))"


def widen_integer(expr: str) -> str:
    """Cast an integer to DECIMAL(38, 0) for products that would overflow 64 bits."""
    return f"CAST({expr} AS DECIMAL(38, 0))"


def rounded_mean_score(condition: str = "true") -> str:
    """Build an aggregate for the mean `threat_score` of rows matching `condition`, to one decimal place."""
    mean = f"avg({to_tenths('threat_score')}) FILTER (WHERE {condition})"
    return f"{round_half_up(mean)} / 10"
