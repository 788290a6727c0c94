"""SQL expressions for exact decimal arithmetic and number formatting in reports."""


def as_money(amount: str) -> str:
    """Cast a payment total to its output type, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(20, 2))"


def as_exact_amount(amount: str) -> str:
    """Cast a total of discounted line items to its output type without losing precision, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(36, 8))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def divide_and_round(numerator: str, denominator: str, scale: int) -> str:
    """Divide by a positive denominator and round half away from zero.

    Decimal division followed by ``round`` rounds twice, which can incorrectly round up a value
    just under a half. Integer division rounds only once.
    """
    scaled_numerator = f"(2 * {10**scale} * ({numerator}) + IF(({numerator}) < 0, -1, 1) * ({denominator}))"
    return f"(({scaled_numerator} DIV (2 * ({denominator}))) * {10**-scale:.{scale}f})"


def format_with_commas(amount: str) -> str:
    """Format an amount with thousands separators, e.g. ``1,234.50``.

    ``format_number`` alone would round half to even, and is too slow to use on amounts that need no separator.
    """
    rounded = f"CAST({amount} AS DECIMAL(32, 2))"
    return f"IF(abs({rounded}) < 1000, string({rounded}), format_number({rounded}, 2))"


def dollar_text(amount: str) -> str:
    """Format an amount as dollars, e.g. ``$1,234.50`` or ``-$5.00``."""
    return f"replace('$' || {format_with_commas(amount)}, '$-', '-$')"


def strip_trailing_zeros(number: str) -> str:
    """Format a decimal without trailing zeros, e.g. ``0``, ``0.5`` or ``10``. Its scale must be positive."""
    return f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM string({number})))"
