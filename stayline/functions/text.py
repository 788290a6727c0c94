"""String expressions for formatting report lines and normalizing match keys."""

from string import Formatter

from stayline.functions.sql import quote


def format_template(template: str, **values: str) -> str:
    """Replace each ``{name}`` with the given expression, or else the column of that name. Nulls render as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(quote(literal))
        if name:
            parts.append(f"string({values.get(name, name)})")
    return f"concat_ws('', {', '.join(parts)})"


def normalize_key(text: str) -> str:
    """Trim and lowercase text for matching. Accents are preserved."""
    return f"lower(trim({text}))"
