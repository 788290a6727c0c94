"""Schema constraint checks for a dump. Each returns all violations of one type, independently of the other checks."""

from pyspark.sql import DataFrame

from stayline.dumps.reading import cells, field_text, is_omitted, key_cells, read_value
from stayline.errors import COLUMN_RULES
from stayline.functions.parsing import number_width
from stayline.functions.sql import columns, aliased_columns, is_in, quote
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint
from stayline.schema import Field, Table

_ERROR_CODES = {reason: str(code) for reason, (code, _) in COLUMN_RULES.items()}


def check_not_null(lines: DataFrame) -> DataFrame:
    """Find required fields, other than primary keys, that are null, empty, or omitted with no default."""

    def build_field_exprs(table: Table, field: Field) -> dict[str, str] | None:
        if not field.required or field.name == table.key:
            return None
        uses_default = is_omitted(field) if field.default else "false"
        return {"breach": f"{field_text(field)} IS NULL AND NOT ({uses_default})"}

    return _select_violations(cells(lines, build_field_exprs), "missing_value")


def check_enum(lines: DataFrame) -> DataFrame:
    """Find values that are not among their column's allowed values. Matching is case- and whitespace-sensitive."""

    def build_field_exprs(_: Table, field: Field) -> dict[str, str] | None:
        text = field_text(field)
        return (
            {"field_value": text, "breach": f"NOT {is_in(text, field.allowed)}"}
            if field.allowed
            else None
        )

    return _select_violations(cells(lines, build_field_exprs), "not_listed")


def check_range(lines: DataFrame) -> DataFrame:
    """Find numbers outside their column's range after rounding to its scale."""

    def build_field_exprs(_: Table, field: Field) -> dict[str, str] | None:
        text = field_text(field)
        number = read_value(field, text)
        return (
            {"field_value": text, "breach": f"NOT {number} {field.bounds}"}
            if field.bounds
            else None
        )

    return _select_violations(cells(lines, build_field_exprs), "out_of_range")


def check_width(lines: DataFrame) -> DataFrame:
    """Find strings and numbers that exceed their column's width, using the raw text because a cast would lose them."""

    def build_field_exprs(_: Table, field: Field) -> dict[str, str] | None:
        text = field_text(field)
        if field.kind == "text":
            width = f"octet_length({text})"
            reason = "too_long"
        elif field.kind == "number":
            width = number_width(text, field.scale)
            reason = "too_large"
        else:
            return None
        return {
            "actual_width": width,
            "max_width": str(field.width),
            "error_code": _ERROR_CODES[reason],
        }

    return cells(lines, build_field_exprs).filter("actual_width > max_width")


def check_primary_key(lines: DataFrame) -> DataFrame:
    """Find all lines whose primary key is missing or duplicated within their table."""
    keys = checkpoint(key_cells(lines))
    duplicates = (
        keys.groupBy("table_name", "key_value")
        .agg(*aliased_columns(copies="count(*)"))
        .filter("copies > 1")
    )
    return (
        attach(keys, duplicates, ["table_name", "key_value"])
        .filter("keyless OR copies IS NOT NULL")
        .selectExpr(
            *("line_id", "table_name", "column_name"),
            "IF(keyless, 'missing_key', 'repeated_key') AS reason",
            f"IF(keyless, {_ERROR_CODES['missing_value']}, {_ERROR_CODES['repeated_key']}) AS error_code",
            *("key_value", "copies"),
        )
    )


def check_unique(lines: DataFrame) -> DataFrame:
    """Find all lines with a duplicate value in a unique column (email or room number) of their table."""
    values = checkpoint(
        cells(
            lines, lambda _, field: field.unique and {"field_value": field_text(field)}
        )
    )
    duplicates = (
        values.groupBy("table_name", "field_value")
        .agg(
            *aliased_columns(
                copies="count(*)",
                first_line_id="min(line_id)",
                error_code=_ERROR_CODES["repeated_key"],
            )
        )
        .filter("copies > 1")
    )
    return attach(values, duplicates, ["table_name", "field_value"], "inner")


def check_foreign_key(lines: DataFrame) -> DataFrame:
    """Find foreign keys with no matching parent row in the dump."""

    def build_field_exprs(table: Table, field: Field) -> dict[str, str] | None:
        if not field.parent and field.name != table.key:
            return None
        return {
            "id": read_value(field, field_text(field)),
            "id_table": quote(field.parent or table.name),
        }

    ids = checkpoint(cells(lines, build_field_exprs).filter("id IS NOT NULL"))
    primary_keys = (
        ids.filter("id_table = table_name").select("id_table", "id").distinct()
    )
    return attach(
        ids.filter("id_table <> table_name"),
        primary_keys,
        ["id", "id_table"],
        "left_anti",
    ).selectExpr(
        "line_id",
        "table_name",
        "column_name",
        "id AS missing_id",
        f"{_ERROR_CODES['no_parent']} AS error_code",
    )


def _select_violations(checked_df: DataFrame, reason: str) -> DataFrame:
    return (
        checked_df.filter("breach")
        .drop("breach")
        .withColumns(columns(error_code=_ERROR_CODES[reason]))
    )
