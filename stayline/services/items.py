"""Insert, update, reassign and delete the line items of service bookings.

A null in a change means the value was omitted: an INSERT uses the column default and an UPDATE keeps the current value.
No constraint spans multiple columns or items, so changes can be validated independently, except for whether the item
exists. Existence and current column values are both derived by forward-filling per item in request order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.numbers import as_exact_amount
from stayline.functions.sql import any_of, columns, first_true_name, aliased_columns
from stayline.operators.ids import fill_missing_ids
from stayline.operators.joins import attach, latest, union_by_name
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.operators.ordered import Ordering, over_preceding, cumulative
from stayline.plans.requests import SERVICE_SYSTEM, Command, Decision
from stayline.schema import SERVICE_ITEM_IDS, SERVICE_ITEMS, IdSequence, Tables
from stayline.services.cancellations import MIN_REQUEST_SEQ
from stayline.services.views import LINE_TOTAL
from stayline.sources.store import DELETED, Update

# Net change in each booking's total, per batch of item changes.
ITEM_LEDGER = "service_item_ledger"
ITEM_BATCHES = IdSequence("service_item_batches", tables=())

_KEY, *_VALUES = SERVICE_ITEMS.columns
_NUMERIC_FIELDS = [field for field in SERVICE_ITEMS.fields if field.kind == "number"]
_DEFAULTS = {
    f.name: f"IF(op = 'INSERT', {f.default or 'NULL'}, NULL)" for f in _NUMERIC_FIELDS
}
_VALUE_REJECTION_REASON = first_true_name(
    missing_value=f"service_name = '' OR (op = 'INSERT' AND {SERVICE_ITEMS.missing(*_VALUES)})",
    too_large=any_of(
        f"abs({field.name}) >= {10**field.width}" for field in _NUMERIC_FIELDS
    ),
    too_long=SERVICE_ITEMS.too_long(),
    out_of_range=SERVICE_ITEMS.out_of_range(),
)


@dataclass(frozen=True)
class ItemDecision(Decision):
    """A ``Decision`` that also holds the per-booking deltas from ``compute_bill_deltas`` in ``moved``."""

    moved: DataFrame


def validate_item_changes(
    tables: Tables, changes: DataFrame, made: DataFrame | None = None
) -> DataFrame:
    """Add each change's rejection ``reason``, its resulting ``item`` (if any) and the pre-batch ``stored`` item.

    A change can reference an existing booking, or one in ``made`` that was created at or before its ``request_seq``.
    """
    known_bookings = tables["service_bookings"].selectExpr(
        "booking_id", f"{MIN_REQUEST_SEQ} AS made_seq"
    )
    if made is not None:
        known_bookings = known_bookings.union(made.select("booking_id", "request_seq"))
        known_bookings = known_bookings.groupBy("booking_id").agg(
            *aliased_columns(made_seq="min(made_seq)")
        )
    existing_items = tables["service_items"].selectExpr(
        _KEY, f"struct({', '.join(_VALUES)}) AS stored"
    )
    rounded_columns = {
        name: f"coalesce(round({name}, 2), {default})"
        for name, default in _DEFAULTS.items()
    }
    df = changes.withColumns(columns(request="struct(*)")).withColumns(
        columns(**rounded_columns)
    )
    df = attach(df, known_bookings, "booking_id", where="made_seq <= request_seq")
    df, row_count = checkpoint_with_count(attach(df, existing_items, _KEY))
    ordering = Ordering(df, [_KEY], ["request_seq"], row_count)

    # The item exists after a valid INSERT and is absent after a DELETE, whether or not the change was applied.
    is_valid = f"{_VALUE_REJECTION_REASON} IS NULL AND made_seq IS NOT NULL"
    exists_after = f"CASE WHEN op = 'INSERT' AND {is_valid} THEN true WHEN op = 'DELETE' THEN false END"
    exists_before = (
        f"({_KEY} IS NOT NULL AND coalesce(left_present, stored IS NOT NULL))"
    )
    key_violation = first_true_name(
        repeated_key=f"op = 'INSERT' AND {exists_before}",
        no_parent="booking_id IS NOT NULL AND made_seq IS NULL",
    )
    rejection_reason = f"""CASE
        WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
        WHEN op <> 'INSERT' AND NOT {exists_before} THEN 'item_not_found'
        WHEN op <> 'DELETE' THEN coalesce({_VALUE_REJECTION_REASON}, {key_violation})
    END"""
    df = ordering.scan(
        df, left_present=over_preceding("last", exists_after)
    ).withColumns(columns(reason=rejection_reason))

    df = ordering.scan(
        df,
        **{
            f"_{name}": cumulative("last", f"IF(reason IS NULL, {name}, NULL)")
            for name in _VALUES
        },
    )
    value_exprs = (
        f"coalesce(CAST(_{f.name} AS {f.type}), stored.{f.name}) AS {f.name}"
        for f in SERVICE_ITEMS.fields[1:]
    )
    item_expr = (
        f"IF(reason IS NULL AND op <> 'DELETE', struct({', '.join(value_exprs)}), NULL)"
    )
    return df.select("request.*", "reason", "stored", *aliased_columns(item=item_expr))


def _get_latest_items(verdicts: DataFrame) -> DataFrame:
    return latest(
        verdicts.filter("reason IS NULL").select(_KEY, "request_seq", "stored", "item"),
        _KEY,
        "request_seq",
    )


def compute_bill_deltas(latest_items: DataFrame) -> DataFrame:
    """Return per-booking deltas in total (``change``) and item count (``lines``) between ``stored`` and ``item``."""
    item_versions = union_by_name(
        [
            latest_items.selectExpr("item.*", "true AS is_new"),
            latest_items.selectExpr("stored.*", "false AS is_new"),
        ]
    )
    aggregates = aliased_columns(
        change=as_exact_amount(f"sum(IF(is_new, {LINE_TOTAL}, -({LINE_TOTAL})))"),
        lines="sum(IF(is_new, 1, -1))",
    )
    return (
        item_versions.filter("booking_id IS NOT NULL")
        .groupBy("booking_id")
        .agg(*aggregates)
    )


def apply_item_changes(
    tables: Tables,
    changes: DataFrame,
    service_item_ids: int,
    service_item_batches: int,
    made: DataFrame | None = None,
) -> ItemDecision:
    """Merge valid changes into the items table and append the net change in each booking's total to the ledger."""
    verdicts = validate_item_changes(tables, changes, made)
    verdicts, last_id = fill_missing_ids(
        verdicts, _KEY, "request_seq", "reason IS NULL", service_item_ids
    )
    latest_items = checkpoint(_get_latest_items(verdicts))
    bill_deltas = checkpoint(compute_bill_deltas(latest_items))

    batch_no = service_item_batches + 1
    ledger_entries = bill_deltas.selectExpr(
        f"{batch_no}L AS batch_no", "booking_id", "change"
    )
    update = Update(
        merge={
            "service_items": latest_items.selectExpr(
                _KEY, "item.*", f"item IS NULL AS {DELETED}"
            )
        },
        append={ITEM_LEDGER: ledger_entries.filter("change <> 0")},
        marks={SERVICE_ITEM_IDS.name: last_id, ITEM_BATCHES.name: batch_no},
    )
    return ItemDecision(verdicts, update, bill_deltas)


APPLY_ITEM_CHANGES = Command(
    SERVICE_SYSTEM,
    ("ITEM",),
    apply_item_changes,
    reads={"service_bookings": ["booking_id"], "service_items": [_KEY]},
    counters={SERVICE_ITEM_IDS: _KEY, ITEM_BATCHES: None},
)
