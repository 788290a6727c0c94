"""Fuzzy-match emails to find likely duplicate accounts that pass the uniqueness constraint because of a typo."""

from pyspark.sql import DataFrame

from stayline.functions.sql import aliased_columns, quote
from stayline.functions.text import normalize_key
from stayline.operators.edits import find_similar_pairs
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint
from stayline.schema import Tables


def misspelt_member_emails(tables: Tables, edits: int = 2) -> DataFrame:
    """Return members of either system with the count of accounts at an email edit distance of 1 to ``edits``.

    Matching ignores case and surrounding spaces, and skips empty emails. Ties for the nearest email are broken by
    byte order. Emails are deduplicated before the similarity join.
    """
    accounts = union_by_name(
        tables[name].select(
            *aliased_columns(table_name=quote(name)),
            "member_id",
            *aliased_columns(email_key=normalize_key("email"))
        )
        for name in ("room_members", "service_members")
    ).filter("email_key <> ''")
    email_counts = checkpoint(
        accounts.groupBy("email_key").agg(*aliased_columns(accounts="count(*)"))
    )
    symmetric_pair_exprs = ("stack(2, a, b, b, a) AS (email_key, other)", "distance")
    matches = attach(
        find_similar_pairs(email_counts, "email_key", edits).selectExpr(
            *symmetric_pair_exprs
        ),
        email_counts.toDF("other", "n"),
        "other",
    )
    summary = matches.groupBy("email_key").agg(
        *aliased_columns(num_matches="sum(n)", nearest="min(struct(distance, other))")
    )
    return attach(accounts, summary, "email_key", "inner").selectExpr(
        *accounts.columns,
        "num_matches",
        "nearest.other AS nearest_key",
        "nearest.distance"
    )
