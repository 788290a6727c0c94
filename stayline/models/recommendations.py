"""Recommend services a member has not used yet, based on members with similar preferences."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.functions.times import timestamp_literal
from stayline.models.clustering import with_cluster
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint, checkpoint_with_count
from stayline.operators.ordered import ROW_NUMBER, with_running_aggregates
from stayline.schema import Tables
from stayline.services.sales import get_service_usage
from stayline.services.views import filter_known_members

NUM_PREFERENCE_CLUSTERS = 24
# Service names are hashed into this many features, so the preference vector size is independent of the catalogue.
NUM_PREFERENCE_FEATURES = 2048


def service_recommendations(
    tables: Tables, learn_before: datetime, picks: int = 5, min_users: int = 5
) -> DataFrame:
    """Recommend unused services to every member with a booking history, from those with at least ``min_users`` users.

    Members are clustered by the services they book, and candidates are ranked once per cluster. A member who has
    used n candidates needs only the top n + ``picks`` entries of that ranking, which avoids a cross join between
    members and the full catalogue.
    """
    usage = get_service_usage(tables).filter(
        f"start_time < {timestamp_literal(learn_before)}"
    )
    usage = checkpoint(
        filter_known_members(
            usage.groupBy("member_id", "service_name").agg(
                *aliased_columns(times="count(*)")
            ),
            tables,
        )
    )
    candidates = (
        usage.groupBy("service_name")
        .agg(*aliased_columns(users="count(*)"))
        .filter(f"users >= {min_users:d}")
    )
    usage = checkpoint(attach(usage, candidates, "service_name"))

    members, num_members = checkpoint_with_count(_cluster_by_preference(usage))
    candidate_usage = attach(
        usage.filter("users IS NOT NULL"), members, "member_id", "inner"
    )
    cluster_affinity = candidate_usage.groupBy("cluster_no", "service_name").agg(
        *aliased_columns(liking="round(sum(sqrt(times / all_times)), 9)")
    )
    # Global popularity breaks ties and ranks services that no member of the cluster has used.
    scores = (
        candidates.withColumns(
            columns(cluster_no=f"explode(sequence(0, {NUM_PREFERENCE_CLUSTERS - 1}))")
        )
        .join(cluster_affinity, ["cluster_no", "service_name"], "left")
        .select(
            "cluster_no",
            "service_name",
            *aliased_columns(score=f"coalesce(liking, 0) + users / {num_members + 1}"),
        )
    )
    ranking = with_running_aggregates(
        scores, ["cluster_no"], ["-score", "service_name"], place=ROW_NUMBER
    )

    required_ranks = members.selectExpr(
        "member_id", "cluster_no", f"explode(sequence(1L, used + {picks:d})) AS place"
    )
    shortlist = attach(required_ranks, ranking, ["place", "cluster_no"], "inner")
    unused_services = shortlist.join(usage, ["member_id", "service_name"], "left_anti")
    return unused_services.selectExpr(
        "member_id",
        "row_number() OVER (PARTITION BY member_id ORDER BY place) AS pick_no",
        "service_name",
        "score",
    ).filter(f"pick_no <= {picks:d}")


def _cluster_by_preference(usage: DataFrame) -> DataFrame:
    """Return each member's ``cluster_no``, number of candidates ``used`` and total usage count (``all_times``)."""
    members = usage.groupBy("member_id").agg(
        *aliased_columns(
            slots=f"collect_set(pmod(hash(service_name), {NUM_PREFERENCE_FEATURES}))",
            all_times="sum(times)",
            used="count(users)",
        )
    )
    features_df = HashingTF(
        inputCol="slots", outputCol="features", numFeatures=NUM_PREFERENCE_FEATURES
    ).transform(members)
    return with_cluster(
        features_df.drop("slots"),
        NUM_PREFERENCE_CLUSTERS,
        distanceMeasure="cosine",
        maxIter=12,
        tol=0.01,
    )
