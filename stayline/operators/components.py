"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from stayline.functions.sql import aliased_columns
from stayline.operators import in_task
from stayline.operators.joins import attach
from stayline.operators.lineage import checkpoint_with_count, write_scratch
from stayline.session import get_group_limit


def connected_components(edges: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of the edges ``(a, b)``, labelling each component by one of its nodes.

    Nodes are bigints, and those with only self-loops are omitted. Each iteration merges every node into its
    lowest-hash neighbour. This roughly halves even a long chain, so the number of iterations is logarithmic.
    Once the remaining edges fit the group limit, union-find runs on them in a single task. ``at_most`` is an
    optional upper bound on the edge count; if it is within the limit, the initial count is skipped.
    """
    limit = get_group_limit(edges.sparkSession)
    edges = _normalise_edges(edges)
    num_edges = at_most
    if at_most is None or at_most > limit:
        edges, num_edges = checkpoint_with_count(edges)
    mappings = []
    while num_edges > limit:
        mapping, _ = write_scratch(_contract_edges(edges, salt=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = attach(
                edges.withColumnRenamed(endpoint, "node"), mapping, "node"
            ).drop("node")
            edges = edges.withColumnRenamed("component", endpoint)
        edges, num_edges = write_scratch(_normalise_edges(edges))

    labels = edges.coalesce(1).mapInArrow(
        in_task.join_up, "node BIGINT, component BIGINT"
    )
    for mapping in reversed(mappings):
        with_roots = attach(mapping, labels.toDF("component", "root"), "component")
        labels, _ = write_scratch(
            with_roots.select(
                "node", *aliased_columns(component="coalesce(root, component)")
            )
        )
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(*aliased_columns(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _contract_edges(edges: DataFrame, salt: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64(a, {salt}) < xxhash64(b, {salt}), a, b)"
    return (
        edges.select(
            *aliased_columns(node="explode(array(a, b))", choice=min_hash_endpoint)
        )
        .groupBy("node")
        .agg(*aliased_columns(component=f"min_by(choice, xxhash64(choice, {salt}))"))
    )
