"""Cluster documents by the Jaccard similarity of their sets, without materializing all pairs in a cluster.

Prefix filtering adds each document to the posting lists of its rarest values, enough of them that any two similar
documents share a list. Lists with the same hub (their most representative member) are merged into a cell, so a set
is shuffled once per cell rather than once per list or pair. A cell is compared in one task or, if split into blocks,
in one task per pair of blocks (a tile). Tasks return only the links that merge separate components.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.sql import columns, aliased_columns
from stayline.llm.set_tiles import CandidateFilter, find_spanning_links
from stayline.operators.components import connected_components
from stayline.operators.joins import (
    attach,
    salted_join,
    broadcast_if_small,
    union_by_name,
)
from stayline.operators.lineage import checkpoint_with_count, write_scratch

# Target number of sets per block. A large set counts as one set per ``SET_UNIT`` values.
SETS_PER_BLOCK = 512
SET_UNIT = 1024


def as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def min_overlap_sql(threshold: Fraction) -> str:
    """Return SQL for the minimum number of values that a set of ``size`` values shares with any similar set."""
    return f"({threshold.numerator}L * size + {threshold.denominator - 1}) DIV {threshold.denominator}"


def deduplicate_sets(doc_sets: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-empty sets of ``(doc_id, size, digest, members)``, each with its smallest id, and their count."""
    grouped = doc_sets.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "digest", "size"
    )
    return write_scratch(
        grouped.agg(
            *aliased_columns(doc_id="min(doc_id)", members="any_value(members)")
        )
    )


def build_prefix_postings(
    sets: DataFrame, num_values: int, overlap_sql: str
) -> DataFrame:
    """Build posting lists over ``members`` so that any two sets with ``overlap_sql`` common values share a list.

    ``num_values`` is an upper bound on the total number of values. Values are ordered from rare to frequent and the
    last ``overlap_sql - 1`` are dropped, so boilerplate forms no list unless documents consist largely of it.
    ``remaining`` counts a value and those after it. ``weight`` is high for a document that represents many others.
    """
    values = sets.select("doc_id", "size", *aliased_columns(value="explode(members)"))
    frequencies = (
        values.groupBy("value")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    ranked = attach(
        values, broadcast_if_small(frequencies, num_values // 2), "value", "inner"
    ).groupBy("doc_id", "size")
    ranked = ranked.agg(
        *aliased_columns(
            shared="sort_array(collect_list(struct(holders, value))).value",
            total="sum(holders)",
        )
    )
    prefix_sql = f"posexplode(slice(shared, 1, CAST(greatest(size(shared) - ({overlap_sql}) + 1, 0) AS INT))) AS (place, value)"
    postings = ranked.selectExpr(
        "doc_id",
        "size",
        "total / sqrt(size) AS weight",
        "size(shared) AS shared",
        prefix_sql,
    )
    return postings.select(
        "value",
        "doc_id",
        "size",
        "weight",
        *aliased_columns(remaining="shared - place"),
    )


def with_hubs(postings: DataFrame, num_postings: int) -> DataFrame:
    """Add ``hub``, the highest-weight member of each posting list, and ``hub_weight``. Singleton lists are dropped."""
    aggregates = aliased_columns(
        best="max(struct(weight AS hub_weight, doc_id AS hub))", members="count(*)"
    )
    hubs = (
        postings.groupBy("value")
        .agg(*aggregates)
        .filter("members > 1")
        .select("value", "best.*")
    )
    return attach(
        postings, broadcast_if_small(hubs, num_postings // 2), "value", "inner"
    )


def assign_cell_blocks(
    members: DataFrame, sets_per_block: int, settled: str = "false"
) -> tuple[DataFrame, int]:
    """Assign each distinct ``(hub, doc_id)`` a ``block`` out of its cell's ``blocks``. Return the rows and their count.

    ``settled`` is a SQL predicate for members already known to be connected to their hub. When a cell has to be
    split, they go into separate blocks, numbered after the ``open_blocks`` that hold the other members.
    """
    members, num_members = write_scratch(
        members.select(
            "hub", "doc_id", "size", *aliased_columns(settled=settled)
        ).distinct()
    )
    load_sql = f"greatest(size / {SET_UNIT}, 1)"
    cell_loads = members.groupBy("hub").agg(
        *aliased_columns(
            open=f"sum(IF(settled, 0, {load_sql}))",
            rest=f"sum(IF(settled, {load_sql}, 0))",
        )
    )
    open_blocks_sql = f"ceil(open / {sets_per_block})"
    block_counts = aliased_columns(
        open_blocks=open_blocks_sql,
        blocks=f"{open_blocks_sql} + ceil(rest / {sets_per_block})",
    )
    oversized_cells = cell_loads.filter(f"open + rest > {sets_per_block}").select(
        "hub", *block_counts
    )
    cell_members = attach(
        members, broadcast_if_small(oversized_cells, num_members), "hub"
    ).fillna({"open_blocks": 1, "blocks": 1})
    block_sql = """IF(settled AND blocks > open_blocks,
                  open_blocks + pmod(xxhash64(doc_id), blocks - open_blocks),
                  pmod(xxhash64(doc_id), open_blocks))"""
    return cell_members.withColumns(columns(block=block_sql)), num_members


def build_tiles(block_assignments: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` that pairs its block with itself or another, where at least one is open.

    Settled blocks are never compared with each other, so a few outliers around a huge cluster cost one pass over it.
    """
    block_pairs = block_assignments.withColumns(
        columns(other="explode(sequence(0L, IF(settled, open_blocks, blocks) - 1))")
    )
    tile_cols = aliased_columns(
        tile="least(block, other) * blocks + greatest(block, other)"
    )
    return block_pairs.select("hub", "doc_id", "block", "settled", *tile_cols)


def find_tile_links(
    tiles: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    screen: CandidateFilter | None,
) -> tuple[DataFrame, int]:
    """Return links ``(a, b)`` that connect all similar sets within each tile, and their count."""
    grouped = (
        sets.select("doc_id", "members").join(tiles, "doc_id").groupBy("hub", "tile")
    )
    links = grouped.applyInArrow(
        lambda tile: find_spanning_links(tile, threshold, screen), "a BIGINT, b BIGINT"
    )
    return write_scratch(links)


def prune_candidates(
    sets: DataFrame,
    threshold: Fraction,
    sets_per_block: int,
    screen: CandidateFilter | None,
) -> tuple[tuple[DataFrame, int], DataFrame]:
    """Return initial links, and tiles covering every similar pair they leave unconnected, for clusters of any size.

    Posting lists are partitioned by set size, with each set added to its own size bucket and the next. Each set is
    first compared only with its best hub and one block of that hub's members, which takes linear work and connects
    most of a cluster. A posting is then kept only if its list may still contain a match it is not yet connected to.
    """
    size_bucket, (numerator, denominator) = (
        f"floor(ln(size) / {log(1.01 / threshold)})",
        threshold.as_integer_ratio(),
    )
    bucket_cols = columns(
        value=f"explode(array(xxhash64(value, {size_bucket}), xxhash64(value, {size_bucket} + 1)))",
        # Maximum size of a similar set, assuming the two share no value rarer than this one.
        reach=f"remaining * {numerator + denominator}L DIV {numerator} - size",
    )
    postings = build_prefix_postings(
        sets, sets.agg(F.sum("size")).first()[0] or 0, min_overlap_sql(threshold)
    )
    postings, num_postings = write_scratch(postings.withColumns(bucket_cols))
    postings = with_hubs(postings, num_postings)

    best_hubs = postings.groupBy("doc_id", "size").agg(
        *aliased_columns(hub="max(struct(hub_weight, hub)).hub")
    )
    hub_members, num_members = assign_cell_blocks(best_hubs, sets_per_block)
    star_cols = aliased_columns(
        doc_id="explode(array(doc_id, hub))", settled="false", tile="block"
    )
    star_tiles = hub_members.select("hub", "block", *star_cols).distinct()
    links = find_tile_links(
        broadcast_if_small(star_tiles, 2 * num_members), sets, threshold, screen
    )
    unresolved = _filter_unresolved_postings(
        postings, num_postings, _find_connected_components([links])
    )
    return links, build_tiles(
        assign_cell_blocks(unresolved, sets_per_block, settled="settled")[0]
    )


def _filter_unresolved_postings(
    postings: DataFrame, num_postings: int, components: DataFrame
) -> DataFrame:
    labelled = attach(postings, components.toDF("doc_id", "own"), "doc_id")
    labelled = attach(labelled, components.toDF("hub", "leading"), "hub")
    settled_cols = aliased_columns(
        settled="coalesce(own, doc_id) = coalesce(leading, hub)"
    )
    labelled, _ = write_scratch(
        labelled.select("value", "hub", "doc_id", "size", "reach", *settled_cols)
    )
    size_bounds = labelled.groupBy("value", "size", "settled").agg(
        *aliased_columns(reach="max(reach)")
    )
    candidates = size_bounds.groupBy("value").agg(
        *aliased_columns(partners="collect_list(struct(size, settled, reach))")
    )
    match_condition = "other.size <= reach AND size <= other.reach AND NOT (settled AND other.settled)"
    return attach(
        labelled,
        broadcast_if_small(candidates, num_postings),
        "value",
        "semi",
        f"exists(partners, other -> {match_condition})",
    )


def _find_connected_components(links: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Return every linked ``doc_id`` with its ``component_id``, the smallest id in its connected component."""
    num_links = sum(count for _, count in links)
    labels = connected_components(
        union_by_name(links_df for links_df, _ in links), at_most=num_links
    )
    min_ids = labels.groupBy("component").agg(
        *aliased_columns(component_id="min(node)")
    )
    labelled = attach(labels, broadcast_if_small(min_ids, num_links), "component")
    return broadcast_if_small(
        *checkpoint_with_count(labelled.selectExpr("node AS doc_id", "component_id"))
    )


def with_components(
    doc_sets: DataFrame,
    distinct_sets: DataFrame,
    links: Sequence[tuple[DataFrame, int]],
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``component_id`` for every row, given the links between the distinct sets.

    Exact duplicates share a digest, as do all empty sets, so skewed digests are salted in the join.
    """
    by_digest = distinct_sets.join(_find_connected_components(links), "doc_id", "left")
    by_digest = by_digest.select(
        "digest", *aliased_columns(component_id="coalesce(component_id, doc_id)")
    )
    component_cols = aliased_columns(
        component_id="nvl2(doc_id, coalesce(component_id, doc_id), NULL)"
    )
    docs = doc_sets.select("doc_id", "size", "digest")
    joined = salted_join(docs, docs.count(), by_digest, "digest", "doc_id", "left")
    return joined.select("doc_id", "size", *component_cols)
