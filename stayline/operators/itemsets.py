"""Level-wise (Apriori-style) mining of frequent pairs and triples.

MLlib's FP-growth cannot cap the itemset size, so a few copies of one long basket would make it enumerate
every subset of that basket.
"""

from itertools import accumulate

from pyspark.sql import DataFrame

from stayline.functions.sql import columns, aliased_columns
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import checkpoint

# A few baskets with more frequent items than this skip candidate generation and are used only to count support.
WIDE_BASKET_THRESHOLD = 64
MAX_WIDE_BASKETS = 16


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find the itemsets of size two or three in at least ``min_support`` baskets, given distinct ``(basket, item)`` rows.

    Returns the support count ``baskets`` and ``items``, a sorted array of each ``item`` with its own ``baskets`` count.
    Infrequent items are dropped before baskets are collected, so no basket is longer than rows / ``min_support``.
    Identical baskets are deduplicated and processed once.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(*aliased_columns(baskets="count(*)"))
        .filter(f"baskets >= {min_support}")
    )
    baskets = checkpoint(
        attach(basket_items, frequent_items, "item", "inner")
        .groupBy("basket")
        .agg(
            *aliased_columns(content="sort_array(collect_list(struct(item, baskets)))")
        )
        .filter("size(content) > 1")
        .groupBy("content")
        .agg(*aliased_columns(copies="count(*)", basket="min(basket)"))
    )
    size_cutoff, num_wide = _find_wide_basket_cutoff(baskets, min_support)
    is_wide = f"size(content) > {size_cutoff}"
    wide_baskets = baskets.filter(is_wide).selectExpr(
        "explode(content.item) AS head", "content", "copies"
    )

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        counts = (
            candidates.groupBy("items")
            .agg(*aliased_columns(seen="sum(copies)"))
            .filter(f"seen + {num_wide} >= {min_support}")
        )
        is_subset = "forall(items, item -> array_contains(content, item))"
        return (
            attach(
                counts.withColumns(columns(head="items[0].item")),
                wide_baskets,
                "head",
                where=is_subset,
            )
            .groupBy("items")
            .agg(*aliased_columns(baskets="max(seen) + coalesce(sum(copies), 0)"))
            .filter(f"baskets >= {min_support}")
        )

    narrow_baskets = baskets.filter(f"NOT {is_wide}")
    singletons = _extend_itemsets(
        narrow_baskets.selectExpr(
            "slice(content, 1, 0) AS items", "content AS rest", "basket", "copies"
        )
    )
    candidate_pairs = _extend_itemsets(singletons.hint("rebalance")).drop("rest")
    pairs = checkpoint(filter_frequent(candidate_pairs))
    # Prune candidate triples: within a basket, extend an item only with later items that form a frequent pair with it.
    extensions = (
        attach(candidate_pairs, pairs.select("items"), "items", "left_semi")
        .groupBy("basket", "copies", *aliased_columns(head="items[0]"))
        .agg(*aliased_columns(rest="sort_array(collect_list(items[1]))"))
    )
    triples = filter_frequent(
        _extend_itemsets(
            _extend_itemsets(extensions.withColumns(columns(items="array(head)")))
        )
    )
    return union_by_name([pairs, triples])


def _find_wide_basket_cutoff(baskets: DataFrame, min_support: int) -> tuple[int, int]:
    """Return the size above which a basket counts as wide, and the number of wide baskets.

    The wide baskets alone cannot reach ``min_support``, so every frequent itemset is still generated as a candidate.
    """
    sizes = baskets.selectExpr("size(content) AS size", "copies").filter(
        f"size > {WIDE_BASKET_THRESHOLD}"
    )
    widest = sizes.orderBy("size", ascending=False).take(MAX_WIDE_BASKETS + 1)
    running_totals = accumulate(basket.copies for basket in widest)
    sizes_reaching_support = [
        basket.size
        for basket, total in zip(widest, running_totals)
        if total >= min_support
    ]
    size_cutoff = max(
        [
            WIDE_BASKET_THRESHOLD,
            *sizes_reaching_support,
            *(basket.size for basket in widest[MAX_WIDE_BASKETS:]),
        ]
    )
    return size_cutoff, sum(
        basket.copies for basket in widest if basket.size > size_cutoff
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for every later item in its basket."""
    return itemsets.selectExpr("*", "posexplode(rest) AS (position, next)").selectExpr(
        "array_append(items, next) AS items",
        "slice(rest, position + 2, size(rest)) AS rest",
        "basket",
        "copies",
    )
