"""Merkle manifests: one root digest that commits to every row of a corpus, with an inclusion proof per row.

The rows of each source, ordered by ``doc_id``, are the leaves of a tree in which every 16 consecutive nodes share
a parent: the SHA-256 of their concatenated hex digests. The per-source subroots, null source first, form another
tree of the same kind.

Each aligned block of 256 nodes stores each of its levels as one hex string, so a parent is the hash of a fixed-width
substring and a node's siblings are the substrings on either side of it. Block roots are the input nodes of the next
tier of blocks. Texts are never shuffled, and no step collects more than one block, regardless of source size.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import columns, first_true_name, aliased_columns
from stayline.operators.ids import allocate_ids
from stayline.operators.joins import attach, union_by_name
from stayline.operators.lineage import write_scratch
from stayline.operators.ordered import Ordering, over_preceding

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
DIGEST_CHARS = 64
BLOCK_LEVELS = 2
BLOCK_NODES = FAN_OUT**BLOCK_LEVELS

# Prefix each field with its byte length so that distinct rows never share an encoding. Null is encoded as a dash.
_ENCODED_FIELDS = (
    f"coalesce(octet_length(string({name})) || ':' || string({name}), '-')"
    for name in FIELDS
)
LEAF_HASH_SQL = f"sha2(concat({', '.join(_ENCODED_FIELDS)}), 256)"
# A non-null key for each source's tree that preserves the sort order of the sources.
_TREE_KEY_SQL = "coalesce('+' || source, '')"
_EMPTY_PROOF_SQL = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


class Manifest(NamedTuple):
    """``entries`` map each row's ``leaf`` to its ``place`` in a ``tree``. Proofs are extracted from ``blocks``."""

    entries: DataFrame
    blocks: DataFrame

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        block = self.blocks.select("root").first()
        return block and block.root

    def write(self, path: str) -> None:
        """Write the manifest to a new directory, using about 150 bytes per row."""
        for name, df in self._asdict().items():
            df.write.parquet(f"{path}/{name}")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    return Manifest(
        *(spark.read.parquet(f"{path}/{name}") for name in Manifest._fields)
    )


def build_manifest(docs: DataFrame) -> Manifest:
    """Build a manifest over the ``FIELDS`` of all rows. Other columns are ignored.

    Any field may be null, which is distinct from empty, and texts may be any length. Null ids sort first within
    their source. Rows with the same id are ordered by leaf hash, and each duplicate row gets its own position.
    """
    leaves = aliased_columns(
        tree=_TREE_KEY_SQL, leaf=LEAF_HASH_SQL, copy="monotonically_increasing_id()"
    )
    leaves, row_count = write_scratch(docs.select("doc_id", *leaves))
    ordering = Ordering(
        leaves, ["tree"], ["doc_id", "leaf", "copy"], row_count, limit=BLOCK_NODES
    )
    entries, _ = write_scratch(
        ordering.scan(leaves, place=over_preceding("sum", "1")).drop("copy")
    )
    blocks, _ = write_scratch(
        _build_tree(entries.withColumnRenamed("leaf", "node"), _merge_subroots)
    )
    return Manifest(entries, blocks)


def build_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof`` for each entry.

    A proof has one step per level from leaf to root, holding the siblings ``before`` and ``after`` the node.
    """
    return _with_proof(manifest.entries, manifest.blocks).drop("tree", "place")


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row, returning the ``build_proofs`` columns for its entry plus ``folded_root`` and ``verified``.

    ``folded_root`` is the root recomputed from the row's current content and the recorded siblings. Each row is
    matched to the first entry with the same leaf hash, falling back to the first with the same id. Unmatched rows
    get nulls and fail verification.
    """
    first_entry = "min(struct(tree, place, leaf))"
    by_leaf = manifest.entries.groupBy(*aliased_columns(presented="leaf")).agg(
        *aliased_columns(equal=first_entry)
    )
    by_id = manifest.entries.groupBy("doc_id").agg(
        *aliased_columns(same_id=first_entry)
    )
    joined = attach(
        attach(
            docs.select("doc_id", *aliased_columns(presented=LEAF_HASH_SQL)),
            by_leaf,
            "presented",
        ),
        by_id,
        "doc_id",
    )
    joined = joined.withColumns(columns(entry="coalesce(equal, same_id)")).select(
        "doc_id", "presented", "entry.*"
    )
    root_sql = "aggregate(proof, presented, (node, step) -> sha2(step.before || node || step.after, 256))"
    return (
        _with_proof(joined, manifest.blocks)
        .withColumns(columns(folded_root=root_sql))
        .withColumns(columns(verified="(folded_root = root) IS TRUE"))
        .drop("presented", "tree", "place")
    )


def find_missing_entries(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for entries with no matching row, because the row was changed or removed."""
    return manifest.entries.join(
        docs.select(*aliased_columns(leaf=LEAF_HASH_SQL)).distinct(), "leaf", "anti"
    ).select("doc_id", "leaf")


def find_changed_blocks(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``tree`` and ``block`` for blocks that are in only one manifest or whose root digests differ."""
    root_col = f"level{BLOCK_LEVELS}"
    block_roots = union_by_name(
        manifest.blocks.select("tree", "block", root_col) for manifest in (old, new)
    )
    roots_match = aliased_columns(
        agree=f"count(*) = 2 AND min({root_col}) = max({root_col})"
    )
    return (
        block_roots.groupBy("tree", "block")
        .agg(*roots_match)
        .filter("NOT agree")
        .drop("agree")
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` that differs between releases, with ``state`` ``added``, ``removed`` or ``changed``.

    No text is read, and only entries in changed blocks are compared. An update changes one block, while an insert or
    delete shifts all later blocks of its source. Duplicate rows each count towards ``rows_removed`` and
    ``rows_added``, so deleting one of several copies is a removal. Rows with a null id are reported together, and
    either manifest may be empty.
    """
    changed_blocks, _ = write_scratch(find_changed_blocks(old, new))
    entries = union_by_name(
        manifest.entries.withColumns(
            columns(block=f"place DIV {BLOCK_NODES}", gain=sign)
        )
        for manifest, sign in ((old, "-1"), (new, "1"))
    )
    deltas = (
        entries.join(changed_blocks, ["tree", "block"], "semi")
        .groupBy("doc_id", "leaf")
        .agg(*aliased_columns(gain="sum(gain)"))
    )
    counts = aliased_columns(
        rows_removed="sum(greatest(-gain, 0))", rows_added="sum(greatest(gain, 0))"
    )
    state = columns(
        state=first_true_name(
            added="rows_removed = 0", removed="rows_added = 0", changed="true"
        )
    )
    return deltas.filter("gain <> 0").groupBy("doc_id").agg(*counts).withColumns(state)


def _build_tree(
    nodes: DataFrame, finalize_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the bottom blocks over ``(tree, place, node)``, with ``subroot``, ``root`` and the proof ``above`` them.

    ``finalize_roots`` adds the proof and roots to each tree's top node. They are then propagated down each tier.
    """
    blocks, _ = write_scratch(_build_blocks(nodes))
    roots = blocks.select(
        "tree", *aliased_columns(place="block", node=f"level{BLOCK_LEVELS}")
    )
    proofs = (
        finalize_roots(roots)
        if roots.filter("place > 0").isEmpty()
        else _with_proof(roots, _build_tree(roots, finalize_roots))
    )
    proofs = proofs.select(
        "tree", *aliased_columns(block="place", above="proof"), "subroot", "root"
    )
    return blocks.join(proofs, ["tree", "block"])


def _merge_subroots(subroots: DataFrame) -> DataFrame:
    numbered, _ = allocate_ids(subroots, ["tree"], "1", last_id=-1)
    nodes = numbered.select(
        "node", *aliased_columns(source_tree="tree", tree="''", place="drawn_id")
    )
    blocks = _build_tree(
        nodes,
        lambda root: root.withColumns(
            columns(proof=_EMPTY_PROOF_SQL, subroot="node", root="node")
        ),
    )
    return _with_proof(nodes, blocks).withColumns(
        columns(tree="source_tree", place="0L", subroot="node")
    )


def _is_root_level(level: str) -> str:
    """Return a SQL predicate for whether the level is its tree's root. A lone node in a later block has a parent."""
    return f"(block = 0 AND octet_length({level}) = {DIGEST_CHARS})"


def _build_blocks(nodes: DataFrame) -> DataFrame:
    base_level = aliased_columns(
        level0="array_join(sort_array(collect_list(struct(place, node))).node, '')"
    )
    blocks = nodes.groupBy(
        "tree", *aliased_columns(block=f"place DIV {BLOCK_NODES}")
    ).agg(*base_level)
    stride = FAN_OUT * DIGEST_CHARS
    for height in range(BLOCK_LEVELS):
        level = f"level{height}"
        parents = f"transform(sequence(1, octet_length({level}), {stride}), at -> sha2(substr({level}, at, {stride}), 256))"
        next_level = f"IF({_is_root_level(level)}, {level}, array_join({parents}, ''))"
        blocks = blocks.withColumns(columns(**{f"level{height + 1}": next_level}))
    return blocks


def _with_proof(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    def build_step_sql(height: int) -> str:
        level = f"level{height}"
        index = f"int(place % {BLOCK_NODES} DIV {FAN_OUT**height})"
        num_left = f"{index} % {FAN_OUT}"
        left = f"substr({level}, ({index} - {num_left}) * {DIGEST_CHARS} + 1, {num_left} * {DIGEST_CHARS})"
        right = f"substr({level}, ({index} + 1) * {DIGEST_CHARS} + 1, ({FAN_OUT - 1} - {num_left}) * {DIGEST_CHARS})"
        return f"IF({_is_root_level(level)}, {_EMPTY_PROOF_SQL}, array(struct({left} AS before, {right} AS after)))"

    proof = f"concat({', '.join(map(build_step_sql, range(BLOCK_LEVELS)))}, above)"
    keyed_nodes = nodes.withColumns(columns(block=f"place DIV {BLOCK_NODES}"))
    return attach(keyed_nodes, blocks, ["tree", "block"]).select(
        *nodes.columns, "subroot", "root", *aliased_columns(proof=proof)
    )
