"""Build a Merkle manifest of a corpus and verify copies row by row with inclusion proofs.

Each source has a tree over its documents in id order, whose root is the source's *subroot*. A
top-level tree (``crown`` in the schema) combines the subroots into the corpus root. A parent's
digest is the SHA-256 of its children's concatenated lowercase hex digests. The manifest has one row
per node, with its parent's address and its siblings' digests, so a single recursive query can
traverse from every leaf to the root.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import TEXT_SETTINGS
from touchline.llm.steps import salted_join, materialize_shared, scratch
from touchline.operators.ranking import number_rows
from touchline.runtime import apply_defaults, in_parallel, materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Every path includes the root. Replicate each node once per this many leaves to avoid join skew.
LEAVES_PER_REPLICA = 64
REPLICAS_PER_PARTITION = 16
# A task builds all levels over a block of at most this many consecutive nodes, to reduce shuffles.
BLOCK_NODES = 1000
# Spark shuffles all rows twice per recursive step, so each step follows several parent links.
LINKS_PER_STEP = 7

_HASH_STEP_SQL = (
    "(below, run) -> unhex(sha2(lower(hex(run.before || below || run.after)), 256))"
)
# LIMIT ALL disables Spark's row limit for recursive queries.
_PROOF_PATH_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT doc_id, node.source, digest AS leaf, hash(node) AS salt, parent, parent_copies,
           subroot, root, siblings AS proof, aggregate(siblings, claimed, {_HASH_STEP_SQL}) AS folded
    FROM {{leaves}}
    UNION ALL
    SELECT doc_id, source, leaf, salt, above.parent, above.parent_copies,
           coalesce(climb.subroot, above.subroot), above.root,
           proof || above.siblings, aggregate(above.siblings, folded, {_HASH_STEP_SQL})
    FROM climb JOIN {{steps}} AS above
      ON pmod(salt, climb.parent_copies) = above.copy AND climb.parent = above.node
)
SELECT * FROM climb WHERE parent IS NULL LIMIT ALL
"""


def as_hex(digest: Column | str) -> Column:
    """Encode a binary column as lowercase hexadecimal."""
    return F.lower(F.hex(digest))


def _sha256(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def leaf_digest(fields: tuple[str, ...] = LEAF_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return _sha256(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)))


def _digests(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return each row's tree key, id and digest. The key is a struct to make joins null-safe."""
    apply_defaults(docs.sparkSession, TEXT_SETTINGS)
    tree = F.struct(
        F.lit(False).alias("crown"), F.col("source").cast("string").alias("source")
    )
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(tree.alias("tree"), doc_id, leaf_digest(fields).alias("digest"))


def _node_address(level: int, position: Column) -> Column:
    coordinates = F.lit(level).alias("level"), position.alias("position")
    return F.struct("tree.crown", "tree.source", *coordinates)


def _concat_digests(children: Column) -> Column:
    return F.unhex(
        F.array_join(F.transform(children, lambda child: F.hex(child["digest"])), "")
    )


def _is_root(run: Column) -> Column:
    """Check whether a sibling group holds the root: it is first in its level and has one node."""
    return (run["node"]["position"] == 0) & (F.size(run["children"]) == 1)


def _group_siblings(nodes: Column, level: int, arity: int) -> Column:
    """Split consecutive nodes into groups of ``children``, each with its parent's ``node``."""

    def build_group(first_child: Column, index: Column) -> Column:
        children = F.slice(nodes, index * arity + 1, arity)
        leaf_count = F.aggregate(
            children["leaves"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        position = F.call_function("div", first_child["position"], F.lit(arity))
        node = _node_address(level, position)
        return F.struct(
            node.alias("node"), children.alias("children"), leaf_count.alias("leaves")
        )

    return F.transform(
        F.filter(nodes, lambda _, index: index % arity == 0), build_group
    )


def _parent(run: Column) -> Column:
    digest = _sha256(as_hex(_concat_digests(run["children"]))).alias("digest")
    null_doc_id = F.lit(None).cast("long").alias("doc_id")
    address_cols = run["node"]["position"].alias("position"), run["node"].alias("node")
    return F.struct(*address_cols, null_doc_id, digest, run["leaves"].alias("leaves"))


def _build_trees(
    nodes: DataFrame, max_width: int, arity: int
) -> tuple[DataFrame, DataFrame]:
    """Build each tree from nodes ordered by ``position``; return the non-root nodes and the roots.

    Each tree must have at most ``max_width`` input nodes. Nodes are grouped into blocks of bounded
    size, so a skewed source cannot produce an oversized group.
    """
    height = next(level for level in count(1) if arity ** (level - 1) >= max_width)
    levels_per_pass = next(
        levels for levels in count(1) if arity ** (levels + 1) > BLOCK_NODES
    )
    group_dfs = []
    for base_level in range(0, height, levels_per_pass):
        levels = range(base_level + 1, min(base_level + levels_per_pass, height) + 1)
        block_id = F.expr(f"position div {arity ** len(levels)}")
        members = F.collect_list(
            F.struct("position", "node", "doc_id", "digest", "leaves")
        )
        blocks = nodes.groupBy("tree", block_id).agg(
            F.sort_array(members).alias("nodes")
        )
        for level in levels:
            blocks = blocks.withColumn(
                f"runs_{level}", _group_siblings(F.col("nodes"), level, arity)
            )
            non_root_groups = F.filter(f"runs_{level}", lambda run: ~_is_root(run))
            blocks = blocks.withColumn("nodes", F.transform(non_root_groups, _parent))
        group = F.explode_outer(F.concat(*(f"runs_{level}" for level in levels))).alias(
            "run"
        )
        group_dfs.append(materialize(blocks.select("tree", group)))
        top_groups = group_dfs[-1].filter(
            (F.col("run.node.level") == levels[-1]) & ~_is_root(F.col("run"))
        )
        nodes = top_groups.select("tree", F.inline(F.array(_parent(F.col("run")))))

    groups = reduce(DataFrame.union, group_dfs).select("run", "run.*")
    is_root = _is_root(F.col("run"))
    child_index = F.col("place")
    children = groups.filter(~is_root).select(
        "*", F.posexplode("children").alias("place", "child")
    )
    non_root_nodes = children.select(
        *(f"child.{name}" for name in ("node", "doc_id", "digest", "leaves")),
        F.col("node").alias("parent"),
        F.col("leaves").alias("parent_leaves"),
        _concat_digests(F.slice("children", 1, child_index)).alias("before"),
        _concat_digests(F.slice("children", child_index + 2, arity)).alias("after"),
    )
    return non_root_nodes, groups.filter(is_root).select(F.inline("children")).drop(
        "position"
    )


def _assign_positions(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    numbered = number_rows(nodes, ["tree"], order_by, "position")
    return numbered.withColumn("position", F.col("position") - 1)


def build_manifest(
    docs: DataFrame, arity: int = ARITY, fields: tuple[str, ...] = LEAF_FIELDS
) -> DataFrame:
    """Build a manifest in shared storage, one row per node. Any Parquet copy is equally usable.

    ``node`` and ``parent`` are addresses (``crown``, ``source``, ``level``, ``position``); the root
    has no parent. ``before`` and ``after`` concatenate the left and right sibling digests, and
    ``leaves`` and ``parent_leaves`` count the documents per subtree. Level 0 holds the ``doc_id``.

    Every row becomes a leaf, including duplicates. Null and empty fields hash differently, texts
    are hashed in full, and other columns are ignored. Null sources and ids sort first, and rows
    with the same id are ordered by digest. A partial last sibling group is hashed even if it has
    one node, but a level's only node is the tree's root. Empty input produces an empty manifest.
    """
    if arity < 2:
        raise ValueError("a parent needs room for two children at least")
    with scratch(docs.sparkSession):
        digests = materialize(_digests(docs, fields))
        num_sources, max_source_size = (
            digests.groupBy("tree").count().agg(F.count("*"), F.max("count")).first()
        )
        leaves = _assign_positions(digests, ["doc_id", "digest"]).withColumns(
            {
                "node": _node_address(0, F.col("position")),
                "leaves": F.lit(1).cast("long"),
            }
        )
        source_nodes, subroots = _build_trees(leaves, max_source_size or 0, arity)
        top_tree = F.struct(
            F.lit(True).alias("crown"), F.lit(None).cast("string").alias("source")
        )
        subroots = _assign_positions(subroots.withColumn("tree", top_tree), ["node"])
        top_tree_nodes, root = _build_trees(subroots, num_sources, arity)
        return materialize_shared(
            source_nodes.union(top_tree_nodes).unionByName(
                root, allowMissingColumns=True
            )
        )


def get_root_digest(manifest: DataFrame) -> str | None:
    """Return the hex root digest to publish, or None for an empty corpus."""
    root_row = manifest.filter(F.isnull("parent")).select(as_hex("digest")).first()
    return root_row and root_row[0]


def _join_claimed_digests(leaves: DataFrame, copy_digests: DataFrame) -> DataFrame:
    """Join each leaf to its ``claimed`` digest from the copy, retaining ids with no leaf."""

    def aggregate_by(*key_cols: str) -> DataFrame:
        groups = copy_digests.groupBy(F.struct(*key_cols).alias("key"))
        return materialize(
            groups.agg(F.min("digest").alias("claimed"), F.count("*").alias("n"))
        )

    by_id = aggregate_by("doc_id")
    keyed_leaves = leaves.withColumn("key", F.struct("doc_id"))
    if by_id.filter("n > 1").isEmpty():
        claims = keyed_leaves.join(by_id.hint("merge"), "key", "full")
        claimed = F.when(F.isnotnull("node"), F.col("claimed"))
        claims = claims.withColumns({"doc_id": F.col("key.doc_id"), "claimed": claimed})
        return claims.drop("key", "n")

    # Duplicate ids can cause skew, so salt the joins. Each leaf prefers an exact digest match.
    unmatched_ids = by_id.join(
        keyed_leaves.select("key").distinct().hint("merge"), "key", "left_anti"
    )
    claims = salted_join(keyed_leaves, by_id, "key", ["node"], "left")
    claims = claims.withColumn("key", F.struct("doc_id", "digest")).drop("n")
    by_id_and_digest = aggregate_by("doc_id", "digest").withColumnRenamed(
        "claimed", "same"
    )
    claims = salted_join(claims, by_id_and_digest, "key", ["node"], "left")
    claims = claims.withColumn("claimed", F.coalesce("same", "claimed")).drop(
        "key", "n", "same"
    )
    return claims.unionByName(
        unmatched_ids.select("key.doc_id"), allowMissingColumns=True
    )


def _with_proof_columns(manifest: DataFrame) -> DataFrame:
    """Add a list of a node's ``siblings``, and its digest if it is a ``subroot`` or ``root``."""
    is_subroot = ~F.col("node.crown") & (F.isnull("parent") | F.col("parent.crown"))
    siblings = F.when(F.isnotnull("parent"), F.struct("before", "after"))
    proof_cols = {
        "siblings": F.array_compact(F.array(siblings)),
        "subroot": F.when(is_subroot, F.col("digest")),
        "root": F.when(F.isnull("parent"), F.col("digest")),
    }
    return manifest.withColumns(proof_cols)


def _build_path_segments(manifest: DataFrame) -> DataFrame:
    """Precompute a proof path segment for each node where a recursive step can start.

    Sibling lists propagate from parents to children, so only the last join is large. Source trees
    differ in height, so a step can start at any node of the top-level tree.
    """
    internal_nodes = _with_proof_columns(manifest).filter("node.level > 0")
    *lower_levels, segments = (
        internal_nodes.filter(
            f"node.crown OR (node.level - 1) % {LINKS_PER_STEP} = {link}"
        )
        for link in range(LINKS_PER_STEP)
    )
    for nodes in reversed(lower_levels):
        parents = segments.hint("merge").alias("above")
        joined = nodes.alias("below").join(
            parents, F.expr("below.parent = above.node"), "left"
        )
        segments = joined.selectExpr(
            *("below.node", "below.leaves", "above.parent", "above.parent_leaves"),
            "coalesce(below.siblings || above.siblings, below.siblings) AS siblings",
            "coalesce(below.subroot, above.subroot) AS subroot",
            "coalesce(below.root, above.root) AS root",
        )
    return segments


def verify(
    manifest: DataFrame, corpus_copy: DataFrame, fields: tuple[str, ...] = LEAF_FIELDS
) -> DataFrame:
    """Verify a copy of the corpus against a manifest, with an inclusion proof for every leaf.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. The proof lists the sibling
    digests ``before`` and ``after`` each node from leaf to root. ``folded_root`` is recomputed from
    the proof and the copy's row with that ``doc_id``; ``verified`` is true if it equals ``root``.

    If the copy has duplicate ids, including nulls, a leaf is checked against the row matching its
    digest, falling back to the row with the smallest digest. Rows missing from the copy have a null
    ``folded_root``, and ids found only in the copy appear once with null digests; neither is
    verified. Rows are hashed as in ``build_manifest``, and two empty inputs produce empty output.
    """
    spark = manifest.sparkSession
    max_replicas = F.lit(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * REPLICAS_PER_PARTITION
    )

    def count_replicas(leaves: str) -> Column:
        return F.least(F.ceil(F.col(leaves) / LEAVES_PER_REPLICA), max_replicas).cast(
            "int"
        )

    with scratch(spark):
        leaves, segments = in_parallel(
            spark,
            lambda: materialize_shared(
                _join_claimed_digests(
                    manifest.filter("node.level = 0"), _digests(corpus_copy, fields)
                )
            ),
            lambda: materialize_shared(_build_path_segments(manifest)),
        )
    replicated = segments.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), count_replicas("leaves") - 1))
    )
    leaves, segments = (
        df.withColumn("parent_copies", count_replicas("parent_leaves"))
        for df in (_with_proof_columns(leaves), replicated)
    )
    proof = F.transform(
        "proof",
        lambda run: F.struct(
            *(as_hex(run[side]).alias(side) for side in ("before", "after"))
        ),
    )
    return spark.sql(
        _PROOF_PATH_SQL, leaves=leaves, steps=segments.hint("merge")
    ).select(
        "doc_id",
        "source",
        as_hex("leaf").alias("leaf"),
        as_hex("subroot").alias("subroot"),
        as_hex("root").alias("root"),
        proof.alias("proof"),
        as_hex("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"),
    )
