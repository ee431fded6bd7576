"""Cluster similar texts from LSH band collisions without enumerating all pairs in a bucket.

1. Identical word sequences are deduplicated into one ``node``, so exact copies add no further cost.
2. Each bucket's representative (``home``) is its most frequent node. A representative's
   *neighbourhood* is the union of its buckets, so two nodes that collide in many bands are still
   compared only once or twice.
3. Each neighbourhood is hash-partitioned into blocks of bounded size, with its representative
   replicated to every block. A task verifies one block and emits only edges that merge components.
4. This puts a large group of near duplicates in one component. Pairs left unresolved in oversized
   neighbourhoods go through a prefix filter (Xiao et al., 2008): similar texts share one of their
   rarest shingles, while texts that only share a template do not. No edge between two blocks is
   lost, and the cost stays linear for both near duplicates and templated texts.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from touchline.llm.clusters import components
from touchline.llm.documents import DOC_KEY_DDL
from touchline.llm.shingles import rolling_hashes, hash_words, words_of
from touchline.llm.steps import (
    sizes_to_offsets,
    prefiltered_join,
    salted_join,
    lookup_join,
    apply_bloom_filter,
    split_batches,
)
from touchline.runtime import materialize

# Approximate block size: in nodes, or in words when the texts are long.
BLOCK_NODES = 512
BLOCK_WORDS = 500_000
SKETCH_SCHEMA = f"{DOC_KEY_DDL}, part int, node binary, buckets array<long>"
_EDGE_BATCH_SIZE = 10_000


class HashedText(NamedTuple):
    """A text's word hashes and shingle hashes, both in text order."""

    words: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """Base class defining how texts are split into parts, sketched and compared.

    Parts shorter than ``min_words`` words are not sketched, so they match only exact duplicates.
    """

    threshold: float = 0.8
    width: int = 5
    min_words: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError("threshold must lie in (0, 1] and width be positive")

    @abstractmethod
    def parts(self, text: str) -> list[str]:
        """Split a text into the parts to compare. Together they must cover all of its words."""

    def takes(self, words: list[bytes]) -> bool:
        """Return whether a part with these words is eligible for comparison."""
        return True

    @abstractmethod
    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit bucket keys per non-empty shingle sequence, treated as a set."""

    @abstractmethod
    def candidates(self, texts: Sequence[HashedText]) -> np.ndarray:
        """Return a boolean matrix marking the pairs of texts that share enough shingles."""

    def confirms(self, text: HashedText, other: HashedText) -> bool:
        """Apply an additional check to a pair selected by ``candidates``."""
        return True

    @abstractmethod
    def prefix(self, text: HashedText, ranks: np.ndarray) -> tuple[int, int]:
        """Return the short and long prefix lengths, given the shingle rarity rank at each position.

        For any pair of ``candidates``, one text's short prefix overlaps the other's long prefix.
        """


def sketch(
    measure: SimilarityMeasure, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return a batch's part sketches (``SKETCH_SCHEMA``), word hashes and per-row word offsets."""
    records = [
        (row, part_index, part, words)
        for row, text in enumerate(batch["text"].to_pylist())
        for part_index, part in enumerate(measure.parts(text))
        if measure.takes(words := words_of(part))
    ]
    row_indices, part_indices, parts, words = zip(*records) if records else [()] * 4
    hashes, word_offsets = hash_words(words)
    shingles, offsets = rolling_hashes(hashes, word_offsets, measure.width)
    keys = np.sort(measure.band_keys(shingles, np.unique(offsets)))
    sizes = np.diff(word_offsets)
    key_mask = np.ones(keys.shape, bool)
    key_mask[:, 1:] = keys[:, 1:] != keys[:, :-1]
    key_mask[sizes[sizes > 0] < measure.min_words] = False
    key_offsets = sizes_to_offsets(key_mask.sum(axis=1))[sizes_to_offsets(sizes > 0)]
    nodes = [
        xxh3_128_digest(b" ".join(tokens) or part.encode())
        for part, tokens in zip(parts, words)
    ]
    sketches = {
        "doc": batch["doc"].take(pa.array(row_indices, pa.int64())),
        "part": pa.array(part_indices, pa.int32()),
        "node": pa.array(nodes, pa.binary()),
        "buckets": pa.ListArray.from_arrays(key_offsets, keys[key_mask].view(np.int64)),
    }
    row_offsets = word_offsets[np.searchsorted(row_indices, np.arange(len(batch) + 1))]
    return pa.record_batch(sketches), hashes, row_offsets


def _hash_candidate_parts(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        candidates = batch["wanted"].flatten()
        parts = [measure.parts(text) for text in batch["text"].to_pylist()]
        row_indices = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        words = [
            words_of(parts[r][p])
            for r, p in zip(row_indices, candidates.field("part").to_pylist())
        ]
        hashes, offsets = hash_words(words)
        yield pa.record_batch(
            {
                "tag": candidates.field("tag"),
                "node": candidates.field("node"),
                "size": np.diff(offsets),
                "words": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
            }
        )


def _iter_hashed_texts(
    measure: SimilarityMeasure, batch: pa.RecordBatch
) -> Iterator[HashedText]:
    words = batch["words"].flatten().to_numpy().view(np.uint64)
    word_offsets = sizes_to_offsets(batch["words"].value_lengths().to_numpy())
    shingles, offsets = rolling_hashes(words, word_offsets, measure.width)
    return map(
        HashedText,
        np.split(words, word_offsets[1:-1]),
        np.split(shingles, offsets[1:-1]),
    )


def _prefixes(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's rarest shingles, skipping those that occur in only one node.

    ``counts`` holds the shingle frequencies across the nodes of oversized neighbourhoods.
    """
    for batch in batches:
        buckets = [np.empty(0, np.int64)]
        in_short_prefix = [np.empty(0, bool)]
        for text, counts in zip(_iter_hashed_texts(measure, batch), batch["counts"]):
            shingles, inverse = np.unique(
                text.shingles.view(np.int64), return_inverse=True
            )
            shared_shingles, node_counts = (
                field.to_numpy() for field in counts.values.flatten()
            )
            frequency = np.ones(len(shingles), np.int64)
            frequency[np.searchsorted(shingles, shared_shingles)] = node_counts
            order = np.argsort(frequency, kind="stable")
            short_len, long_len = measure.prefix(text, np.argsort(order)[inverse])
            shared_ranks = np.flatnonzero(frequency[order[:long_len]] > 1)
            buckets.append(shingles[order[shared_ranks]])
            in_short_prefix.append(shared_ranks < short_len)
        row_indices = np.repeat(np.arange(len(batch)), [*map(len, buckets[1:])])
        prefixes = batch.select(["tag", "label"]).take(row_indices)
        prefixes = prefixes.append_column("bucket", pa.array(np.concatenate(buckets)))
        yield prefixes.append_column("leads", pa.array(np.concatenate(in_short_prefix)))


def _shingle_sets(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [
            np.unique(text.shingles.view(np.int64))
            for text in _iter_hashed_texts(measure, batch)
        ]
        yield pa.record_batch(
            {"node": batch["node"], "own": pa.array(sets, pa.list_(pa.int64()))}
        )


def _spanning_edges(
    measure: SimilarityMeasure, labels: tuple[bytes, ...], texts: tuple[HashedText, ...]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the edges of a spanning forest connecting the labels of similar nodes in one tile."""
    label_ids: dict[bytes, int] = {}
    component = np.array(
        [label_ids.setdefault(label, len(label_ids)) for label in labels]
    )
    if len(label_ids) < 2:
        return
    is_candidate = np.triu(measure.candidates(texts), 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (component != component[i])):
            if component[i] != component[j] and measure.confirms(texts[i], texts[j]):
                component[component == component[j]] = component[i]
                yield labels[i], labels[j]


def _verify(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, bytes, HashedText]]:
        for batch in batches:
            key_columns = (batch[name].to_pylist() for name in ("tile", "label"))
            yield from zip(*key_columns, _iter_hashed_texts(measure, batch))

    def iter_edges() -> Iterator[tuple[bytes, bytes]]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            _, labels, texts = zip(*tile)
            yield from _spanning_edges(measure, labels, texts)

    edges = iter_edges()
    while edge_batch := list(islice(edges, _EDGE_BATCH_SIZE)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*edge_batch)], names=["a", "b"]
        )


def _links(
    assignments: DataFrame, hashed_nodes: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return the verified edges in each tile of ``assignments`` (``tile``, ``node``, ``label``)."""
    with_words = assignments.join(
        hashed_nodes.select("node", "words").hint("merge"), "node"
    ).drop("node")
    tiles = with_words.repartition("tile").sortWithinPartitions("tile")
    return materialize(
        tiles.mapInArrow(partial(_verify, measure), "a binary, b binary")
    )


def _neighbours(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``home``, ``tag``) pairs of all nodes that share a bucket."""
    postings = nodes.select("tag", F.explode("buckets").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("tag").alias("home"), F.count("*").alias("n")
    )
    shared = materialize(buckets.filter(F.col("n") > 1))
    matched = salted_join(
        apply_bloom_filter(postings, shared, "bucket"), shared, "bucket", ["tag"]
    )
    return materialize(matched.select("home", "tag").distinct())


def _blocks(load: Column) -> Column:
    return F.ceil(load / BLOCK_WORDS).cast("int")


def _block_id(blocks: str) -> Column:
    return F.pmod(F.hash("home", "node"), F.col(blocks))


def _assign_first_pass_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign one tile per neighbourhood block, replicating the representative to every tile."""
    with_block_counts = lookup_join(
        members, oversized, "home", ["node"], "left"
    ).fillna({"blocks": 1})
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block_ids = F.when(F.col("tag") == F.col("home"), all_blocks).otherwise(
        F.array(_block_id("blocks"))
    )
    assignments = with_block_counts.select(
        "home", "node", F.explode(block_ids).alias("block")
    )
    tile = F.xxhash64("home", "block").alias("tile")
    return assignments.select(tile, "node", F.col("node").alias("label"))


def _unresolved_neighbourhoods(
    crowd: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return the nodes whose prefixes overlap those of another component, keyed by ``home``.

    ``crowd`` holds the nodes of oversized neighbourhoods. ``leads`` is true if the overlap involves
    the node's short prefix. Two nodes cannot be similar if it is false for both.
    """
    sets = crowd.mapInArrow(
        partial(_shingle_sets, measure), "node binary, own array<long>"
    )
    postings = materialize(sets).select("node", F.explode("own").alias("shingle"))
    shared = (
        postings.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    by_node = salted_join(postings, materialize(shared), "shingle", ["node"]).groupBy(
        "node"
    )
    counts = by_node.agg(F.collect_list(F.struct("shingle", "n")).alias("counts"))
    schema = "tag long, label binary, bucket long, leads boolean"
    with_counts = crowd.join(counts.hint("merge"), "node")
    prefixes = materialize(with_counts.mapInArrow(partial(_prefixes, measure), schema))

    is_unresolved = ((F.min("label") < F.max("label")) & F.bool_or("leads")).alias(
        "open"
    )
    bucket_aggs = [F.min("tag").alias("home"), F.count("*").alias("n"), is_unresolved]
    buckets = materialize(prefixes.groupBy("bucket").agg(*bucket_aggs).filter("open"))
    by_member = salted_join(prefixes, buckets, "bucket", ["tag"]).groupBy("home", "tag")
    members = by_member.agg(F.bool_or("leads").alias("leads"))
    return materialize(members.join(crowd.drop("words").hint("merge"), "tag"))


def _assign_second_pass_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare a neighbourhood's outer nodes against all of its nodes.

    Inner nodes need not be compared with each other. They are either the largest component or the
    nodes where ``leads`` is false, whichever has the greater load.
    """
    passive_load = F.sum(F.when(F.col("leads"), 0).otherwise(F.col("load"))).alias(
        "passive"
    )
    label_aggs = [F.sum("load").alias("load"), passive_load, F.count("*").alias("n")]
    inner_load = F.greatest(F.max("load"), F.sum("passive"))
    plans = (
        members.groupBy("home", "label")
        .agg(*label_aggs)
        .groupBy("home")
        .agg(
            F.when(
                F.max("load") == inner_load, F.max(F.struct("load", "label"))["label"]
            ).alias("main"),
            _blocks(inner_load).alias("inner"),
            _blocks(F.sum("load") - inner_load).alias("outer"),
            F.sum("n").alias("n"),
        )
    )
    with_plans = lookup_join(
        members, materialize(plans.filter(F.col("outer") > 0)), "home", ["node"]
    )
    is_inner = F.coalesce(F.col("label") == F.col("main"), ~F.col("leads"))
    block = F.when(is_inner, F.col("outer") + _block_id("inner")).otherwise(
        _block_id("outer")
    )
    num_partners = F.col("outer") + F.when(is_inner, 0).otherwise(F.col("inner"))
    partner_block = F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner")
    assignments = with_plans.select(
        "home", "node", "label", block.alias("block"), partner_block
    )
    tile = F.xxhash64(
        "home", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.select(tile.alias("tile"), "node", "label")


def _components(
    docs: DataFrame, nodes: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has a verified edge."""
    neighbours = _neighbours(nodes)
    colliding = nodes.join(neighbours.select("tag").hint("merge"), "tag", "left_semi")
    parts_agg = F.collect_list(F.struct("first.part", "node", "tag")).alias("wanted")
    candidates = materialize(
        colliding.groupBy(F.col("first.doc").alias("doc")).agg(parts_agg)
    )
    schema = "tag long, node binary, size long, words array<long>"
    hashed_nodes = prefiltered_join(docs, candidates, "doc").mapInArrow(
        partial(_hash_candidate_parts, measure), schema
    )
    load = F.greatest("size", F.lit(BLOCK_WORDS // BLOCK_NODES))
    hashed_nodes = materialize(hashed_nodes.withColumn("load", load))

    members = materialize(
        neighbours.join(hashed_nodes.drop("words", "size").hint("merge"), "tag")
    )
    num_blocks = _blocks(F.sum("load")).alias("blocks")
    sizes = members.groupBy("home").agg(num_blocks, F.count("*").alias("n"))
    oversized = materialize(sizes.filter(F.col("blocks") > 1))
    edges = _links(_assign_first_pass_tiles(members, oversized), hashed_nodes, measure)
    labels = components(edges)
    if oversized.isEmpty():
        return labels

    oversized_members = (
        lookup_join(members, oversized, "home", ["node"]).select("node").distinct()
    )
    labelled = oversized_members.join(labels.hint("merge"), "node", "left")
    labelled = labelled.select("node", F.coalesce("component", "node").alias("label"))
    second_pass_nodes = materialize(hashed_nodes.join(labelled.hint("merge"), "node"))
    if (unresolved := _unresolved_neighbourhoods(second_pass_nodes, measure)).isEmpty():
        return labels
    new_edges = _links(
        _assign_second_pass_tiles(unresolved), second_pass_nodes, measure
    )
    return labels if new_edges.isEmpty() else components(edges.union(new_edges))


def find_similar_parts(
    docs: DataFrame, sketches: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Find exact and near-duplicate parts, given ``texts`` rows and their materialized sketches.

    Returns ``doc``, ``part`` (its index in the text), ``first`` (the smallest ``doc`` and ``part``
    in its cluster), ``class_size`` (the cluster size) and a ``sketched`` flag. Must be called
    inside a ``scratch`` context.
    """
    nodes = sketches.groupBy("node").agg(
        F.count("*").alias("n"),
        F.min(F.struct("doc", "part")).alias("first"),
        F.first("buckets").alias("buckets"),
    )
    # Tags are surrogate keys for nodes in the large shuffles; a collision only adds a candidate.
    # Nodes with more duplicates get lower tags, as they tend to be the originals of edited copies.
    rank = F.log2("n").cast("long") * (1 << 57)
    tag = F.shiftrightunsigned(F.xxhash64("node"), 7) - rank
    nodes = materialize(
        nodes.withColumns({"tag": tag, "sketched": F.size("buckets") > 0})
    )

    labels = _components(docs, nodes, measure)
    labelled = nodes.join(labels.hint("merge"), "node", "left")
    duplicates = labelled.filter(F.col("component").isNotNull() | (F.col("n") > 1))
    component = F.coalesce("component", "node").alias("component")
    duplicates = materialize(
        duplicates.select("node", "n", "first", component, "sketched")
    )
    clusters = duplicates.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("n").alias("class_size"),
        F.count("*").alias("n"),
    )
    members = duplicates.select(
        "node", "component", "sketched", F.col("n").alias("copies")
    )
    clustered = salted_join(members, materialize(clusters), "component", ["node"])
    clustered = materialize(
        clustered.drop("component", "n").withColumnRenamed("copies", "n")
    )
    similar_parts = salted_join(
        sketches.drop("buckets"), clustered, "node", ["doc", "part"]
    )
    return similar_parts.select("doc", "part", "first", "class_size", "sketched")
