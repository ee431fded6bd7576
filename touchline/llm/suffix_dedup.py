"""Exact substring deduplication (Lee et al., 2022) on a sparse, range-partitioned suffix array.

Every *window* of ``length`` bytes selects an *anchor*: the suffix starting inside it whose leading
bytes have the lowest hash (its minimizer). Identical windows select the same anchor and adjacent
windows usually share one, so one suffix in sixteen is enough to group all identical windows. Each
anchor is shuffled with its *context*, the bytes of the windows that selected it.

Sampled splitters range-partition the suffixes by prefix and then by location, so a prefix shared by
a third of the corpus is spread over a third of the buckets. Each bucket is sorted by multikey
quicksort and searched for duplicates. Windows that share a prefix with a splitter may have
duplicates in other buckets, so each bucket's first occurrences are also compared across buckets.

Suffixes are shuffled in compressed blocks (the ``parcel`` column). A task partitions them into at
most ``FAN_OUT`` ranges, which later stages subdivide down to single buckets. This keeps blocks
large and limits the number of splitters each task needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.llm.documents import DOC_KEY_DDL, remove_spans, texts, drop_null_ids
from touchline.llm.multikey import sort_ranks, uint64_view
from touchline.llm.passages import find_duplicate_occurrences
from touchline.llm.shingles import mix64, sliding_minimum
from touchline.llm.steps import flatten_bytes, materialize_shared, scratch
from touchline.operators.ranking import number_rows
from touchline.runtime import materialize

PREFIX_BYTES = 20
SAMPLES_PER_BUCKET = 32
FAN_OUT = 1024
BUCKETS_PER_TASK = 4
_PACKED_SUFFIXES_SCHEMA = "bucket long, size long, parcel binary"
_MAX_CHUNK_BYTES = 4 << 20
# Sized so that positions within a segment fit in 16 bits and its arrays fit in the CPU cache.
_SEGMENT_SIZE = 1 << 15

# A suffix's start location, and the context columns where its first and last windows start.
_LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", ">i8"),
        ("start", ">i4"),
        ("version", ">i8"),
        ("first", ">i2"),
        ("last", ">i2"),
    ]
)
_TIE_BREAK_BYTES = 12


@dataclass(frozen=True)
class WindowLayout:
    """Window and context dimensions. A suffix starts at column ``reach`` of its context."""

    length: int

    @property
    def lead(self) -> int:
        return min(PREFIX_BYTES, self.length)

    @property
    def reach(self) -> int:
        return self.length - self.lead

    @property
    def width(self) -> int:
        return self.length + self.reach

    def elect(
        self, data: np.ndarray, doc_ends: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return each anchor and its first and last window, for window starts in ``[low, high)``."""
        hashes = uint64_view(data, "<")[low : high + self.reach] * np.uint64(
            0x9E3779B97F4A7C15
        )
        indexed_hashes = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        anchors = (sliding_minimum(indexed_hashes, self.reach + 1) & 0xFFFF).view(
            np.int32
        )
        nearby_ends = doc_ends[
            np.searchsorted(doc_ends, low) : np.searchsorted(
                doc_ends, high + self.length
            )
        ]
        cross_doc = (nearby_ends[:, None] - low - np.arange(1, self.length)).ravel()
        anchors[cross_doc[(cross_doc >= 0) & (cross_doc < len(anchors))]] = -1
        run_ends = np.append(
            np.flatnonzero(anchors[1:] != anchors[:-1]), len(anchors) - 1
        )
        runs = np.stack([anchors[run_ends], np.append(0, run_ends[:-1] + 1), run_ends])
        return runs[:, runs[0] >= 0] + low

    def suffixes(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded chunks of suffix locations, positions and a position-indexed context view."""
        data, bounds = flatten_bytes(batch["text"])
        doc_ids, versions = (field.to_numpy() for field in batch["doc"].flatten())
        contexts = sliding_window_view(
            np.pad(data, (self.reach, self.width)), self.width
        )
        num_windows = len(data) - self.length + 1
        for chunk_start in range(0, num_windows, _MAX_CHUNK_BYTES):
            segment_starts = range(
                chunk_start,
                min(chunk_start + _MAX_CHUNK_BYTES, num_windows),
                _SEGMENT_SIZE,
            )
            runs = [
                self.elect(data, bounds, low, min(low + _SEGMENT_SIZE, num_windows))
                for low in segment_starts
            ]
            position, first, last = np.concatenate(runs, axis=1)
            doc_index = np.searchsorted(bounds, position, "right") - 1
            places = np.empty(len(position), _LOCATION_DTYPE)
            places["doc_id"], places["version"] = (
                doc_ids[doc_index],
                versions[doc_index],
            )
            places["start"] = position - bounds[doc_index]
            places["first"] = first - position + self.reach
            places["last"] = last - position + self.reach
            yield places, position, contexts

    def keys(
        self, places: np.ndarray, position: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's range partition key: its prefix followed by its location."""
        prefixes = contexts[position, self.reach : self.length]
        key_bytes = np.hstack([prefixes, _as_bytes(places)[:, :_TIE_BREAK_BYTES]])
        return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers).cast(
        pa.binary()
    )


def _sample_suffixes(
    layout: WindowLayout, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for places, position, contexts in layout.suffixes(batch):
            seeds = mix64(places["doc_id"].astype(np.uint64)) + places["start"].astype(
                np.uint64
            )
            is_sampled = mix64(seeds) % np.uint64(stride) == 0
            keys = layout.keys(places[is_sampled], position[is_sampled], contexts)
            yield pa.record_batch({"key": _to_binary_array(_as_bytes(keys))})


def _compute_splitters(
    df: DataFrame, layout: WindowLayout, bucket_size: int
) -> DataFrame:
    """Pick evenly spaced keys from a sorted random sample of suffixes. Each starts a ``bucket``."""
    stride = max(1, bucket_size // SAMPLES_PER_BUCKET)
    sample_df = materialize(
        df.mapInArrow(partial(_sample_suffixes, layout, stride), "key binary")
    )
    step = bucket_size // stride
    splitters_df = number_rows(sample_df, [], ["key"], "place").filter(
        F.col("place") % step == 0
    )
    return materialize(
        splitters_df.select(F.expr(f"place div {step}").alias("bucket"), "key")
    )


def _to_sorted_keys(layout: WindowLayout, keys: list[bytes]) -> np.ndarray:
    return np.array(sorted(keys), f"S{layout.lead + _TIE_BREAK_BYTES}")


def _parcels(
    layout: WindowLayout,
    cuts: np.ndarray,
    first: int,
    wanted: range,
    suffixes: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    """Pack suffixes into one compressed block per non-empty range in ``wanted``.

    Ranges are delimited by the splitter keys in ``cuts`` and numbered from ``first``.
    """
    places, position, contexts = suffixes
    codec = pa.Codec("zstd", 1)
    tail_masks = np.triu(np.full((layout.width + 1, layout.width), 0xFF, np.uint8))

    def pack_block(block_places: np.ndarray, block_contexts: np.ndarray) -> bytes:
        block_contexts &= (
            tail_masks[block_places["first"]]
            ^ tail_masks[block_places["last"] + layout.length]
        )
        return codec.compress(
            block_contexts.tobytes() + _as_bytes(block_places).T.tobytes(), asbytes=True
        )

    range_ids = first + np.searchsorted(cuts, layout.keys(*suffixes))
    selected = np.flatnonzero((range_ids >= wanted.start) & (range_ids < wanted.stop))
    selected = selected[np.argsort(range_ids[selected], kind="stable")]
    unique_ids, starts, sizes = np.unique(
        range_ids[selected], return_index=True, return_counts=True
    )
    groups = np.split(selected, starts)[1:]
    blocks = [pack_block(places[group], contexts[position[group]]) for group in groups]
    columns = [unique_ids, sizes, pa.array(blocks, pa.binary())]
    return pa.record_batch(columns, names=["bucket", "size", "parcel"])


def _partition_suffixes(
    layout: WindowLayout,
    cuts: np.ndarray,
    wanted: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for suffixes in layout.suffixes(batch):
            yield _parcels(layout, cuts, 0, wanted, suffixes)


def _repartition_and_group(df: DataFrame, buckets: int, *key: str) -> GroupedData:
    """Group by ``key``, with enough partitions that each task gets a few bucket-sized groups."""
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(default_partitions, buckets // BUCKETS_PER_TASK), *key
    ).groupBy(*key)


def _repartition_suffixes(
    blocks_df: DataFrame,
    splitters_df: DataFrame,
    layout: WindowLayout,
    span: int,
    fan_out: int,
    buckets: int,
) -> DataFrame:
    """Repartition each range of ``span`` buckets into ``fan_out`` subranges.

    Each range is processed as ``span`` shards, and every shard receives that range's splitters.
    """
    starts_df = splitters_df.filter(
        f"bucket % {span // fan_out} = 0 AND bucket % {span} != 0"
    )
    cuts_df = starts_df.groupBy(F.expr(f"bucket div {span}").alias("bucket")).agg(
        F.collect_list("key").alias("keys")
    )
    cuts_df = cuts_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(span - 1)))
    )
    sharded_df = blocks_df.withColumn("share", F.pmod(F.hash("parcel"), F.lit(span)))

    def repartition_shard(blocks: pa.Table, splitters: pa.Table) -> pa.Table:
        if not len(blocks):
            return blocks.drop_columns("share")
        contexts, places = _unpack_suffixes(blocks, layout.width)
        first = blocks["bucket"][0].as_py() * fan_out
        keys = _to_sorted_keys(layout, sum(splitters["keys"].to_pylist(), []))
        suffixes = places, np.arange(len(places)), contexts
        return pa.table(
            _parcels(layout, keys, first, range(first, first + fan_out), suffixes)
        )

    left, right = (
        _repartition_and_group(df, buckets, "bucket", "share")
        for df in (sharded_df, cuts_df)
    )
    return left.cogroup(right).applyInArrow(repartition_shard, _PACKED_SUFFIXES_SCHEMA)


def _unpack_suffixes(blocks: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    codec = pa.Codec("zstd")
    contexts, places = (
        [np.empty((0, size), np.uint8)] for size in (width, _LOCATION_DTYPE.itemsize)
    )
    for size, block in zip(blocks["size"].to_pylist(), blocks["parcel"]):
        raw = codec.decompress(
            block.as_buffer(), size * (width + _LOCATION_DTYPE.itemsize)
        )
        context_bytes, location_bytes = np.split(
            np.frombuffer(raw, np.uint8), [size * width]
        )
        contexts.append(context_bytes.reshape(size, width))
        places.append(location_bytes.reshape(-1, size).T.copy())
    return (
        np.concatenate(contexts),
        np.concatenate(places).view(_LOCATION_DTYPE).ravel(),
    )


def _has_earlier_duplicate(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag entries whose rank also occurs in a document with a lower id."""
    min_doc_ids = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]


def _filter_shared_prefixes(
    rows: np.ndarray, prefix_ranks: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Keep the ``rows`` whose prefix occurs in more than one of their documents, sorted by prefix."""
    is_shared = np.zeros(len(prefix_ranks), bool)
    is_shared[
        prefix_ranks[rows[_has_earlier_duplicate(prefix_ranks[rows], doc_ids[rows])]]
    ] = True
    rows = rows[is_shared[prefix_ranks[rows]]]
    return rows[np.argsort(prefix_ranks[rows])]


def _flag_repeated_windows(
    layout: WindowLayout, contexts: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return a (suffix, column) mask of windows also found in a lower-id document in the bucket."""
    doc_ids, first, last = (
        places[name].astype(np.int64) for name in ("doc_id", "first", "last")
    )
    all_rows = np.arange(len(places))
    width = layout.width
    prefix_ranks = sort_ranks(contexts, all_rows * width + layout.reach, layout.lead)

    # Most duplicates match on the full context, so one comparison covers all their windows.
    rows = _filter_shared_prefixes(all_rows, prefix_ranks, doc_ids)
    group_keys = (prefix_ranks[rows] * width + first[rows]) * width + last[rows]
    order = np.argsort(group_keys)
    rows = rows[order]
    context_ranks = sort_ranks(contexts, rows * width, width, group_keys[order])
    is_duplicate = _has_earlier_duplicate(context_ranks, doc_ids[rows])
    repeated = np.zeros((len(places), layout.reach + 1), bool)
    repeated[rows[is_duplicate]] = _anchor_mask(places[rows[is_duplicate]], layout)

    rows = _filter_shared_prefixes(rows[~is_duplicate], prefix_ranks, doc_ids)
    first, last = first[rows], last[rows]
    for column in range(layout.reach + 1):
        candidates = rows[(first <= column) & (column <= last)]
        ranks = sort_ranks(
            contexts,
            candidates * width + column,
            layout.length,
            prefix_ranks[candidates],
        )
        repeated[candidates, column] = _has_earlier_duplicate(
            ranks, doc_ids[candidates]
        )
    return repeated


def _anchor_mask(places: np.ndarray, layout: WindowLayout) -> np.ndarray:
    """Return a (suffix, column) mask of the windows anchored at each suffix."""
    columns = np.arange(layout.reach + 1)
    return (places["first"][:, None] <= columns) & (columns <= places["last"][:, None])


def _find_bucket_duplicates(
    layout: WindowLayout, blocks: pa.Table, splitters: pa.Table
) -> pa.Table:
    """Return a bucket's duplicate spans, plus its boundary windows along with their bytes."""
    contexts, places = _unpack_suffixes(blocks, layout.width)
    repeated = _flag_repeated_windows(layout, contexts, places)

    def build_spans(
        rows: np.ndarray, first: np.ndarray, last: np.ndarray, window: pa.Array
    ) -> pa.Table:
        span_places = places[rows]
        ids = [
            span_places["doc_id"].astype(np.int64),
            span_places["version"].astype(np.int64),
        ]
        context_start = span_places["start"] - layout.reach
        start, end = (context_start + np.stack([first, last + layout.length])).astype(
            np.int32
        )
        doc = pa.StructArray.from_arrays(ids, ["doc_id", "version"])
        return pa.table({"doc": doc, "start": start, "end": end, "window": window})

    # All windows of a suffix overlap, so its duplicate windows merge into a single span.
    rows = np.flatnonzero(repeated.any(axis=1))
    first = repeated[rows].argmax(axis=1)
    last = layout.reach - repeated[rows, ::-1].argmax(axis=1)
    local_spans = build_spans(rows, first, last, pa.nulls(len(rows), pa.binary()))

    prefix_dtype = f"S{layout.lead}"
    prefixes = (
        contexts[:, layout.reach : layout.length].copy().view(prefix_dtype).ravel()
    )
    boundary_prefixes = _to_sorted_keys(layout, splitters["key"].to_pylist()).astype(
        prefix_dtype
    )
    boundary_rows = np.flatnonzero(np.isin(prefixes, boundary_prefixes))
    rows, columns = np.nonzero(
        _anchor_mask(places[boundary_rows], layout) & ~repeated[boundary_rows]
    )
    windows = sliding_window_view(contexts, layout.length, axis=1)[
        boundary_rows[rows], columns
    ]
    return pa.concat_tables(
        [
            local_spans,
            build_spans(
                boundary_rows[rows], columns, columns, _to_binary_array(windows)
            ),
        ]
    )


def _find_repeated_spans(
    df: DataFrame, layout: WindowLayout, bucket_size: int, passes: int
) -> DataFrame:
    splitters_df = _compute_splitters(df, layout, bucket_size)
    total_buckets = splitters_df.count() + 1
    levels = max(1, math.ceil(math.log(total_buckets, FAN_OUT)))
    fan_out = math.ceil(total_buckets ** (1 / levels))
    buckets_per_range = fan_out ** (levels - 1)
    keys = (
        splitters_df.filter(F.col("bucket") % buckets_per_range == 0)
        .toArrow()["key"]
        .to_pylist()
    )
    cuts = _to_sorted_keys(layout, keys)
    boundaries_df = splitters_df.withColumn(
        "bucket", F.explode(F.array(F.col("bucket") - 1, "bucket"))
    )

    def run_pass(wanted: range) -> DataFrame:
        buckets = len(wanted) * buckets_per_range
        blocks_df = df.mapInArrow(
            partial(_partition_suffixes, layout, cuts, wanted), _PACKED_SUFFIXES_SCHEMA
        )
        for level in range(levels - 1, 0, -1):
            blocks_df = _repartition_suffixes(
                blocks_df, splitters_df, layout, fan_out**level, fan_out, buckets
            )
        left, right = (
            _repartition_and_group(side, buckets, "bucket")
            for side in (blocks_df, boundaries_df)
        )
        spans_df = left.cogroup(right).applyInArrow(
            lambda blocks, splitters: _find_bucket_duplicates(
                layout, blocks, splitters
            ),
            f"{DOC_KEY_DDL}, start int, end int, window binary",
        )
        return materialize(spans_df)

    step = math.ceil((len(cuts) + 1) / passes)
    pass_dfs = [
        run_pass(range(low, low + step)) for low in range(0, len(cuts) + 1, step)
    ]
    spans_df = reduce(DataFrame.union, pass_dfs)
    at_boundary = F.col("window").isNotNull()
    cross_bucket_df = find_duplicate_occurrences(
        materialize(spans_df.filter(at_boundary)), "window"
    )
    return spans_df.filter(~at_boundary).drop("window").union(cross_bucket_df)


def remove_repeated_strings(
    docs_df: DataFrame, length: int = 50, bucket_size: int = 200_000, passes: int = 2
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a lower ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the
    ``kept`` bytes, which may end mid-character. Substrings never cross documents and are matched
    against the original input. Each task sorts about ``bucket_size`` suffixes. The key range is
    processed in ``passes`` sequential shuffles, trading extra scans for lower disk usage. Neither
    setting affects the result.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id, such
    as duplicate rows, are not deduplicated against each other. Rows with a null id pass through
    unchanged. Other columns are ignored, and empty input produces empty output.
    """
    if not 8 <= length <= 1000:
        raise ValueError("length must lie between 8 and 1000 bytes")
    texts_df = texts(docs_df)
    with scratch(docs_df.sparkSession):
        spans_df = materialize_shared(
            _find_repeated_spans(
                drop_null_ids(texts_df), WindowLayout(length), bucket_size, passes
            )
        )
    return remove_spans(
        texts_df.withColumn("n_bytes", F.octet_length("text").cast("long")), spans_df
    )
