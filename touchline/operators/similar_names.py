"""Fuzzy name matching without an all-pairs comparison.

Similarity is 1 minus the Levenshtein distance divided by the longer length. Blocks verified to be
small are compared by brute force. Large blocks use the lossless Pass-Join filter (Li, Deng, Wang
and Feng, 2011). The longer name is padded with a space at each end and split into segments:
non-overlapping n-grams of ``piece`` characters. If there are fewer edits than segments, some
segment appears unchanged in the other name, preceded by exactly as many edits as segments. This
limits the name lengths and segment indexes that an n-gram of the shorter name can match, so the
join key includes the n-gram, the length and the index.

Bigrams allow exactly the pairs with a similarity of at least 0.5. Longer n-grams allow fewer edits
but produce far fewer chance collisions. A pair is scored only if its character-based distance bound
shows that it could tie or beat the name's best match so far.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.sizes import split_by_group_size
from touchline.runtime import materialize

# Names up to this length are compared inside the join, so that only true matches are shuffled.
# Longer ones share so many n-grams that it is cheaper to compare each pair once, after the shuffle.
SHORT_NAME_LENGTH = 64
# The number of join keys is cubic in name length, so keys for longer names omit length and index.
KEYED_LENGTH = 32
# Blocks with more names than this use the n-gram filter, starting with the long n-grams.
LARGE_BLOCK_THRESHOLD = 500
LONG_NGRAM_SIZES = (5, 3)
MIN_SIMILARITY = 0.5


def _char_bitmask(column: str) -> Column:
    """Build a bitmask with one bit per character and another if it repeats. Bits may collide."""

    def add_char(mask: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 32)
        return mask.bitwiseOR(bit).bitwiseOR(F.shiftleft(mask.bitwiseAND(bit), 32))

    return F.aggregate(F.split(column, ""), F.lit(0).cast("long"), add_char)


def _edit_distance_lower_bound() -> Column:
    """Return a lower bound on edit distance: characters missing from either name cannot match."""

    def max_matching_chars(side: str, other_side: str) -> Column:
        missing_bits = F.col(f"{side}_bits").bitwiseAND(
            F.bitwise_not(f"{other_side}_bits")
        )
        return F.col(f"{side}_length") - F.bit_count(missing_bits)

    max_matches = F.least(
        max_matching_chars("name", "other"), max_matching_chars("other", "name")
    )
    return F.greatest("name_length", "other_length") - max_matches


def _with_name_features(
    names: DataFrame, column: str, block_cols: Sequence[str]
) -> DataFrame:
    # Names are small but CPU-intensive to match, so data size must not set the partition count.
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    return names.repartition(num_partitions, *block_cols, column).withColumns(
        {f"{column}_length": F.length(column), f"{column}_bits": _char_bitmask(column)}
    )


def _last_ngram_index(length: Column, piece: int) -> Column:
    return F.floor((length + 2) / piece) - 1


def _max_edit_distance(df: DataFrame, length: Column, piece: int = 2) -> Column:
    """Return the maximum edit distance allowed by the similarity threshold in ``floor``.

    Without that column, the limit is one less than the number of segments.
    """
    if "floor" in df.columns:
        return F.floor((1 - F.col("floor")) * length + 1e-9)
    return _last_ngram_index(length, piece)


def _is_feasible_alignment(
    df: DataFrame, length: Column, segment_index: Column, side: str, piece: int
) -> Column:
    """Check if a segment of a name of ``length`` can align with the shorter side's n-gram."""
    max_edits = F.least(
        _max_edit_distance(df, length, piece), _last_ngram_index(length, piece)
    )
    length_diff = length - F.col(f"{side}_length")
    shift = F.col(f"{side}_at") - segment_index * piece
    # When the lengths are equal, ``name`` is the side that is segmented.
    is_shorter = length_diff > 0 if side == "name" else length_diff >= 0
    return (
        is_shorter
        & (F.abs(shift) <= segment_index)
        & (F.abs(shift + length_diff) <= max_edits - segment_index)
    )


def _explode_ngram_keys(
    names: DataFrame, side: str, block_cols: Sequence[str], piece: int
) -> DataFrame:
    """Emit a join key per segment of a name and per segment of a longer name it could contain."""
    length = F.col(f"{side}_length")
    offset = F.col(f"{side}_at")
    length_band = F.col("band")
    segment_index = F.col("number")
    overflow_band = F.lit(KEYED_LENGTH + 1)
    ngrams = (
        _with_name_features(names, side, block_cols)
        .withColumn(f"{side}_at", F.explode(F.sequence(F.lit(0), length)))
        .filter(offset + piece <= length + 2)
        .withColumn(
            "letters",
            F.substring(F.concat(F.lit(" "), side, F.lit(" ")), offset + 1, piece),
        )
    )
    segment_keys = (
        ngrams.filter(
            (offset % piece == 0)
            & (offset <= piece * _max_edit_distance(names, length, piece))
        )
        .withColumn("band", F.least(length, overflow_band))
        .withColumn(
            "number",
            F.when(length_band < overflow_band, F.floor(offset / piece)).otherwise(0),
        )
        .withColumn("name_is_cut", F.lit(side == "name"))
    )
    length_bands = F.sequence(
        F.least(length, overflow_band), F.least(2 * length, overflow_band)
    )
    last_index = F.when(
        length_band < overflow_band, _last_ngram_index(length_band, piece)
    ).otherwise(0)
    probe_keys = (
        ngrams.withColumn("band", F.explode(length_bands))
        .withColumn("number", F.explode(F.sequence(F.lit(0), last_index)))
        .filter(
            (length_band == overflow_band)
            | _is_feasible_alignment(names, length_band, segment_index, side, piece)
        )
        .withColumn("name_is_cut", F.lit(side != "name"))
    )
    return segment_keys.unionByName(probe_keys)


def ngram_candidate_pairs(
    names: DataFrame, other_names: DataFrame, block_cols: Sequence[str], piece: int
) -> DataFrame:
    """Join names within each block on n-gram, segment index and name length band."""
    join_key = [*block_cols, "letters", "band", "number", "name_is_cut"]
    return _explode_ngram_keys(names, "name", block_cols, piece).join(
        _explode_ngram_keys(other_names, "other", block_cols, piece), join_key
    )


def _prune_candidates(pairs: DataFrame, piece: int = 2) -> DataFrame:
    """Add the edit limit as ``allowed`` and drop pairs whose distance lower bound exceeds it."""
    length = F.greatest("name_length", "other_length")
    max_edits = _max_edit_distance(pairs, length, piece).cast("int")
    feasible_pairs = pairs.filter(_edit_distance_lower_bound() <= max_edits)
    return feasible_pairs.withColumns({"length": length, "allowed": max_edits})


def candidates(
    names: DataFrame, other_names: DataFrame, block_cols: Sequence[str], piece: int
) -> DataFrame:
    """Return the candidate pairs to score, with one row per matching segment."""

    def is_aligned(longer_side: str, shorter_side: str) -> Column:
        segment_index = F.col(f"{longer_side}_at") / piece
        return _is_feasible_alignment(
            names, F.col(f"{longer_side}_length"), segment_index, shorter_side, piece
        )

    alignment_filter = F.when(F.col("name_is_cut"), is_aligned("name", "other"))
    pairs = _prune_candidates(
        ngram_candidate_pairs(names, other_names, block_cols, piece), piece
    )
    return pairs.filter(alignment_filter.otherwise(is_aligned("other", "name")))


def _score_pairs(
    pairs: DataFrame, names: DataFrame, other_names: DataFrame
) -> DataFrame:
    """Return distinct pairs within the edit limit, with both sides' columns and ``similarity``."""
    columns = [*dict.fromkeys([*names.columns, *other_names.columns])]
    # With a threshold, levenshtein fills only a band of the matrix and returns -1 when exceeded.
    distance = F.expr("levenshtein(name, other, allowed)")
    return (
        pairs.filter((F.col("length") > SHORT_NAME_LENGTH) | (distance >= 0))
        .groupBy(columns)
        .agg(F.max("length").alias("length"), F.max("allowed").alias("allowed"))
        .filter(distance >= 0)
        .select(*columns, (1 - distance / F.col("length")).alias("similarity"))
    )


def similar_names(
    names: DataFrame, other_names: DataFrame, block_cols: Sequence[str], piece: int
) -> DataFrame:
    """Pair each non-empty ``name`` with every similar ``other`` in its block.

    A pair's edit distance must be less than the longer name's segment count.
    """
    return _score_pairs(
        candidates(names, other_names, block_cols, piece), names, other_names
    )


def _brute_force_similar_names(
    names: DataFrame, other_names: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Compute bigram ``similar_names`` by brute force, for blocks with few ``other_names``."""
    pairs = _with_name_features(names, "name", block_cols).join(
        _with_name_features(other_names, "other", block_cols), [*block_cols]
    )
    return _score_pairs(_prune_candidates(pairs), names, other_names)


def _max_missed_similarity(piece: int) -> Column:
    """Return the highest similarity to ``name`` that a search with long n-grams can miss."""
    min_missed_edits = F.floor((F.length("name") + 2) / piece)
    max_length_for_segment_count = (min_missed_edits + 1) * piece - 3
    return 1 - min_missed_edits / max_length_for_segment_count


def nearest_names(
    names: DataFrame,
    other_names: DataFrame,
    block_cols: Sequence[str],
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find the nearest ``other`` per ``name``, including ties, at ``MIN_SIMILARITY`` or above.

    In large blocks most names have a close neighbour, so strict, cheap searches run first. A name
    is resolved once its best match is more similar than anything the search could have missed.
    Otherwise that match's similarity becomes the threshold for the next search.
    """
    query_key = [*block_cols, "name"]
    similarity_rank = F.rank().over(
        Window.partitionBy(query_key).orderBy(F.desc("similarity"))
    )

    def keep_nearest(scored_pairs: DataFrame) -> DataFrame:
        ranked = scored_pairs.withColumn("closeness", similarity_rank)
        return ranked.filter(F.col("closeness") == 1).drop("closeness", "floor")

    small_blocks, large_blocks = split_by_group_size(
        other_names, block_cols, large_block_threshold
    )
    results = [
        keep_nearest(_brute_force_similar_names(names, small_blocks, block_cols))
    ]
    if large_blocks is None:
        return results[0]
    large_blocks = materialize(large_blocks)
    names = materialize(
        names.join(
            large_blocks.select(*block_cols).distinct(), [*block_cols], "left_semi"
        )
    )
    names = names.withColumn("floor", F.lit(MIN_SIMILARITY))
    for piece in LONG_NGRAM_SIZES:
        is_resolved = F.col("similarity") > _max_missed_similarity(piece)
        best_matches = materialize(
            keep_nearest(similar_names(names, large_blocks, block_cols, piece))
        )
        results.append(best_matches.filter(is_resolved))
        thresholds = best_matches.groupBy(query_key).agg(
            F.max("similarity").alias("floor")
        )
        unresolved = names.drop("floor").join(results[-1], query_key, "left_anti")
        names = materialize(
            unresolved.join(thresholds, query_key, "left").fillna(
                MIN_SIMILARITY, "floor"
            )
        )
    results.append(
        keep_nearest(similar_names(names, large_blocks, block_cols, piece=2))
    )
    return reduce(DataFrame.unionByName, results)
