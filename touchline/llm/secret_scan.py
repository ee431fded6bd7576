"""Detect credentials and classify them by ownership, using only built-in Spark functions.

Patterns alone cannot distinguish a leaked key from one in a tutorial, so each candidate is hashed
and its distinct repositories and owners are counted across the corpus. A value shared by many
owners is an *example*. Any other value is *live*, unless it looks like a *placeholder*.

Base pattern matches are always reported. Loose pattern matches are reported only when they are
live and extend beyond the base matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.documents import nest_rows, doc_key, texts, sanitize_text
from touchline.llm.steps import (
    broadcast_if_small,
    prefiltered_join,
    salted_join,
    materialize_shared,
    scratch,
)
from touchline.runtime import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex and minimum secret length. ``group`` captures the secret and must end the match."""

    name: str
    pattern: str
    group: int
    shortest: int


_ASSIGNMENT_REGEX = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
)
BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX + r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 0, 32),
)
LOOSE_PATTERNS = (
    SecretPattern("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
    SecretPattern("token", r"[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
)
SECRET_PATTERNS = BASE_PATTERNS + LOOSE_PATTERNS

# Documented token prefixes of common services, and keywords that indicate a placeholder value.
TOKEN_PREFIX_REGEX = (
    r"^(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|eyJ)"
)
PLACEHOLDER_REGEX = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|^(.)\1*+$"
)
REDACTION_MARKERS = {
    "live": "[SECRET]",
    "example": "[EXAMPLE]",
    "placeholder": "[EXAMPLE]",
}


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository columns, and the minimum counts that classify a value as an example.

    Null counts as a single owner, or as a single repository within its owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _is_likely_token(value: Column) -> Column:
    """Check for a known token prefix or a random-looking mix of letter cases and digits."""
    transitions = F.regexp_count(
        value, F.lit(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
    )
    has_mixed_chars = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return value.rlike(TOKEN_PREFIX_REGEX) | (
        has_mixed_chars & (5 * transitions >= F.length(value))
    )


def _extract_matches(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Extract each match with its hashed value, lengths and offset from the previous match."""
    ownership_cols = [
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repo"),
    ]
    df = docs.select(
        doc_key().alias("doc"), *ownership_cols, sanitize_text().alias("text")
    )
    match_cols = {
        p.name: F.regexp_extract_all("text", F.lit(p.pattern), F.lit(0))
        for p in SECRET_PATTERNS
    }

    def build_match_struct(index: int, spec: SecretPattern) -> Column:
        gaps = F.slice(F.split("text", spec.pattern), 1, F.size(spec.name)).alias("gap")
        pairs = F.when(
            F.size(spec.name) > 0, F.arrays_zip(gaps, F.col(spec.name).alias("match"))
        )
        return F.struct(F.lit(index).alias("kind"), pairs.alias("pieces"))

    keys = ["doc", "owner", "repo"]
    match_structs = F.array(
        *(build_match_struct(index, spec) for index, spec in enumerate(SECRET_PATTERNS))
    )
    df = df.withColumns(match_cols).select(*keys, F.inline(match_structs))
    df = df.select(*keys, "kind", F.posexplode("pieces").alias("number", "piece"))

    kind, match = F.col("kind"), F.col("piece.match")
    values = (
        F.regexp_extract(match, _standalone_pattern(p), p.group)
        for p in SECRET_PATTERNS
    )
    df = df.withColumn("value", F.elt(kind + 1, *values))
    value = F.col("value")
    consumed_text = F.concat("piece.gap", match)
    meets_min_length = (
        F.length(value) >= F.lit([p.shortest for p in SECRET_PATTERNS])[kind]
    )
    is_valid = meets_min_length & ((_name(kind) != "token") | _is_likely_token(value))
    return df.select(
        *keys,
        "kind",
        "number",
        F.when(is_valid, F.unhex(F.sha2(value, 256))).alias("digest"),
        value.rlike(PLACEHOLDER_REGEX).alias("placeholder"),
        F.length(consumed_text).alias("passed"),
        F.length(match).alias("match_size"),
        F.length(value).alias("size"),
        F.octet_length(consumed_text).alias("byte_passed"),
        F.octet_length(value).alias("byte_size"),
    )


def _standalone_pattern(spec: SecretPattern) -> str:
    """Strip the trailing lookahead so the regex can be reapplied to an extracted match."""
    return spec.pattern.removesuffix("(?=@)")


def _name(kind: Column) -> Column:
    return F.lit([p.name for p in SECRET_PATTERNS])[kind]


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return valid matches with offsets, computed as running sums per document and kind."""
    window = Window.partitionBy("doc", "kind").orderBy("number")
    df = matches.drop("owner", "repo").distinct()
    for prefix in ("", "byte_"):
        end = F.sum(f"{prefix}passed").over(window).cast("int")
        df = df.withColumns(
            {f"{prefix}start": end - F.col(f"{prefix}size"), f"{prefix}end": end}
        )
    df = df.withColumn("match_start", F.col("end") - F.col("match_size"))
    return df.filter(F.col("digest").isNotNull())


def _count_owners_and_repos(matches: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, pre-aggregating before each shuffle."""
    valid_matches = matches.filter(F.col("digest").isNotNull())
    repo_counts = valid_matches.groupBy("digest", "owner", "repo").agg(
        F.count("*").alias("n")
    )
    total = F.sum("n").alias("n")
    owner_counts = repo_counts.groupBy("digest", "owner").agg(
        F.count("*").alias("repos"), total
    )
    aggregations = [
        F.count("*").alias("n_owners"),
        F.sum("repos").alias("n_repositories"),
        total,
    ]
    return owner_counts.groupBy("digest").agg(*aggregations)


def _detect_secrets(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return ``doc`` and its sorted ``secrets`` for each document that contains any."""
    with scratch(docs.sparkSession):
        matches = materialize(_extract_matches(docs, ownership))
        ownership_counts = materialize(_count_owners_and_repos(matches))
        df = salted_join(
            _locate_matches(matches), ownership_counts, "digest", ["doc", "start"]
        )
        is_example = (F.col("n_owners") >= ownership.example_owners) & (
            F.col("n_repositories") >= ownership.example_repositories
        )
        verdict = F.when(is_example, "example").when(
            F.col("placeholder"), "placeholder"
        )
        is_base = F.col("kind") < len(BASE_PATTERNS)
        window = Window.partitionBy("doc").orderBy("start", "kind")
        max_base_end = F.max(F.when(is_base, F.col("end")).otherwise(0)).over(window)
        df = df.withColumns(
            {"verdict": verdict.otherwise("live"), "reach": max_base_end}
        )
        is_uncovered_live = (F.col("verdict") == "live") & (
            F.col("end") > F.col("reach")
        )
        detail_cols = [
            "end",
            "verdict",
            "n_owners",
            "n_repositories",
            "byte_start",
            "byte_end",
        ]
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", "kind", *detail_cols, "match_start"))
        )
        secrets = F.transform(
            sorted_spans, lambda span: span.withField("kind", _name(span["kind"]))
        )
        return materialize_shared(
            df.filter(is_base | is_uncovered_live)
            .groupBy("doc")
            .agg(secrets.alias("secrets"))
        )


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start then ``SECRET_PATTERNS`` order.

    Each secret has ``start``, ``kind``, ``end``, ``verdict``, ``n_owners``, ``n_repositories``,
    ``byte_start``, ``byte_end`` and ``match_start``. ``start`` and ``end`` are code point offsets
    (end exclusive) and cover only the value of an assignment. ``match_start`` is where the full
    match begins, which for an assignment is the name assigned to. Each pattern is matched
    independently, leftmost first and without overlaps.

    Null text is treated as empty, and texts are never truncated. Duplicate rows get identical
    results and do not inflate owner or repository counts. Rows with a null id are scanned
    normally. Other columns are ignored, and empty input yields empty output.
    """
    df = texts(docs).join(_detect_secrets(docs, ownership).hint("merge"), "doc", "left")
    return df.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def _build_replacements(secrets: DataFrame) -> DataFrame:
    """Return the byte ranges to keep, the marker after each, and the tail offset per ``doc``."""
    spans = secrets.select("doc", F.posexplode("secrets").alias("number", "span"))
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "resume", F.coalesce(F.max("span.byte_end").over(preceding_window), F.lit(0))
    )
    markers = F.create_map(
        *(F.lit(text) for entry in REDACTION_MARKERS.items() for text in entry)
    )
    gap_size = F.col("span.byte_start") - F.col("resume")
    gap = F.struct(
        "resume", gap_size.alias("size"), markers[F.col("span.verdict")].alias("marker")
    )
    gaps = F.sort_array(F.collect_list(F.when(gap_size >= 0, gap))).alias("gaps")
    return spans.groupBy("doc").agg(gaps, F.max("span.byte_end").alias("tail"))


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace each secret reported by ``find_secrets`` with the marker for its verdict.

    All rows and columns are preserved. Overlapping secrets are merged into one marker. Texts
    without secrets, including nulls, are unchanged.
    """
    replacements = materialize_shared(
        _build_replacements(_detect_secrets(docs, ownership))
    )
    nested_docs = nest_rows(docs)
    clean_docs = nested_docs.join(
        broadcast_if_small(replacements.select("doc")), "doc", "left_anti"
    )
    # Slicing by byte offset takes constant time, whereas slicing by code point rescans the text.
    text_bytes = F.explode(F.array(sanitize_text("row.text").cast("binary")))
    flagged_docs = prefiltered_join(nested_docs, replacements, "doc").withColumn(
        "data", text_bytes
    )

    def slice_text(start: Column, size: Column) -> Column:
        return F.substring("data", start + 1, size).cast("string")

    parts = F.transform(
        "gaps",
        lambda gap: F.concat(slice_text(gap["resume"], gap["size"]), gap["marker"]),
    )
    text = F.concat(
        F.array_join(parts, ""), slice_text(F.col("tail"), F.length("data"))
    )
    redacted_docs = flagged_docs.select(
        "doc", F.col("row").withField("text", text).alias("row")
    )
    return clean_docs.union(redacted_docs).select("row.*")
