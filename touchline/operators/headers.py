"""Map provider-specific headers to the standard player column names."""

from collections import Counter

from pyspark.sql import DataFrame

# Lower-case synonyms for each standard column, in order of precedence.
HEADER_SYNONYMS = {
    "team": ("team_title", "team_name"),
    "player_name": ("player", "name"),
    "minutes": ("time", "min"),
    "goals": (),
    "assists": (),
    "shots": (),
    "xg": ("expected_goals",),
    "xa": ("expected_assists",),
    "xg_chain": ("xgchain", "xgchain_value"),
    "xg_buildup": ("xgbuildup", "xgbuildup_value"),
    "key_passes": ("kp",),
    "yellow_card": ("yellow_cards", "yellow"),
    "red_card": ("red_cards", "red"),
}


def accepted_headers(target: str) -> tuple[str, ...]:
    """Return a standard column's accepted lower-case headers. Its own name takes precedence."""
    return (target, *HEADER_SYNONYMS[target])


def resolve_source_headers(headers: list[str]) -> dict[str, str]:
    """Map each standard column to its preferred source header, omitting columns that have none."""
    duplicates = [
        name for name, count in Counter(map(str.lower, headers)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"headers differ only in case: {duplicates}")
    header_lookup = {header.lower(): header for header in headers}
    candidates = {
        target: [
            header_lookup[name]
            for name in accepted_headers(target)
            if name in header_lookup
        ]
        for target in HEADER_SYNONYMS
    }
    return {target: sources[0] for target, sources in candidates.items() if sources}


def with_standard_headers(df: DataFrame) -> DataFrame:
    """Rename player columns to their standard names and lower-case all other column names."""
    renames = {
        header: target for target, header in resolve_source_headers(df.columns).items()
    }
    return df.toDF(*(renames.get(header, header.lower()) for header in df.columns))
