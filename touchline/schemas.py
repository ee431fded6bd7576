"""Schemas and keys for the feeds, rule tables and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
# Kick-off is in local time. Time zone conversion could shift a late game to a different date.
TIMESTAMP_NTZ = TimestampNTZType()
# Metrics are stored as decimals so that sums, and thresholds on sums, are exact.
METRIC = DecimalType(26, 20)
JSON = VariantType()
VECTOR = ArrayType(FloatType())

LEAGUE_SEASON = ["league", "season"]
GAME_KEY = [*LEAGUE_SEASON, "game_id"]
SQUAD_KEY = [*LEAGUE_SEASON, "team"]
# Matches are unique by raw team names. The canonical key identifies a game across team aliases.
MATCH_KEY = [*LEAGUE_SEASON, "date", "home_team", "away_team"]
CANONICAL_KEY = [*LEAGUE_SEASON, "date", "home_key", "away_key"]

MATCH_METRICS = ["home_xg", "away_xg"]
PLAYER_COUNTS = [
    "minutes",
    "goals",
    "assists",
    "shots",
    "key_passes",
    "yellow_card",
    "red_card",
]
PLAYER_METRICS = ["xg", "xa", "xg_chain", "xg_buildup"]
LINEUP_COUNTS = [
    "shots_on_target",
    "fouls_committed",
    "fouls_suffered",
    "offsides",
    "saves",
    "goals_conceded",
]


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by the keyword fields."""
    new_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([*(base or []), *new_fields])


def outsized(metric: str) -> str:
    """Return the name of the double column for values beyond the decimal range or scale."""
    return f"{metric}_outsized"


MATCH_FEED = columns(
    src_order=LONG,
    league=TEXT,
    season=TEXT,
    game_id=LONG,
    date=TIMESTAMP_NTZ,
    home_team=TEXT,
    away_team=TEXT,
    home_goals=INT,
    away_goals=INT,
    home_xg=DOUBLE,
    away_xg=DOUBLE,
    fetched_at=TIMESTAMP,
)

PLAYER_FEED = columns(
    src_order=LONG,
    league=TEXT,
    season=TEXT,
    game_id=LONG,
    team_title=TEXT,
    player=TEXT,
    time=TEXT,
    goals=TEXT,
    assists=TEXT,
    shots=TEXT,
    xg=DOUBLE,
    xa=DOUBLE,
    xgchain=DOUBLE,
    xgbuildup=DOUBLE,
    kp=TEXT,
    yellow_cards=TEXT,
    red_cards=TEXT,
    fetched_at=TIMESTAMP,
)

LINEUP_FEED = columns(
    src_order=LONG,
    league=TEXT,
    season=TEXT,
    game=TEXT,
    team=TEXT,
    player=TEXT,
    position=TEXT,
    **dict.fromkeys(LINEUP_COUNTS, TEXT),
    fetched_at=TIMESTAMP,
)

PLAYER_FILES = columns(file_id=LONG, league=TEXT, season=TEXT, game_id=LONG, body=TEXT)

FIXTURE_FEED = columns(
    src_order=LONG,
    fixture_id=LONG,
    date=TIMESTAMP_NTZ,
    home_team=TEXT,
    away_team=TEXT,
    home_score=INT,
    away_score=INT,
    status=TEXT,
    raw_json=TEXT,
    updated_at=TIMESTAMP,
)

NEWS_FEED = columns(
    src_order=LONG,
    url=TEXT,
    title=TEXT,
    published_date=TIMESTAMP_NTZ,
    date_omitted=BOOLEAN,
    content_json=TEXT,
    embedding=VECTOR,
)

TEAM_ALIASES = columns(spelling=TEXT, canonical=TEXT)

DATE_OVERRIDES = columns(
    league=TEXT, home_team=TEXT, away_team=TEXT, game_month=TEXT, lineup_date=DATE
)

AUDIT_TARGETS = columns(league=TEXT, season=TEXT, team=TEXT, points=INT)

MATCHES = columns(
    id=LONG,
    league=TEXT,
    season=TEXT,
    date=DATE,
    home_team=TEXT,
    away_team=TEXT,
    home_score=INT,
    away_score=INT,
    home_xg=METRIC,
    away_xg=METRIC,
)

_CHILD_BASE_SCHEMA = columns(
    id=LONG, league=TEXT, season=TEXT, match_id=LONG, team=TEXT, player_name=TEXT
)

PLAYER_STATS = columns(
    _CHILD_BASE_SCHEMA,
    minutes=INT,
    goals=INT,
    assists=INT,
    shots=INT,
    **dict.fromkeys(PLAYER_METRICS, METRIC),
    key_passes=INT,
    yellow_card=INT,
    red_card=INT,
)

LINEUPS = columns(
    _CHILD_BASE_SCHEMA,
    position=TEXT,
    is_starter=BOOLEAN,
    **dict.fromkeys(LINEUP_COUNTS, INT),
)

FIXTURES = columns(
    id=LONG,
    fixture_id=LONG,
    date=TIMESTAMP_NTZ,
    home_team=TEXT,
    away_team=TEXT,
    home_score=INT,
    away_score=INT,
    status=TEXT,
    raw_json=JSON,
    updated_at=TIMESTAMP,
    src_order=LONG,
)

NEWS_ARTICLES = columns(
    id=LONG,
    url=TEXT,
    title=TEXT,
    published_date=TIMESTAMP_NTZ,
    content_json=JSON,
    embedding=VECTOR,
    src_order=LONG,
)


def _dump_schema(table_schema: StructType) -> StructType:
    return StructType([*columns(src_order=LONG), *table_schema])


INPUT_TABLES = {
    "match_feed": MATCH_FEED,
    "player_feed": PLAYER_FEED,
    "lineup_feed": LINEUP_FEED,
    "player_files": PLAYER_FILES,
    "fixture_feed": FIXTURE_FEED,
    "news_feed": NEWS_FEED,
    "team_aliases": TEAM_ALIASES,
    "date_overrides": DATE_OVERRIDES,
    "audit_targets": AUDIT_TARGETS,
    "stored_matches": MATCHES,
    "stored_player_stats": PLAYER_STATS,
    "stored_lineups": LINEUPS,
    "dump_matches": _dump_schema(MATCHES),
    "dump_player_stats": _dump_schema(PLAYER_STATS),
    "dump_lineups": _dump_schema(LINEUPS),
}
