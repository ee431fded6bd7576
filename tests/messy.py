"""Generate small synthetic input tables with many data quality issues.

Values are sampled from small pools so that edge cases that are rare in real feeds are common here:
games with two IDs or spellings, clubs that play twice a day or against themselves, alias chains,
rows assigned to the wrong season, orphaned records, duplicates, ties and frequent nulls.
"""

import json
import random
from datetime import datetime, time, timedelta

from tests.support import NOON, day
from touchline.functions.payloads import EMBEDDING_SIZE
from touchline.schemas import LINEUP_COUNTS, MATCH_KEY, PLAYER_COUNTS, PLAYER_METRICS

LEAGUES = ["Liga Ñ", "Cup"]
SEASONS = ["2023", "2023", "2023", "2024", "2024", "23/24 é", "", "2023 play-offs"]
CLUBS = ["Alba", "Álba", "Alba FC", "Brea", "brea", "Coz", ""]
ALIASES = {"Álba": "Alba", "Alba FC": "Álba", "Brea": "Brea", "UD Coz": "Coz"}
NAMES = [
    "Ana Ruiz",
    "ana  ruíz",
    "A. Ruiz",
    "Ana Ruis",
    "Bo Vega",
    "Bo Vegas",
    "Cruz, Jr.",
    " ",
    "",
]
POSITIONS = [
    "Left Back",
    "Center Midfielder",
    "Forward",
    "Substitute",
    "substitute",
    "",
    None,
]
COUNTS = [
    "0",
    "1",
    "2.0",
    "90",
    " 4 ",
    "-1.9",
    ".5",
    "1e1",
    "3e10",
    "2f",
    "n/a",
    " ",
    "",
    None,
]
DOUBLES = [0.0, 0.25, 1.5, 0.30000001192092896, float("nan"), float("inf"), None]
DECIMALS = ["0", "0.2", "1.005", "2.125", "3.33333333333333333333", None]
HEADERS = [
    "Team,Player,Time,goals,xG",
    "name,player,team_name,min,Expected_Goals",
    "team,player_name,xG,xg,goals",
    "player,minutes,kp,xa,other",
]
PAYLOADS = [
    None,
    "",
    '{"league": "Cup"',
    "{'league': 'Cup'}",
    '{"league": "Cup"} trailing',
    '{"league": "old", "league": "Cup"}',
    '{"league": 7, "events": {"minute": 1}}',
    '[{"league": "Cup"}]',
    '{"events": [{"minute": 1, "minute": 2.0}, {"Minute": 3, "type": 4}, 5, null]}',
    json.dumps({"league": "Liga Ñ", "events": [{"minute": 9, "player": 'Bo "Ñ"'}] * 2}),
    '{"events": [{"minute": 3000000000, "type": "goal", "team": ""}, {"minute": "4"}]}',
]


class _DataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def scope(self):
        return {"league": self.choice(LEAGUES), "season": self.choice(SEASONS)}

    def delivered(self):
        return self.scope() | {
            "fetched_at": NOON + timedelta(hours=6 * self.randint(-80, -60))
        }

    def match_row(self):
        kickoff_times = [datetime.combine(day(n), time(23, 30)) for n in range(3)]
        return self.delivered() | {
            "game_id": self.maybe(range(24)),
            "date": self.maybe(kickoff_times),
            **{name: self.maybe(CLUBS) for name in ("home_team", "away_team")},
            **{name: self.maybe(range(3)) for name in ("home_goals", "away_goals")},
            **{name: self.choice(DOUBLES) for name in ("home_xg", "away_xg")},
        }

    def player_row(self):
        count_columns = (
            "time",
            "goals",
            "assists",
            "shots",
            "kp",
            "yellow_cards",
            "red_cards",
        )
        return self.delivered() | {
            "game_id": self.maybe([*range(14), 99]),
            "team_title": self.maybe(CLUBS),
            "player": self.maybe(NAMES),
            **{name: self.choice(COUNTS) for name in count_columns},
            **{
                name: self.choice(DOUBLES)
                for name in ("xg", "xa", "xgchain", "xgbuildup")
            },
        }

    def lineup_row(self):
        game_labels = [f"{day(n)} X-Y" for n in (-1, -1, 0, 1, 3, 3)]
        game_labels += [str(day(1)), "2023-8-12 X-Y", " 2023-08-12", "2023-02-30"]
        return self.delivered() | {
            "game": self.maybe(game_labels),
            "team": self.maybe([*CLUBS, "UD Coz", "Los Albos", "Breanos"]),
            "player": self.maybe([*NAMES, 'Say "Ho",\nplease\\']),
            "position": self.choice(POSITIONS),
            **{name: self.choice(COUNTS) for name in LINEUP_COUNTS},
        }

    def player_file(self):
        field_values = [
            "Alba",
            '"Cruz, Jr."',
            '"Bo ""B"" Vega"',
            " 7 ",
            "1.5",
            "1e999",
            "",
            '""',
        ]
        lines = [
            ",".join(self.choices(field_values, k=self.choice([5, 5, 5, 4, 6, 0])))
            for _ in range(4)
        ]
        body = self.choice(["\n", "\r\n"]).join([self.choice(HEADERS), *lines])
        return self.scope() | {
            "game_id": self.randrange(26),
            "body": self.maybe([body] * 9 + [""]),
        }

    def stored_match(self):
        return self.scope() | {
            "date": day(self.choice([0, 0, 1, 1, 2, 2, 25, 60, 400])),
            **{name: self.choice(CLUBS) for name in ("home_team", "away_team")},
            **{name: self.maybe(range(3)) for name in ("home_score", "away_score")},
            **{name: self.choice(DECIMALS) for name in ("home_xg", "away_xg")},
        }

    def child(self, matches):
        match_id, match = self.choice(list(enumerate(matches, 1))[::2])
        league_season = self.scope() if self.random() < 0.1 else match
        return {
            "league": league_season["league"],
            "season": league_season["season"],
            "match_id": self.maybe([match_id] * 9 + [len(matches) + 1]),
            "team": self.choice([match["home_team"], match["away_team"], "Alba"]),
            "player_name": self.choice(NAMES),
        }

    def stored_player(self, matches):
        counts = {name: self.maybe(range(3)) for name in PLAYER_COUNTS}
        metrics = {name: self.choice(DECIMALS) for name in PLAYER_METRICS}
        return (
            self.child(matches)
            | counts
            | metrics
            | {"minutes": self.maybe([0, 450, 451, 900])}
        )

    def stored_lineup(self, matches):
        return self.child(matches) | {
            "position": self.choice(POSITIONS),
            "is_starter": self.maybe([True, False]),
            **{name: self.maybe(range(3)) for name in LINEUP_COUNTS},
        }

    def elevens(self, matches):
        return [
            {
                "league": match["league"],
                "season": match["season"],
                "match_id": match_id,
                "team": ALIASES.get(match[team_column], match[team_column]),
                "player_name": f"Number {player_index}",
                "position": (
                    self.choice(POSITIONS[:3])
                    if player_index == 0
                    else POSITIONS[player_index % 3]
                ),
                "is_starter": True,
            }
            for match_id, match in list(enumerate(matches, 1))[1:40:2]
            for team_column in ("home_team", "away_team")
            for player_index in range(10)
        ]

    def snapshot(self, src_order):
        return {
            "src_order": src_order,
            "fixture_id": self.maybe(range(40)),
            "date": self.maybe([datetime(2025, 9, 28, 2, 30)]),
            "home_team": self.maybe(["Alba", "Alba", "𝒜" * 100, "A" * 101]),
            "home_score": self.maybe(range(3)),
            "status": self.maybe(["Live", "Finished", "Postponed", " " * 51]),
            "raw_json": self.choice(PAYLOADS),
            "updated_at": NOON + timedelta(hours=self.randrange(2)),
        }

    def article(self, src_order):
        partial_embedding = [0.5] * (EMBEDDING_SIZE - 1)
        invalid_embeddings = [
            [],
            partial_embedding,
            [*partial_embedding, None],
            [*partial_embedding, float("nan")],
            [float("-inf"), *partial_embedding],
        ]
        urls = [f"https://news.example/{letter}" for letter in "aAbcdefgh"]
        return {
            "src_order": src_order,
            "url": self.maybe([*urls, "u" * 255, "u" * 256]),
            "title": self.maybe(["Late winner", ""]),
            "published_date": self.maybe([datetime(2025, 9, 28, 2, 30)]),
            "date_omitted": self.random() < 0.3,
            "content_json": self.choice(PAYLOADS),
            "embedding": self.choice(
                [None, [*partial_embedding, 1.0], self.choice(invalid_embeddings)]
            ),
        }

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, enforcing only their key constraints."""
    generator = _DataGenerator(seed)
    candidate_matches = (generator.stored_match() for _ in range(240))
    matches = list(
        {
            tuple(row[name] for name in MATCH_KEY): row for row in candidate_matches
        }.values()
    )
    overrides = [
        {
            "league": league,
            "home_team": home,
            "away_team": away,
            "lineup_date": day(offset),
        }
        for league in LEAGUES
        for home, away, day_offsets in [
            ("Alba", "Brea", (0, 1, 1)),
            ("Coz", "Alba", (3,)),
        ]
        for offset in day_offsets
    ]
    unlinked_season = {"league": "Cup", "season": "1999", "match_id": None}
    return {
        "match_feed": generator.with_copies(
            [generator.match_row() for _ in range(500)]
        ),
        "player_feed": generator.with_copies(
            [generator.player_row() for _ in range(400)]
        ),
        "lineup_feed": generator.with_copies(
            [generator.lineup_row() for _ in range(900)]
        ),
        "player_files": [generator.player_file() for _ in range(150)],
        "stored_matches": [*matches, {"league": "Cup", "season": "one leg"}],
        "stored_player_stats": generator.with_copies(
            [generator.stored_player(matches) for _ in range(300)]
        ),
        "stored_lineups": generator.with_copies(
            [generator.stored_lineup(matches) for _ in range(200)]
            + [*generator.elevens(matches), unlinked_season]
        ),
        "fixture_feed": generator.with_copies(
            [generator.snapshot(src_order) for src_order in range(200)]
        ),
        "news_feed": generator.with_copies(
            [generator.article(src_order) for src_order in range(80)]
        ),
        "team_aliases": [
            {"spelling": alias, "canonical": name} for alias, name in ALIASES.items()
        ],
        "date_overrides": overrides,
        "audit_targets": [
            {
                "league": league,
                "season": season,
                "team": "Alba",
                "points": generator.randrange(30),
            }
            for league in LEAGUES
            for season in ("2023", "2024", "1990")
        ],
    }
