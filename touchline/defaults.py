"""Default La Liga rules, used when a rule table is missing from the input directory."""

from datetime import date

# (alias, canonical club name) pairs.
TEAM_ALIASES = [
    ("Deportivo Alavés", "Alaves"),
    ("Alavés", "Alaves"),
    ("UD Almería", "Almeria"),
    ("Almería", "Almeria"),
    ("Cádiz", "Cadiz"),
    ("Atlético de Madrid", "Atletico Madrid"),
    ("Atlético Madrid", "Atletico Madrid"),
    ("Athletic Club", "Athletic Club"),
    ("Girona FC", "Girona"),
    ("Granada CF", "Granada"),
]

# This game was suspended, and its lineups were recorded under several dates.
DATE_OVERRIDES = [
    ("ESP-La Liga", "Granada", "Athletic Club", "2023-12", date(2023, 12, 10)),
    ("ESP-La Liga", "Granada", "Athletic Club", "2023-12", date(2023, 12, 11)),
    ("ESP-La Liga", "Granada", "Athletic Club", "2023-12", date(2023, 12, 12)),
]

# Expected champion and points total.
AUDIT_TARGETS = [("ESP-La Liga", "2023", "Real Madrid", 95)]

RULE_TABLES = {
    "team_aliases": TEAM_ALIASES,
    "date_overrides": DATE_OVERRIDES,
    "audit_targets": AUDIT_TARGETS,
}
