"""Standard reports and ad hoc SQL queries over a warehouse."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from touchline.bundles import Tables
from touchline.operators import leaderboards
from touchline.operators.stacking import union_with_tag
from touchline.operators.totals import table_counts
from touchline.runtime import in_parallel

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "table_counts": table_counts,
    "xg_underperformers": lambda tables: leaderboards.xg_underperformers(
        tables.player_stats
    ),
    "buildup_leaders": lambda tables: leaderboards.buildup_leaders(tables.player_stats),
    "fouls_per_game": lambda tables: leaderboards.foul_rates(tables.lineups),
}

# The metric by which each leaderboard is ranked.
RANKING_METRICS = {
    "xg_underperformers": "performance_vs_xg",
    "buildup_leaders": "total_buildup",
    "fouls_per_game": "avg_fouls_per_game",
}


class ReportError(RuntimeError):
    """Raised when reports fail. ``failures`` maps their names to errors; the rest were written."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"these reports failed: {', '.join(failures)}")
        self.failures = failures


def write_reports(tables: Tables, output_dir: str) -> dict[str, DataFrame]:
    """Write all ``REPORTS`` in full, each to a new Parquet directory, and return them by name.

    A failed report does not block the others. It raises ``ReportError`` instead of returning an
    empty result.
    """
    spark = tables.matches.sparkSession

    def write_report(name: str) -> DataFrame | Exception:
        try:
            report = REPORTS[name](tables)
            report.write.parquet(f"{output_dir}/{name}")
            return spark.read.schema(report.schema).parquet(f"{output_dir}/{name}")
        except Exception as error:
            log.error("report %s failed: %s", name, error)
            return error

    results = in_parallel(spark, *(partial(write_report, name) for name in REPORTS))
    reports = dict(zip(REPORTS, results, strict=True))
    failures = {
        name: result
        for name, result in reports.items()
        if isinstance(result, Exception)
    }
    if failures:
        raise ReportError(failures) from next(iter(failures.values()))
    return reports


def preview_leaderboards(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the top rows of each leaderboard into one DataFrame."""
    previews = {
        name: leaderboards.preview(reports[name], metric)
        for name, metric in RANKING_METRICS.items()
    }
    columns = [
        "league",
        "report",
        "place",
        "team",
        "player_name",
        "value",
        "total_rows",
    ]
    return union_with_tag(previews, "report").select(columns)


def run_sql(
    tables: Tables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL over the views ``matches``, ``player_stats`` and ``lineups``.

    Parameters use ``:name`` markers and are bound as values, never interpolated into the SQL.
    """
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(name)
    return tables.matches.sparkSession.sql(statement, args=dict(parameters or {}))
