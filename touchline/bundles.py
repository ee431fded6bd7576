"""Containers for related DataFrames that are passed between jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Season labels, matched exactly. None selects all seasons.
Seasons = Sequence[str] | None


def of_seasons(df: DataFrame, seasons: Seasons) -> DataFrame:
    """Filter to rows whose ``season`` is in ``seasons``, or keep all rows if it is None."""
    if isinstance(seasons, str):
        raise TypeError(f"seasons must be a list of labels, such as [{seasons!r}]")
    return df if seasons is None else df.filter(F.col("season").isin(list(seasons)))


class Feeds(NamedTuple):
    """Raw provider feeds. ``src_order`` is a row's unique position in its feed."""

    match_feed: DataFrame
    player_feed: DataFrame | None = None
    lineup_feed: DataFrame | None = None

    def delivered(self) -> dict[str, DataFrame]:
        """Return the feeds that are not None, keyed by name."""
        return {name: df for name, df in self._asdict().items() if df is not None}

    def of_seasons(self, seasons: Seasons) -> "Feeds":
        """Return the feeds filtered to the given seasons."""
        return Feeds(
            **{name: of_seasons(df, seasons) for name, df in self.delivered().items()}
        )


class Rules(NamedTuple):
    """Manually maintained reference tables that reconcile the two providers."""

    aliases: DataFrame
    overrides: DataFrame


class Tables(NamedTuple):
    """The warehouse tables: ``matches`` and its two child tables."""

    matches: DataFrame
    player_stats: DataFrame
    lineups: DataFrame

    def children(self) -> dict[str, DataFrame]:
        """Return the tables that reference ``matches``, keyed by name."""
        return {"player_stats": self.player_stats, "lineups": self.lineups}
