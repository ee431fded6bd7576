"""Handle operator requests to reset a warehouse and load seasons into it."""

import logging
from typing import NamedTuple

from touchline.bundles import Feeds, Rules, Seasons
from touchline.warehouse.loading import Mode, load_seasons
from touchline.warehouse.store import Warehouse

log = logging.getLogger(__name__)

CONFIRMATIONS = ("y", "Y")


class LoadRequest(NamedTuple):
    """A reset flag, the confirmation prompt's answer, and the seasons to load (None for all)."""

    reset: bool = False
    answer: str | None = None
    seasons: Seasons = ()


def handle_request(
    warehouse: Warehouse,
    feeds: Feeds,
    rules: Rules,
    request: LoadRequest,
    mode: Mode = Mode.RESUME,
    strict: bool = False,
) -> bool:
    """Execute a request, and return whether the warehouse was reset.

    A reset clears every season, not just the requested ones, and requires confirmation. If it is
    not confirmed, the reset is cancelled but the seasons are still loaded.
    """
    should_reset = request.reset and request.answer in CONFIRMATIONS
    if request.reset and not should_reset:
        log.warning(
            "the reset of %s is cancelled, as it was not confirmed", warehouse.root
        )
    if request.seasons is None or request.seasons:
        options = {"reset": should_reset, "mode": mode, "strict": strict}
        load_seasons(warehouse, feeds, rules, request.seasons, **options)
    elif should_reset:
        warehouse.reset(confirm=True)
    return should_reset
