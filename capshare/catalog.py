"""Registry of the jobs that can be run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from capshare.plans import (
    caps,
    feed_checks,
    identity,
    listing_checks,
    listings,
    modelling,
    panel,
    panel_upkeep,
    panel_variants,
    player_panel,
    profiling,
    salaries,
    selection,
    stints,
    study,
    trends,
    updates,
)
from capshare.streaming import feeds, scoring
from capshare.streaming import listings as listing_streams

MODULES = (
    panel,
    study,
    panel_variants,
    player_panel,
    panel_upkeep,
    stints,
    updates,
    feed_checks,
    listings,
    salaries,
    listing_checks,
    caps,
    identity,
    profiling,
    trends,
    modelling,
    selection,
    feeds,
    listing_streams,
    scoring,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` functions in `MODULES`, excluding `load_` helpers."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
