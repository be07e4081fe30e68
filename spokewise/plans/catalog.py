"""Registry of built-in jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokewise.plans import (
    feeds,
    fleet,
    history,
    models,
    places,
    prices,
    searches,
    staging,
    streams,
    trips,
    usage,
)

Job = Callable[..., DataFrame]

_MODULES = (
    feeds,
    staging,
    searches,
    usage,
    prices,
    history,
    fleet,
    trips,
    places,
    streams,
    models,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if getattr(member, "__module__", None) == module.__name__
    and not name.startswith("_")
}
