"""Query lookup by category and name. A query is a function that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_MODULES = {
    "Bronze": "plans.bronze.queries",
    "Silver": "plans.silver.queries",
    "Gold": "plans.gold.queries",
    "Dashboard": "plans.dashboard.queries",
    "End to end": "plans.full_run",
    "Data quality": "plans.quality.queries",
    "Maintenance": "plans.maintenance.queries",
    "Registry": "plans.registry.queries",
    "Fleet": "plans.fleet.queries",
    "Alerts": "plans.alerts.queries",
    "Sites": "plans.sites.queries",
    "Estimates": "plans.estimates.queries",
    "Models": "plans.models.queries",
    "Streams": "streaming.queries",
}
QUERY_CATEGORIES = tuple(_MODULES)


def queries(*categories: str) -> dict[str, Query]:
    """Return the queries in the given categories (all by default), keyed by name."""
    modules = [
        import_module(f"sensorlake.{_MODULES[category]}")
        for category in categories or QUERY_CATEGORIES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
