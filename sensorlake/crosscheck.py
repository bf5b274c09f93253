"""Independent DuckDB reference queries for verifying job results on small datasets.

Each query is in the ``sql`` directory next to its job and is written for clarity, not for scale. It
may use the shared CTEs below, which expect each raw table to be a view of the same name.
"""

from importlib.resources import files

_SOURCES = {
    "raw": ("plans.silver", "raw_inputs"),
    "delivery": ("plans.bronze", "delivered_inputs"),
    "relay": ("plans.silver", "relayed_inputs"),
}


def _text(package: str, name: str) -> str:
    return (files(f"sensorlake.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def with_shared_ctes(query: str, *, source: str = "raw") -> str:
    """Prefix ``query`` with the CTEs that parse, clean and aggregate the raw tables.

    ``source`` selects the input: the typed ``raw`` tables, CSV ``delivery`` or ``relay`` feed.
    """
    cte_files = [
        ("plans.bronze", "parsing_steps"),
        _SOURCES[source],
        ("plans.silver", "cleaning_steps"),
        ("plans.gold", "view_steps"),
        ("plans.dashboard", "dataset_steps"),
    ]
    shared_ctes = ",\n".join(_text(*cte_file) for cte_file in cte_files)
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query})"


def build_query_sql(package: str, name: str, *, source: str = "raw") -> str:
    """Build a complete query, e.g. ``build_query_sql("plans.gold", "site_daily_kpis")``."""
    return with_shared_ctes(_text(package, name), source=source)
