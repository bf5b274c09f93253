"""Independent DuckDB reference queries for verifying the corpus queries on small datasets."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


ARCHIVED_PAGES_SQL = _read_sql("archived_pages")
BEST_INNER_PRODUCTS_SQL = _read_sql("best_inner_products")
NEAR_DUPLICATE_GROUPS_SQL = _read_sql("near_duplicate_groups")
QUALITY_RESULTS_SQL = _read_sql("quality_verdicts")
