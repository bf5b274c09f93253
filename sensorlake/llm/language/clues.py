"""Extract language signals from pages and documents: ``text``, ``host`` and ``declared``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+)$"
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?>[^<>]*?content-language)[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*>)"
)


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract language signals from rows with ``page_id``, ``url`` and ``html``.

    Non-content elements such as navigation and scripts are excluded from ``text``.
    """
    return pages.select(
        "page_id",
        regexp_replace(
            regexp_replace("html", _NON_CONTENT_PATTERN, " "), r"&#?\w+;", " "
        ).alias("text"),
        _extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        lower(
            coalesce(
                *(
                    _extract_or_null("html", pattern)
                    for pattern in _DECLARED_LANGUAGE_PATTERNS
                )
            )
        ).alias("declared"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Extract language signals from rows with ``doc_id``, ``text`` and ``source`` (as the host)."""
    declared = lit(None).cast("string").alias("declared")
    return docs.select("doc_id", "text", lower("source").alias("host"), declared)


def extract_host_levels(host: str) -> dict[str, Column]:
    """Return the ``suffix``, ``domain`` and ``host``. Hosts without a dot have an empty suffix."""
    return {
        "suffix": regexp_extract(host, r"\.([^.]+)$", 1),
        "domain": coalesce(_extract_or_null(host, _DOMAIN_PATTERN), host),
        "host": col(host),
    }
