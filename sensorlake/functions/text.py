"""Text normalisation helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalise(text: Column | str) -> Column:
    """Trim and lowercase text so that categorical values can be compared."""
    return lower(strip(text))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters, including after a hyphen, apostrophe or digit."""
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = transform(
        runs, lambda run: when(run.rlike(r"^\p{L}"), initcap(run)).otherwise(run)
    )
    return array_join(capitalised, "")


def category(
    text: Column | str, allowed: Sequence[str], otherwise: str | None = None
) -> Column:
    """Return the normalised value, or ``otherwise`` if it is null or not in ``allowed``."""
    value = normalise(text)
    return when(value.isin(*allowed), value).otherwise(otherwise)
