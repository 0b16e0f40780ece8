"""String helpers for name normalisation, pattern matching and number parsing."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    unix_micros,
    when,
)

METRES_PER_FOOT = 0.3048
_MICROS_PER_DAY = 86_400_000_000

_POPULATION_PATTERN = r"\A(?:[0-9]+|[0-9]{1,3}(?:[, ][0-9]{3})+)\z"
_LENGTH_PATTERN = r"\A(-?[0-9]+(?:[.,][0-9]+)?)(?: ?([mM]|[fF][tT]))?\z"


def area_to_dataset(area: Column | str) -> Column:
    """Convert an area path to its dataset name by replacing ``/`` and ``-`` with ``_``."""
    return translate(area, "/-", "__")


def split_list(items) -> list[str]:
    """Return the distinct, non-empty entries of a comma-separated string or a sequence, preserving order."""
    entries = (
        [entry.strip() for entry in items.split(",")]
        if isinstance(items, str)
        else items
    )
    return list(dict.fromkeys(filter(None, entries)))


def dataset_names(areas) -> list[str]:
    """Normalise area paths or dataset names (a comma-separated string or a sequence) to distinct dataset names."""
    return list(dict.fromkeys(re.sub("[/-]", "_", area) for area in split_list(areas)))


def slugify(name: Column | str) -> Column:
    """Build a filename slug: lowercase, replace ``&`` with ``and``, strip ASCII punctuation and hyphenate spaces."""
    normalised = replace(lower(name), lit("&"), lit("and"))
    return translate(regexp_replace(normalised, r"\p{Punct}", ""), " ", "-")


def normalise_like_pattern(pattern: str) -> str:
    """Convert a LIKE pattern in which a backslash may escape any character to the stricter form Spark accepts."""

    def normalise_escape(match: re.Match) -> str:
        character = match[1] or "\\"
        return "\\" + character if character in "%_\\" else character

    return re.sub(r"\\(.?)", normalise_escape, pattern, flags=re.DOTALL)


def matches_ilike(text: Column, pattern: str) -> Column:
    """Match the entire string case-insensitively. ``%`` matches zero or more characters and ``_`` exactly one."""
    return text.ilike(normalise_like_pattern(pattern))


def sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, using Unicode escapes for special characters."""
    return (
        "'"
        + re.sub(r"[^A-Za-z0-9 _%:]", lambda match: f"\\U{ord(match[0]):08X}", text)
        + "'"
    )


def is_in(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate like ``Column.isin``, but in a single call regardless of the number of values."""
    values_sql = ", ".join(map(sql_string, values))
    return expr(f"{column} IN ({values_sql})") if values_sql else lit(False)


def folded(text: Column | str) -> Column:
    """Trim and lowercase text to normalise tag values for comparison."""
    return lower(trim(text))


def parse_population(text: Column) -> Column:
    """Parse digits with optional comma or space thousands separators as a number. Returns null if invalid."""
    text = trim(text)
    return when(
        text.rlike(_POPULATION_PATTERN), translate(text, ", ", "").try_cast("double")
    )


def parse_metres(text: Column) -> Column:
    """Parse a decimal length with an optional ``m`` or ``ft`` unit into metres. Returns null if invalid."""
    text = trim(text)
    amount = translate(regexp_extract(text, _LENGTH_PATTERN, 1), ",", ".").try_cast(
        "double"
    )
    return when(
        length(regexp_extract(text, _LENGTH_PATTERN, 2)) == 2, amount * METRES_PER_FOOT
    ).otherwise(amount)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )
