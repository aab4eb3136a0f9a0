"""Column expressions for parsing, normalizing and formatting free-text profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, for comparing names and emails."""
    return F.lower(F.trim(text))


def format_address(
    number: Column,
    street: Column,
    city: Column,
    state: Column,
    country: Column,
    city_separator: str = "",
) -> Column:
    """Format the single-line address of a profile message: `{number} {street}{city}, {state}, {country}`.

    Consumers expect no separator between street and city, and the literal `None` for null components.
    """
    parts = [
        F.coalesce(part, F.lit("None"))
        for part in (number, street, city, state, country)
    ]
    return F.concat_ws(
        city_separator, F.concat_ws(" ", *parts[:2]), F.concat_ws(", ", *parts[2:])
    )


def extract_country(address: Column) -> Column:
    """Return the text after the last `, ` in an address, or `unknown` if there is none."""
    country = F.substring_index(address, ", ", -1)
    return F.when(address.contains(", ") & (country != ""), country).otherwise(UNKNOWN)


def extract_month(date_text: Column) -> Column:
    """Return `yyyy-MM` if the text starts with a valid `yyyy-MM-dd` date, otherwise `unknown`."""
    date_prefix = F.regexp_extract(
        date_text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    )
    return F.when(
        date_prefix.try_cast("date").isNotNull(), F.substring(date_text, 1, 7)
    ).otherwise(UNKNOWN)
