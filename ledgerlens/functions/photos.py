"""Main photo link of a marketplace listing, from its JSON ``photos`` text.

The text is parsed with Spark's Variant type (``try_parse_json``) so no Python
runs per row. Only element 0 of the array is read. If it is an object with a
``big`` key, that value is the link (a null or empty value gives ``''`` with no
fallback); otherwise its ``url`` value; otherwise ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import as_column

# Shown next to a photo link in the published reports: a spreadsheet formula
# that displays the image whose link is in the cell to its left.
IMAGE_FORMULA = '=IMAGE(INDIRECT("RC[-1]"; FALSE))'


def _parsed(photos: Column) -> Column:
    """The cell as a Variant if the whole text is one JSON array; a repeated key makes it invalid."""
    # try_parse_json stops after the first value. Text after it can fit into an
    # array or into an object around the cell, but never into both.
    whole = (
        F.try_parse_json(F.concat(F.lit("["), photos, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"photos":'), photos, F.lit("}"))).isNotNull()
    )
    return F.when(photos.rlike(r"^[ \t\n\r]*\[") & whole, F.try_parse_json(photos))


def _first_element(photos: Column) -> Column:
    return F.try_variant_get(_parsed(photos), "$[0]", "map<string,variant>")


def _value_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def first_photo_url(photos: Column | str) -> Column:
    """The listing's main photo link, never NULL; ``''`` for anything unusable."""
    e = _first_element(as_column(photos))
    link = (
        F.when(F.map_contains_key(e, "big"), _value_text(e["big"]))
        .when(F.map_contains_key(e, "url"), _value_text(e["url"]))
    )
    return F.coalesce(link, F.lit(""))


def photo_form(photos: Column | str) -> Column:
    """Classify the photos text.

    ``big`` (element 0 has a non-empty ``big``), ``url`` (no ``big`` but a
    ``url``), ``blank_big`` (``big`` present but null or empty), ``no_link``
    (a valid array whose element 0 has neither key, is not an object, or which
    is empty), ``missing`` (NULL or ``''``), ``invalid`` (anything else).
    """
    p = as_column(photos)
    parsed = _parsed(p)
    e = _first_element(p)
    big = _value_text(e["big"])
    return (
        F.when(p.isNull() | (p == ""), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(F.coalesce(F.map_contains_key(e, "big"), F.lit(False)),
              F.when(F.coalesce(big, F.lit("")) != "", F.lit("big")).otherwise(F.lit("blank_big")))
        .when(F.coalesce(F.map_contains_key(e, "url"), F.lit(False)), F.lit("url"))
        .otherwise(F.lit("no_link"))
    )
