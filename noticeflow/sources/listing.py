"""Bid ids from the portal's listing responses.

A listing payload is JSON with its rows under ``aaData``, or under ``data``
when ``aaData`` is missing or empty.  Each row names its bid under one of
several keys whose spelling changed over time.  Payloads are parsed once into
``VARIANT`` values, which keep JSON types (a string ``"0"`` is not a number
``0``) and exact key case; a payload that is not valid JSON yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys that may hold the bid id, in the order they are tried.
ID_KEYS = ["BidID", "bidID", "Id", "id"]


# JSON texts of values that are not truthy: null, '', false and numeric zero.
_FALSY_JSON = r'^(null|""|false|-?0+(\.0*)?([eE][+-]?\d+)?)$'
# A whole number written as a JSON number or as numeric text.
_WHOLE_JSON = r'^"?\s*([+-]?\d+)(\.0*)?\s*"?$'


def _truthy(j: Column) -> Column:
    """JSON truthiness of a value given as JSON text: not missing, null, '', 0 or false."""
    return j.isNotNull() & ~j.rlike(_FALSY_JSON)


def _whole_number(j: Column) -> Column:
    """The value as a bigint when it is a whole number (a JSON number, or text of digits), else NULL."""
    is_text = j.startswith('"')
    text_ok = is_text & j.rlike(r'^"\s*[+-]?\d+\s*"$')
    number_ok = ~is_text & j.rlike(r"^-?\d+(\.0*)?$")
    digits = F.regexp_extract(j, _WHOLE_JSON, 1)
    return F.when(text_ok | number_ok, digits.try_cast("long"))


def listing_ids(listing: DataFrame) -> DataFrame:
    """``(listing_id, pos, bid_id)`` for every listed row with a usable id, order and repeats kept.

    Each candidate id value is rendered once as JSON text, which keeps its
    type visible (``"0"`` is text, ``0`` a number) for the truthiness test.
    """
    v = F.try_parse_json(F.col("payload"))
    aa = F.try_variant_get(v, "$.aaData", "array<variant>")
    rows = F.when(F.size(F.coalesce(aa, F.array())) > 0, aa).otherwise(
        F.coalesce(F.try_variant_get(v, "$.data", "array<variant>"), F.array())
    )
    exploded = listing.select("listing_id", F.posexplode(rows).alias("pos", "row"))
    keyed = exploded.select(
        "listing_id",
        F.col("pos").cast("int").alias("pos"),
        *[F.to_json(F.try_variant_get(F.col("row"), f"$.{k}", "variant")).alias(f"_j{i}") for i, k in enumerate(ID_KEYS)],
    )
    chosen = F.lit(None).cast("string")
    for i in reversed(range(len(ID_KEYS))):
        chosen = F.when(_truthy(F.col(f"_j{i}")), F.col(f"_j{i}")).otherwise(chosen)
    with_id = keyed.select("listing_id", "pos", _whole_number(chosen).alias("bid_id"))
    return with_id.filter(F.col("bid_id").isNotNull())
