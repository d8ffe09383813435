"""URLs found anywhere in the bid payloads.

The payload schema is declared, so the walk over "every field at any depth"
is generated from the schema once on the driver: each string field becomes a
``(field_name, value)`` pair and each array of records a ``transform`` over its
elements.  The whole walk is one native expression per row; no payload is
re-parsed and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from noticeflow.functions import origin
from noticeflow.jobs.common import table

PAIR_TYPE = "array<struct<field_name:string,value:string>>"


def _empty_pairs() -> Column:
    return F.array().cast(PAIR_TYPE)


def string_fields(schema: StructType, record: Column | None = None) -> Column:
    """All ``(field_name, value)`` pairs of string fields of a record, at any depth.

    Strings directly inside arrays have no field name and are not included.
    """
    parts: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name) if record is None else record[f.name]
        dt = f.dataType
        if isinstance(dt, StringType):
            parts.append(F.array(F.struct(F.lit(f.name).alias("field_name"), c.alias("value"))))
        elif isinstance(dt, StructType):
            parts.append(F.when(c.isNull(), _empty_pairs()).otherwise(string_fields(dt, c)))
        elif isinstance(dt, ArrayType) and isinstance(dt.elementType, StructType):
            inner = dt.elementType
            nested = F.flatten(
                F.transform(
                    F.coalesce(c, F.array().cast(ArrayType(inner))),
                    lambda e: F.when(e.isNull(), _empty_pairs()).otherwise(string_fields(inner, e)),
                )
            )
            parts.append(nested)
    if not parts:
        return _empty_pairs()
    return F.concat(*parts).cast(PAIR_TYPE)


def payload_urls(raw_bids: DataFrame) -> DataFrame:
    """``BidID, fetched_at, field_name, url, origin`` for every HTTP(S) string value of every payload."""
    pairs = string_fields(raw_bids.schema)
    urls = F.filter(pairs, lambda p: p["value"].startswith("http://") | p["value"].startswith("https://"))
    exploded = raw_bids.select("BidID", "fetched_at", F.explode(urls).alias("p"))
    return exploded.select(
        "BidID",
        "fetched_at",
        F.col("p.field_name").alias("field_name"),
        F.col("p.value").alias("url"),
        origin(F.col("p.value")).alias("origin"),
    )


def json_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every HTTP(S) URL value of every bid payload, with its field name and origin."""
    return payload_urls(table(spark, data_dir, "portal_bids"))
