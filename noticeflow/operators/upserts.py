"""The upsert policies of the loaders and of the promotion to production.

Each function returns the new table state (and, where a loader reports them,
the rejected rows).  All are thin policies over ``merge.merge``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.operators.merge import (
    ACTION,
    COALESCE,
    COALESCE_NONBLANK,
    OVERWRITE,
    merge,
    merge_parts,
    require_unique,
)
from noticeflow.operators.ordering import number_rows
from noticeflow.operators.uniqueness import insert_if_absent
from noticeflow.runtime import cut_lineage

# Notice columns a reload overwrites on a match (NULL included).
NOTICE_RELOAD_COLUMNS = [
    "title", "notice_type", "agency", "description_text", "contact_name", "contact_email",
    "contact_phone", "rfx_status", "bid_status", "notice_id", "source_bid_id", "smart_number",
    "rfx_number",
]

# Production notice columns that a promotion never changes on a match.
PRESERVED_NOTICE_COLUMNS = [
    "created_on", "created_by_id", "is_vector", "vector_model", "vector_updated_at",
    "files_processed", "vectors_processed", "storing_file_error", "storing_vectors_error",
    "classification", "reasoning", "classification_calculated", "relevant_company", "change_log",
]

# Document columns that a promotion takes from staging unless NULL.
PROMOTED_DOC_COALESCE = [
    "blob_url", "file_size_bytes", "mime_type", "source_url", "source_file_url", "document_type",
]
# Staging-only document columns that are never copied to production.
STAGING_ONLY_DOC_COLUMNS = ["attachment_id", "attachment_description"]

# Document columns the path-keyed loader overwrites on a match.
DOC_BY_PATH_COLUMNS = [
    "blob_url", "file_name", "file_size_bytes", "mime_type", "source_file_url",
    "attachment_description", "global_notice_id", "attachment_id", "document_type",
]
# Document columns the attachment-keyed loader overwrites on a match.
DOC_BY_ATTACHMENT_COLUMNS = [
    "blob_url", "file_path", "file_name", "source_name", "state_code", "mime_type",
    "file_size_bytes", "document_type",
]
# The document table's unique keys, checked in this order on insert.
DOC_UNIQUE_KEYS = [["global_notice_id", "file_name"], ["notice_id", "attachment_id"]]

# Notice columns the URL-keyed loader overwrites on a match.
NOTICE_BY_URL_COLUMNS = [
    "source_bid_id", "smart_number", "rfx_number", "rfx_status", "rfx_type",
    "major_procurement_category", "sub_procurement_category", "advertised_datetime",
    "submission_datetime", "opening_datetime", "pdf_url",
]

# Folder-entry columns the null-safe loader overwrites on a match.
FOLDER_URL_COLUMNS = ["detail_page_url", "scraped_from_website", "blob_folder_url"]


def _ts(now: datetime) -> Column:
    return F.lit(now).cast("timestamp")


def upsert_notices(target: DataFrame, batch: DataFrame, now: datetime) -> DataFrame:
    """Insert new notice keys; on a match overwrite the reload columns and stamp ``modified_on``.

    New rows take the batch row, NULL for the table's other columns, and
    ``created_on = modified_on = now``.
    """
    return merge(
        target,
        batch,
        ["global_notice_id"],
        policies={c: OVERWRITE for c in NOTICE_RELOAD_COLUMNS},
        stamps={"modified_on": _ts(now)},
        insert_values={"created_on": _ts(now), "modified_on": _ts(now)},
    )


def shared_notice_columns(staging: DataFrame, prod: DataFrame) -> list[str]:
    """Columns both notice tables have, in production order, without ``id``."""
    return [c for c in prod.columns if c in staging.columns and c != "id"]


def promote_notices(
    staging: DataFrame,
    prod: DataFrame,
    source: str | None,
    now: datetime,
    number_inserts: bool = True,
    with_action: bool = False,
    blank_is_null: bool = False,
    with_changes: bool = False,
) -> DataFrame:
    """Merge staged notices of ``source`` (all when None) into production.

    Shared columns take the staged value unless it is NULL (``''`` is a
    value); the fourteen preserved columns keep production's; ``modified_on``
    becomes ``now``.  Inserted rows keep their staged timestamps and get ids
    above the current maximum, numbered in key order.  Duplicate staged keys
    raise ``DuplicateKeyError``.  With ``blank_is_null`` a staged ``''`` does
    not replace production's value either (a failed upload cannot blank a
    good URL).  ``with_changes`` adds ``merge_changes``, NULL for inserted rows.
    """
    batch = staging if source is None else staging.filter(F.col("source_name") == source)
    shared = shared_notice_columns(staging, prod)
    batch = batch.select(*shared)
    require_unique(batch, ["global_notice_id"], "staged notices")
    fill = COALESCE_NONBLANK if blank_is_null else COALESCE
    policies = {
        c: fill
        for c in shared
        if c not in PRESERVED_NOTICE_COLUMNS and c not in ("global_notice_id", "modified_on")
    }
    kept, inserted = merge_parts(
        prod,
        batch,
        ["global_notice_id"],
        policies=policies,
        stamps={"modified_on": _ts(now)},
        with_action=with_action,
        with_changes=with_changes,
    )
    if number_inserts:
        inserted = _number_inserted(inserted, prod, "id", ["global_notice_id"])
    return kept.unionByName(inserted, allowMissingColumns=True)


def _number_inserted(inserted: DataFrame, prod: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Give inserted rows ids above the table's current maximum (an empty table counts as 0).

    Rows of a table without the id column are returned as they are.
    """
    if id_col not in prod.columns:
        return inserted
    max_id = prod.agg(F.max(id_col)).collect()[0][0] or 0
    return number_rows(inserted.drop(id_col), list(order), start=max_id + 1, name=id_col).select(*inserted.columns)


def promote_docs(
    staging: DataFrame,
    prod: DataFrame,
    source: str | None,
    now: datetime,
    with_action: bool = False,
    blank_is_null: bool = False,
) -> DataFrame:
    """Merge staged documents into production on ``(global_notice_id, file_name)``.

    On a match ``notice_id`` is overwritten, six columns take the staged
    value unless NULL and ``updated_at`` becomes ``now``; everything else,
    ``file_path`` and extracted text included, stays.  New rows take the
    shared columns and ids above the current maximum, in key order; staged ids
    and the two attachment columns are never copied.  With ``blank_is_null`` a
    staged ``''`` keeps production's value too.
    """
    batch = staging if source is None else staging.filter(F.col("source_name") == source)
    own = {*STAGING_ONLY_DOC_COLUMNS, "id"}
    shared = [c for c in prod.columns if c in staging.columns and c not in own]
    batch = batch.select(*shared)
    require_unique(batch, ["global_notice_id", "file_name"], "staged documents")
    fill = COALESCE_NONBLANK if blank_is_null else COALESCE
    policies = {"notice_id": OVERWRITE, **{c: fill for c in PROMOTED_DOC_COALESCE}}
    keys = ["global_notice_id", "file_name"]
    kept, inserted = merge_parts(prod, batch, keys, policies=policies, stamps={"updated_at": _ts(now)}, with_action=with_action)
    return kept.unionByName(_number_inserted(inserted, prod, "id", keys))


def number_missing_ids(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give rows without an ``id`` new ones above the current maximum, in the given order."""
    top = rows.agg(F.max("id")).first()[0] or 0
    numbered = number_rows(rows.filter(F.col("id").isNull()).drop("id"), list(order), start=top + 1, name="id")
    return rows.filter(F.col("id").isNotNull()).unionByName(numbered.select(*rows.columns))


def upsert_docs(
    target: DataFrame,
    batch: DataFrame,
    match_keys: Sequence[str],
    overwrite: Sequence[str],
    now: datetime,
    order_col: str = "batch_order",
    unique_keys: Sequence[Sequence[str]] = DOC_UNIQUE_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Upsert document rows: update every table row matching ``match_keys``, insert the rest.

    Among batch rows sharing a match key the last in ``order_col`` wins.  A
    batch row without a match is inserted only if it breaks none of
    ``unique_keys`` against the table or an earlier inserted batch row;
    rejected rows come back separately with the key they broke.
    """
    from noticeflow.operators.merge import last_per_key

    mk = list(match_keys)
    # The batch feeds the match split, the update and the inserts: materialise it once.
    batch = cut_lineage(batch)
    matched_cond = None
    for k in mk:
        c = F.col(f"b.{k}") == F.col(f"t.{k}")
        matched_cond = c if matched_cond is None else matched_cond & c
    tkeys = target.select(*mk).distinct()
    has_match = batch.alias("b").join(tkeys.alias("t"), matched_cond, "left_semi")
    no_match = batch.alias("b").join(tkeys.alias("t"), matched_cond, "left_anti")

    updates = last_per_key(has_match, mk, [order_col])
    updated = cut_lineage(
        merge(
            target,
            updates.drop(order_col),
            mk,
            policies={c: OVERWRITE for c in overwrite},
            stamps={"updated_at": _ts(now)},
        )
    )
    decided = insert_if_absent(updated, no_match, unique_keys, order_col)
    accepted = decided.filter("accepted").drop("accepted", "broken_key", order_col)
    rejected = decided.filter(~F.col("accepted")).drop("accepted")
    table = updated.unionByName(accepted.select(*[c for c in updated.columns if c in accepted.columns]), allowMissingColumns=True)
    return table, rejected


def upsert_attachment_docs(target: DataFrame, batch: DataFrame, now: datetime) -> DataFrame:
    """Upsert attachment document rows keyed on ``(notice_id, attachment_id)``.

    Matches get the batch URL as ``blob_url`` and its file name as
    ``attachment_description``; the type is replaced unless the new one is
    NULL.  New keys are inserted with ``created_at = updated_at = now``.
    ``batch`` has ``notice_id, attachment_id, source_url, file_name,
    document_type`` and must be unique on the key.
    """
    rows = batch.select(
        "notice_id",
        "attachment_id",
        F.col("source_url").alias("blob_url"),
        F.col("file_name").alias("attachment_description"),
        "document_type",
    )
    return merge(
        target,
        rows,
        ["notice_id", "attachment_id"],
        policies={"blob_url": OVERWRITE, "attachment_description": OVERWRITE, "document_type": COALESCE},
        stamps={"updated_at": _ts(now)},
        insert_values={"created_at": _ts(now), "updated_at": _ts(now)},
    )


def upsert_notices_by_url(target: DataFrame, batch: DataFrame, now: datetime) -> DataFrame:
    """Upsert notice rows keyed on ``source_url``; returns the new table with ``merge_action``.

    Matches keep their ids and take the overwrite columns, NULL included;
    ``batch`` must carry ``notice_id`` and ``global_notice_id`` for inserts.
    A NULL ``source_url`` in the batch is an error.
    """
    checked = batch.withColumn(
        "source_url",
        F.when(F.col("source_url").isNull(), F.raise_error(F.lit("bid without source_url"))).otherwise(
            F.col("source_url")
        ),
    )
    return merge(
        target,
        checked,
        ["source_url"],
        policies={c: OVERWRITE for c in NOTICE_BY_URL_COLUMNS},
        stamps={"modified_on": _ts(now)},
        insert_values={"created_on": _ts(now), "modified_on": _ts(now)},
        with_action=True,
    )


def upsert_null_safe_folders(
    target: DataFrame, batch: DataFrame, now: datetime, id_col: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Upsert folder entries keyed on ``(rfp_number, bid_id)``, two NULL bid ids counting as equal.

    Matches take the three URL columns and ``updated_at = now`` and keep
    their id; new entries get ids above the current maximum, in order of
    ``(rfp_number, bid_id NULL last)``.  ``batch`` must be unique on the key.
    Returns the new table and one row per batch row: ``rfp_number, bid_id,
    id, inserted`` (the smallest id when several table rows match).
    """
    keys = ["rfp_number", "bid_id"]
    merged = merge(
        target,
        batch,
        keys,
        policies={c: OVERWRITE for c in FOLDER_URL_COLUMNS},
        stamps={"updated_at": _ts(now)},
        null_safe=True,
        with_action=True,
    )
    max_id = target.agg(F.max(id_col)).collect()[0][0] or 0
    inserted = merged.filter(F.col(ACTION) == "insert")
    numbered = number_rows(
        inserted.drop(id_col),
        [F.col("rfp_number").asc(), F.col("bid_id").asc_nulls_last()],
        start=max_id + 1,
        name=id_col,
    )
    table = cut_lineage(merged.filter(F.col(ACTION) != "insert").unionByName(numbered.select(*merged.columns)))
    touched = table.filter(F.col(ACTION) != "keep").groupBy(*keys).agg(
        F.min(id_col).alias(id_col), F.max(F.col(ACTION) == "insert").alias("inserted")
    )
    b = batch.select(*keys)
    cond = (b["rfp_number"].eqNullSafe(touched["rfp_number"])) & (b["bid_id"].eqNullSafe(touched["bid_id"]))
    result = b.join(touched, cond, "left").select(b["rfp_number"], b["bid_id"], touched[id_col], touched["inserted"])
    return table.drop(ACTION), result
