"""Schema-generic upserts of a batch into a table, under per-column policies.

A merge returns the new table state as a DataFrame; writing it is the
caller's job (to a new path, never over the one being read).

The table is usually large and the batch small, so the merge is three joins
instead of one full outer join (which must shuffle the whole table and can
never broadcast): matched rows (table inner join batch), untouched rows
(table anti join batch keys) and inserted rows (batch anti join the matched
keys).  Each join has the batch, or keys derived from it, on its build side,
so adaptive execution broadcasts it when it is small and the table is only
scanned; a large batch falls back to sort-merge joins.  Presence markers on
both sides mean a NULL key value never counts as absent, and one ``select``
then picks each output column by its policy.

Policies per column, on a matched key:

* ``overwrite`` - the batch value, NULL included;
* ``coalesce``  - the batch value unless it is NULL, else the table's;
* ``coalesce_nonblank`` - as ``coalesce``, with ``''`` treated like NULL;
* ``keep``      - the table's value (the default for unlisted columns);
* ``stamp``     - a given expression, such as the run's ``now``.

Unmatched batch rows are inserted with the batch's values for the columns it
has and NULL for the rest, unless ``insert_values`` overrides a column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

OVERWRITE = "overwrite"
COALESCE = "coalesce"
COALESCE_NONBLANK = "coalesce_nonblank"
KEEP = "keep"

ACTION = "merge_action"  # insert | update | keep
CHANGES = "merge_changes"  # what the merge changed in a matched row
CHANGE_TYPE = "array<struct<column_name:string,old_value:string,new_value:string>>"


class DuplicateKeyError(ValueError):
    """The batch holds a key more than once where the merge requires it unique."""


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Fail when a non-NULL key occurs more than once (one aggregation job)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    dup = df.filter(cond).groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate key in {what}: {dup[0].asDict()}")


def value_text(value: Column, data_type: DataType) -> Column:
    """A value as text: timestamps with all six decimals, anything else as a cast gives it; NULL stays NULL."""
    if isinstance(data_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def merge_parts(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    policies: Mapping[str, str] | None = None,
    stamps: Mapping[str, Column] | None = None,
    insert_values: Mapping[str, Column] | None = None,
    null_safe: bool = False,
    with_action: bool = False,
    with_changes: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``target``: the table's rows after the merge, and the rows to insert.

    ``keys`` must be unique in ``batch`` (callers deduplicate first or call
    ``require_unique``).  Batch columns that the table lacks are ignored.
    With ``null_safe`` two NULL key values match each other.  With
    ``with_changes`` the first part lists in ``merge_changes`` the columns
    with a policy whose value the merge changes, as text.
    """
    policies = dict(policies or {})
    stamps = dict(stamps or {})
    insert_values = dict(insert_values or {})
    shared = [c for c in batch.columns if c in target.columns]

    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_t_in"))
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in shared], F.lit(True).alias("_b_in"))
    cond = None
    for k in keys:
        tk, bk = F.col(f"_t_{k}"), F.col(f"_b_{k}")
        eq = tk.eqNullSafe(bk) if null_safe else tk == bk
        cond = eq if cond is None else cond & eq
    matched = F.col("_b_in").isNotNull()

    kept, inserted, changes = [], [], []
    for field in target.schema.fields:
        c = field.name
        tv = F.col(f"_t_{c}")
        bv = F.col(f"_b_{c}") if c in shared else F.lit(None).cast(field.dataType)
        policy = policies.get(c, KEEP) if c in shared and c not in keys else KEEP
        if c in stamps and c not in keys:
            value = F.when(matched, stamps[c]).otherwise(tv)
        elif policy == OVERWRITE:
            value = F.when(matched, bv).otherwise(tv)
        elif policy == COALESCE:
            value = F.coalesce(bv, tv)
        elif policy == COALESCE_NONBLANK:
            value = F.when(bv.isNull() | F.coalesce(bv.cast("string") == "", F.lit(False)), tv).otherwise(bv)
        else:
            value = tv
        kept.append(value.cast(field.dataType).alias(c))
        inserted.append((bv if c in keys else insert_values.get(c, bv)).cast(field.dataType).alias(c))
        if policy != KEEP and c not in stamps:
            texts = [value_text(v.cast(field.dataType), field.dataType) for v in (tv, value)]
            changes.append(F.struct(F.lit(c).alias("column_name"), texts[0].alias("old_value"), texts[1].alias("new_value")))
    if with_action:
        kept.append(F.when(matched, F.lit("update")).otherwise(F.lit("keep")).alias(ACTION))
        inserted.append(F.lit("insert").alias(ACTION))
    if with_changes:
        listed = F.filter(F.array(*changes), lambda v: ~v["old_value"].eqNullSafe(v["new_value"])) if changes else F.array()
        kept.append(F.when(matched, listed).otherwise(F.array()).cast(CHANGE_TYPE).alias(CHANGES))
    # One pass over the target for matched and untouched rows; inserts need only the keys both sides share.
    shared_keys = t.select(*[f"_t_{k}" for k in keys]).join(b.select(*[f"_b_{k}" for k in keys]), cond, "left_semi")
    return t.join(b, cond, "left").select(*kept), b.join(shared_keys, cond, "left_anti").select(*inserted)


def merge(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], policies: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """The new table state after upserting ``batch`` into ``target``; options as for ``merge_parts``."""
    kept, inserted = merge_parts(target, batch, keys, policies, **options)
    return kept.unionByName(inserted)


def attach_large(rows: DataFrame, large: DataFrame, key: str, wanted: Column | None = None) -> DataFrame:
    """Left-join ``large`` (one row per ``key``, with texts or file bodies) to the ``wanted`` rows.

    Which of its rows are needed is settled from the keys alone, so that no
    other text or body is shuffled; rows that aren't wanted get NULL.
    """
    wanted = F.lit(True) if wanted is None else wanted
    keys = rows.filter(wanted).select(F.col(key).alias("_key")).filter("_key IS NOT NULL").distinct()
    needed = large.join(keys, F.col(key) == F.col("_key"), "left_semi").withColumnRenamed(key, "_key")
    return rows.join(needed, (F.col(key) == F.col("_key")) & wanted, "left").drop("_key")


def last_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Row-at-a-time upserts leave the last batch row of a key; keep only that row."""
    from noticeflow.operators.ordering import first_per_key

    return first_per_key(batch, list(keys), list(order), largest=True)
