"""Type 1 slowly changing dimensions (SCD1), which keep only the latest values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.surrogate_keys import assign_surrogate_key
from intakehouse.sources.tables import timestamp


def upsert(
    dimension: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    surrogate: str,
    run_ts: datetime,
    insert_only: Sequence[str] = (),
    used_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the dimension after upserting a source that has one row per non-null natural key.

    A matched row keeps its surrogate key and ``insert_only`` columns; all other columns are
    overwritten from the source, even with nulls. A new row gets the next surrogate key. Both have
    ``load_ts`` set to the run time. ``action`` is ``inserted``, ``updated`` or ``kept``.

    If ``dimension`` is a subset of the table, ``used_keys`` must contain the maximum surrogate key.
    """
    keys = list(keys)
    columns = [name for name in dimension.columns if name != "action"]
    source = source.withColumn("load_ts", timestamp(run_ts))
    new_rows = source.join(dimension, keys, "anti").select(
        *(c for c in columns if c != surrogate)
    )
    inserted = assign_surrogate_key(new_rows, surrogate, keys, used_keys or dimension)

    update_columns = [
        name for name in columns if name not in (*keys, surrogate, *insert_only)
    ]
    updates = source.select(*keys, F.struct(*update_columns).alias("_offer"))
    values = F.coalesce("_offer", F.struct(*update_columns))
    action = F.when(F.isnull("_offer"), "kept").otherwise("updated")
    existing = dimension.join(updates, keys, "left").withColumns(
        {name: values[name] for name in update_columns} | {"action": action}
    )
    return existing.select(*columns, "action").unionByName(
        inserted.withColumn("action", F.lit("inserted"))
    )
