"""A reject table for rows that cannot be loaded yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.joins import anti_join


def build_new_rejects(
    df: DataFrame, existing_rejects: DataFrame, keys: Sequence[str], reason: str
) -> DataFrame:
    """Return rows whose key is not in the reject table, cast to strings, with a ``reject_reason``.

    Each key is therefore logged by only one run, even if it is reprocessed.
    """
    return anti_join(df, existing_rejects, keys).select(
        *(F.col(name).cast("string") for name in df.columns),
        F.lit(reason).alias("reject_reason"),
    )
