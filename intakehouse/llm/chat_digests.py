"""Counts and digests of formatted conversations, used to verify that formatting is lossless."""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from intakehouse.llm.batches import iter_rows
from intakehouse.sources.scratch import materialize

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(_DIGEST_COLUMNS, pa.string())
)


def summarize(conversations_df: DataFrame) -> DataFrame:
    """Summarize ``chat_trees.decode_conversations`` output as one row per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the text selected by the loss mask. Partial SHA-256 digests cannot be
    merged, so the parts of a long conversation are streamed in order through one task, without
    loading them all into memory.
    """
    is_unsplit = F.isnull("part")

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(is_unsplit, F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    stats_df = materialize(
        conversations_df.select(
            "conv_id",
            "part",
            F.size("turns").cast("bigint").alias("n_turns"),
            hash_if_unsplit(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            hash_if_unsplit(F.col("loss_text")).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
    parts_df = (
        stats_df.where(~is_unsplit)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    merged_df = parts_df.mapInArrow(
        _summarize_parts, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    return stats_df.where(is_unsplit).drop("part").unionByName(merged_df)


def _summarize_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        counts, digests = Counter(), {name: sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **hex_digests}], _SUMMARY_SCHEMA
        )
