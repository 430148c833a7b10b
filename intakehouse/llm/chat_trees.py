"""Format chats as prefix trees, so that conversations with a common prefix share its tokens.

Conversations are sorted by their turns, which is the depth-first order of their prefix tree, and
packed into training sequences. A turn that many conversations share is emitted once per sequence.
Position ids and attention intervals isolate each conversation from the others in its sequence.
Range partitioning avoids skew even when all conversations share a system prompt, and conversations
with very many turns are split into parts that are formatted by separate tasks.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from intakehouse.functions.comparing import ascending
from intakehouse.llm.batches import find_run_starts, iter_rows
from intakehouse.llm.vocabulary import broadcast_ranks, encode, load_encoding
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import apply_by_key_size, rank_per_key
from intakehouse.sources.scratch import materialize

SEQUENCE_TOKENS = 8192
# Maximum number of turns collected into one row. This many fill a sequence even if they are empty.
PART_TURNS = 4096
_MAX_BATCH_VALUES = 1 << 18

_INTERVAL_FIELDS = {"start": pa.int32(), "stop": pa.int32()}
_NODE_FIELDS = _INTERVAL_FIELDS | {
    "conversations": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
}
_SEQUENCE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int64()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "endings": pa.list_(pa.struct({"conv_id": pa.int64(), "node": pa.int32()})),
        "part": pa.int64(),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: start marker, role, separator marker, text and end marker.

    Attributes:
        markers: The three special tokens, with ids just after the base vocabulary.
        reserved: Control strings of other templates, also escaped to prevent token injection.
        trained_role: The role whose text is included in the loss.
        trains_end_marker: Whether that role's end marker is also included in the loss.
        vocabulary: A tiktoken rank file; see ``vocabulary.broadcast_ranks`` for the default.
    """

    markers: tuple[str, str, str] = ("<|turn|>", "<|text|>", "<|end|>")
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"
    trains_end_marker: bool = False
    vocabulary: str | None = None

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        first_chars = {text[0] for text in controls}
        other_chars = set("".join(text[1:] for text in controls))
        if (
            first_chars & other_chars
            or "\\" in first_chars | other_chars
            or min(map(len, controls)) < 2
        ):
            raise ValueError(
                "control strings need a bracket of their own, and no backslash"
            )

    def escape(self, text: str) -> str:
        r"""Insert a backslash into each control string, as in ``<\/s>``, even if already escaped."""
        return self._any_opening.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._broken_opening.sub(lambda match: match[0][:-1], text)

    @cached_property
    def _any_opening(self) -> re.Pattern:
        return re.compile(self._opening(""))

    @cached_property
    def _broken_opening(self) -> re.Pattern:
        return re.compile(self._opening(r"\\"))

    def _opening(self, backslash: str) -> str:
        return "|".join(
            rf"{re.escape(control[0])}{backslash}\\*+(?={re.escape(control[1:])})"
            for control in (*self.markers, *self.reserved)
        )


def format_trees(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    sequence_tokens: int = SEQUENCE_TOKENS,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build training sequences from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows become repeated turns. Rows with a null id form one conversation.
    Other columns are ignored, and empty input gives empty output. Nothing is truncated: a
    conversation longer than ``sequence_tokens`` produces an oversized sequence, and continues in a
    new one after every ``part_turns`` turns.

    Returns one row per sequence:
        token_ids: The tokenized turns of one or more trees, in depth-first order.
        position_ids: Each token's position in the conversations that contain it.
        loss_mask: Whether each token is included in the loss.
        nodes: For each turn, its token range from ``start`` to ``stop``, the number of
            ``conversations`` that contain it (its loss weight), and the intervals of its
            ``ancestors``. A token attends to those intervals, and causally to its own turn.
        endings: Each ``conv_id`` with the ``node`` index of its last turn.
        part: Null for unsplit conversations, otherwise the zero-based part number within a single
            conversation. Positions continue from the earlier parts, and tokens attend to all of them.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    ranks = broadcast_ranks(turns_df.sparkSession, template.vocabulary)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks.value, template.markers)
        for parts in batches:
            encoded_parts = (
                (_encode_turn(template, encoding, turn) for turn in p.as_py())
                for p in parts
            )
            yield pa.array(
                [sum(len(tokens) for tokens, _ in part) for part in encoded_parts],
                pa.int64(),
            )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value, template.markers)
        sequences = _pack_sequences(
            iter_rows(batches), template, encoding, sequence_tokens
        )
        return _to_record_batches(sequences, _SEQUENCE_SCHEMA, "token_ids")

    return (
        _group_turns(turns_df, part_turns, count_tokens("turns"))
        .withColumn("path", F.transform("turns", lambda turn: F.xxhash64(turn)))
        .repartitionByRange("path", "conv_id", "part")
        .sortWithinPartitions("path", "conv_id", "part")
        .drop("path")
        .mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def decode_conversations(
    sequences_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and the unescaped
    ``loss_text`` selected by the loss mask. A split conversation has one row per ``part``.
    """
    ranks = broadcast_ranks(sequences_df.sparkSession, template.vocabulary)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value, template.markers)
        conversations = (
            conversation
            for batch in batches
            for sequence in batch.to_struct_array()
            for conversation in _decode_sequence(sequence, template, encoding)
        )
        return _to_record_batches(conversations, _CONVERSATION_SCHEMA, "formatted")

    projected_df = sequences_df.select(
        "token_ids", "loss_mask", "nodes", "endings", "part"
    )
    return projected_df.mapInArrow(decode, from_arrow_schema(_CONVERSATION_SCHEMA))


def _group_turns(
    turns_df: DataFrame, part_turns: int, token_count: Column
) -> DataFrame:
    """Collect the ordered ``turns`` and starting ``position`` of each conversation or ``part``."""
    message = F.struct("role", "text").alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    )["said"]

    def group_by_conversation(short_df: DataFrame) -> DataFrame:
        grouped_df = short_df.groupBy("conv_id").agg(sorted_turns.alias("turns"))
        return grouped_df.withColumns(
            {"part": F.lit(None).cast("bigint"), "position": F.lit(0)}
        )

    def group_by_part(long_df: DataFrame) -> DataFrame:
        join_keys = ["conv_id", "part"]
        parts_df = materialize(
            rank_per_key(
                long_df, ["conv_id"], ascending("turn", "role", "text"), "place"
            )
            .groupBy(
                "conv_id", F.floor((F.col("place") - 1) / part_turns).alias("part")
            )
            .agg(sorted_turns.alias("turns"))
            .withColumn("tokens", token_count)
        )
        running_total = F.sum("tokens").over(
            Window.partitionBy("conv_id").orderBy("part")
        )
        offsets_df = parts_df.select(
            *join_keys, (running_total - F.col("tokens")).alias("position")
        )
        return lookup(parts_df.drop("tokens"), offsets_df, join_keys)

    text_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    normalized_df = turns_df.select(
        F.col("conv_id").cast("bigint"), "turn", *text_columns
    )
    return apply_by_key_size(
        normalized_df, ["conv_id"], part_turns, group_by_conversation, group_by_part
    )


class _SequenceBuilder:
    """Builder for one sequence. ``path`` holds the node indices of the last added conversation."""

    def __init__(self, part: int | None = None, position: int = 0) -> None:
        self.row: dict = {name: [] for name in _SEQUENCE_SCHEMA.names} | {"part": part}
        self.position = position
        self.path: list[int] = []

    def add(
        self,
        conv_id: int | None,
        turns: list[tuple[list[int], list[bool]]],
        prefix_length: int,
    ):
        """Add a conversation that shares its first ``prefix_length`` turns with the previous one."""
        nodes = self.row["nodes"]
        del self.path[prefix_length:]
        for tokens, mask in turns[len(self.path) :]:
            ancestors = (
                _get_attention_intervals(nodes[self.path[-1]]) if self.path else []
            )
            position = self.position + sum(
                interval["stop"] - interval["start"] for interval in ancestors
            )
            start = len(self.row["token_ids"])
            self.path.append(len(nodes))
            nodes.append(
                dict(
                    start=start,
                    stop=start + len(tokens),
                    conversations=0,
                    ancestors=ancestors,
                )
            )
            self.row["token_ids"] += tokens
            self.row["position_ids"] += range(position, position + len(tokens))
            self.row["loss_mask"] += mask
        for node_index in self.path:
            nodes[node_index]["conversations"] += 1
        self.row["endings"].append({"conv_id": conv_id, "node": self.path[-1]})

    def lacks_room(self, new_tokens: int, limit: int) -> bool:
        """Return whether adding a conversation would exceed ``limit``.

        Duplicates add no tokens, so the limit also applies to the number of conversations.
        """
        used_tokens = len(self.row["token_ids"])
        return (
            bool(used_tokens and new_tokens and used_tokens + new_tokens > limit)
            or len(self.row["endings"]) >= limit
        )


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent ones."""
    intervals = list(node["ancestors"])
    start = node["start"]
    if intervals and intervals[-1]["stop"] == start:
        start = intervals.pop()["start"]
    return [*intervals, {"start": start, "stop": node["stop"]}]


def _encode_turn(
    template: ChatTemplate, encoding: tiktoken.Encoding, turn: dict
) -> tuple[list[int], list[bool]]:
    """Tokenize a turn and return its token ids and loss mask."""
    start_id, separator_id, end_id = map(encoding.encode_single_token, template.markers)
    role_ids, text_ids = (
        encode(encoding, template.escape(turn[name])) for name in ("role", "text")
    )
    is_trained_role = turn["role"] == template.trained_role
    mask = [False] * (len(role_ids) + 2) + [is_trained_role] * len(text_ids)
    mask.append(is_trained_role and template.trains_end_marker)
    return [start_id, *role_ids, separator_id, *text_ids, end_id], mask


def _pack_sequences(
    conversations: Iterable[dict],
    template: ChatTemplate,
    encoding: tiktoken.Encoding,
    max_tokens: int,
) -> Iterator[dict]:
    encode_turn = partial(_encode_turn, template, encoding)
    builder = _SequenceBuilder()
    prev_turns = []
    encoded_turns = []
    for conversation in conversations:
        turns, prefix_length = conversation["turns"], 0
        if conversation["part"] is not None:
            part_builder = _SequenceBuilder(
                conversation["part"], conversation["position"]
            )
            part_builder.add(
                conversation["conv_id"], list(map(encode_turn, turns)), prefix_length
            )
            yield part_builder.row
            continue
        while (
            prefix_length < min(len(turns), len(prev_turns))
            and turns[prefix_length] == prev_turns[prefix_length]
        ):
            prefix_length += 1
        prev_turns, encoded_turns[prefix_length:] = turns, map(
            encode_turn, turns[prefix_length:]
        )
        if builder.lacks_room(
            sum(len(tokens) for tokens, _ in encoded_turns[prefix_length:]), max_tokens
        ):
            yield builder.row
            builder = _SequenceBuilder()
        builder.add(conversation["conv_id"], encoded_turns, prefix_length)
    if builder.path:
        yield builder.row


def _decode_sequence(
    sequence: pa.StructScalar, template: ChatTemplate, encoding: tiktoken.Encoding
) -> Iterator[dict]:
    tokens, mask = (
        sequence[name].values.to_numpy(False) for name in ("token_ids", "loss_mask")
    )
    nodes = sequence["nodes"].as_py()
    turn_pattern = "(?s)" + "(.*?)".join(map(re.escape, template.markers))
    for ending in sequence["endings"].as_py():
        intervals = _get_attention_intervals(nodes[ending["node"]])
        token_indices = np.concatenate(
            [np.arange(interval["start"], interval["stop"]) for interval in intervals]
        )
        runs = np.split(token_indices, find_run_starts(mask[token_indices])[1:])
        texts = [encoding.decode(tokens[run].tolist()) for run in runs]
        formatted = "".join(texts)
        turns = re.findall(turn_pattern, formatted)
        loss_texts = (text for text, run in zip(texts, runs) if mask[run[0]])
        yield {
            "conv_id": ending["conv_id"],
            "part": sequence["part"].as_py(),
            "turns": [tuple(map(template.unescape, turn)) for turn in turns],
            "loss_text": "".join(map(template.unescape, loss_texts)),
            "formatted": formatted,
        }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, sized by the total length of ``size_column``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[size_column])
        if size >= _MAX_BATCH_VALUES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
