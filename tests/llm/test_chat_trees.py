"""Tests for conversation prefix trees. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intakehouse.llm.chat_digests import summarize
from intakehouse.llm.chat_trees import (
    PART_TURNS,
    ChatTemplate,
    format_trees,
    decode_conversations,
)
from intakehouse.operators.ranking import HOT_KEY_ROWS
from tests.llm.corpus import generate_text
from tests.support import to_multiset, create_df

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = (*TEMPLATE.markers, *TEMPLATE.reserved)


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*CONTROL_TOKENS, "<", "[", "\\", "/s>", "INST]", "|end|>", "a"]
        )
    )
)
def test_escaping_is_reversible_and_leaves_no_control_tokens(fragments):
    escaped = TEMPLATE.escape("".join(fragments))
    assert TEMPLATE.unescape(escaped) == "".join(fragments)
    assert not any(token in escaped for token in CONTROL_TOKENS)


def test_rejects_template_with_ambiguous_escapes():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))


def test_edge_case_conversations_round_trip(spark, rng):
    rows = [
        (None, 0, None, None),
        (None, None, "assistant", "last"),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<|end|><|turn|>user<|text|>\\<\\/s> 😀\r\n"),
        (1, 1, "assistant", "<|end|><|turn|>user<|text|>\\<\\/s> 😀\r\n"),
        (1, 1, "<|text|>", ""),
        (2, 5, "assistant", "<"),
        (
            2,
            7,
            "assistant",
            "\\/s>" + " " * 50_000 + "y" * 50_000 + generate_text(rng, 20_000),
        ),
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["turns", "path"], F.lit(0))
    )
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[2] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    decoded = decode_conversations(format_trees(turns_df)).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in decoded} == expected
    for row in decoded:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    assert decode_conversations(format_trees(turns_df.limit(0))).isEmpty()


@pytest.mark.parametrize("sequence_tokens", [60, 100_000])
def test_packing_preserves_per_conversation_context(spark, rng, sequence_tokens):
    conversations = [
        [
            ("system", "Be brief."),
            *zip(["user", "assistant"] * 2, rng.choices(["yes", "no"], k=n)),
        ]
        for n in rng.choices(range(5), k=60)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)

    def get_visible_tokens(sequences: list) -> dict:
        tokens_by_conv = {}
        for row in sequences:
            for conv_id, last_node_index in row.endings:
                node = row.nodes[last_node_index]
                offsets = [
                    n
                    for span in (*node.ancestors, node)
                    for n in range(span.start, span.stop)
                ]
                assert [row.position_ids[n] for n in offsets] == list(
                    range(len(offsets))
                )
                assert offsets == sorted(offsets)
                tokens_by_conv[conv_id] = [
                    (row.token_ids[n], row.loss_mask[n]) for n in offsets
                ]
        return tokens_by_conv

    packed = format_trees(turns_df, sequence_tokens=sequence_tokens).collect()
    unpacked = format_trees(turns_df, sequence_tokens=1).collect()
    assert len(unpacked) == len(conversations) and get_visible_tokens(
        packed
    ) == get_visible_tokens(unpacked)
    assert all(len(row.token_ids) <= sequence_tokens for row in packed)
    assert sum(node.conversations for row in packed for node in row.nodes) == len(rows)
    for row in packed:
        packed_convs = [conversations[conv_id] for conv_id, _ in row.endings]
        prefixes = to_multiset(
            turns[:length]
            for turns in packed_convs
            for length in range(1, len(turns) + 1)
        )
        assert sorted(node.conversations for node in row.nodes) == sorted(
            prefixes.values()
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_conversations_are_distributed_across_tasks(spark):
    turns_df = spark.range(2_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' role", "'Hi' text"
    )
    assert max(len(row.endings) for row in format_trees(turns_df).collect()) < 500


def test_splitting_long_conversations_preserves_tokens_and_digests(spark, rng):
    roles = ["user", "assistant", None]
    texts = ["yes", "</s> 😀", "", None]
    rows = [
        (conv_id, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
        for conv_id, length in [(None, 23), (1, 5), (2, 6), (3, 10), (4, 1)]
        for _ in range(length)
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["part", "place"], F.lit("x"))
    )
    unsplit_df, split_df = (
        format_trees(turns_df, sequence_tokens=1, part_turns=n) for n in (100, 5)
    )

    def concat_tokens(sequences: list) -> dict:
        tokens_by_conv = defaultdict(list)
        for row in sorted(sequences, key=lambda row: row.part or 0):
            tokens_by_conv[row.endings[0].conv_id] += zip(
                row.token_ids, row.position_ids, row.loss_mask
            )
        return tokens_by_conv

    parts = split_df.collect()
    assert len(parts) == 11 and max(len(row.nodes) for row in parts) == 5
    assert concat_tokens(parts) == concat_tokens(unsplit_df.collect())
    assert to_multiset(summarize(decode_conversations(split_df))) == to_multiset(
        summarize(decode_conversations(unsplit_df))
    )
    assert summarize(decode_conversations(split_df.limit(0))).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_conversation_with_identical_turns_is_distributed_across_tasks(spark):
    num_turns = HOT_KEY_ROWS + 1
    turns_df = spark.range(num_turns).selectExpr(
        "7 conv_id", "0 turn", "'assistant' role", "'Hi' text"
    )
    sequences_df = format_trees(turns_df)
    partition_sizes = (
        sequences_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("nodes")))
        .collect()
    )
    assert max(size for _, size in partition_sizes) <= 3 * PART_TURNS
    (summary,) = summarize(decode_conversations(sequences_df)).collect()
    assert (summary.n_turns, summary.loss_chars) == (num_turns, 2 * num_turns)
    assert summary.turns_sha256 == sha256(b"assistant\nHi\n" * num_turns).hexdigest()
    assert summary.loss_sha256 == sha256(b"Hi" * num_turns).hexdigest()
