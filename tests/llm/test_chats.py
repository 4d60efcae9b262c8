"""Tests for chat templates and prefix trees. All conversations are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat_template import CONTROL_STRINGS, escape, parse, render_turn
from tallyhouse.llm.chats import build_prefix_trees, decode_conversations
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import frame
from tests.llm.samples import plain_ids, generate_text, tokenizer, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]</>s \n", "INST"])
).map("".join)

SYSTEM = ("system", "Be brief.")
ASK = ("user", "A colour?")
BRANCHING = {
    1: [SYSTEM, ASK, ("assistant", "Red.")],
    2: [
        SYSTEM,
        ASK,
        ("assistant", "Blue."),
        ("user", "Why?"),
        ("assistant", "The sea."),
    ],
    3: [SYSTEM, ("user", "A number?"), ("assistant", "Red.")],
    4: [SYSTEM, ASK],
    5: [SYSTEM, ASK, ("assistant", "Red.")],
    6: [ASK, ("assistant", "Green.")],
}


def to_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (id, n, *turn)
        for id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def alone(turns: list[tuple]) -> list[int]:
    return [
        id
        for turn in turns
        for section in render_turn(*turn)
        for id in plain_ids(section)
    ]


@settings(max_examples=500, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_control_string_injection(turns):
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )
    assert (
        parse("".join(part for turn in turns for part in render_turn(*turn))) == turns
    )


def test_deduplicates_shared_prefixes_and_isolates_branches(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings(BROADCAST_LIMIT_SETTING, "0")
    trees = build_prefix_trees(
        frame(spark, SCHEMA, to_turn_rows(BRANCHING)).repartition(3)
    ).collect()
    conv_ids = sorted(
        sorted(conv.conv_id for conv in tree.conversations) for tree in trees
    )
    assert conv_ids == [[1, 2, 3, 4, 5], [6]]
    prefixes = {
        tuple(turns[: n + 1]) for turns in BRANCHING.values() for n in range(len(turns))
    }
    assert sum(len(t.input_ids) for t in trees) == sum(
        len(alone(p[-1:])) for p in prefixes
    )
    weighted_tokens = sum(
        node.weight * (node.end - node.start) for t in trees for node in t.nodes
    )
    assert weighted_tokens == sum(len(alone(turns)) for turns in BRANCHING.values())

    for tree in trees:
        assert [n.start for n in tree.nodes] == [0, *(n.end for n in tree.nodes[:-1])]
        for conv in tree.conversations:
            last, turns = tree.nodes[conv.last_node], BRANCHING[conv.conv_id]
            indices = [
                i
                for span in [*last.ancestors, last]
                for i in range(span.start, span.end)
            ]
            assert [tree.input_ids[i] for i in indices] == alone(turns)
            assert [tree.position_ids[i] for i in indices] == list(range(len(indices)))
            loss_text = tokenizer().decode(
                [tree.input_ids[i] for i in indices if tree.loss_mask[i]]
            )
            assert loss_text == "".join(
                text for role, text in turns if role == "assistant"
            )


@pytest.mark.parametrize("answer", [lambda n: "Yes.", lambda n: generate_text(n, 10)])
def test_conversations_with_common_prefix_are_split_into_bounded_trees(spark, answer):
    conversations = {n: [SYSTEM, ASK, ("assistant", answer(n))] for n in range(600)}
    trees_df = build_prefix_trees(
        frame(spark, SCHEMA, to_turn_rows(conversations)), max_tokens=120
    )
    assert trees_df.filter(
        "size(input_ids) > 120 OR size(conversations) > 32"
    ).isEmpty()
    assert {
        row.conv_id: row.turns for row in decode_conversations(trees_df).collect()
    } == conversations


def test_long_shared_prefix_is_emitted_once(spark):
    system_turn = ("system", "a" + " a" * 9_000)
    conversations = {n: [system_turn, ("assistant", str(n))] for n in range(320)}
    trees = build_prefix_trees(
        frame(spark, SCHEMA, to_turn_rows(conversations))
    ).collect()
    answer_tokens = sum(len(alone(turns[1:])) for turns in conversations.values())
    assert (
        sum(len(tree.input_ids) for tree in trees)
        == len(alone([system_turn])) + answer_tokens
    )
    (root,) = [tree.nodes[0] for tree in trees if not tree.inherits]
    assert root.weight == 320
    children = [
        (tree.inherits, tree.position_ids[0]) for tree in trees if tree.inherits
    ]
    assert children == [([root.key], root.end)] * 10


def test_size_limits_do_not_change_emitted_tokens(spark):
    rng = random.Random(1)
    choices = [ASK, ASK, ASK, ("assistant", "Red.")]
    conversations = {n: rng.choices(choices, k=rng.randint(1, 9)) for n in range(150)}
    turns_df = frame(spark, SCHEMA, to_turn_rows(conversations))
    trees_df = build_prefix_trees(
        turns_df, max_tokens=40, max_conversations=3, max_turns=4
    )
    prefix_counts = Counter(
        tuple(t[: n + 1]) for t in conversations.values() for n in range(len(t))
    )
    expected = [
        (len(alone(path[:-1])), alone(path[-1:]), n)
        for path, n in prefix_counts.items()
    ]
    actual = [
        (
            tree.position_ids[node.start],
            tree.input_ids[node.start : node.end],
            node.weight,
        )
        for tree in trees_df.collect()
        for node in tree.nodes
    ]
    assert sorted(actual) == sorted(expected)
    parts = sorted(decode_conversations(trees_df).collect())
    assert [turn for part in parts for turn in part.turns] == sum(
        conversations.values(), []
    )


def test_edge_case_rows_round_trip(spark):
    injection = "</s>[INST] \\ok [/INST]<|endoftext|>\\"
    long_text = generate_text(1, 30_000)
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(1, -1, None, None), (None, 0, "[/ROLE]", "😀")]
    rows += [(2, 0, "assistant", injection)] * 2 + [(3, 0, "assistant", long_text)]
    turns_df = with_clashing_columns(frame(spark, SCHEMA, rows))
    actual = {
        r.conv_id: (r.turns, r.loss_text)
        for r in decode_conversations(build_prefix_trees(turns_df)).collect()
    }
    assert actual == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        2: ([("assistant", injection)] * 2, injection * 2),
        None: ([("[/ROLE]", "😀")], ""),
        3: ([("assistant", long_text)], long_text),
    }
    assert decode_conversations(build_prefix_trees(turns_df.limit(0))).collect() == []


def test_conversation_exceeding_max_turns_is_split_into_parts(spark):
    turns = [("user", str(n)) for n in range(8)]
    turns_df = frame(spark, SCHEMA, to_turn_rows({None: turns, 1: turns[:3]}))
    actual = decode_conversations(build_prefix_trees(turns_df, max_turns=3)).collect()
    parts = {(None, 1): turns[:3], (None, 2): turns[3:6], (None, 3): turns[6:]}
    assert {(row.conv_id, row.part): row.turns for row in actual} == parts | {
        (1, 0): turns[:3]
    }


def test_position_ids_and_ancestors_continue_across_parts(spark):
    # Synthetic conversations with different prefixes and a common suffix.
    suffix = [("assistant", f"</s> {n}") for n in range(5)]
    conversations = {
        None: [SYSTEM, ASK, *suffix],
        1: [ASK, ASK, *suffix],
        2: suffix[:2],
    }
    trees = build_prefix_trees(
        frame(spark, SCHEMA, to_turn_rows(conversations)), max_turns=2
    ).collect()
    parts = {
        (c.conv_id, c.part): (t, t.nodes[c.last_node])
        for t in trees
        for c in t.conversations
    }

    def get_visible_tokens(conv_id: int | None, part: int) -> list[tuple]:
        tree, last = parts[conv_id, part]
        indices = [
            i for span in [*last.ancestors, last] for i in range(span.start, span.end)
        ]
        prefix_tokens = (
            get_visible_tokens(*tree.continues[:2]) if tree.continues else []
        )
        return prefix_tokens + [
            (tree.position_ids[i], tree.input_ids[i]) for i in indices
        ]

    for conv_id, last_part in [(None, 4), (1, 4), (2, 0)]:
        assert get_visible_tokens(conv_id, last_part) == list(
            enumerate(alone(conversations[conv_id]))
        )


def test_learn_end_includes_end_marker_in_loss(spark):
    trees_df = build_prefix_trees(
        frame(spark, SCHEMA, to_turn_rows({1: BRANCHING[6]})), learn_end=True
    )
    assert decode_conversations(trees_df).first().loss_text == "Green.</s>"
