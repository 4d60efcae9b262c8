"""Pack conversations into prefix trees so that shared leading turns are trained on only once.

Sorting conversations by their turn hashes puts them in depth-first tree order. Adjacent
conversations are distributed to tasks in small groups (bundles), so a system prompt shared by most
conversations does not skew the work towards a single task.

Each tree is one training sequence, and each of its `nodes` is a turn covering the tokens in
[`start`, `end`). A token attends to the earlier tokens of its node and to the node's `ancestors`
intervals. Its position id is the same as in the standalone conversation. A node's `weight` is the
number of conversations that pass through it.

A shared turn is stored once, even if its conversations span several trees. Later trees list the
`key` of each such turn in `inherits`, in order. Inherited turns are ancestors of every node, in
addition to the intervals within the tree, and position ids continue from them. A conversation with
a null `last_node` ends at the last inherited turn. Only `shared` trees have keys.

Very long conversations are split into parts. A tree holding a later part references the preceding
part in `continues`, whose `tokens` field is the cumulative token count through that part. Those
tokens precede everything else in the tree.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    ifnull,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import slice_batches
from tallyhouse.llm.chat_template import parse, render_turn, unescape
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.tokens import Encoder, broadcast_vocabulary
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, crowded_keys, lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.storage import materialize

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, ancestors: array<struct<start: int, end: int>>, weight: long,
        key: binary
    >>,
    conversations array<struct<conv_id: long, part: long, last_node: int>>,
    inherits array<binary>, continues struct<conv_id: long, part: long, tokens: long>
"""
CONVERSATION_SCHEMA = """
    conv_id long, part long, turns array<struct<role: string, text: string>>, loss_text string,
    formatted_chars long
"""

_CONVERSATION_BATCH_SIZE = 2000
_TREE_BATCH_SIZE = 500


class _Turn(NamedTuple):
    ids: np.ndarray
    loss_mask: np.ndarray
    key: bytes | None = None


def _with_prefix_digests(turns: list[_Turn], history_digest: str) -> Iterator[_Turn]:
    """Yield each turn with its key set to a digest of the conversation prefix ending there."""
    key = history_digest.encode()
    for turn in turns:
        key = blake2b(key + turn.ids.tobytes(), digest_size=16).digest()
        yield turn._replace(key=key)


def _common_prefix_length(left: list[_Turn], right: list[_Turn]) -> int:
    mismatches = (
        depth for depth, (a, b) in enumerate(zip(left, right)) if a.key != b.key
    )
    return next(mismatches, min(len(left), len(right)))


def _visible_intervals(node: dict) -> list[tuple[int, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *earlier, (start, end) = node["ancestors"] or [(node["start"], node["start"])]
    if end == node["start"]:
        return [*earlier, (start, node["end"])]
    return [*earlier, (start, end), (node["start"], node["end"])]


class _PrefixTree:
    """A prefix tree built from sorted conversations and rooted below its inherited turns.

    Each conversation is added with `prefix_len`, the number of leading turns it shares with the
    previous one.
    """

    def __init__(self, inherited: list[_Turn], continues: dict | None):
        self._inherited = inherited
        self._continues = continues
        self._size = 0
        self._turns = []
        self._nodes = []
        self._positions = []
        self._members = []
        self._branch: list[int] = []

    def takes(self, turns: list[_Turn], prefix_len: int, max_tokens: int) -> bool:
        new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        return prefix_len >= len(self._inherited) and (
            not new_tokens or self._size + new_tokens <= max_tokens
        )

    def add(
        self, conv_id: int | None, part: int, turns: list[_Turn], prefix_len: int
    ) -> None:
        del self._branch[prefix_len - len(self._inherited) :]
        for turn in turns[prefix_len:]:
            ancestors = (
                _visible_intervals(self._nodes[self._branch[-1]])
                if self._branch
                else []
            )
            position, start = sum(end - start for start, end in ancestors), self._size
            self._size += len(turn.ids)
            self._branch.append(len(self._nodes))
            self._turns.append(turn)
            self._positions.append(
                np.arange(position, position + len(turn.ids), dtype=np.int64)
            )
            bounds = {"start": start, "end": self._size, "ancestors": ancestors}
            self._nodes.append(bounds | {"weight": 0, "key": turn.key})
        for node_index in self._branch:
            self._nodes[node_index]["weight"] += 1
        self._members.append(
            (conv_id, part, self._branch[-1] if self._branch else None)
        )

    def row(self) -> dict:
        def concat_arrays(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
            return np.concatenate(arrays, dtype=dtype) if arrays else np.empty(0, dtype)

        offset = sum(len(turn.ids) for turn in self._inherited)
        offset += self._continues["tokens"] if self._continues else 0
        return {
            "input_ids": concat_arrays([turn.ids for turn in self._turns], np.int32),
            "position_ids": concat_arrays(self._positions, np.int64) + offset,
            "loss_mask": concat_arrays([turn.loss_mask for turn in self._turns], bool),
            "nodes": self._nodes,
            "conversations": self._members,
            "inherits": [turn.key for turn in self._inherited],
            "continues": self._continues,
        }


def _merged(
    conversations: Iterator[tuple[dict, list[_Turn]]], max_tokens: int
) -> Iterator[_PrefixTree]:
    """Merge sorted bundles into prefix trees. `is_guide` rows only identify already stored turns."""
    for _, bundle in groupby(
        conversations, lambda conversation: conversation[0]["bundle"]
    ):
        tree, prev_turns = None, []
        for record, turns in bundle:
            turns = list(_with_prefix_digests(turns, record["past"]))
            prefix_len = _common_prefix_length(prev_turns, turns)
            prev_turns = turns
            if record["is_guide"]:
                continue
            if tree and not (prefix_len and tree.takes(turns, prefix_len, max_tokens)):
                yield tree
                tree = None
            tree = tree or _PrefixTree(turns[:prefix_len], record["continues"])
            tree.add(record["conv_id"], record["part"], turns, prefix_len)
        if tree:
            yield tree


def _build_unshared_trees(
    conversations: Iterator[tuple[dict, list[_Turn]]],
) -> Iterator[_PrefixTree]:
    for record, turns in conversations:
        tree = _PrefixTree([], record["continues"])
        tree.add(record["conv_id"], record["part"], turns, 0)
        yield tree


def _encode_conversations(
    conversations: list[dict], encoder: Encoder, learn_end: bool
) -> Iterator[list[_Turn]]:
    """Yield the tokenized turns of each conversation.

    Markers are encoded separately so that no token spans both a marker and the turn's text.
    """
    all_turns = [
        turn for conversation in conversations for turn in conversation["turns"]
    ]
    sections = [section for turn in all_turns for section in render_turn(**turn)]
    ids, offsets = encoder.encode(pa.array(sections, pa.large_string()))
    boundaries = zip(*(offsets[i::3].tolist() for i in range(4)))
    for conversation in conversations:
        turns = []
        for message, (start, body_start, body_end, end) in zip(
            conversation["turns"], boundaries
        ):
            loss_mask = np.zeros(end - start, bool)
            if message["role"] == "assistant":
                loss_mask[
                    body_start - start : (end if learn_end else body_end) - start
                ] = True
            turns.append(_Turn(ids[start:end], loss_mask))
        yield turns


def _build_continuation_links(entries: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the `continues` link and full-history digest `past` for each part after the first."""

    @arrow_udf("long")
    def count_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turns = map(render_turn, roles.to_pylist(), texts.to_pylist())
        sections = pa.array(
            [section for turn in turns for section in turn], pa.large_string()
        )
        _, offsets = Encoder.of(vocabulary, plain_specials=True).encode(sections)
        return pa.array(np.diff(offsets[::3]), pa.int64())

    conv_id = col("conversation.conv_id")
    part = col("conversation.part")
    token_counts = entries.withColumn(
        "tokens", count_tokens("entry.role", "entry.text")
    )
    hashes = {
        name: xxhash64(lit(name), "place", "entry.role", "entry.text") for name in "ab"
    }
    part_stats = token_counts.groupBy("conversation").agg(
        F.sum("tokens").alias("tokens"),
        *[bit_xor(hashes[name]).alias(name) for name in hashes],
    )
    history_window = (
        Window.partitionBy(conv_id)
        .orderBy(part)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_tokens = F.sum("tokens").over(history_window)
    link = struct(conv_id, (part - 1).alias("part"), history_tokens.alias("tokens"))
    history_digest = concat_ws(
        " ", *[bit_xor(name).over(history_window) for name in hashes]
    )
    return part_stats.select(
        "conversation", link.alias("continues"), history_digest.alias("past")
    ).where(part > 1)


def _build_conversation_entries(
    turns_df: DataFrame, max_turns: int, vocabulary: Broadcast
) -> DataFrame:
    """Map each row to a `conversation` key (conv_id, part), continuation link and sortable `entry`.

    See `_build_continuation_links` for the link columns.
    """
    turns_df = turns_df.select(
        col("conv_id").cast("long"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        ).alias("entry"),
    )
    long_conv_ids = materialize(
        crowded_keys(turns_df, ["conv_id"], max_turns), "long_conversations"
    )

    def with_conversation_key(df: DataFrame, part_expr: str) -> DataFrame:
        conversation = expr(f"struct(conv_id, {part_expr} AS part)")
        return df.withColumn("conversation", conversation).drop("conv_id")

    if long_conv_ids.isEmpty():
        return with_conversation_key(turns_df, "0L").withColumns(
            {"continues": lit(None), "past": lit("")}
        )
    long_conv_ids = broadcast_if_small(
        long_conv_ids.select(col("conv_id").alias("long_id"))
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    numbered = number_rows(
        turns_df.join(long_conv_ids, is_long, "left_semi"),
        [col("entry")],
        "place",
        ["conv_id"],
    )
    parts = with_conversation_key(numbered, f"(place - 1) div {max_turns} + 1")
    links = materialize(_build_continuation_links(parts, vocabulary), "part_links")
    linked_parts = lookup_join(parts.drop("place"), links, ["conversation"], "left")
    return union_by_name(
        [
            with_conversation_key(
                turns_df.join(long_conv_ids, is_long, "left_anti"), "0L"
            ),
            linked_parts,
        ]
    ).fillna("", "past")


def _turn_hash(turn: Column) -> Column:
    return xxhash64(turn["role"], turn["text"])


def _assign_prefix_groups(entries: DataFrame, size: int) -> DataFrame:
    """Assign a `bundle` to each conversation that shares a prefix with another, using turn hashes.

    A bundle holds up to `size` consecutive conversations in sort order, plus the preceding
    conversation as an overlap row flagged `is_guide`.
    """
    entry = col("entry")
    hashed_entry = entry.dropFields("text").withField("hash", _turn_hash(entry))
    path = sort_array(collect_list(hashed_entry))["hash"]
    paths = entries.groupBy("conversation", "past").agg(path.alias("path"))
    paths = materialize(
        paths.withColumn("opening", xxhash64("past", col("path")[0])), "paths"
    )
    shared_paths = paths.join(
        crowded_keys(paths, ["opening"], 1), "opening", "left_semi"
    )
    numbered = number_rows(
        shared_paths, [col("path"), col("conversation")], "place", ["opening"]
    )
    primary_bundle = expr(f"(place - 1) div {size}")
    bundle_numbers = explode(sequence(primary_bundle, expr(f"place div {size}")))
    return numbered.withColumn("number", bundle_numbers).select(
        "conversation",
        struct("opening", "number").alias("bundle"),
        "place",
        (col("number") > primary_bundle).alias("is_guide"),
    )


def _with_total_weights(trees: DataFrame) -> DataFrame:
    """Increase each node's weight by the number of conversations in trees that inherit it."""
    ref_counts = trees.select(
        explode("inherits").alias("key"), F.size("conversations").alias("heirs")
    )
    ref_counts = ref_counts.groupBy("key").agg(F.sum("heirs").alias("heirs"))
    tree_key = get("nodes", 0)["key"].alias("first")
    inherited_nodes = lookup_join(
        trees.select(tree_key, explode("nodes.key").alias("key")), ref_counts, ["key"]
    )
    increments = inherited_nodes.groupBy("first").agg(
        map_from_entries(collect_set(struct(F.hex("key"), "heirs"))).alias("gains")
    )

    def increment_weight(node: Column) -> Column:
        increment = coalesce(try_element_at("gains", F.hex(node["key"])), lit(0))
        return node.withField("weight", node["weight"] + increment)

    joined = lookup_join(
        trees.select("*", tree_key), materialize(increments, "gains"), ["first"], "left"
    )
    return joined.withColumn("nodes", transform("nodes", increment_weight)).select(
        *trees.columns
    )


def build_prefix_trees(
    turns_df: DataFrame,
    *,
    max_tokens: int = 8192,
    max_conversations: int = 32,
    max_turns: int = 2000,
    learn_end: bool = False,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Build prefix trees from (conv_id, turn, role, text) rows, as `TREE_SCHEMA` plus `shared`.

    The loss mask covers "assistant" texts, and their end markers if `learn_end` is set. A tree
    holds up to `max_conversations` and is emitted before it would exceed `max_tokens`, but a single
    longer conversation is not truncated. Conversations with more than `max_turns` rows are split
    into consecutive parts numbered from 1; an unsplit conversation is part 0. The output does not
    depend on input partitioning.

    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are preserved.
    Empty input returns no trees. A very long text needs about 10 times its size in memory.
    """
    vocabulary = broadcast_vocabulary(turns_df.sparkSession, vocabulary_file)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, list[_Turn]]]:
        encoder = Encoder.of(vocabulary, plain_specials=True)
        for batch in slice_batches(batches, _CONVERSATION_BATCH_SIZE):
            records = batch.to_pylist()
            yield from zip(records, _encode_conversations(records, encoder, learn_end))

    def build_trees(
        conversations_df: DataFrame, tree_builder: Callable[..., Iterator[_PrefixTree]]
    ) -> DataFrame:
        def build_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(
                map(_PrefixTree.row, tree_builder(encode_batches(batches))),
                _TREE_BATCH_SIZE,
            ):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

        flat_df = conversations_df.selectExpr(
            "conversation.*", "* EXCEPT (conversation)"
        )
        return flat_df.mapInArrow(build_batches, TREE_SCHEMA)

    sorted_entries = sort_array(collect_list("entry"))
    turns = transform(
        sorted_entries, lambda entry: entry.dropFields("unnumbered", "turn")
    )
    entries = _build_conversation_entries(turns_df, max_turns, vocabulary)
    tree_dfs = []
    bundles = materialize(_assign_prefix_groups(entries, max_conversations), "bundles")
    if not bundles.isEmpty():
        bundled = lookup_join(entries, bundles, ["conversation"], "left")
        entries = bundled.where("bundle IS NULL")
        conversations_df = (
            bundled.where("bundle IS NOT NULL")
            .repartition("bundle")
            .groupBy(*bundled.drop("entry").columns)
            .agg(turns.alias("turns"))
            .sortWithinPartitions("bundle", "place")
        )
        shared_trees = materialize(
            build_trees(conversations_df, partial(_merged, max_tokens=max_tokens)),
            "trees",
        )
        tree_dfs.append(
            _with_total_weights(shared_trees).withColumn("shared", lit(True))
        )
    conversations_df = entries.groupBy("conversation", "continues").agg(
        turns.alias("turns")
    )
    return union_by_name(
        [
            *tree_dfs,
            build_trees(conversations_df, _build_unshared_trees).withColumn(
                "shared", lit(False)
            ),
        ]
    )


def _with_inherited_tokens(trees: DataFrame) -> DataFrame:
    """Return the shared trees that inherit turns, adding `inherited_ids` and `inherited_mask`."""
    child_trees = trees.where("size(inherits) > 0").withColumn(
        "heir", col("conversations")[0]
    )
    turn_refs = child_trees.selectExpr("heir", "posexplode(inherits) AS (depth, key)")
    slice_expr = "slice({}, node.start + 1, node.end - node.start)".format
    turn_expr = f"struct(node.key, {slice_expr('input_ids')} AS ids, {slice_expr('loss_mask')} AS mask)"
    turns = trees.selectExpr(f"inline(transform(nodes, node -> {turn_expr}))")
    inherited_turns = lookup_join(
        turns, turn_refs.select("key").distinct(), ["key"]
    ).dropDuplicates(["key"])
    sorted_turns = sort_array(collect_list(struct("depth", "ids", "mask")))
    inherited_tokens = (
        lookup_join(turn_refs, materialize(inherited_turns, "inherited_turns"), ["key"])
        .groupBy("heir")
        .agg(
            *[
                flatten(sorted_turns[name]).alias(f"inherited_{name}")
                for name in ("ids", "mask")
            ]
        )
    )
    return child_trees.join(inherited_tokens, "heir")


def _with_attention_bounds(member: Column) -> Column:
    """Add the start/end `bounds` of the spans a conversation attends to, inherited tokens first."""
    last_node = get("nodes", member["last_node"])
    offset = col("inherited")
    spans = array_append(
        last_node["ancestors"], last_node.dropFields("ancestors", "weight", "key")
    )
    bounds = flatten(
        transform(spans, lambda s: array(offset + s["start"], offset + s["end"]))
    )
    return member.withField(
        "bounds", concat(array(lit(0), offset), ifnull(bounds, array()))
    )


def decode_conversations(
    trees: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    `loss_text` is the unescaped text covered by the loss mask; see `CONVERSATION_SCHEMA`. Shared
    trees are scanned several times.
    """
    vocabulary = broadcast_vocabulary(trees.sparkSession, vocabulary_file)
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_tree(tree: pa.StructScalar, encoder: Encoder) -> Iterator[dict]:
        ids, loss_mask = (
            tree[name].values.to_numpy(False) for name in ("input_ids", "loss_mask")
        )
        for member in tree["members"].as_py():
            indices = np.concatenate(
                [np.arange(*span) for span in batched(member["bounds"], 2)]
            )
            formatted = encoder.decode(ids[indices])
            yield member | {
                "turns": parse(formatted),
                "loss_text": unescape(encoder.decode(ids[indices[loss_mask[indices]]])),
                "formatted_chars": len(formatted),
            }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(vocabulary)
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        records = (
            record for tree in tree_rows for record in decode_tree(tree, encoder)
        )
        for rows in batched(records, _CONVERSATION_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    root_trees = trees.where("size(inherits) = 0").selectExpr(
        "input_ids", "loss_mask", "0 AS inherited", "nodes", "conversations"
    )
    resolved_trees = _with_inherited_tokens(trees.where("shared")).selectExpr(
        "inherited_ids || input_ids",
        "inherited_mask || loss_mask",
        "size(inherited_ids)",
        "nodes",
        "conversations",
    )
    members = transform("conversations", _with_attention_bounds).alias("members")
    input_df = root_trees.union(resolved_trees).select(
        "input_ids", "loss_mask", members
    )
    return input_df.mapInArrow(decode_batches, CONVERSATION_SCHEMA)
