"""Format conversations as prefix trees, so that shared turns are trained on once.

    user         [INST]text[/INST]
    assistant    text</s>
    other role   [ROLE]role[/ROLE]text</s>

Each marker is a single special token whose id follows the last id in the vocabulary. Texts and roles
are escaped so that content cannot be mistaken for a special token: backslashes are doubled, and a
backslash is inserted after the first character of any marker.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. Each
task reads a range partition of that order and emits a tree whenever it is full. A skewed prefix, such
as one shared by a third of all conversations, is thus spread over many tasks and stored once per tree.

A conversation with a unique first turn has no shared prefix. A pass over turn hashes finds those, and
they become roots in the task that aggregated them, so their texts are shuffled only once.
"""

import json
import re
from collections.abc import Iterator
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmill.llm.batches import (
    split_balanced_ranges,
    get_bytes_and_offsets,
    cache_per_worker,
    lengths_to_offsets,
)
from fundmill.llm.bpe import load_decoder, read_tokenizer_definition
from fundmill.llm.chunks import ChunkEncoder, make_library_encoder_getter
from fundmill.llm.corpus import let, null_to_empty
from fundmill.operators.skew import salted_lookup
from fundmill.scratch import materialize, staged

SPECIAL_TOKENS = ("[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "</s>")
MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 1024

TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start int, stop int, n_conversations int, ancestors array<struct<start int, stop int>>>>, "
    "conversations array<struct<conv_id long, node int>>"
)

_CONVERSATION_SCHEMA = "conv_id long, turns array<struct<role string, text string>>, formatted string, loss_text string"
_TURN_PATTERN = re.compile(
    r"\[INST](.*?)\[/INST]|(?:\[ROLE](.*?)\[/ROLE])?(.*?)</s>", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def _escape(text: Column) -> Column:
    token_start_pattern = "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in SPECIAL_TOKENS
    )
    return F.regexp_replace(text, rf"\\|{token_start_pattern}", r"$0\\")


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


class _Turn(NamedTuple):
    """A formatted turn. The first ``n_learned`` tokens of ``ids`` contribute to the loss."""

    ids: np.ndarray
    n_learned: int


class _ChatTemplate:
    """Wraps encoded roles and texts in special tokens."""

    def __init__(self, first_special_token_id: int, learn_end_marker: bool):
        self._markers = (
            np.arange(len(SPECIAL_TOKENS), dtype=np.uint32)[:, None]
            + first_special_token_id
        )
        self._learn_end_marker = learn_end_marker

    def turn(self, role: str, role_ids: np.ndarray, text_ids: np.ndarray) -> _Turn:
        open_user, close_user, open_role, close_role, eos = self._markers
        if role == "user":
            return _Turn(np.concatenate([open_user, text_ids, close_user]), 0)
        if role == "assistant":
            return _Turn(
                np.concatenate([text_ids, eos]), len(text_ids) + self._learn_end_marker
            )
        return _Turn(
            np.concatenate([open_role, role_ids, close_role, text_ids, eos]), 0
        )


class _PrefixTree:
    """A prefix tree built depth-first from conversations added in sorted order."""

    def __init__(self):
        self.n_tokens, self.conversations = 0, []
        self._turns, self._nodes, self._path = [], [], []

    def n_shared(self, turns: list[_Turn]) -> int:
        """Return the number of leading ``turns`` already in the tree."""
        pairs = zip(self._path, turns, strict=False)
        return len(
            list(
                takewhile(
                    lambda pair: np.array_equal(self._turns[pair[0]].ids, pair[1].ids),
                    pairs,
                )
            )
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self._path[self.n_shared(turns) :]
        for turn in turns[len(self._path) :]:
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.ids)
            ancestors = (
                _get_attention_intervals(self._nodes[self._path[-1]])
                if self._path
                else []
            )
            self._path.append(len(self._nodes))
            self._nodes.append(
                {
                    "start": start,
                    "stop": self.n_tokens,
                    "n_conversations": 0,
                    "ancestors": ancestors,
                }
            )
            self._turns.append(turn)
        for node_index in self._path:
            self._nodes[node_index]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "node": self._path[-1]})

    def row(self) -> dict:
        positions = np.arange(self.n_tokens, dtype=np.int32)
        mask = np.zeros(self.n_tokens, bool)
        for node, turn in zip(self._nodes, self._turns, strict=True):
            prefix_length = sum(
                interval["stop"] - interval["start"] for interval in node["ancestors"]
            )
            positions[node["start"] : node["stop"]] += prefix_length - node["start"]
            mask[node["start"] : node["start"] + turn.n_learned] = True
        return {
            "token_ids": np.concatenate([turn.ids for turn in self._turns]).astype(
                np.int32
            ),
            "position_ids": positions,
            "loss_mask": mask,
            "nodes": self._nodes,
            "conversations": self.conversations,
        }


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals from the root to the end of ``node``, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["stop"] == node["start"]:
        return [
            *ancestors[:-1],
            {"start": ancestors[-1]["start"], "stop": node["stop"]},
        ]
    return [*ancestors, {"start": node["start"], "stop": node["stop"]}]


def _format_conversations(
    batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder, template: _ChatTemplate
) -> Iterator[tuple[int | None, list[_Turn]]]:
    for batch in batches:
        turn_offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
        byte_offsets = get_bytes_and_offsets(batch["turns"].flatten().field("text"))[1][
            turn_offsets
        ]
        for start, stop in split_balanced_ranges(byte_offsets):
            roles, texts = batch["turns"][start:stop].flatten().flatten()
            ids, token_offsets = encoder.encode(pa.concat_arrays([roles, texts]))
            encoded = np.split(ids, token_offsets[1:-1])
            turns = list(
                map(
                    template.turn,
                    roles.to_pylist(),
                    encoded[: len(roles)],
                    encoded[len(roles) :],
                )
            )
            turn_ranges = pairwise(turn_offsets[start : stop + 1] - turn_offsets[start])
            for conv_id, (first, last) in zip(
                batch["conv_id"][start:stop].to_pylist(), turn_ranges, strict=True
            ):
                yield conv_id, turns[first:last]


def _get_keyed_turns(conversations: DataFrame) -> DataFrame:
    """Select each turn's conversation ``key``, sort key (``place``), ``role`` and ``text``."""
    fallback_key = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    return conversations.select(
        F.struct("conv_id", fallback_key)
        .cast("struct<conv_id long, alone long>")
        .alias("key"),
        F.struct(F.col("turn").isNull(), "turn").alias("place"),
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )


def _find_shared_prefix_keys(turns: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation that shares its first turn. All turns tied for first count."""
    turn_hashes = F.sort_array(
        F.collect_set(F.struct("place", F.xxhash64("role", "text").alias("opening")))
    )
    first_hashes = let(
        turn_hashes,
        lambda arr: F.filter(arr, lambda turn: turn["place"] == arr[0]["place"]),
    )["opening"]
    by_key = turns.groupBy("key").agg(first_hashes.alias("firsts"))
    with staged(
        by_key.select("key", F.explode("firsts").alias("opening"))
    ) as first_turns:
        shared = first_turns.groupBy("opening").count().where("count > 1")
        return materialize(
            salted_lookup(first_turns, shared, "opening", "key")
            .where("count > 1")
            .select("key")
        )


def _partition_and_sort_by_prefix(conversations: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with its escaped ``turns``, partitioned and sorted so equal prefixes are adjacent."""
    turns = _get_keyed_turns(conversations)
    shared_prefix_keys = _find_shared_prefix_keys(turns)
    content = F.struct(
        *(_escape(F.col(name)).alias(name) for name in ("role", "text"))
    ).alias("content")
    grouped = turns.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", content)))["content"].alias(
            "turns"
        )
    )
    without_shared_prefix = grouped.join(
        shared_prefix_keys, "key", "left_anti"
    ).sortWithinPartitions("key")
    with_shared_prefix = (
        grouped.join(shared_prefix_keys, "key", "left_semi")
        .withColumn("path", F.transform("turns", lambda turn: F.xxhash64(turn)))
        .repartitionByRange("path", "key")
        .sortWithinPartitions("path", "key")
    )
    return (
        with_shared_prefix.drop("path")
        .unionByName(without_shared_prefix)
        .select("key.conv_id", "turns")
    )


def _get_first_special_token_id(tokenizer_path: str) -> int:
    definition = json.loads(read_tokenizer_definition(tokenizer_path))
    pre_tokenizer = definition["pre_tokenizer"]
    alters_text = (
        definition["normalizer"]
        or pre_tokenizer["type"] != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    )
    if alters_text or not definition["decoder"]:
        raise ValueError(
            "Chat formatting needs a byte-level tokenizer that gives every text back unchanged."
        )
    return (
        max(
            *definition["model"]["vocab"].values(),
            *(token["id"] for token in definition["added_tokens"]),
        )
        + 1
    )


def build_prefix_trees(
    conversations: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TREE_TOKENS,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
    learn_end_marker: bool = False,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences, one per output row.

    ``token_ids``      the turns in depth-first order, with shared turns deduplicated
    ``position_ids``   each token's position in its own conversation
    ``loss_mask``      true for assistant texts and, with ``learn_end_marker``, the end token after them
    ``nodes``          per turn: its token range from ``start`` up to ``stop``, the ``n_conversations`` that
                       share it (its loss weight), and ``ancestors``, the intervals that its tokens attend
                       to in addition to the earlier tokens of the turn itself
    ``conversations``  each ``conv_id`` with the ``node`` of its last turn

    A row holds at most ``max_conversations`` conversations and ``max_tokens`` tokens, and may have
    several roots. Nothing is truncated: a conversation over the token limit produces an oversized row.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows become repeated turns. Each distinct row with a null ``conv_id`` is a
    separate conversation. Other columns are ignored, and an empty input returns no rows.
    """
    template = _ChatTemplate(
        _get_first_special_token_id(tokenizer_path), learn_end_marker
    )
    get_encoder = make_library_encoder_getter(
        conversations.sparkSession, tokenizer_path, special_as_text=True
    )
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for conv_id, turns in _format_conversations(batches, get_encoder(), template):
            n_new_tokens = sum(len(turn.ids) for turn in turns[tree.n_shared(turns) :])
            exceeds_token_limit = (
                n_new_tokens > 0 and tree.n_tokens + n_new_tokens > max_tokens
            )
            if tree.conversations and (
                exceeds_token_limit or len(tree.conversations) >= max_conversations
            ):
                yield pa.RecordBatch.from_pylist([tree.row()], schema)
                tree = _PrefixTree()
            tree.add(conv_id, turns)
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    return _partition_and_sort_by_prefix(conversations).mapInArrow(
        build_partition_trees, TREE_SCHEMA
    )


def _parse_turns(formatted: str) -> Iterator[dict]:
    for match in _TURN_PATTERN.finditer(formatted):
        user_text, role, text = match.groups()
        if user_text is not None:
            yield {"role": "user", "text": _unescape(user_text)}
        else:
            yield {
                "role": "assistant" if role is None else _unescape(role),
                "text": _unescape(text),
            }


def read_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``turns`` with their ``role`` and ``text``, the ``formatted`` string, and
    ``loss_text``, the unescaped text of the tokens that contribute to the loss.
    """
    get_decoder = cache_per_worker(
        trees.sparkSession,
        load_decoder,
        read_tokenizer_definition(tokenizer_path),
        SPECIAL_TOKENS,
    )
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_SCHEMA))

    def decode_tree(tree: pa.StructScalar) -> Iterator[dict]:
        ids, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("token_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            intervals = _get_attention_intervals(
                tree["nodes"][conversation["node"]].as_py()
            )
            path = np.concatenate(
                [
                    np.arange(interval["start"], interval["stop"])
                    for interval in intervals
                ]
            )
            loss_indices = path[mask[path]]
            texts = get_decoder().decode(
                ids[np.concatenate([path, loss_indices])],
                lengths_to_offsets([len(path), len(loss_indices)]),
            )
            formatted, loss_text = texts.to_pylist()
            yield {
                "conv_id": conversation["conv_id"],
                "turns": list(_parse_turns(formatted)),
                "formatted": formatted,
                "loss_text": _unescape(loss_text),
            }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(list(decode_tree(tree)), schema)

    return trees.select("token_ids", "loss_mask", "nodes", "conversations").mapInArrow(
        decode_partition, _CONVERSATION_SCHEMA
    )
