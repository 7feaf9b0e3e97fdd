"""Conversations as token sequences that share their common beginnings.

Conversations with the same first turns form a prefix tree. A sequence holds a part of
the tree depth first, each turn once. Position ids count along a conversation, and each
turn lists the token intervals of the turns before it, which are all that it may attend
to besides itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 8192
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
SPAN = "struct<start:int,end:int>"
SEQUENCES = (
    "ids array<int>, positions array<int>, "
    f"turns array<struct<start:int,end:int,loss:{SPAN},before:array<{SPAN}>,path:string>>"
)
TREE_NODE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("loss", span := pa.struct([("start", pa.int32()), ("end", pa.int32())])),
            ("before", pa.list_(span)),
            ("path", pa.string()),
        ]
    )
)


def escape(text: str) -> str:
    """Text in which no control string can stand: <| becomes <\\|, <\\| becomes <\\\\|, ..."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that escape was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [turn.removeprefix(ROLE).split(TEXT) for turn in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def with_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns in order, and path, which begins with the
    path of every conversation that this one continues."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    step = lambda turn: F.lpad(F.hex(F.xxhash64(turn["role"], turn["text"])), 16, "0")
    return whole.withColumn("path", F.array_join(F.transform("turns", step), ""))


def format_conversations(conversations: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences (ids, positions, turns) of all different conversations of with_paths.

    The conversations are sorted by path, which is the tree depth first, and cut into
    sequences of at most sequence_tokens: a conversation that no longer fits starts a new
    one, which repeats the turns it needs. So a beginning that very many share is spread
    over tasks. One that is longer by itself is kept whole, alone in a longer sequence.
    A turn that ends a conversation carries its path. loss covers the text of assistant
    turns.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        ids, positions, nodes, open_turns = [], [], [], []

        def encoded(turn: dict) -> tuple[str, list[list[int]]]:
            return turn["role"], [encode(part) for part in (ROLE + escape(turn["role"]) + TEXT, escape(turn["text"]), END)]

        def flush() -> pa.RecordBatch:
            columns = [pa.array([ids], pa.list_(pa.int32())), pa.array([positions], pa.list_(pa.int32())), pa.array([nodes], TREE_NODE)]
            return pa.RecordBatch.from_arrays(columns, ["ids", "positions", "turns"])

        for batch in batches:
            for path, turns in zip(batch.column("path"), batch.column("turns"), strict=True):
                path, turns = path.as_py(), turns.as_py()
                while open_turns and not path.startswith(open_turns[-1][0]):
                    open_turns.pop()
                new = [encoded(turn) for turn in turns[len(open_turns) :]]
                if ids and len(ids) + sum(len(part) for _, parts in new for part in parts) > sequence_tokens:
                    yield flush()
                    new = [encoded(turn) for turn in turns[: len(open_turns)]] + new
                    ids, positions, nodes, open_turns = [], [], [], []
                for depth, (role, parts) in enumerate(new, len(open_turns)):
                    start, before = len(ids), [node for _, node in open_turns]
                    text_start, text_end = start + len(parts[0]), start + len(parts[0]) + len(parts[1])
                    ids += [token for part in parts for token in part]
                    at = sum(node["end"] - node["start"] for node in before)
                    positions += range(at, at + len(ids) - start)
                    loss = {"start": text_start, "end": text_end} if role == "assistant" else None
                    nodes.append({"start": start, "end": len(ids), "loss": loss, "before": before, "path": None})
                    open_turns.append((path[: 16 * (depth + 1)], {"start": start, "end": len(ids)}))
                nodes[-1]["path"] = path  # shorter paths come first, so the last turn is new
        if ids:
            yield flush()

    distinct = conversations.groupBy("path").agg(F.first("turns").alias("turns"))
    return distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(emit, SEQUENCES)


def read_conversations(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Conversations as a model sees them in sequences: path, turns (role, text), loss
    (the texts under the loss mask) and formatted_chars."""
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for ids, nodes in zip(batch.column("ids"), batch.column("turns"), strict=True):
                ids, nodes, rows = ids.values.to_numpy(), nodes.as_py(), []
                decode = lambda span: tokenizer.decode(ids[span["start"] : span["end"]], skip_special_tokens=False)
                losses = {node["start"]: node["loss"] for node in nodes}
                for node in nodes:
                    if node["path"] is not None:
                        spans = [*node["before"], node]
                        formatted = "".join(map(decode, spans))
                        loss = [unescape(decode(losses[span["start"]])) for span in spans if losses[span["start"]]]
                        turns = [{"role": role, "text": text} for role, text in parse(formatted)]
                        rows.append((node["path"], turns, loss, len(formatted)))
                kinds = [pa.string(), turn_type, pa.list_(pa.string()), pa.int64()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["path", "turns", "loss", "formatted_chars"])

    return sequences.mapInArrow(read, "path string, turns array<struct<role:string,text:string>>, loss array<string>, formatted_chars long")


def conversation_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format all conversations (conv_id, turn, role, text) and digest what can be read back.

    Null roles and texts are empty. Turns with the same number are ordered by role and
    text, and all count. An empty table gives an empty table.
    """
    conversations = with_paths(turns)
    back = read_conversations(format_conversations(conversations, tokenizer_file), tokenizer_file)
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    digest = back.select(
        "path",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
    return conversations.select("conv_id", "path").join(digest, "path").drop("path")
