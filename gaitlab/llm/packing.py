"""Packing tokenized documents into fixed-length training sequences.

Only the number of pieces of each length matters for a packing, and there are no more
lengths than a sequence has tokens. So the plan is made from that small histogram,
whatever the size of the corpus, and each piece then looks up its place by its length
and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gaitlab.llm.fingerprints import text_bytes, word_starts, words_at
from gaitlab.llm.tables import read_table
from gaitlab.llm.words import Remembered, Rows, distinct_of, text_slices

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
LINE_WORDS = 300
SLICE_BYTES = 2 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Run(NamedTuple):
    """Pieces of one length with ranks first_rank to first_rank + count - 1: per_bin of
    them go side by side into each sequence from first_bin on, starting at offset."""

    length: int
    first_rank: int
    count: int
    per_bin: int
    first_bin: int
    offset: int


class _Gaps:
    """Sequences by the room left in them, in runs of neighbouring numbers."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, gap: int, first_bin: int, count: int) -> None:
        if gap and count:
            if not self.runs[gap]:
                insort(self.sizes, gap)
            self.runs[gap].append((first_bin, count))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out a run of the smallest gap that holds length: gap, first bin, count."""
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        gap = self.sizes[at]
        first_bin, count = self.runs[gap].pop()
        if not self.runs[gap]:
            self.sizes.pop(at)
        return gap, first_bin, count


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for counts[length] pieces of each length in sequences of capacity tokens.

    Pieces over a third of the capacity are matched greedily, the longest with the
    longest that fits beside it; at most two share a sequence. Shorter pieces then go,
    longest first, to the tightest gap that holds them.
    """
    left = {length: count for length, count in counts.items() if count}
    placed: dict[int, int] = defaultdict(int)
    plan, gaps, bins = [], _Gaps(), 0

    def place(length: int, count: int, per_bin: int, first_bin: int, offset: int) -> None:
        plan.append(Run(length, placed[length], count, per_bin, first_bin, offset))
        placed[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at >= 0 and (large[at] < longest or left[longest] > 1):
            partner = large[at]
            count = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            place(longest, count, 1, bins, 0)
            place(partner, count, 1, bins, longest)
            gaps.add(capacity - longest - partner, bins, count)
        else:
            partner, count = longest, left[longest]
            place(longest, count, 1, bins, 0)
            gaps.add(capacity - longest, bins, count)
        bins += count
        large = [length for length in large if left[length]]
    for length in sorted((length for length in left if left[length]), reverse=True):
        while left[length]:
            found = gaps.tightest(length)
            if found is None:
                per_bin = capacity // length
                found = capacity, bins, -(-left[length] // per_bin)
                bins += found[2]
            gap, first_bin, count = found
            per_bin = gap // length
            full = min(count, left[length] // per_bin)
            if full:
                place(length, full * per_bin, per_bin, first_bin, capacity - gap)
                gaps.add(gap - per_bin * length, first_bin, full)
            rest = left[length] if full < count else 0
            if rest:  # fewer than one sequence would take
                place(length, rest, rest, first_bin + full, capacity - gap)
                gaps.add(gap - rest * length, first_bin + full, 1)
            used = full + bool(rest)
            gaps.add(gap, first_bin + used, count - used)
    return plan


_REMEMBERED: dict[str, Remembered] = {}


def _encoded_together(tokenizer: Tokenizer, words: list[str]) -> Rows:
    """Token ids of each word. Many words make one line, which costs less than a call for each;
    the place of a token in the line tells its word."""
    ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for low in range(0, len(words), LINE_WORDS):
        line = words[low : low + LINE_WORDS]
        found = tokenizer.encode("\n".join(line), add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in line])
        places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        ids.append(np.array(found.ids, np.uint32))
        sizes.append(np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(line)))
    return Rows(np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))


def _word_tokens(tokenizer_file: str) -> Remembered:
    """Token ids of words, kept for the worker's next tasks. The tokenizer drops white space and
    never joins across it, so words can be encoded apart from their texts."""
    if tokenizer_file not in _REMEMBERED:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _REMEMBERED[tokenizer_file] = Remembered(partial(_encoded_together, Tokenizer.from_file(tokenizer_file)))
    return _REMEMBERED[tokenizer_file]


def ended_tokens(texts: pa.Array, tokens: Remembered) -> Rows:
    """All token ids of each text, with the end, id 0, after them."""
    raw, ends = text_bytes(texts)
    starts = word_starts(raw, ends)
    stops = np.append(starts[1:], len(raw))
    words = words_at(raw, ends, starts)
    data = raw.tobytes()
    ids = tokens.ids(distinct_of(words.hashes), lambda at: data[starts[at] : stops[at]].rstrip())
    bounds = ids.bounds[words.first]
    return Rows(np.insert(ids.values, bounds[1:], 0), bounds + np.arange(len(bounds)))


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cut each document's tokens, ended by id 0, into pieces of at most capacity.

    docs has doc_id and text; a null text is an empty one, whose only token is the end.
    keep_ids adds the ids themselves as an array.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                ids, bounds = ended_tokens(part.column("text"), tokens)
                pieces = -(-np.diff(bounds) // capacity)
                text = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[text] + piece * capacity
                end = np.minimum(begin + capacity, bounds[text + 1])
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                checks = [zlib.crc32(data[4 * low : 4 * high]) for low, high in zip(begin.tolist(), end.tolist(), strict=True)]
                columns = [part.column("doc_id").take(pa.array(text)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(end - begin), pa.array(checks, pa.int64())]
                if keep_ids:  # pieces follow one another without a gap
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset (tokens before the piece in its sequence) to pieces.

    pieces has doc_id, piece and length (1 to capacity). It is read three times, so
    pass a checkpointed or written table. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    # pieces of one length are ranked in groups, so that a very common length spreads
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    runs = [tuple(map(int, run)) for run in plan_sequences(counts, capacity)]
    plan = spark.createDataFrame(
        runs, "length long, _first long, _count long, _per_bin long, _first_bin long, _offset long"
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    own = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    place = F.col("_rank") - F.col("_first")
    # the plan's size depends on capacity alone
    return ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & own).select(
        *pieces.columns,
        (F.col("_first_bin") + F.floor(place / F.col("_per_bin"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_per_bin") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize docs (doc_id, text) and pack them into sequences of at most capacity tokens."""
    return pack_pieces(tokenize_pieces(docs, tokenizer_file, capacity, keep_ids).checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048.

    The vocabulary file is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
