"""Removing passages of words that an earlier document, or an earlier place, has too.

Every document is cut into non-overlapping blocks of words, the anchors. Rolling
windows of the block's length over all other text probe them. A repeat of at least
2 * BLOCK_WORDS words always covers a whole anchor, so places without a hit cannot
repeat; around the hits, windows of the full length settle how far a repeat extends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.fingerprints import text_bytes, windows_of, word_starts, words_at
from gaitlab.llm.meetings import contains, dealt, keys_of, met, packed, received, table, unpacked
from gaitlab.llm.tables import parts_for, read_table

WINDOW_WORDS = 20
BLOCK_WORDS = 10
CHUNK_BYTES = 16 << 20
PROBE_BYTES = 4
WINDOW_KEY_BYTES = 6
SENT = "bucket int, chunk int, keys binary, anchors binary"


def chunks_in_order(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """doc_id, text and chunk, where a later chunk has only larger ids, and the number of chunks."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chunks = parts_for(docs, chunk_bytes)
    shares = F.array(*[F.lit(i / chunks) for i in range(1, chunks)])
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * chunks)).first()[0] if chunks > 1 else None
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<long>")
    # null ids come first
    chunk: Column = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda bound: bound <= F.col("doc_id"))))
    return docs.withColumn("chunk", chunk.cast("int")), chunks


def _ordered(rows: pa.Table) -> pa.Table:
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return rows.combine_chunks().take(pc.sort_indices(rows, sort_keys=keys, null_placement="at_start"))


def _words(rows: pa.Table):
    raw, ends = text_bytes(rows["text"])
    return words_at(raw, ends, word_starts(raw, ends))


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document without the words of every 20-word window that starts earlier too.

    docs has doc_id and text. Earlier means a smaller doc_id, or a smaller place in the
    same document; rows with the same id are taken in the order of their texts, null
    ids first. Windows are judged on the texts as given. Result: doc_id, text (kept
    words joined by one space; a null text gives an empty one), n_words and n_removed.
    Fingerprints of 64 bits stand for windows.
    """
    ordered, buckets = chunks_in_order(docs, chunk_bytes)
    by_chunk = lambda frame: frame.groupBy("chunk")

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        words = _words(rows)
        found = windows_of(words.hashes, BLOCK_WORDS)
        keys = keys_of(found, buckets, PROBE_BYTES)
        whole = words.room()[: len(keys)] >= BLOCK_WORDS
        place = np.arange(len(keys)) - np.repeat(words.first[:-1], np.diff(words.first))[: len(keys)]
        probes, anchors = np.unique(keys[whole]), np.unique(keys[whole & (place % BLOCK_WORDS == 0)])
        return table(key[0].as_py(), buckets, keys=dealt(probes, buckets, PROBE_BYTES), anchors=dealt(anchors, buckets, PROBE_BYTES))

    def probe(rows: pa.Table) -> pa.Table:
        keys = unpacked(rows["keys"], PROBE_BYTES)
        shared = np.unique(np.concatenate([part[hit] for part, hit in zip(keys, met(keys), strict=True)]))
        hits = [anchors[contains(shared, anchors)] for anchors in unpacked(rows["anchors"], PROBE_BYTES)]
        return _reply(rows, hits, PROBE_BYTES)

    def extend(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        words = _words(rows)
        blocks = keys_of(windows_of(words.hashes, BLOCK_WORDS), buckets, PROBE_BYTES)
        place = np.arange(len(blocks)) - np.repeat(words.first[:-1], np.diff(words.first))[: len(blocks)]
        anchors = np.flatnonzero((place % BLOCK_WORDS == 0) & (words.room()[: len(blocks)] >= BLOCK_WORDS))
        hits = anchors[contains(received(replies, "keys", PROBE_BYTES), blocks[anchors])]
        near = np.zeros(len(words.hashes) + 1, np.int32)  # windows that cover a whole anchor with a hit
        np.add.at(near, np.maximum(hits - (WINDOW_WORDS - BLOCK_WORDS), 0), 1)
        np.add.at(near, hits + 1, -1)
        windows = windows_of(words.hashes, WINDOW_WORDS)
        fit = (np.cumsum(near)[: len(windows)] > 0) & (words.room()[: len(windows)] >= WINDOW_WORDS)
        keys = np.unique(keys_of(windows[fit], buckets, WINDOW_KEY_BYTES))
        return _with_null(table(key[0].as_py(), buckets, keys=dealt(keys, buckets, WINDOW_KEY_BYTES)))

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        keys = unpacked(rows["keys"], WINDOW_KEY_BYTES)
        return _reply(rows, [part[hit] for part, hit in zip(keys, met(keys, later=True), strict=True)], WINDOW_KEY_BYTES)

    def remove(rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows = _ordered(rows)
        words = _words(rows)
        windows = windows_of(words.hashes, WINDOW_WORDS)
        at = np.flatnonzero(words.room()[: len(windows)] >= WINDOW_WORDS)
        again = contains(received(replies, "keys", WINDOW_KEY_BYTES), keys_of(windows[at], buckets, WINDOW_KEY_BYTES))
        first = np.zeros(len(at), bool)
        first[np.unique(windows[at], return_index=True)[1]] = True
        hits = at[again | ~first]
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        cover[hits] += 1
        cover[hits + WINDOW_WORDS] -= 1
        kept = np.cumsum(cover)[:-1] == 0
        texts, removed = [], []
        for text, low, high in zip(rows["text"], words.first[:-1], words.first[1:], strict=True):
            own, parts = kept[low:high], (text.as_py() or "").encode().split()
            removed.append(len(parts) - int(own.sum()))
            texts.append(b" ".join(parts if own.all() else [parts[i] for i in np.flatnonzero(own)]).decode())
        return pa.table({"doc_id": rows["doc_id"], "text": pa.array(texts, pa.string()), "n_words": np.diff(words.first), "n_removed": pa.array(removed, pa.int64())})

    hits = by_chunk(ordered).applyInArrow(send, SENT).groupBy("bucket").applyInArrow(probe, SENT)
    near = by_chunk(ordered).cogroup(by_chunk(hits)).applyInArrow(extend, SENT)
    repeats = near.groupBy("bucket").applyInArrow(settle, SENT)
    result = "doc_id long, text string, n_words long, n_removed long"
    return by_chunk(ordered).cogroup(by_chunk(repeats)).applyInArrow(remove, result)


def _with_null(rows: pa.Table) -> pa.Table:
    return rows.append_column("anchors", pa.nulls(rows.num_rows, pa.binary()))


def _reply(rows: pa.Table, hits: list[np.ndarray], width: int) -> pa.Table:
    """What a bucket tells each chunk: which of its keys were met."""
    bounds = np.cumsum([0, *map(len, hits)])
    keys = packed(np.concatenate(hits), bounds, width)
    return _with_null(pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"], "keys": keys}).filter(pa.array(np.diff(bounds) > 0)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
