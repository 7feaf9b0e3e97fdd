"""Removing long byte strings that occur more than once, by prefix-free parsing.

A rolling hash over eight bytes triggers the phrases: each 200-byte string belongs to
the trigger with the smallest hash near its start, so equal strings belong to equal
phrases wherever they stand. Highly repetitive text thus becomes a short parse over a
dictionary of distinct phrases. The order of corpus suffixes matters here only as far
as which of them agree for 200 bytes. Phrases settle that for all of their strings at
once; only where phrases agree in their core but not at their ends are single strings
compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.fingerprints import BASE, BYTE_CODES, mixed, powers, text_bytes
from gaitlab.llm.meetings import contains, keys_of, met, packed, received, table, unpacked
from gaitlab.llm.tables import parts_for, read_table

STRING_BYTES = 200
CORE_BYTES = 128
TRIGGER_BYTES = 8
REACH = STRING_BYTES - CORE_BYTES + 1  # a trigger lies among so many first bytes of its strings
CHUNK_BYTES = 16 << 20
SEGMENT_BYTES = 1 << 20
CORE_KEY_BYTES = 5
KEY_BYTES = 6
SENT = "bucket int, chunk int, cores binary, phrases binary, strings binary"


class Phrases(NamedTuple):
    """Runs of neighbouring strings with the same trigger, from first to last."""

    first: np.ndarray
    last: np.ndarray
    cores: np.ndarray
    whole: np.ndarray


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of strings made of one at each place and one of width bytes that follows."""
    return left * powers(BASE, width + 1)[width] + right


def _parse(raw: np.ndarray, room: np.ndarray) -> tuple[Phrases, np.ndarray]:
    """Phrases of one segment and the fingerprints of its strings. room says for each
    start of a string how many bytes its text has from there on."""
    count, spans = len(room), {1: BYTE_CODES[raw]}
    for width in (1, 2, 4, 8, 16, 32, 64):
        spans[2 * width] = _joined(spans[width][:-width], spans[width][width:], width)
        if width not in (8, 64):
            del spans[width]
    at = np.arange(len(spans[8]), dtype=np.uint64)
    order = (mixed(spans[8]) >> np.uint64(24) << np.uint64(24)) | at
    low = order
    for width in (1, 2, 4, 8, 16, 32):
        low = np.minimum(low[:-width], low[width:])
    low = np.minimum(low[:count], low[REACH - 64 :][:count])
    trigger = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
    strings = _joined(spans[128][:count], spans[64][128 : 128 + count], 64)
    strings = mixed(_joined(strings, spans[8][192 : 192 + count], 8))
    fit = room >= STRING_BYTES
    edge = np.ones(count + 1, bool)
    edge[1:-1] = (trigger[1:] != trigger[:-1]) | (fit[1:] != fit[:-1])
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[fit[first]], last[fit[first]]
    # both end strings overlap, so they and their distances fix the whole phrase
    shape = ((last - first) * 256 + trigger[first] - first).astype(np.uint64)
    whole = mixed(strings[first] * BASE + strings[last] + mixed(shape))
    return Phrases(first, last, mixed(spans[128][trigger[first]]), whole), strings


def _segments(rows: pa.Table):
    """Phrases and strings of a chunk, some of its bytes at a time, and where they begin."""
    raw, ends = text_bytes(rows["text"])
    for low in range(0, len(raw) - STRING_BYTES + 1, SEGMENT_BYTES):
        high = min(low + SEGMENT_BYTES, len(raw) - STRING_BYTES + 1)
        at = np.arange(low, high)
        room = ends[np.searchsorted(ends, at, side="right")] - at
        yield low, *_parse(raw[low : high + STRING_BYTES - 1], room)


def _several(values: np.ndarray) -> np.ndarray:
    """Sorted values that occur more than once."""
    ordered = np.sort(values)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def remove_repeated_bytes(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document without the bytes of every 200-byte string that also starts elsewhere.

    docs has doc_id and text, taken as UTF-8; a null text is empty. Strings lie within
    one document, may overlap, and are judged on the texts as given. All copies go, the
    first too. Result: doc_id, kept (the remaining bytes, which may begin or end inside
    a character), n_bytes, n_removed and n_spans (unbroken removed stretches).
    Fingerprints of 64 bits stand for strings.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = parts_for(docs, chunk_bytes)
    place = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(buckets)).cast("int")
    chunks = docs.withColumn("chunk", place).groupBy("chunk")

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        cores, whole = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for _, phrases, _ in _segments(rows):
            cores.append(keys_of(phrases.cores, buckets, CORE_KEY_BYTES))
            whole.append(phrases.whole & np.uint64((1 << 8 * KEY_BYTES) - 1))
        core, phrase = np.concatenate(cores), np.concatenate(whole)
        phrase, at = np.unique(phrase, return_index=True)
        order = np.argsort(core[at], kind="stable")
        core, phrase = core[at][order], phrase[order]
        bounds = np.searchsorted(core, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(8 * CORE_KEY_BYTES))
        sent = packed(core, bounds, CORE_KEY_BYTES), packed(phrase, bounds, KEY_BYTES)
        return _sent(table(key[0].as_py(), buckets, cores=sent[0], phrases=sent[1]))

    def compare(rows: pa.Table) -> pa.Table:
        """Tell chunks which phrases stand in another chunk, and which cores have several phrases."""
        cores, phrases = unpacked(rows["cores"], CORE_KEY_BYTES), unpacked(rows["phrases"], KEY_BYTES)
        shared = [part[hit] for part, hit in zip(phrases, met(phrases), strict=True)]
        core, phrase = np.concatenate(cores), np.concatenate(phrases)
        _, one = np.unique(phrase, return_index=True)
        mixed_cores = _several(core[one])
        asked = [np.unique(part[contains(mixed_cores, part)]) for part in cores]
        return _reply(rows, cores=(asked, CORE_KEY_BYTES), phrases=(shared, KEY_BYTES))

    def single(rows: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Places and keys of the strings whose phrases agree with others only in part."""
        several = received(replies, "cores", CORE_KEY_BYTES)
        places, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for low, phrases, strings in _segments(rows):
            part = contains(several, keys_of(phrases.cores, buckets, CORE_KEY_BYTES))
            cover = np.zeros(len(strings) + 1, np.int8)
            cover[phrases.first[part]] += 1
            cover[phrases.last[part] + 1] -= 1
            at = np.flatnonzero(np.cumsum(cover[:-1], dtype=np.int8))
            places.append(at + low)
            keys.append(keys_of(strings[at], buckets, KEY_BYTES))
        return np.concatenate(places), np.concatenate(keys)

    def send_single(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        keys = np.unique(single(rows, replies)[1])
        bounds = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(8 * KEY_BYTES))
        return _sent(table(key[0].as_py(), buckets, strings=packed(keys, bounds, KEY_BYTES)))

    def compare_single(rows: pa.Table) -> pa.Table:
        strings = unpacked(rows["strings"], KEY_BYTES)
        return _reply(rows, strings=([part[hit] for part, hit in zip(strings, met(strings), strict=True)], KEY_BYTES))

    def remove(rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        raw, ends = text_bytes(rows["text"])
        cover = np.zeros(len(raw) + 1, np.int32)
        places, keys = single(rows, replies)
        hits = places[contains(received(replies, "strings", KEY_BYTES), keys) | contains(_several(keys), keys)]
        cover[hits] += 1
        cover[hits + STRING_BYTES] -= 1
        found = [(phrases.first + low, phrases.last + low, phrases.whole & np.uint64((1 << 8 * KEY_BYTES) - 1)) for low, phrases, _ in _segments(rows)]
        if found:
            first, last, whole = map(np.concatenate, zip(*found, strict=True))
            shared = np.sort(np.concatenate([np.empty(0, np.uint64), *unpacked(replies["phrases"], KEY_BYTES)]))
            again = contains(shared, whole) | contains(_several(whole), whole)
            np.add.at(cover, first[again], 1)
            np.add.at(cover, last[again] + STRING_BYTES, -1)
        removed = np.cumsum(cover)[:-1] > 0
        kept, counts, spans = [], [], []
        for low, high in zip(ends[:-1], ends[1:], strict=True):
            own = removed[low:high]
            counts.append(int(own.sum()))
            spans.append(int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum()))
            kept.append((raw[low:high][~own] if counts[-1] else raw[low:high]).tobytes())
        columns = {"kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(ends), "n_removed": pa.array(counts, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
        return pa.table({"doc_id": rows["doc_id"], **columns})

    answers = chunks.applyInArrow(send, SENT).groupBy("bucket").applyInArrow(compare, SENT)
    asked = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(send_single, SENT)
    singles = asked.groupBy("bucket").applyInArrow(compare_single, SENT)
    result = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return chunks.cogroup(answers.unionByName(singles).groupBy("chunk")).applyInArrow(remove, result)


def _sent(rows: pa.Table) -> pa.Table:
    names = ["bucket", "chunk", "cores", "phrases", "strings"]
    none = pa.nulls(rows.num_rows, pa.binary())
    return pa.table({name: rows[name] if name in rows.column_names else none for name in names})


def _reply(rows: pa.Table, **told: tuple[list[np.ndarray], int]) -> pa.Table:
    columns = {name: packed(np.concatenate(parts), np.cumsum([0, *map(len, parts)]), width) for name, (parts, width) in told.items()}
    return _sent(pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"], **columns}))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document occur elsewhere too, and a digest of what is left."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
