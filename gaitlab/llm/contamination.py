"""Benchmark questions in training documents, even with other numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders. A
document that shares enough template windows with a benchmark item is a copy of it.
Numbers and units may each have changed on their own; names are exchanged one for one.
A capital that opens a sentence may or may not begin a name, so texts are read both ways.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.fingerprints import LOWER_CODES, Words, mixed, text_bytes, windows_of, word_starts, words_at, words_of
from gaitlab.llm.tables import read_table, small_or_shuffled

WINDOW_WORDS = 8
LEAST_LITERALS = 4
LEAST_ITEM_LITERALS = 3
ITEM_SHARE = 0.5
FILTER_BITS = 21
BATCH_TEXTS = 1000
BATCH_COPIES = 200
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce "
    "ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars cent cents euro euros percent degree degrees mph kmh"
)
UNIT_HASHES = words_of(pa.array([UNITS]), LOWER_CODES).hashes
NUMBER, UNIT, NAME = mixed(np.arange(1, 4, dtype=np.uint64))
READING_CODES = mixed(np.arange(4, 6, dtype=np.uint64))
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
STOPS = np.zeros(256, bool)
STOPS[list(b".!?:\n")] = True


class Reading(NamedTuple):
    """For each word its template value and its slot value (0: a literal word, odd: a name)."""

    template: np.ndarray
    slots: np.ndarray


def _split(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Bytes of all texts, the same with spaces for punctuation, where words start, and the words."""
    raw, ends = text_bytes(column)
    plain = np.where(PUNCTUATION[raw], np.uint8(32), raw)
    starts = word_starts(plain, ends)
    return raw, plain, starts, words_at(plain, ends, starts, LOWER_CODES)


def templates(column: pa.Array) -> tuple[list[Reading], np.ndarray]:
    """Two readings of all words, and the number of the first word of each text.

    Words are runs of letters and digits in either case. One with a digit is a number;
    a unit follows a number; a name has a capital, in the first reading only inside a
    sentence and in the second also where it opens one.
    """
    raw, plain, starts, words = _split(column)
    if not len(starts):
        return [Reading(words.hashes, words.hashes)] * 2, words.first
    digits = np.maximum.reduceat((plain >= 48) & (plain <= 57), starts)
    first, second = plain[starts], plain[np.minimum(starts + 1, len(plain) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    stops = np.cumsum(STOPS[raw], dtype=np.int64)[starts]
    inside = np.zeros(len(starts), bool)
    inside[1:] = stops[1:] == stops[:-1]
    unit = np.zeros(len(starts), bool)
    unit[1:] = digits[:-1] & np.isin(words.hashes[1:], UNIT_HASHES)
    opening = words.first[:-1][words.first[:-1] < len(starts)]
    inside[opening] = unit[opening] = False
    readings = []
    for name in (capital & inside, capital):
        kind = np.select([digits, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
        values = np.where(kind == NAME, words.hashes | np.uint64(1), words.hashes & ~np.uint64(1) | np.uint64(2))
        readings.append(Reading(np.where(kind > 0, kind, words.hashes), np.where(kind > 0, values, np.uint64(0))))
    return readings, words.first


WINDOW_COLUMNS = ["reading", "window", "at", "slots"]
WINDOW_SCHEMA = "reading int, window long, at long, slots array<long>"


def template_windows(texts: DataFrame, key: str, sizes: Sequence[int] = (WINDOW_WORDS,), least_literals: int = LEAST_LITERALS,
                     among: np.ndarray | None = None) -> DataFrame:
    """Windows of template words of texts (key, text), of each size: key, reading, window, at, slots.

    Each text gives the windows of both readings, which never equal each other.
    Windows with under least_literals literal words say too little and are left out.
    among is a table of 2**FILTER_BITS flags; windows it does not flag are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(low, BATCH_TEXTS)
                readings, first = templates(part.column("text"))
                for reading, (template, slots) in enumerate(readings):
                    literals = np.concatenate([[0], np.cumsum(slots == 0)])
                    for size in sizes:
                        windows = windows_of(template, size) ^ READING_CODES[reading]
                        fit = literals[size:] - literals[:-size] >= least_literals
                        if among is not None:
                            fit &= among[windows >> np.uint64(64 - FILTER_BITS)]
                        at = np.flatnonzero(fit)
                        text = np.searchsorted(first, at, side="right") - 1
                        whole = at + size <= first[text + 1]
                        at, text = at[whole], text[whole]
                        values = pa.array(slots[at[:, None] + np.arange(size)].ravel().view(np.int64))
                        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), values)
                        numbers = pa.array(np.full(len(at), reading), pa.int32())
                        columns = [part.column(key).take(pa.array(text)), numbers, pa.array(windows[at].view(np.int64)), pa.array(at - first[text]), lists]
                        yield pa.RecordBatch.from_arrays(columns, [key, *WINDOW_COLUMNS])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(cut, f"`{key}` long, {WINDOW_SCHEMA}")


def _whole_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One template window of all words, per reading, for each item with LEAST_ITEM_LITERALS literal words."""
    for batch in batches:
        readings, first = templates(batch.column("text"))
        for reading, (template, slots) in enumerate(readings):
            own = [i for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)) if (slots[a:b] == 0).sum() >= LEAST_ITEM_LITERALS]
            spans = [slice(first[i], first[i + 1]) for i in own]
            windows = [windows_of(template[span], span.stop - span.start)[0] ^ READING_CODES[reading] for span in spans]
            columns = [
                batch.column("item_id").take(pa.array(own, pa.int64())),
                pa.array(np.full(len(own), reading), pa.int32()),
                pa.array(np.array(windows, np.uint64).view(np.int64)),
                pa.array(np.zeros(len(own), np.int64)),
                pa.array([slots[span].view(np.int64) for span in spans], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", *WINDOW_COLUMNS])


def _flags(windows: DataFrame) -> np.ndarray:
    """Which values of their first FILTER_BITS bits the windows have. The table has a
    fixed size; a longer benchmark only makes it let more through."""
    slots = windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()["slot"]
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[slots.to_numpy()] = True
    return flags


def _without_conflicts(hits: list[dict]) -> list[dict]:
    """The windows of one copy in which each name stands for one name of the item.

    Of names that compete for the same partner, the pair in more windows counts.
    """
    names = [{pair for pair in zip(hit["item_slots"], hit["slots"], strict=True) if pair[0] & 1} for hit in hits]
    counts = Counter(pair for pairs in names for pair in pairs)
    partners, taken = {}, set()
    for old, new in sorted(counts, key=lambda pair: (-counts[pair], pair)):
        if old not in partners and new not in taken:
            partners[old] = new
            taken.add(new)
    return [hit for hit, pairs in zip(hits, names, strict=True) if all(partners.get(old) == new for old, new in pairs)]


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each copy its windows without conflicts, and those of them that are verbatim."""
    parts = (batch.slice(low, BATCH_COPIES) for batch in batches for low in range(0, batch.num_rows, BATCH_COPIES))
    for batch in parts:  # nested lists take up much memory as Python objects
        kept = [_without_conflicts(hits) for hits in batch.column("hits").to_pylist()]
        windows = [[hit["window"] for hit in hits] for hits in kept]
        same = [[hit["window"] for hit in hits if hit["item_slots"] == hit["slots"]] for hits in kept]
        columns = [pa.array(lists, pa.list_(pa.int64())) for lists in (windows, same)]
        keys = ["doc_id", "item_id", "reading"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, keys), *columns], [*keys, "windows", "same"])


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One window of all words for each item that has words."""
    for batch in batches:
        words = _split(batch.column("text"))[-1]
        sizes = np.diff(words.first)
        own = np.flatnonzero(sizes)
        windows = [windows_of(words.hashes[words.first[i] : words.first[i + 1]], int(sizes[i]))[0] for i in own]
        columns = [batch.column("item_id").take(pa.array(own)), pa.array(sizes[own]), pa.array(np.array(windows, np.uint64).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "size", "window"])


def _verbatim_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs doc_id, item_id of a document and an item whose words it has in a row."""
    whole = items.mapInArrow(_whole_items, "item_id long, size long, window long").checkpoint()
    sizes = [row["size"] for row in whole.select("size").distinct().collect()]
    if not sizes:
        return whole.select(F.col("item_id").alias("doc_id"), "item_id")
    among = _flags(whole)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(low, BATCH_TEXTS)
                words = _split(part.column("text"))[-1]
                for size in sizes:
                    windows = windows_of(words.hashes, size)
                    at = np.flatnonzero(among[windows >> np.uint64(64 - FILTER_BITS)])
                    text = np.searchsorted(words.first, at, side="right") - 1
                    inside = at + size <= words.first[text + 1]
                    found = np.unique(np.column_stack([text[inside], windows[at[inside]].view(np.int64)]), axis=0)
                    columns = [part.column("doc_id").take(pa.array(found[:, 0])), pa.array(found[:, 1])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "window"])

    windows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, window long")
    return windows.join(small_or_shuffled(whole), "window").select("doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = ITEM_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with other slot values or not.

    docs has doc_id and text, benchmark item_id and text. A pair counts if at least
    share of the item's windows are in the document, in either reading; windows that
    break the exchange of names one for one do not count. Result: doc_id, item_id,
    matched and item_windows (windows, in the reading with the larger share), verbatim
    (no slot value in the matched windows was exchanged). Items that are too short for a
    window, or whose windows are nearly all numbers and names, count as one window of all
    their words; with under LEAST_ITEM_LITERALS literal words only a verbatim copy matches
    it, as "12 plus 7" would be anywhere. Texts without words match nothing. Rows with the same id count as one text.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    index = template_windows(items, "item_id").checkpoint()
    lengths, least = [WINDOW_WORDS], LEAST_LITERALS
    rest = items.join(index.select("item_id").distinct(), "item_id", "left_anti").checkpoint()
    if not rest.isEmpty():
        whole = rest.mapInArrow(_whole_templates, f"item_id long, {WINDOW_SCHEMA}").checkpoint()
        lengths = sorted({WINDOW_WORDS, *[row[0] for row in whole.select(F.size("slots")).distinct().collect()]})
        least = LEAST_ITEM_LITERALS
        index = index.union(whole)
    sizes = index.groupBy("item_id", "reading").agg(F.count_distinct("window").alias("item_windows"))
    item = index.select("item_id", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    hits = template_windows(docs, "doc_id", lengths, least, _flags(index)).join(item, "window")
    # windows at one distance from the item's come from one copy of it
    copies = hits.groupBy("doc_id", "item_id", "reading", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("window", "item_slots", "slots")).alias("hits")
    )
    distinct = lambda name: F.size(F.array_distinct(F.flatten(F.collect_list(name))))
    found = F.struct((F.col("matched") / F.col("item_windows")).alias("share"), "matched", "item_windows", "verbatim")
    changed = (
        copies.drop("shift")
        .mapInArrow(_matches, "doc_id long, item_id long, reading int, windows array<long>, same array<long>")
        .groupBy("doc_id", "item_id", "reading")
        .agg(distinct("windows").alias("matched"), (distinct("same") == distinct("windows")).alias("verbatim"))
        .join(sizes, ["item_id", "reading"])
        .where(F.col("matched") >= share * F.col("item_windows"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(found).alias("found"))
        .select("doc_id", "item_id", "found.matched", "found.item_windows", "found.verbatim")
    )
    if rest.isEmpty():
        return changed
    rest = rest.join(sizes.select("item_id").distinct(), "item_id", "left_anti").checkpoint()
    if rest.isEmpty():
        return changed
    one = F.lit(1)
    short = _verbatim_copies(docs, rest).select("doc_id", "item_id", one.alias("matched"), one.cast("long").alias("item_windows"), F.lit(True).alias("verbatim"))
    return changed.union(short)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
