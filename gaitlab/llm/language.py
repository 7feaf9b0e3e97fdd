"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds a mask with one bit per language, so the
masks at an n-gram's slots, ANDed, name all languages that contain the n-gram. A text
gets the language with the most of its n-grams, after taking off those that the
filter reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaitlab.llm.fingerprints import BYTE_CODES, text_bytes, windows_of
from gaitlab.llm.tables import read_table
from gaitlab.llm.words import text_slices

GRAM_BYTES = 5
HASHES = 3
SLOT_BITS = 21
SAMPLE_ROWS = 4000
FOREIGN = 0.05
UNKNOWN = "und"
SEGMENT_BYTES = 1 << 20
FOLDED = BYTE_CODES.copy()
FOLDED[65:91] = BYTE_CODES[97:123]
ASCII_LETTERS = np.zeros(256, bool)
ASCII_LETTERS[65:91] = ASCII_LETTERS[97:123] = True


class LanguageFilter(NamedTuple):
    """languages from most to least common in the training rows; chance[i] is how often
    the filter reports language i for an n-gram that it lacks."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (grams >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams of labelled texts with their numbers, for some megabytes of text and language."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        langs = batch.column("lang")
        for lang in langs.unique():
            raw, ends = text_bytes(batch.filter(pc.equal(langs, lang)).column("text"))
            grams = windows_of(FOLDED[raw], GRAM_BYTES)
            room = np.repeat(ends[1:], np.diff(ends))[: len(grams)] - np.arange(len(grams))
            found, counts = np.unique(grams[room >= GRAM_BYTES], return_counts=True)
            columns = [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, foreign: float = FOREIGN) -> LanguageFilter:
    """Learn a filter from labelled (doc_id, text, lang; null languages or texts are left out).

    About sample_rows rows of each language are used, chosen by a hash of doc_id; each of
    their n-grams enters the filter. One that is under foreign times as frequent in a
    language as in another comes from quotations and wrong labels there, and counts for
    the other only. The filter has a fixed size: more n-grams only raise chance.
    """
    known = labelled.where("lang is not null and text is not null")
    totals = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not totals:
        return LanguageFilter([], np.zeros(1 << SLOT_BITS, np.uint8), np.zeros(0))
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; a mask holds 64")
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    for lang, total in totals.items():
        chosen |= (F.col("lang") == lang) & (draw < int(1_000_000 * min(1.0, sample_rows / total)) + 1)
    parts = known.where(chosen).select("text", "lang").mapInArrow(_grams, "lang string, gram long, n long")
    counted = parts.groupBy("gram", "lang").agg(F.sum("n").alias("n")).checkpoint()
    sizes = {row["lang"]: row["n"] for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rates = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)) / sizes.get(lang, 1) for lang in languages]
    highest = F.array_max(F.col("rates"))
    mask = F.lit(0).cast("long")
    for i in range(len(languages)):
        own = (F.col("rates")[i] > 0) & (F.col("rates")[i] >= foreign * highest)
        mask = mask.bitwiseOR(F.when(own, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(0))
    slots = F.array(*[F.shiftrightunsigned("gram", i * SLOT_BITS).bitwiseAND((1 << SLOT_BITS) - 1) for i in range(HASHES)])
    placed = counted.groupBy("gram").agg(F.array(*rates).alias("rates")).select(F.explode(slots).alias("slot"), mask.alias("mask"))
    merged = placed.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    kind = np.min_scalar_type((1 << len(languages)) - 1)
    masks = np.zeros(1 << SLOT_BITS, kind)
    masks[merged["slot"].to_numpy()] = merged["mask"].to_numpy().view(np.uint64).astype(kind)
    filled = [((masks >> kind.type(i)) & kind.type(1)).mean() for i in range(len(languages))]
    return LanguageFilter(languages, masks, np.array(filled) ** HASHES)


def _has_letter(raw: np.ndarray) -> bool:
    return bool(ASCII_LETTERS[raw].any()) or any(map(str.isalpha, raw.tobytes().decode(errors="ignore")))


def language_counts(model: LanguageFilter, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its n-grams in each language (texts x languages) and in all."""
    counts = np.zeros((len(ends) - 1, len(model.languages)), np.int64)
    totals = np.maximum(np.diff(ends) - GRAM_BYTES + 1, 0)
    for low in range(0, len(raw), SEGMENT_BYTES):
        grams = windows_of(FOLDED[raw[low : low + SEGMENT_BYTES + GRAM_BYTES - 1]], GRAM_BYTES)
        if not len(grams):
            break
        found = None
        for slots in _slots(grams):
            found = model.masks[slots] if found is None else found & model.masks[slots]
        first, last = np.searchsorted(ends, [low, low + len(grams) - 1], side="right") - 1
        inner = ends[first + 1 : last + 1]
        for back in range(1, GRAM_BYTES):  # n-grams that reach into the next text
            at = inner - back - low
            found[at[at >= 0]] = 0
        over = ends[last + 1] - GRAM_BYTES + 1 - low
        found[max(over, 0) :] = 0
        texts = np.flatnonzero(np.diff(ends[first : last + 2])) + first
        starts = np.maximum(ends[texts] - low, 0)
        for i in range(len(model.languages)):
            bits = (found >> found.dtype.type(i)) & found.dtype.type(1)
            counts[texts, i] += np.add.reduceat(bits, starts, dtype=np.int64)
    return counts, totals


def identify_languages(docs: DataFrame, model: LanguageFilter, keep_text: bool = True) -> DataFrame:
    """docs with lang_pred and score (0 to 1, the share of n-grams that speak for it).

    docs has a text column, which is left out of the result unless keep_text is set.
    A text that is null or has no letter gets und and 0. So does every text if the
    model has no languages. A text too short for an n-gram gets the most common
    language with score 0. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, ends = text_bytes(batch.column("text"))
            counts, totals = language_counts(model, raw, ends)
            letters = np.array([_has_letter(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], bool)
            names, scores = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
            if model.languages:
                true = np.maximum(counts - totals[:, None] * model.chance, 0) / (1 - model.chance)
                best = true.argmax(axis=1)
                names[letters] = np.array(model.languages, object)[best[letters]]
                share = true[np.arange(len(best)), best] / np.maximum(totals, 1)
                scores[letters] = np.clip(share, 0, 1)[letters]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"]
            )

    kept = [name for name in docs.columns if keep_text or name != "text"]
    schema = StructType([docs.schema[name] for name in kept]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(identify, schema)


def held_out(doc_id: Column) -> Column:
    """The fixed quarter of rows that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; held_out rows took no part in learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
