"""Near copies found by their minimum hashes, in tables keyed by pairs of smaller collections.

A table of texts finds two similar ones if several minimum hashes of their shingles agree.
Many tables are needed to miss nothing, and each would take hashes of its own. Instead there
are two collections of short keys, and every pair of a left and a right one keys a table: 16
keys on each side make 256 tables, from 128 hashes in place of 2048. Two texts with a
similarity of 0.85 meet in one of them but for a chance of 0.00002. All texts that meet are
compared by their whole sets, or lie in one group already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.components import connected_components
from gaitlab.llm.fingerprints import BASE, LOWER_CODES, mixed, powers, windows_of, words_of
from gaitlab.llm.meetings import packed, unpacked
from gaitlab.llm.tables import read_table, small_or_shuffled, written
from gaitlab.llm.words import text_slices

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
KEYS_A_SIDE = 16
HASHES_A_KEY = 4
TOKEN_BYTES = 6
HASH_FACTORS = np.random.default_rng(13).integers(1, 2**63, 2 * KEYS_A_SIDE * HASHES_A_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNED = "doc_id long, text_hash long, n_shingles long, set_id long, halves array<int>"


def shingles_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one text after the other, and where each
    text's start, with the end of the last. A text with fewer words than a shingle has is one."""
    words = words_of(column, LOWER_CODES)
    windows = windows_of(words.hashes, SHINGLE_WORDS)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= SHINGLE_WORDS:
            sets.append(np.unique(windows[low : high - SHINGLE_WORDS + 1]))
        else:
            sets.append(windows_of(words.hashes[low:high], high - low) if high > low else windows[:0])
    bounds = np.concatenate([[0], np.cumsum([len(one) for one in sets], dtype=np.int64)])
    return np.concatenate([*sets, windows[:0]]), bounds


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set: its size, its fingerprint and the short keys of both sides."""
    for batch in batches:
        for part in text_slices(batch):
            tokens, bounds = shingles_of(part.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            starts = bounds[:-1][full]
            halves = np.empty((len(full), 2 * KEYS_A_SIDE), np.int32)
            set_ids = np.zeros(len(full), np.int64)
            if len(full):
                place = np.arange(len(tokens)) - np.repeat(starts, sizes[full])
                set_ids = mixed(np.add.reduceat(tokens * powers(BASE, int(sizes.max()))[place], starts)).view(np.int64)
                for key in range(halves.shape[1]):
                    joined = np.zeros(len(full), np.uint64)
                    for factor in HASH_FACTORS[key * HASHES_A_KEY : (key + 1) * HASHES_A_KEY]:
                        joined = joined * BASE + np.minimum.reduceat(tokens * factor, starts)
                    halves[:, key] = (mixed(joined) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            row = np.full(len(sizes), -1)
            row[full] = np.arange(len(full))
            which = pa.array(row, mask=row < 0)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(halves.ravel()), halves.shape[1]).cast(pa.list_(pa.int32()))
            columns = [part.column("doc_id"), part.column("text_hash"), pa.array(sizes), pa.array(set_ids).take(which), keys.take(which)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id", "halves"])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            tokens, bounds = shingles_of(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("set_id"), packed(tokens, bounds, TOKEN_BYTES)], ["set_id", "tokens"])


def _tables(sets: DataFrame) -> DataFrame:
    """The tables' entries: key, left and right (the places of its halves), set_id, n_shingles
    and weight, how often the set's short keys occur.

    Sets can share a table's key only if they share both of its halves, so only halves that
    several sets have are combined.
    """
    halves = sets.select("set_id", "n_shingles", F.posexplode("halves").alias("at", "half"))
    shared = small_or_shuffled(written(halves.groupBy("at", "half").agg(F.count("*").alias("n")).where("n > 1")))
    half = F.struct("at", "half")
    side = lambda left: F.collect_list(F.when((F.col("at") < KEYS_A_SIDE) == F.lit(left), half))
    own = halves.join(shared, ["at", "half"]).groupBy("set_id", "n_shingles").agg(
        F.sum("n").alias("weight"), side(True).alias("left"), side(False).alias("right"))
    pairs = own.select("set_id", "n_shingles", "weight", "right", F.explode("left").alias("one")).select(
        "set_id", "n_shingles", "weight", "one", F.explode("right").alias("other"))
    key = F.xxhash64("one.at", "one.half", "other.at", "other.half").alias("key")
    return pairs.select(key, F.col("one.at").alias("left"), F.col("other.at").alias("right"), "set_id", "n_shingles", "weight")


def _alike(left: np.ndarray, right: np.ndarray) -> bool:
    union = len(np.unique(np.concatenate([left, right])))
    return 100 * (len(left) + len(right) - union) >= LEAST_PERCENT * union


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [unpacked(batch.column(name), TOKEN_BYTES) for name in ("tokens", "others")]
        linked = pa.array([_alike(*pair) for pair in zip(*sides, strict=True)], pa.bool_())
        yield batch.select(["a", "b"]).filter(linked)


def _links(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sets that are similar enough, by their whole sets."""
    own = tokens.select(F.col("set_id").alias("a"), "tokens")
    others = tokens.select(F.col("set_id").alias("b"), F.col("tokens").alias("others"))
    return pairs.join(own, "a").join(others, "b").select("a", "b", "tokens", "others").mapInArrow(_verify, "a long, b long")


def _shared_sizes(tokens: DataFrame) -> DataFrame:
    """Sets without too many shingles of their own: set_id and n_shared, how many of its
    shingles another set of tokens has too.

    A near copy whose changes are nowhere else can thus be ruled out by itself, however
    many copies of the same text there are.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = unpacked(part.column("tokens"), TOKEN_BYTES)
                owner = np.repeat(np.arange(len(values)), [len(one) for one in values])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), part.column("set_id").take(pa.array(owner))], ["token", "set_id"])

    owners = tokens.select("set_id", "tokens").mapInArrow(spread, "token long, set_id long").groupBy("token").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id"))
    alone = owners.where("n = 1").groupBy("set_id").agg(F.count("*").alias("alone"))
    size = F.octet_length("tokens") / TOKEN_BYTES
    sizes = tokens.select("set_id", size.cast("long").alias("n")).join(alone, "set_id", "left").withColumn("n_shared", F.col("n") - F.coalesce("alone", F.lit(0)))
    return sizes.where(f"100 * n_shared >= {LEAST_PERCENT} * n").select("set_id", "n_shared")


def _can_be_similar(one: str, other: str) -> str:
    """Whether two sets would be similar if they had all in common that each shares with any."""
    common = f"least({one}n_shared, {other}n_shared)"
    return f"100 * {common} >= {LEAST_PERCENT} * ({one}n_shingles + {other}n_shingles - {common})"


def _centre_pairs(entries: DataFrame) -> DataFrame:
    """Each set with the most ordinary one under each of its keys. Copies of one text thus
    meet that text, and not each other."""
    centre = F.max(F.struct("weight", "set_id", "n_shingles", "n_shared"))
    centres = entries.groupBy("key").agg(centre.alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = entries.join(centres.select("key", "centre"), "key").where(f"set_id <> centre.set_id and {_can_be_similar('', 'centre.')}")
    return met.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).distinct()


def _other_pairs(entries: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets that share a key but no group, each from the first table in which they meet."""
    entries = entries.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("of", F.coalesce("component", "set_id"))
    entries = written(entries.select("key", "left", "right", "set_id", "n_shingles", "n_shared", "of"))
    open_keys = entries.groupBy("key").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("key")
    entries = written(entries.join(open_keys, "key").join(sets.select("set_id", "halves"), "set_id"))
    own = F.struct("left", "right", "set_id", "of", "n_shingles", "n_shared", "halves")
    met = entries.select("key", own.alias("a")).join(entries.select("key", own.alias("b")), "key")
    first = lambda start: f"array_position(zip_with(slice(a.halves, {start + 1}, {KEYS_A_SIDE}), slice(b.halves, {start + 1}, {KEYS_A_SIDE}), (x, y) -> x = y), true) + {start - 1}"
    met = met.where(f"a.set_id < b.set_id and a.of <> b.of and {_can_be_similar('a.', 'b.')} and a.left = {first(0)} and a.right = {first(KEYS_A_SIDE)}")
    return met.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more: doc_id, n_shingles, component_id, kept.

    docs has doc_id and text. Similarity is that of the sets of distinct five-word shingles,
    with A-Z in lower case. component_id is the smallest doc_id that links lead to, the
    document itself included, and kept marks its document. Texts without words link with
    nothing. Each row gives one row; ids may repeat or be null. Null ids never name a group
    with other ids in it, and are kept only in one without.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    signed = written(texts.select("doc_id", "text_hash", "text").mapInArrow(_sign, SIGNED))
    sets = written(signed.where("set_id is not null").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash")).alias("source"), F.first("halves").alias("halves")))
    entries = written(_tables(sets))
    # texts are read again, one for each set that has met another
    met = entries.select("set_id").distinct().join(sets, "set_id").select("set_id", F.col("source.doc_id").alias("_id"), F.col("source.text_hash").alias("_hash"))
    met = small_or_shuffled(written(met))
    again = texts.join(met, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("set_id", "text")
    tokens = written(again.mapInArrow(_spell, "set_id long, tokens binary").groupBy("set_id").agg(F.first("tokens").alias("tokens")))
    entries = written(entries.join(small_or_shuffled(written(_shared_sizes(tokens))), "set_id"))
    groups = connected_components(_links(written(_centre_pairs(entries)), tokens))
    more = written(_links(_other_pairs(entries, groups, sets), tokens))
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = sets.select("set_id", "least", "n").join(groups, F.col("set_id") == F.col("node"), "left")
    named = written(named.where("n > 1 or node is not null").select("set_id", "least", F.coalesce("component", "set_id").alias("of")))
    least = named.groupBy("of").agg(F.min("least").alias("component_id"))
    names = small_or_shuffled(written(named.join(least, "of").select("set_id", "component_id")))
    found = signed.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
