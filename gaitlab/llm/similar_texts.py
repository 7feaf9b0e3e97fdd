"""Joining texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two such sets share tokens among the first ones of each, whatever order all tokens are
put into. So a text is a candidate only if it shares enough of its first tokens under
every one of several orders. Candidates are linked to the most ordinary text around
them first, which joins large groups of copies without comparing all pairs; then all
pairs that share first tokens across different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.components import connected_components
from gaitlab.llm.fingerprints import BASE, LOWER_CODES, mixed, powers, windows_of, words_of
from gaitlab.llm.meetings import contains, dealt, keys_of, met, packed, received, table, unpacked
from gaitlab.llm.tables import parts_for, read_table, small_or_shuffled, written
from gaitlab.llm.words import text_slices

SHINGLE_WORDS = 5
CHUNK_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
KEY_BYTES = 4
TOKEN_BYTES = 5
ORDERS = mixed(np.arange(101, 103, dtype=np.uint64))
HUB_ORDERS = mixed(np.arange(201, 205, dtype=np.uint64))
COMMON_SETS = 10
COMMON_TOKENS = 1_000_000
SENT = "bucket int, chunk int, keys binary"
SETS = "doc_id long, n_shingles long, set_id long, rare double, tokens binary"


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text. A text of fewer words than a shingle
    has is one shingle; one without words has none."""
    for part in text_slices(pa.table({"text": column}), SLICE_BYTES):
        words = words_of(part["text"], LOWER_CODES)
        shingles = windows_of(words.hashes, SHINGLE_WORDS)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(shingles[low : high - SHINGLE_WORDS + 1])
            else:
                yield windows_of(words.hashes[low:high], high - low) if high > low else np.empty(0, np.uint64)


def _first(tokens: np.ndarray, order: np.uint64) -> np.ndarray:
    """Places of a set's first tokens under an order: enough that similar sets have a
    tenth of the smaller set in common there."""
    values = mixed(tokens ^ order)
    size = len(tokens) - -(-4 * len(tokens) // 5) + max(1, len(tokens) // 10)
    return values[np.argpartition(values, size - 1)[:size]] if size < len(tokens) else values


def _similar(left: np.ndarray, right: np.ndarray) -> bool:
    shared = len(left) + len(right) - len(np.unique(np.concatenate([left, right])))
    return 100 * shared >= 80 * (len(left) + len(right) - shared)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = unpacked(batch.column("tokens"), TOKEN_BYTES), unpacked(batch.column("others"), TOKEN_BYTES)
        linked = pa.array([_similar(a, b) for a, b in zip(left, right, strict=True)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sets that are similar."""
    own = sets.select(F.col("set_id").alias("a"), "tokens")
    others = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("others"))
    return pairs.join(own, "a").join(others, "b").select("a", "b", "tokens", "others").mapInArrow(_compare, "a long, b long")


def _ranked(tokens: np.ndarray, order: np.uint64, common: np.ndarray) -> np.ndarray:
    """Tokens by their place in an order that puts the common ones last."""
    return (mixed(tokens ^ order) >> np.uint64(1)) | (contains(common, tokens).astype(np.uint64) << np.uint64(63))


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Sizes within a tenth of each other mostly fall into one class."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(1.1)).astype(np.int64)


def _first_tokens(sets: DataFrame, order: np.uint64, common: np.ndarray) -> DataFrame:
    """Where each set can meet a similar one: set_id, size, place, smaller and key.

    Two sets of n and m tokens are similar if they share 4/9 of n + m. So the first
    token that they share stands near the start of both, the nearer the closer their
    sizes are. The key is that token with the size class of the smaller set: a larger
    set looks only into the classes that its token's place still allows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.empty((5, 0), np.int64)]
            for at, tokens in enumerate(unpacked(batch.column("tokens"), TOKEN_BYTES)):
                size = len(tokens)
                place = np.arange(size - -(-4 * size // 5) + 1)
                first = tokens[np.argsort(_ranked(tokens, order, common))[: len(place)]].view(np.int64) << 8
                near = first[: size // 9 + 1] | _size_class(np.array([size]))
                rows.append(np.stack([np.full(len(near), at), np.full(len(near), size), place[: len(near)], np.ones_like(near), near]))
                least, most = -(-4 * size // 5), np.minimum(size, (5 * size - 9 * place) // 4)
                low, high = _size_class(np.array([least]))[0], _size_class(most)
                for step in range(int(high[0] - low) + 1):
                    open_ = (most >= least) & (low + step <= high)
                    keys = first[open_] | (low + step)
                    rows.append(np.stack([np.full(len(keys), at), np.full(len(keys), size), place[open_], np.zeros_like(keys), keys]))
            at, size, place, smaller, key = np.concatenate(rows, axis=1)
            columns = [batch.column("set_id").take(pa.array(at)), pa.array(size), pa.array(place), pa.array(smaller.astype(bool)), pa.array(key)]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "size", "place", "smaller", "key"])

    return sets.select("set_id", "tokens").mapInArrow(cut, "set_id long, size long, place long, smaller boolean, key long")


def _common_tokens(sets: DataFrame) -> np.ndarray:
    """Tokens that many sets have, sorted. At most COMMON_TOKENS, since each takes up more
    than that share of all. They only shape the orders, so any choice is right."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *unpacked(batch.column("tokens"), TOKEN_BYTES)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    total = sets.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    least = max(COMMON_SETS, total // TOKEN_BYTES // COMMON_TOKENS)
    counted = sets.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = counted.where(F.col("n") > least).select("token").toArrow()
    return np.sort(common["token"].to_numpy().view(np.uint64))


def _spokes(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """Pairs of a set and the most ordinary one among those with the same first token.

    The orders are purely random here: what a group of copies shares is common. Its
    centre is the set with the smallest share of other tokens, the largest such one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets_here = unpacked(batch.column("tokens"), TOKEN_BYTES)
            rare = pa.array([1 - float(contains(common, tokens).mean()) for tokens in sets_here], pa.float64())
            size = pa.array([len(tokens) for tokens in sets_here], pa.int64())
            for order in HUB_ORDERS:
                keys = np.array([mixed(tokens ^ order).min() for tokens in sets_here], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column("set_id"), rare, size, pa.array(keys.view(np.int64))], ["set_id", "rare", "size", "key"])

    keys = written(sets.select("set_id", "tokens").mapInArrow(cut, "set_id long, rare double, size long, key long"))
    hubs = keys.groupBy("key").agg(F.min(F.struct("rare", -F.col("size"), "set_id"))["set_id"].alias("b"))
    return keys.join(hubs, "key").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct()


def _pairs(sets: DataFrame, groups: DataFrame, order: np.uint64, common: np.ndarray) -> DataFrame:
    """Pairs of sets from different groups whose first shared token under order lets them be similar."""
    tokens = _first_tokens(sets, order, common).join(groups, F.col("set_id") == F.col("node"), "left")
    tokens = written(tokens.select("set_id", "size", "place", "smaller", "key", F.coalesce("component", "set_id").alias("component")))
    met_by = tokens.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("smaller").alias("any"), F.min("smaller").alias("all"))
    tokens = tokens.join(met_by.where("low < high and any and not all").select("key"), "key")
    side = lambda name: [F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("place").alias(f"place_{name}"), F.col("component").alias(f"of_{name}")]
    pairs = tokens.where("smaller").select("key", *side("a")).join(tokens.where("not smaller").select("key", *side("b")), "key")
    pairs = pairs.where("size_a <= size_b and of_a <> of_b and 9 * least(size_a - place_a, size_b - place_b) >= 4 * (size_a + size_b)")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def candidate_sets(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every document's set: its size, its fingerprint and, for candidates, its tokens."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = parts_for(docs, chunk_bytes)
    place = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(buckets)).cast("int")
    chunks = docs.withColumn("chunk", place).groupBy("chunk")

    def first_keys(sets: list[np.ndarray]) -> list[list[np.ndarray]]:
        return [[keys_of(_first(tokens, order), buckets, KEY_BYTES) if len(tokens) else tokens for tokens in sets] for order in ORDERS]

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        keys = first_keys(list(shingle_sets(rows["text"])))
        sent = dealt(np.unique(np.concatenate([one for order in keys for one in order])), buckets, KEY_BYTES)
        return table(key[0].as_py(), buckets, keys=sent)

    def meet(rows: pa.Table) -> pa.Table:
        keys = unpacked(rows["keys"], KEY_BYTES)
        hits = [part[hit] for part, hit in zip(keys, met(keys), strict=True)]
        told = packed(np.concatenate(hits), np.cumsum([0, *map(len, hits)]), KEY_BYTES)
        return pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"], "keys": told})

    def select(rows: pa.Table, replies: pa.Table) -> pa.Table:
        sets, found = list(shingle_sets(rows["text"])), received(replies, "keys", KEY_BYTES)
        sizes = np.array([len(tokens) for tokens in sets])
        least = np.maximum(1, -(-4 * sizes // 5) // 10)
        candidates, rare = sizes > 0, np.zeros(len(sets))
        for keys in first_keys(sets):
            together = np.concatenate([*keys, np.empty(0, np.uint64)])
            ordered = np.sort(together)
            shared = contains(found, together) | contains(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), together)
            bounds = np.cumsum([0, *map(len, keys)])
            counts = np.diff(np.concatenate([[0], np.cumsum(shared)])[bounds])
            candidates &= counts >= least
            rare += 1 - counts / np.maximum(np.diff(bounds), 1)
        low = np.uint64((1 << 8 * TOKEN_BYTES) - 1)
        rows_out = []
        for doc_id, tokens, chosen, share in zip(rows["doc_id"].to_pylist(), sets, candidates, rare, strict=True):
            if not chosen:
                rows_out.append((doc_id, len(tokens), None, None, None))
                continue
            set_id = mixed((tokens * powers(BASE, len(tokens))).sum(keepdims=True)).view(np.int64)[0]
            short = np.unique(tokens & low).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()
            rows_out.append((doc_id, len(tokens), int(set_id), float(share), short))
        kinds = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "rare": pa.float64(), "tokens": pa.binary()}
        return pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows_out, strict=True), kinds.values(), strict=True)], list(kinds))

    answers = chunks.applyInArrow(send, SENT).groupBy("bucket").applyInArrow(meet, SENT)
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(select, SETS)


def join_similar(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Groups of documents connected by links of at least 0.8: doc_id, n_shingles, component_id.

    docs has doc_id and text. component_id is the smallest doc_id that links lead to,
    the document itself included. Texts without words link with nothing. Every row of
    docs gives one row; ids may repeat or be null, and null ids never name a group.
    """
    documents = written(candidate_sets(docs, chunk_bytes))
    sets = written(documents.where("set_id is not null").groupBy("set_id").agg(F.min("rare").alias("rare"), F.first("tokens").alias("tokens")))
    common = _common_tokens(sets)
    links = _linked(_spokes(sets, common), sets)
    groups = connected_components(links)
    pairs = written(_pairs(sets, groups, ORDERS[0], common))
    for order in ORDERS[1:]:
        near = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        pairs = pairs.join(_pairs(sets.join(near, "set_id"), groups, order, common), ["a", "b"])
    more = written(_linked(pairs, sets))
    if not more.isEmpty():  # else the groups are whole already
        stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(stars.union(more))
    found = documents.select("doc_id", "n_shingles", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("_group"))
    least = found.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least"), F.count("*").alias("_rows"))
    # a written table, so that a join too large to broadcast can split a large group
    least = small_or_shuffled(written(least.where("_rows > 1").drop("_rows")))
    return found.join(least, "_group", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return join_similar(read_table(spark, data_dir, "documents"))
