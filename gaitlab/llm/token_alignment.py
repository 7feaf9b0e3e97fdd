"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into pieces. Where a piece of each ends at the same byte, the
text is cut into groups, most of them one token against one. While that lasts, the ends of
both run alike at a fixed shift between their numbers. So stretches of the two lists of
ends are compared at that shift, each twice as long as the one before, until they differ;
the group found there is resolved token by token, and the shift is the new one after it.

How many documents hold two tokens linked is counted over the whole corpus. Documents are
handled in chunks, each of which sends and asks for a linked pair once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.fingerprints import BASE, BYTE_CODES, mixed, powers, text_bytes
from gaitlab.llm.tables import read_table, written
from gaitlab.llm.words import Remembered, distinct_of, rows_of, text_slices

CHUNK_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
SPACE = 32
ALIGNED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
    "links binary, pairs array<long>, pair_docs array<long>"
)


class Tokenizer:
    """Ids of strings that a space comes before, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]) -> None:
        self.remembered = Remembered(lambda texts: rows_of(encode(texts)))
        self.lengths = np.array([len(one) for one in token_bytes])


def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE of the tokenizers library, whose tokens give back every text.

    Its vocabulary writes printable bytes as the characters of that number and all others,
    in order, as those from 256 on.
    """
    from tokenizers import Tokenizer as Reader

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    reader = Reader.from_file(path)
    reader.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}
    names = [reader.id_to_token(one) or "" for one in range(reader.get_vocab_size())]
    token_bytes = [bytes(byte_of[char] for char in name if char in byte_of) for name in names]
    if len({one for one in token_bytes if len(one) == 1}) < 256:
        raise ValueError(f"the vocabulary {path} lacks tokens for single bytes")
    return Tokenizer(lambda texts: [one.ids for one in reader.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)], token_bytes)


def piece_tokenizer(path: str) -> Tokenizer:
    """A sentencepiece model that puts a space before a text. A string that its tokens do not
    give back has no ids."""
    from sentencepiece import SentencePieceProcessor

    reader = SentencePieceProcessor(model_file=path)
    names = [reader.id_to_piece(one) for one in range(reader.vocab_size())]
    token_bytes = [bytes([int(name[3:-1], 16)]) if reader.is_byte(one) else name.replace("▁", " ").encode() for one, name in enumerate(names)]

    def encode(strings: list[str]) -> list[list[int]]:
        found = reader.encode(strings, num_threads=1)
        return [ids if b"".join([token_bytes[one] for one in ids])[1:] == text.encode() else [] for text, ids in zip(strings, found, strict=True)]

    return Tokenizer(encode, token_bytes)


_TOKENIZERS: dict[tuple[str, str], tuple[Tokenizer, Tokenizer]] = {}


def _tokenizers(files: tuple[str, str]) -> tuple[Tokenizer, Tokenizer]:
    """Both tokenizers, kept with what they remember for the worker's next tasks."""
    if files not in _TOKENIZERS:
        _TOKENIZERS[files] = byte_level_tokenizer(files[0]), piece_tokenizer(files[1])
    return _TOKENIZERS[files]


class Strings(NamedTuple):
    """Strings that a space comes before: where each starts and ends in raw, its fingerprint,
    and how many of them the texts before text i have."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def strings_of(raw: np.ndarray, ends: np.ndarray) -> Strings:
    """Cut texts at the spaces over which neither tokenizer joins anything.

    A space ends what comes before if that is no space, and opens a token with a visible
    character after it. Beyond ASCII only one of both sides may be unknown.
    """
    seen = (raw > SPACE) & (raw < 127)
    cut = np.zeros(len(raw), bool)
    if len(raw) > 2:
        cut[1:-1] = (raw[1:-1] == SPACE) & (raw[:-2] != SPACE) & (seen[2:] | (seen[:-2] & (raw[2:] > 127)))
    cut[ends[:-1][ends[:-1] < len(raw)]] = False  # texts start without a neighbour before,
    cut[ends[1:][ends[1:] > 0] - 1] = False  # and end without one after
    spaces = np.flatnonzero(cut)
    opens = ends[:-1][np.diff(ends) > 0]
    starts = np.sort(np.concatenate([opens, spaces + 1]))
    stops = np.append(starts[1:], len(raw))
    stops = stops - cut[np.minimum(stops - 1, len(raw) - 1)] if len(raw) else stops[:0]
    starts = starts[: len(stops)]
    if not len(starts):
        return Strings(starts, stops, np.empty(0, np.uint64), np.zeros(len(ends), np.int64))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    values = BYTE_CODES[raw] * powers(BASE, int(place.max()) + 1)[place]
    values[spaces] = 0
    return Strings(starts, stops, mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, ends))


def token_groups(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links and groups of two rising lists of byte ends, of which the last ones are equal.

    Gives rows (token of a, token of b) for each two tokens that overlap, in order, and for
    each group the numbers of its first tokens.
    """
    i = j = 0
    runs, links, groups = [], [], []
    while i < len(a):
        begun, step = i, 1
        while i < len(a) and a[i : i + step] == b[j : j + step]:  # reach out until the ends differ
            i, j, step = i + step, j + step, 2 * step
        while i < len(a) and step > 1:  # then draw in
            step >>= 1
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        runs += begun, j - i, min(i, len(a)) - begun
        if i < len(a):
            groups += i, j
            end, other = a[i], b[j]
            while end != other:
                links += i, j
                if end < other:
                    i += 1
                    end = a[i]
                else:
                    j += 1
                    other = b[j]
            links += i, j
            i, j = i + 1, j + 1
    starts, shifts, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    into = np.cumsum(lengths) - lengths
    one = np.arange(lengths.sum()) + np.repeat(starts - into, lengths)
    straight = np.stack([one, one + np.repeat(shifts, lengths)], axis=1)

    def merged(rows: list[int]) -> np.ndarray:
        found = np.concatenate([straight, np.array(rows, np.int64).reshape(-1, 2)])
        return found[np.argsort(found.sum(axis=1), kind="stable")]

    return merged(links), merged(groups)


class _Written:
    """Ids as text with the sign that follows them, in six bytes each."""

    def __init__(self, size: int, last: str) -> None:
        width = len(str(size)) + 1
        self.inner = np.array([f"{one}," for one in range(size)], f"S{width}")
        self.last = np.array([f"{one}{last}" for one in range(size)], f"S{width}")

    def text(self, ids: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        return np.where(is_last, self.last[ids], self.inner[ids])


def _group_texts(ids: list[np.ndarray], groups: np.ndarray, texts: tuple[_Written, _Written]) -> np.ndarray:
    """All tokens as text in the order of their groups, a's before b's."""
    sizes = [np.diff(groups[:, side], append=len(ids[side])) for side in (0, 1)]
    parts, places = [], []
    for side in (0, 1):
        is_last = np.zeros(len(ids[side]), bool)
        is_last[np.cumsum(sizes[side]) - 1] = True
        parts.append(texts[side].text(ids[side], is_last))
        before = groups[:, 1] if side == 0 else groups[:, 0] + sizes[0]
        places.append(np.arange(len(ids[side])) + np.repeat(before, sizes[side]))
    out = np.empty(len(parts[0]) + len(parts[1]), max(parts[0].dtype, parts[1].dtype))
    out[places[0]], out[places[1]] = parts
    return out


def _align_slice(batch: pa.RecordBatch, tokenizers: tuple[Tokenizer, Tokenizer], texts: tuple, keep_groups: bool) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """One row for each text, the linked id pair of each link, and the links before each text."""
    raw, ends = text_bytes(batch.column("text"))
    strings = strings_of(raw, ends)
    body = lambda at: raw[strings.starts[at] : strings.ends[at]].tobytes()
    distinct = distinct_of(strings.hashes)
    tokens = [one.remembered.ids(distinct, body) for one in tokenizers]
    # texts with a string that a tokenizer does not give back have no tokens
    lost = np.concatenate([[0], np.cumsum(np.any([np.diff(rows.bounds) == 0 for rows in tokens], axis=0))])
    good = np.diff(lost[strings.first]) == 0
    of_text = np.repeat(np.arange(len(good)), np.diff(strings.first))
    kept = np.flatnonzero(good[of_text]) if len(of_text) else of_text
    first = np.searchsorted(of_text[kept], np.arange(len(good) + 1))
    tokens = [rows.take(kept) for rows in tokens]
    ids = [rows.values.astype(np.int64) for rows in tokens]
    token_ends = [np.cumsum(one.lengths[own]) for one, own in zip(tokenizers, ids, strict=True)]
    links, groups = token_groups(*[own.tolist() for own in token_ends])
    spelled = _group_texts(ids, groups, texts) if len(groups) else np.empty(0, "S1")
    a, b = [rows.bounds[first] for rows in tokens]
    group_at, link_at = np.searchsorted(groups[:, 0], a), np.searchsorted(links[:, 0], a)
    rows = []
    for at, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        n_a, n_b = int(a[at + 1] - a[at]), int(b[at + 1] - b[at])
        own = spelled[a[at] + b[at] : a[at + 1] + b[at + 1]].tobytes().replace(b"\0", b"")[:-1]
        digest = hashlib.sha256(own).hexdigest() if n_a else ""
        rows.append((doc_id, n_a, n_b, int(group_at[at + 1] - group_at[at]), int(link_at[at + 1] - link_at[at]), digest, own.decode() if keep_groups else None))
    return rows, ids[0][links[:, 0]] << 32 | ids[1][links[:, 1]], link_at


def _chunk(number: int, rows: list[tuple], pairs: list[np.ndarray], bounds: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of a chunk's texts, whose links are numbers in the chunk's list of distinct pairs,
    and a row with that list and in how many of the texts each pair is."""
    distinct, which = np.unique(np.concatenate(pairs), return_inverse=True)
    lengths = np.concatenate([np.diff(own) for own in bounds])
    in_text = np.unique(np.repeat(np.arange(len(rows)), lengths) * max(1, len(distinct)) + which)
    docs = np.bincount(in_text % max(1, len(distinct)), minlength=len(distinct))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    which = which.astype("<i4")
    links = [which[low:high].tobytes() for low, high in zip(ends[:-1], ends[1:], strict=True)]
    columns = [*zip(*rows, strict=True)]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2
    arrays = [pa.array([*column, None], kind) for column, kind in zip(columns, kinds, strict=True)]
    lists = [pa.array([None] * len(rows) + [own], pa.list_(pa.int64())) for own in (distinct, docs)]
    chunk = pa.array(np.full(len(rows) + 1, number), pa.int64())
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    return pa.RecordBatch.from_arrays([chunk, *arrays, pa.array([*links, None], pa.binary()), *lists], names)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, keep_groups: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align the tokens of both tokenizers in every text of docs (doc_id, text).

    Gives a row for each text, and one for each chunk of texts with the id pairs linked in
    it. Pass the result, written, to count_links and linked_ids. Texts that are null, empty
    or not given back by the tokens of either have no tokens. keep_groups adds the groups as
    text: `a1,a2|b1;a3|b2,b3`.
    """
    files = byte_file, piece_file

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(files)
        texts = _Written(len(tokenizers[0].lengths), "|"), _Written(len(tokenizers[1].lengths), ";")
        number, size, rows, pairs, bounds = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                found, own, at = _align_slice(part, tokenizers, texts, keep_groups)
                rows += found
                pairs.append(own)
                bounds.append(at)
                size += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
                if size > chunk_bytes:
                    yield _chunk(number, rows, pairs, bounds)
                    number, size, rows, pairs, bounds = number + 1, 0, [], [], []
        if rows:
            yield _chunk(number, rows, pairs, bounds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _asked(aligned: DataFrame) -> DataFrame:
    """Each chunk's distinct pairs: chunk, at (its number there), pair and n, the texts with it."""
    lists = aligned.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "one"))
    return lists.select("chunk", "at", F.col("one.pairs").alias("pair"), F.col("one.pair_docs").alias("n"))


def linked_ids(aligned: DataFrame) -> DataFrame:
    """In how many documents ids a and b are linked, for each pair that is anywhere: a, b, docs, is_best.

    is_best marks the partners of a with the most documents, ties included.
    """
    counts = written(_asked(aligned).groupBy("pair").agg(F.sum("n").alias("docs")))
    counts = counts.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "docs")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("is_best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """How common each text's links are in the corpus: doc_id, n_a, n_b, n_groups, n_links,
    n_best (links to a best partner), count_sum (documents with the pair, over all links),
    groups_sha256 and groups. One row for each text of aligned."""
    counts = linked_ids(aligned).select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "docs", "is_best")
    answers = _asked(aligned).join(counts, "pair").select(F.col("chunk").alias("of"), "at", "docs", "is_best")

    def look_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        docs[found["at"].to_numpy()] = found["docs"].to_numpy()
        best[found["at"].to_numpy()] = found["is_best"].to_numpy()
        links = [np.frombuffer(one.as_buffer(), "<i4") for one in texts["links"]]
        totals = [pa.array([int(values[own].sum()) for own in links], pa.int64()) for values in (best, docs)]
        return texts.drop_columns(["chunk", "links"]).append_column("n_best", totals[0]).append_column("count_sum", totals[1])

    texts = aligned.where("links is not null").drop("pairs", "pair_docs")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, n_best long, count_sum long"
    return texts.groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(look_up, schema)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model meet in every document.

    The vocabulary files byte_bpe_50k.json and piece_bpe_32k.model are in the folder that
    TOKENIZER_DIR names.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return count_links(written(align_texts(read_table(spark, data_dir, "documents"), *files))).drop("groups")
