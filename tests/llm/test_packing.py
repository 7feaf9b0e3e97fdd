"""Packed pieces against the tokenizer itself, text by text."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaitlab.llm.fingerprints import mixed
from gaitlab.llm.packing import _encoded_together, pack_documents
from gaitlab.llm.words import Remembered, distinct_of, rows_of

# made-up texts
TEXTS = [None, "", " \n", "The river\truns\x0bpast Old houses.", "é É 日本語 x\xa0y don't", "<|endoftext|> <|startoftext|>a", "word " * 5000, "ab" * 9000, "The river " * 250_000, "end"]


@pytest.mark.parametrize("keep_ids", [True, False])
def test_pieces_hold_the_tokens_of_every_text(spark, keep_ids):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(at, text, "own", "own") for at, text in enumerate(TEXTS)], "doc_id long, text string, length string, ids string")
    pieces = pack_documents(docs, path, keep_ids=keep_ids).orderBy("doc_id", "piece").collect()
    for at, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = [piece for piece in pieces if piece.doc_id == at]
        assert [(piece.piece, piece.start) for piece in own] == [(i, 2048 * i) for i in range(-(-len(ids) // 2048))]
        assert [piece.ids_crc32 for piece in own] == [zlib.crc32(ids[low : low + 2048].tobytes()) for low in range(0, len(ids), 2048)]
        assert [piece.length for piece in own] == [len(ids[low : low + 2048]) for low in range(0, len(ids), 2048)]
        assert not keep_ids or [one for piece in own for one in piece.ids] == ids.tolist()
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


class CountingTokenizer:
    def __init__(self, tokenizer):
        self.tokenizer, self.calls = tokenizer, 0

    def encode(self, *args, **options):
        self.calls += 1
        return self.tokenizer.encode(*args, **options)


def test_words_encoded_together_keep_their_own_tokens():
    tokenizer = CountingTokenizer(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    # made-up words: combining marks, other white space inside and around, control strings, emoji
    odd = ["́a", "é", "\xa0", "x y\xa0", "<|endoftext|>", "a<|startoftext|>b", "'s", "don't", "İX", "\U0001f600‍", "日本", "$$$'s", "12.5"]
    words = [f"{word}{at}" if at % 3 else word for at in range(100) for word in odd]
    ids, bounds = _encoded_together(tokenizer, words)
    assert tokenizer.calls <= 5
    for at, word in enumerate(words):
        assert ids[bounds[at] : bounds[at + 1]].tolist() == tokenizer.tokenizer.encode(word, add_special_tokens=False).ids


def test_remembered_strings_are_few_bytes_each_and_encoded_once(monkeypatch):
    monkeypatch.setattr("gaitlab.llm.words.REMEMBERED", 5000)
    encoded = []

    def encode(strings):
        encoded.extend(strings)
        return rows_of([[int(one), 7] if int(one) % 5 else [] for one in strings])

    remembered = Remembered(encode)
    for first in range(0, 40_000, 1000):
        numbers = np.concatenate([np.arange(50), np.arange(first, first + 2000), [3, 3]])
        found = remembered.ids(distinct_of(mixed(numbers.astype(np.uint64))), lambda at: str(numbers[at]).encode())
        own = [found.values[low:high].tolist() for low, high in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        assert own == [[one, 7] if one % 5 else [] for one in numbers.tolist()]
    assert len(remembered.keys) < 15_000
    assert len(encoded) < 43_000 and encoded.count("3") == 1
    held = [remembered.keys, remembered.row, remembered.asked, *remembered.rows]
    assert sum(one.nbytes for one in held) < 40 * len(remembered.keys)
