"""Token alignment against a plain version that encodes every text whole."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from gaitlab.llm.token_alignment import align_texts, count_links, linked_ids, token_groups

# made-up texts: control strings, odd spaces, characters that one tokenizer does not give back
TEXTS = [
    None, "", " ", "   ", "x  ", "<s> hi </s> <|endoftext|> <0x41> <unk>", " a  b ", "a\xa0 b 　 c é é", "a ▁x", "\n a \n\n b\t c",
    "a\x00b don't 12 34", "日本 語 a 😀 😀", "unbelievable misalignments of tokenizers", "unbelievable misalignments of tokenizers",
]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _ends(lengths):
    total, ends = 0, []
    for length in lengths:
        total += length
        ends.append(total)
    return ends


def _expected(texts):
    byte_file, piece_file = _files()
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    shown = ByteLevel()
    groups, links = [], []
    for text in texts:
        groups.append("")
        links.append([])
        if not text or "▁" in text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        # each character of a byte-level token stands for one byte
        ends = _ends([len(token) for token in a.tokens]), _ends([1 if second.is_byte(one) else len(second.id_to_piece(one).replace("▁", " ").encode()) for one in b])
        assert ends[0][-1] == ends[1][-1] and shown.decode(a.tokens) == " " + text
        own, at = [], [0, 0]
        for end in sorted({*ends[0], *ends[1]}):
            links[-1].append((a.ids[at[0]], b[at[1]]))
            if not own or own[-1] is None:
                own[-1:] = [([], [])]
            for side, ids in enumerate((a.ids, b)):
                if ends[side][at[side]] == end:
                    own[-1][side].append(ids[at[side]])
                    at[side] += 1
            if end in ends[0] and end in ends[1]:
                own.append(None)
        groups[-1] = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own if group)
    docs = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (one, _), count in docs.items():
        best[one] = max(best[one], count)
    rows = {}
    for at, (text, own) in enumerate(zip(groups, links, strict=True)):
        sides = [side for group in text.split(";") for side in group.split("|")] if text else []
        counts = [sum(len(side.split(",")) for side in sides[start::2]) for start in (0, 1)]
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        n_best, total = sum(docs[pair] == best[pair[0]] for pair in own), sum(docs[pair] for pair in own)
        rows[at] = (at, *counts, len(sides) // 2, len(own), n_best, total, digest, text)
    return rows, docs


@pytest.mark.parametrize("chunk_bytes", [1, 1 << 20])
def test_texts_as_when_encoded_whole(spark, chunk_bytes):
    docs = spark.createDataFrame([(at, text, "own") for at, text in enumerate(TEXTS)], "doc_id long, text string, chunk string")
    aligned = align_texts(docs, *_files(), keep_groups=True, chunk_bytes=chunk_bytes).checkpoint()
    rows, pairs = _expected(TEXTS)
    assert {row.doc_id: tuple(row[name] for name in COLUMNS) for row in count_links(aligned).collect()} == rows
    assert {(row.a, row.b): row.docs for row in linked_ids(aligned).collect()} == pairs


def test_a_very_long_text_without_spaces_and_an_empty_table(spark):
    words = "the river runs past old houses. " * 80_000
    docs = spark.createDataFrame([(1, words), (None, "ab" * 20_000), (1, "the river")], "doc_id long, text string")
    found = count_links(align_texts(docs, *_files()).checkpoint()).collect()
    assert len(found) == 3 and all(row.n_links == row.n_a + row.n_b - row.n_groups > 0 for row in found)
    assert count_links(align_texts(docs.limit(0), *_files()).checkpoint()).count() == 0


def test_groups_of_two_lists_of_ends():
    links, groups = token_groups([1, 2, 3, 7, 8, 9, 10], [1, 2, 3, 4, 5, 8, 9, 10])
    assert groups.tolist() == [[0, 0], [1, 1], [2, 2], [3, 3], [5, 6], [6, 7]]
    assert links.tolist() == [[0, 0], [1, 1], [2, 2], [3, 3], [3, 4], [3, 5], [4, 5], [5, 6], [6, 7]]
