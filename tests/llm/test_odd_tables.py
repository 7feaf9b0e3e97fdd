"""Empty tables, null values, repeated rows and extra columns whose names the operators use themselves."""

import os

import pytest

import corpus_pipeline
from gaitlab.llm import contamination, language, packing, quality, secrets, shuffle
from gaitlab.llm.chat import conversation_digests
from gaitlab.llm.repeated_bytes import remove_repeated_bytes
from gaitlab.llm.repeated_passages import remove_repeated_passages
from gaitlab.llm.similar_texts import join_similar

EXTRA = [
    "found", "score", "component_id", "item_id", "length", "quality", "shard", "chunk", "count", "set_id",
    "node", "blob", "slot", "size", "key", "kind", "window", "at", "piece", "rules",
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in EXTRA)
LONG = "the quick dog ran over a hill and saw the river " * 30


def _rows(texts):
    return [(doc_id, text, lang, None, None, *[None] * len(EXTRA)) for doc_id, text, lang in texts]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    # made-up rows; the credential is made up too
    texts = [(1, None, "en"), (2, "", None), (None, "a b c", "en"), (3, LONG, "en"), (3, LONG, "en"), (4, LONG + "password=abcdef1", None), (5, " \n\t", "de")]
    return spark.createDataFrame(_rows(texts) if request.param == "odd" else [], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_one_row_for_each_row(docs):
    n = docs.count()
    model = language.fit_languages(docs)
    assert language.identify_languages(docs, model).count() == n
    assert shuffle.shuffle_into_shards(docs, 3).count() == n
    assert quality.judge_quality(docs).count() == n
    assert join_similar(docs).count() == n
    assert remove_repeated_passages(docs).count() == n
    assert remove_repeated_bytes(docs).count() == n
    ledger = secrets.scan_new_blobs(docs).checkpoint()
    assert secrets.secrets_by_document(docs, ledger).count() == n
    redacted = secrets.redact_secrets(docs, ledger)
    assert redacted.columns == docs.columns and redacted.count() == n


def test_packing_keeps_every_token(docs, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer).collect()
    assert len(pieces) == docs.count()
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_benchmark_without_items_has_no_leaks(spark, docs):
    assert contamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert contamination.find_leaks(docs, spark.createDataFrame([(None, None), (1, "")], "item_id long, text string")).count() == 0


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(turns, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


def test_stages_keep_the_columns(spark, docs, scratch):
    items = spark.createDataFrame([(1, LONG[:200])], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count(), name
    assert corpus_pipeline.pack_sequences(spark, docs, scratch).count() == docs.count()
