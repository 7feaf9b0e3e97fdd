"""Stages of the corpus pipeline on small made-up texts."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_packed_pieces_carry_their_tokens(spark, scratch):
    docs = spark.createDataFrame([(1, "the river runs " * 1000, "en"), (2, None, None)], DOCS)
    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    assert len(pieces) > 2 and all(len(piece.ids) == piece.length for piece in pieces)


def test_short_texts_and_unlabelled_tables_stay(spark, scratch):
    long = [(i, "the cat and the dog were here", "en") for i in range(9)]
    short = [(20, "Von.", "de"), (21, "Ja", None), (22, "12 !", None), (23, "zzqx " * 20, None)]
    kept = lambda rows: {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), scratch).collect()}
    assert kept(long + short) == {*range(9), 20, 21}
    assert kept([(doc_id, text, None) for doc_id, text, _ in long + short]) == {*range(9), 20, 21, 22, 23}


def test_rows_without_an_id_or_with_a_shared_one(spark, scratch):
    text = " ".join(f"w{i}" for i in range(60))
    item = "a farmer sells apples and pears at the old market and keeps some plums for his little daughter"
    other = "quite another text about the weather in the hills"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, text, None), (5, text, None), (9, text + " end", None), (9, other, None), (9, item, None), (None, item + " now", None), (None, other + " today", None)]
    docs = spark.createDataFrame(rows, DOCS)
    one_each = corpus_pipeline.keep_one_of_each_group(spark, docs.where("text like 'w%' or doc_id = 9"), scratch)
    assert {(row.doc_id, row.text) for row in one_each.collect()} == {(5, text), (9, other), (9, item)}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert {(row.doc_id, row.text) for row in clean.collect()} == {row[:2] for row in rows if not row[1].startswith(item)}
