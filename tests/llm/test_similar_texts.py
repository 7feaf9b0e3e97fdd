"""Sets of shingles from large columns of text."""

import tracemalloc

import pyarrow as pa

from gaitlab.llm.similar_texts import shingle_sets


def test_memory_for_shingles_does_not_grow_with_the_column():
    texts = pa.array([f"{at} " + "made up words for this test " * 700 for at in range(400)])  # 8 MB
    tracemalloc.start()
    try:
        assert [len(tokens) for tokens in shingle_sets(texts)] == [7] * 400
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20
