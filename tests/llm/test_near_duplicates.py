"""Groups of near copies against a comparison of all pairs."""

import random

from gaitlab.llm.near_duplicates import group_near_duplicates

DOCS = "doc_id long, text string, set_id string, key string"


def _groups(texts):
    """Size of each text's set, and the smallest number that links lead to."""
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if one == high else one for one in group]
    return [(len(own), group[at], group[at] == at) for at, own in enumerate(sets)]


def _texts():
    """Copies of two texts with more and more changed words, so that many pairs lie near the limit."""
    draw, texts = random.Random(4), [None, "", " \n", "one", "ONE", "one two", "a " * 300, "É x", "é x"]
    for base in ([f"w{at}" for at in range(140)], [f"v{at}" for at in range(60)]):
        for copy in range(120):
            words = list(base)
            for at in draw.sample(range(len(base)), copy % 5):
                words[at] = f"new{copy}x{at}"
            texts.append(" ".join(words[: len(base) - draw.choice([0, 0, 4, 12])]))
    return texts + ["the river runs past old houses and mills " * 70_000] * 2


def test_groups(spark):
    texts = _texts()
    docs = spark.createDataFrame([(at, text, "own", "own") for at, text in enumerate(texts)], DOCS)
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in group_near_duplicates(docs).collect()}
    expected = dict(enumerate(_groups(texts)))
    assert found == expected and 5 < len({group for _, group, _ in expected.values()}) < len(texts)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = " ".join(f"w{at}" for at in range(50))
    rows = [(None, text, None, None), (None, text, None, None), (7, text, None, None), (7, text + " end", None, None), (None, "other words", None, None), (3, None, None, None)]
    found = [(row.doc_id, row.component_id, row.kept) for row in group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(found, key=str) == sorted([(None, 7, False), (None, 7, False), (7, 7, True), (7, 7, True), (None, None, True), (3, 3, True)], key=str)
    assert group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
