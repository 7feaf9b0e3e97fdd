"""Model report jobs against brute-force recomputation from the same run, at sf0.01."""

from collections import Counter

import pytest

from gaitlab.plans import features, training as TR
from gaitlab.schema import ACTIVITIES, WINDOW_KEYS
from tests.helpers import duck


@pytest.fixture(scope="module")
def predictions(spark, sf001):
    run = TR.holdout_for(spark, sf001, "full", "mlp")
    return [r.asDict() for r in run.predictions.select(
        *WINDOW_KEYS, "string_label", "predicted_label").collect()]


def test_confusion_counts(spark, sf001, predictions):
    got = {(r["string_label"], r["predicted_label"]): r["n"]
           for r in TR.confusion_counts(spark, sf001).collect()}
    assert got == Counter((p["string_label"], p["predicted_label"]) for p in predictions)


def test_per_user_accuracy(spark, sf001, predictions):
    got = {r["user_id"]: (r["test_windows"], r["correct"], r["accuracy"])
           for r in TR.per_user_accuracy(spark, sf001).collect()}
    want = {}
    for p in predictions:
        n, c = want.get(p["user_id"], (0, 0))
        want[p["user_id"]] = (n + 1, c + (p["predicted_label"] == p["string_label"]))
    assert {u: v[:2] for u, v in got.items()} == want
    assert all(a == pytest.approx(c / n) for n, c, a in got.values())


def test_preview_is_the_first_twenty_test_windows(spark, sf001, predictions):
    rows = TR.preview_predictions(spark, sf001).collect()
    first = sorted(predictions, key=lambda p: tuple(p[k] for k in WINDOW_KEYS))[:20]
    assert [tuple(r[k] for k in WINDOW_KEYS) for r in rows] == [tuple(p[k] for k in WINDOW_KEYS) for p in first]
    assert all(len(r["scaled"]) == 30 and all(0.0 <= v <= 1.0 for v in r["scaled"]) for r in rows)


def test_reload_agrees(spark, sf001, predictions):
    row = TR.reload_model_agreement(spark, sf001).first()
    assert row["test_windows"] == len(predictions) == row["agreeing"]


def test_split_covers_every_example_once(spark, sf001):
    rows = TR.split_examples(spark, sf001).collect()
    keys = [tuple(r[k] for k in WINDOW_KEYS) for r in rows]
    examples = features.training_examples(spark, sf001).count()
    assert len(keys) == len(set(keys)) == examples
    assert {r["split"] for r in rows} == {"train", "test"}


def test_scale_features_brute_force(spark, sf001):
    ex = {tuple(r[k] for k in WINDOW_KEYS): r["features"] for r in features.training_examples(spark, sf001).collect()}
    lo = [min(v[i] for v in ex.values()) for i in range(30)]
    hi = [max(v[i] for v in ex.values()) for i in range(30)]
    for r in TR.scale_features(spark, sf001).collect():
        v = ex[tuple(r[k] for k in WINDOW_KEYS)]
        want = [0.5 if hi[i] == lo[i] else (v[i] - lo[i]) / (hi[i] - lo[i]) for i in range(30)]
        assert r["scaled"] == pytest.approx(want, abs=1e-9)


def test_score_recordings_covers_every_complete_window(spark, sf001):
    rows = TR.score_recordings(spark, sf001).collect()
    assert all(r["predicted_label"] in ACTIVITIES for r in rows)
    con = duck(sf001, ["acc_readings", "gyr_readings"])
    # Windows keyed without the label, over every reading with all axes; a
    # window needs both sensors and a non-zero variance on every axis.
    want = con.execute("""
        WITH t AS (
          SELECT 'ACC' AS s, * FROM acc_readings UNION ALL SELECT 'GYR' AS s, * FROM gyr_readings
        ), w AS (
          SELECT s, arrival_ms - ((arrival_ms % 10000) + 10000) % 10000 AS ws, user_id, device,
                 var_pop(x) AS vx, var_pop(y) AS vy, var_pop(z) AS vz
          FROM t WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY ALL
        )
        SELECT a.ws, a.user_id, a.device FROM w a JOIN w g
          ON a.ws = g.ws AND a.user_id = g.user_id AND a.device = g.device
        WHERE a.s = 'ACC' AND g.s = 'GYR' AND a.vx > 0 AND a.vy > 0 AND a.vz > 0
          AND g.vx > 0 AND g.vy > 0 AND g.vz > 0
    """).fetchall()
    assert sorted((r["window_start_ms"], r["user_id"], r["device"]) for r in rows) == sorted(want)


def test_evaluate_saved_model(spark, sf001):
    row = TR.evaluate_saved_model(spark, sf001).first()
    assert row["examples"] == features.training_examples(spark, sf001).count()
    assert 0 <= row["correct"] <= row["examples"]
    assert row["accuracy"] == pytest.approx(row["correct"] / row["examples"])
    assert row["accuracy"] > 0.9
