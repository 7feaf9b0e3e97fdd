"""Window moments: the golden window, degenerate windows and invariance laws."""

import pytest

from gaitlab.functions.moments import feature_names, get_profile
from gaitlab.operators import windows as W
from tests.helpers import close, readings

GOLDEN = [(1, 2, 0), (2, 4, 1), (3, 6, 0), (10, 8, -5)]

# Expected values computed from the definitions (population moments, undivided sums).
GOLDEN_FULL = {
    "skew_x": 4.072935060, "skew_y": 0.0, "skew_z": -4.186486794,
    "kurt_x": 8.9216, "kurt_y": 6.56, "kurt_z": 9.057851240,
    "var_x": 12.5, "var_y": 5.0, "var_z": 5.5,
    "cov_xy": 7.0, "cov_xz": -8.0, "cov_yz": -4.0,
    "mean_x": 4.0, "mean_y": 5.0, "mean_z": -1.0,
}
GOLDEN_SAMPLE_VAR = {"var_x": 16.666666667, "var_y": 6.666666667, "var_z": 7.333333333}


def _window(spark, xyz, gt="walk", t0=1_000):
    return readings(spark, [(t0 + i, x, y, z, "a", "nexus4_1", gt) for i, (x, y, z) in enumerate(xyz)])


def test_profile_order():
    assert feature_names("full") == [
        "skew_x", "skew_y", "skew_z", "kurt_x", "kurt_y", "kurt_z", "var_x", "var_y", "var_z",
        "cov_xy", "cov_xz", "cov_yz", "mean_x", "mean_y", "mean_z"]
    assert feature_names("basic") == [
        "var_x", "var_y", "var_z", "cov_xy", "cov_xz", "cov_yz", "mean_x", "mean_y", "mean_z"]
    with pytest.raises(ValueError):
        get_profile("sql")


def test_golden_window_full(spark):
    row = W.window_features(_window(spark, GOLDEN), "full").first()
    assert row["n"] == 4
    for name, want in GOLDEN_FULL.items():
        assert close(row[name], want, rel=1e-8, abs_=1e-8), (name, row[name], want)


def test_golden_window_basic(spark):
    row = W.window_features(_window(spark, GOLDEN), "basic").first()
    for name, want in GOLDEN_SAMPLE_VAR.items():
        assert close(row[name], want, rel=1e-8), name
    assert row["cov_xy"] == pytest.approx(7.0)


def test_normalized_divides_by_n(spark):
    row = W.window_features(_window(spark, GOLDEN), "full", normalize=True).first()
    assert row["skew_x"] == pytest.approx(4.072935060 / 4)
    assert row["kurt_x"] == pytest.approx(8.9216 / 4)


def test_duplicating_rows_doubles_sums_only(spark):
    once = W.window_features(_window(spark, GOLDEN), "full").first()
    twice = W.window_features(_window(spark, GOLDEN + GOLDEN), "full").first()
    for a in "xyz":
        assert close(twice[f"skew_{a}"], 2 * once[f"skew_{a}"], rel=1e-9, abs_=1e-9)
        assert twice[f"kurt_{a}"] == pytest.approx(2 * once[f"kurt_{a}"])
        assert twice[f"var_{a}"] == pytest.approx(once[f"var_{a}"])
        assert twice[f"mean_{a}"] == pytest.approx(once[f"mean_{a}"])
    norm1 = W.window_features(_window(spark, GOLDEN), "full", normalize=True).first()
    norm2 = W.window_features(_window(spark, GOLDEN + GOLDEN), "full", normalize=True).first()
    assert norm2["kurt_x"] == pytest.approx(norm1["kurt_x"])


def test_shift_changes_only_the_mean(spark):
    base = W.window_features(_window(spark, GOLDEN), "full").first()
    shifted = W.window_features(_window(spark, [(x + 100, y, z) for x, y, z in GOLDEN]), "full").first()
    assert shifted["mean_x"] == pytest.approx(base["mean_x"] + 100)
    for c in ("skew_x", "kurt_x", "var_x", "cov_xy", "cov_xz"):
        assert shifted[c] == pytest.approx(base[c], abs=1e-9)


def test_one_reading_window(spark):
    full = W.window_features(_window(spark, [(1.0, 2.0, 3.0)]), "full").first()
    basic = W.window_features(_window(spark, [(1.0, 2.0, 3.0)]), "basic").first()
    assert full["var_x"] == 0.0 and full["cov_xy"] == 0.0
    assert full["skew_x"] is None and full["kurt_x"] is None
    assert basic["var_x"] is None


def test_constant_axis(spark):
    row = W.window_features(_window(spark, [(0.1, 1.0, 2.0), (0.1, 2.0, 2.5), (0.1, 4.0, 1.0)]), "full").first()
    assert row["var_x"] == 0.0
    assert row["skew_x"] is None and row["kurt_x"] is None
    assert row["skew_y"] is not None


def test_partitioning_does_not_change_features(spark):
    rows = [(1_000 + i, float(i % 7), float(i * i % 11), float(i % 3), "a", "nexus4_1", "walk") for i in range(200)]
    df = readings(spark, rows)
    one = W.window_features(df.coalesce(1), "full").first().asDict()
    many = W.window_features(df.repartition(7), "full").first().asDict()
    for k, v in one.items():
        assert close(v, many[k], rel=1e-9, abs_=1e-9), k


def test_activity_change_splits_a_window(spark):
    rows = [(20_000 + i * 100, float(i), 1.0, 2.0, "a", "s3_1", "walk") for i in range(5)]
    rows += [(25_000 + i * 100, float(i), 3.0, 2.0, "a", "s3_1", "sit") for i in range(5)]
    feats = W.window_features(readings(spark, rows), "full").orderBy("gt").collect()
    assert [(r["window_start_ms"], r["gt"], r["n"]) for r in feats] == [(20_000, "sit", 5), (20_000, "walk", 5)]


def test_unlabelled_rows_leave_training_windows_only(spark):
    rows = [(20_000 + i, float(i), 1.0, 2.0, "a", "s3_1", g)
            for i, g in enumerate(["walk", "null", "", None, "walk"])]
    df = readings(spark, rows)
    labelled = W.window_features(df, "full").collect()
    assert [(r["gt"], r["n"]) for r in labelled] == [("walk", 2)]
    every = W.window_features(df, "full", keys=["window_start_ms", "user_id", "device"],
                              labelled_only=False).first()
    assert every["n"] == 5
