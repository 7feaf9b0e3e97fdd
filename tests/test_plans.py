"""Physical plan shapes that the jobs rely on to scale, read from explain()."""

import contextlib
import io

import pytest

from gaitlab.plans import features


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@contextlib.contextmanager
def settings(spark, **conf):
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_fusion_joins_on_the_aggregates_partitioning(spark, sf001):
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                            "spark.sql.adaptive.enabled": "false"}):
        text = plan_text(features.fuse_sensors(spark, sf001), "simple")
    assert "SortMergeJoin" in text
    # One exchange per sensor (the partial moment buffers), none added for the join.
    assert text.count("Exchange hashpartitioning") == 2


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(features.fuse_sensors(spark, sf001))
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), IsNotNull(z), IsNotNull(gt)" in text
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("creation_ns" not in s and "model" not in s and "idx" not in s
                                for s in schema_lines)


@pytest.mark.parametrize("job", [features.label_counts, features.device_sample_rates])
def test_multi_level_jobs_scan_each_table_once(spark, sf001, job):
    text = plan_text(job(spark, sf001), "simple")
    assert text.count("acc_readings.parquet") == 1
    assert text.count("gyr_readings.parquet") == 1
