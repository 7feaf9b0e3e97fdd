"""Decoding raw sensor lines: headers, carriage returns, field counts and bad numbers.

All lines below are made up for the tests.
"""

from gaitlab.sources import feed as FD

GOOD = "5,1773312345678,1773312345000111222,-3.25,0.5,9.75,a,pika,pika_1,stand,ACC"


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no long, value string")


def test_reasons_in_order(spark):
    values = [
        GOOD,                                        # valid
        GOOD + "\r",                                 # valid, trailing CR removed
        "Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt,Type",  # header
        "Index,Arrival_Time\r",                      # header, any field count
        GOOD + ",1",                                 # 12 fields
        "5,1773312345678,1773312345000111222,-3.2,0.4,9.3,a",  # 7 fields
        GOOD.replace("-3.25", "abc"),            # bad decimal
        GOOD.replace("-3.25", ""),               # empty decimal
        GOOD.replace("1773312345678", "177331234e+04"),  # exponent in an integer
        GOOD.replace("-3.25", "-7.5e-05"),  # exponent in a decimal is fine
        GOOD.replace("-3.25", "NaN"),            # not finite
        GOOD.replace("-3.25", "1e400"),          # overflows to infinity
        GOOD.replace("5,", "99999999999999999999,", 1),  # does not fit a bigint
        GOOD + "\r" + GOOD + "\r",                   # two lines glued together
        "",                                          # empty line
        GOOD.replace(",stand,", ",null,"),           # unlabelled, still valid
        GOOD.replace(",ACC", ",MAG"),                # other sensor, still decodes
    ]
    checked = {r["line_no"]: r for r in FD.check_lines(_lines(spark, values)).collect()}
    reasons = [checked[i]["reason"] for i in range(len(values))]
    assert reasons == [
        None, None, "header", "header", "field_count", "field_count", "bad_number",
        "bad_number", "bad_number", None, "bad_number", "bad_number", "bad_number",
        "field_count", "field_count", None, None,
    ]
    assert checked[1]["sensor"] == "ACC"
    assert checked[0]["creation_ns"] == 1773312345000111222
    assert checked[9]["x"] == -7.5e-05
    assert checked[15]["gt"] == "null"


def test_decode_and_quarantine_partition_the_lines(spark):
    values = [GOOD, "Index,x", GOOD + ",extra", GOOD.replace(",a,", ",A b,")]
    lines = _lines(spark, values)
    good = FD.decode_lines(lines).collect()
    bad = FD.rejected_lines(lines).collect()
    assert [r["line_no"] for r in good] == [0, 3]
    assert good[1]["user_id"] == "A b"
    assert sorted((r["line_no"], r["reason"]) for r in bad) == [(1, "header"), (2, "field_count")]
    assert bad[0]["value"] in ("Index,x", GOOD + ",extra")


def test_drop_header_rows_keeps_everything_else(spark):
    values = ["Index,a", GOOD + "\r", "junk", "Index", "Indexes,a"]
    kept = FD.drop_header_rows(_lines(spark, values)).collect()
    assert [r["line_no"] for r in kept] == [1, 2, 4]
    assert kept[0]["value"].endswith("\r")


def test_decode_fields_as_plain_columns(spark):
    lines = _lines(spark, [GOOD, GOOD + ",1"])
    reason, cols = FD.decode_fields("value")
    rows = lines.select(reason.alias("reason"), cols["arrival_ms"].alias("t")).collect()
    assert [r["reason"] for r in rows] == [None, "field_count"]
    assert rows[0]["t"] == 1773312345678
