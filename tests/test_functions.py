"""Column functions on small rows, including malformed and edge-case input."""

from pyspark.sql import functions as F

from lakesync.functions.json import json_holds_object, json_kind, json_shape, parse_json_array, text_struct
from lakesync.functions.paths import base_name, day_folder, path_segment, segment_count
from lakesync.functions.text import as_number, as_text, as_whole_number, is_true_text, pad_postal_code
from lakesync.functions.times import offset_to_instant, offset_to_local, parse_timestamp


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_json_array_edge_cases(spark):
    cases = [
        '[{"a":1.50,"b":{"x": [1, 2]}}]',
        '{"a":1}',
        "[]",
        "[null]",
        '[{"A":1}]',
        '[{"a":1},',
        '[{"a":true},5]',
        "null",
        "",
        None,
    ]
    df = one_col(spark, cases).select("v", parse_json_array("v", text_struct(["a", "b"])).alias("p"))
    got = {r["v"]: r["p"] for r in df.collect()}
    assert [tuple(x) for x in got['[{"a":1.50,"b":{"x": [1, 2]}}]']] == [("1.5", '{"x":[1,2]}')]
    assert [tuple(x) for x in got['{"a":1}']] == [("1", None)]
    assert got["[]"] == []
    assert got["[null]"] == [None]
    assert [tuple(x) for x in got['[{"A":1}]']] == [(None, None)]
    for bad in ('[{"a":1},', '[{"a":true},5]', "null", "", None):
        assert got[bad] is None


def test_json_kind_and_objects(spark):
    rows = one_col(spark, ["[]", "[null]", '[{"a":1}]', '{"a":1}', "5", "null", "[1,2]", "{bad", None,
                           '[{"a":1},5]', '[[{"a":1}]]', '[null,{"b":2}]']).withColumn("s", json_shape("v")).select(
        "v", json_kind(F.col("s")).alias("k"), json_holds_object("v", F.col("s")).alias("o")
    ).collect()
    got = {r["v"]: (r["k"], r["o"]) for r in rows}
    assert got["[]"] == ("array", False)
    assert got["[null]"] == ("array", False)
    assert got['[{"a":1}]'] == ("array", True)
    assert got['{"a":1}'] == ("object", True)
    assert got["5"][0] == "scalar"
    assert got["null"][0] == "scalar"
    assert got["[1,2]"] == ("array", False)
    assert got["{bad"][0] == "invalid"
    assert got[None][0] is None
    assert got['[{"a":1},5]'] == ("array", True)
    assert got['[[{"a":1}]]'] == ("array", False)
    assert got['[null,{"b":2}]'] == ("array", True)


def test_times(spark):
    texts = [
        "2024-03-01 23:30:00-05:00",
        "2024-03-01 23:30:00.1234567 -05:00",
        "2024-05-03T19:13:39.025Z",
        "2024-05-03 19:13:39.025932",
        "x",
        "1709335800",
        "2024",
        "2024-03-01",
        "12:30",
        "",
        None,
    ]
    rows = one_col(spark, texts).select(
        "v", parse_timestamp("v").alias("i"), offset_to_local("v").alias("l"), offset_to_instant("v").alias("o")
    ).collect()
    got = {r["v"]: r for r in rows}
    assert str(got["2024-03-01 23:30:00-05:00"]["i"]) == "2024-03-02 04:30:00"
    assert str(got["2024-03-01 23:30:00.1234567 -05:00"]["l"]) == "2024-03-01 23:30:00.123456"
    assert str(got["2024-03-01 23:30:00.1234567 -05:00"]["o"]) == "2024-03-02 04:30:00.123456"
    assert str(got["2024-05-03T19:13:39.025Z"]["i"]) == "2024-05-03 19:13:39.025000"
    assert str(got["2024-05-03 19:13:39.025932"]["i"]) == "2024-05-03 19:13:39.025932"
    for bad in ("x", "1709335800", "2024", "2024-03-01", "12:30", "", None):
        assert got[bad]["i"] is None and got[bad]["l"] is None and got[bad]["o"] is None


def test_paths(spark):
    uri = "s3a://landing-zone-01/landing/_v2/request_logging/1148/RECOMMENDATION_REQUEST/STANDARD/2024/05/29/abc.json"
    df = one_col(spark, [uri, "a/b/", None]).select(
        "v",
        path_segment("v", 6).alias("c"),
        path_segment("v", 8).alias("t"),
        path_segment("v", -7).alias("c_end"),
        base_name("v").alias("b"),
        day_folder("v", 9).alias("d"),
        segment_count("v").alias("n"),
        path_segment("v", 4).alias("s4"),
    )
    got = {r["v"]: r for r in df.collect()}
    r = got[uri]
    assert (r["c"], r["t"], r["c_end"], r["b"], str(r["d"]), r["n"]) == (
        "1148", "STANDARD", "1148", "abc.json", "2024-05-29", 13,
    )
    assert got["a/b/"]["s4"] is None


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("2134", "TRUE", "7.0", 1.0e7, True), ("02134", "yes", "12", 7.31, False), (None, None, "x", None, None)],
        "code string, flag string, num string, d double, b boolean",
    ).select(
        pad_postal_code("code").alias("p"),
        is_true_text("flag").alias("t"),
        as_whole_number("num").alias("w"),
        as_number("num").alias("n"),
        as_text("d").alias("dt"),
        as_text("b").alias("bt"),
    )
    rows = df.collect()
    assert [r["p"] for r in rows] == ["02134", "02134", None]
    assert [r["t"] for r in rows] == [True, False, False]
    assert [r["w"] for r in rows] == [None, 12, None]
    assert [r["n"] for r in rows] == [7.0, 12.0, None]
    assert [r["dt"] for r in rows] == ["1.0E7", "7.31", None]
    assert [r["bt"] for r in rows] == ["true", "false", None]
