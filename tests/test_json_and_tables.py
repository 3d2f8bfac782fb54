"""JSON bodies and page tables at the edges of their rules.  All bodies and pages are made up for the tests."""

import pyarrow as pa
from pyspark.sql import functions as F
from periodwise.functions.json_values import object_parses_ignoring_repeats, parse_object, variant_text
from periodwise.plans import jobs


def test_only_one_whole_object_is_valid(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "", None, '{"a":1,"a":2}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    valid = [r.v for r in rows.select("i", parse_object(F.col("b")).isNotNull().alias("v")).sort("i").collect()]
    assert valid == [True, True, *[False] * 7]


def test_broken_text_is_not_mistaken_for_a_repeated_key(spark):
    bodies = ['{"a":1,"a":2}', "{'a':1}", '{"a":"x\ty"}', '{"a":1']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    found = rows.select("i", object_parses_ignoring_repeats(F.col("b")).alias("v")).sort("i").collect()
    assert [bool(r.v) for r in found] == [True, False, False, False]


def test_numbers_keep_their_digits(spark):
    texts = {"12345678901234567890": "12345678901234567890", "1.00": "1.0", "1.50": "1.5", "7": "7", "-3.0": "-3.0"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in rows.select("t", variant_text(F.parse_json("t")).alias("v")).collect()} == texts


def test_long_numbers_of_a_document_keep_their_digits(spark):
    written = {
        "1234567890123456789.0": "1234567890123456789.0",
        "-1234567890123456789.5000": "-1234567890123456789.5",
        "123456789012345678.00": "123456789012345678.0",
        "9" * 43: "9" * 43,
        "-" + "8" * 25: "-" + "8" * 25,
        "0." + "1" * 45 + "0": "0." + "1" * 45,
        # text that looks like a number stays text
        '"a \\" 1234567890123456789.00, "': 'a " 1234567890123456789.00, ',
        "2.50": "2.5",
    }
    filler = '"' + "x" * 50 + '",' + "1.25," * 20_000
    body = '{"a":[' + filler + ",".join(written) + "]}"
    invalid = ['{"a":' + "0" * 45 + "}", '{"a":0' + "1" * 20 + ".0}", "{" + "1" * 45 + ":1}", '{"a":' + "1" * 20 + ".}"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate([body, *invalid])], "i int, b string")
    values = F.try_variant_get(parse_object(F.col("b")), "$.a", "array<variant>")
    found = [r.v for r in rows.select("i", F.transform(values, variant_text).alias("v")).sort("i").collect()]
    assert found[0][-len(written) :] == list(written.values())
    assert found[1:] == [None] * len(invalid)


def test_the_coverage_report_parses_each_page_once(spark, data_dir):
    plan = jobs.coverage_report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
