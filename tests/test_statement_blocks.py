"""How stored blocks are derived from documents.  All documents are made up for the tests."""

import json
import re

from pyspark.sql import functions as F

from periodwise.functions.json_values import parse_object
from periodwise.operators import documents as docs


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def blocks_of(spark, sections):
    block = {"Fiscal Year": ["2024-03", "2024-06"], "Preliminary": [0, 1], **sections}
    body = json.dumps({"financials": {"quarterly": block}})
    store = spark.createDataFrame([("statements/AB.json", body)], "object_key string, body string").withColumn("modified_at", F.current_timestamp())
    return docs.document_blocks(store).where("frequency = 'quarterly'")


def test_values_are_the_same_text_with_and_without_fractions_beside_them(spark):
    whole = {"texts": ["1.00", None], "numbers": [7, 1234567890123], "mixed": [True, [1, "a"]], "long": ["a", "b", "c"], "no array": "x"}
    expected = {"texts": ["1.00", None], "numbers": ["7", "1234567890123"], "mixed": ["true", '[1,"a"]'], "long": ["a", "b"], "no array": None}
    row = blocks_of(spark, {"balance_sheet": whole, "income_statement": {**whole, "fractions": [1.0, 2.5]}}).first()
    assert row.balance_sheet == expected
    assert row.income_statement == {**expected, "fractions": ["1.0", "2.5"]}


def test_a_body_is_parsed_once_and_again_only_for_long_numbers(spark):
    bodies = spark.createDataFrame([("{}",)], "body string").select(parse_object(F.col("body")).alias("doc"))
    assert len(re.findall(r"parse_?json", optimized(bodies), re.I)) == 2


def test_a_metric_is_looked_up_once_for_all_periods_of_a_document(spark):
    blocks = blocks_of(spark, {"balance_sheet": {"Cash": ["1", "2"], "Debt": ["3"]}}).localCheckpoint()
    table = docs.section_table(blocks, "quarterly", "balance_sheet", ["Cash", "Debt"])
    assert [tuple(r) for r in table.collect()] == [("AB", "2024-03", 0, "1", "3"), ("AB", "2024-06", 1, "2", None)]
    per_period = optimized(table).partition("Generate")[0]
    assert "element_at" not in per_period
