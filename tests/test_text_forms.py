import pytest
from pyspark.sql import functions as F

from tidemark.functions.parsing import json_envelope
from tidemark.operators.changelog import as_text


@pytest.mark.parametrize("value,text", [
    (0.0005, "0.0005"), (12345678.5, "12345678.5"), (1e7, "10000000.0"), (-1.5e-7, "-0.00000015"), (-3.0, "-3.0"), (27.1, "27.1"),
    (1.25e20, "125000000000000000000.0"), (-123456789.25, "-123456789.25"), (0.0, "0.0"), (None, None)])
def test_numbers_are_written_out(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(as_text(F.col("x"))).first()[0] == text


@pytest.mark.parametrize("value,valid", [
    ('{"app_id":"a"}', True), (' {"app_id":"a"}\n', True), ('{"app_id":"a"} trailing', False), ('{"app_id":"a"}{}', False),
    ('{"app_id":"a"},{"app_id":"b"}', False), ('{"app_id":"a"}]', False), ('{"app_id":"a"', False), ("", False), (None, False)])
def test_a_message_is_one_json_object(spark, value, valid):
    assert spark.createDataFrame([(value,)], "v string").select(json_envelope("v")["valid"]).first()[0] is valid
