"""Long chains of links, and letters without a capital."""

from scolaria.functions.text import name_case


def test_sharp_s_stays_one_letter(spark):
    row = spark.createDataFrame([("ßETA STRAßE",)], "a string").select(name_case("a").alias("a")).first()
    assert row.a == "ßeta Straße"
