"""Long chains, many versions and exact numbers."""

from pyspark.sql import functions as F

from basketry.functions import canonical_int, truncated, whole_value
from basketry.operators.graph import connected_components
from basketry.session import new_run_folder
from basketry.sources import read_version, write_version


def test_a_chain_of_a_thousand_links_is_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5000), (6001, 6000)], "src long, dst long").coalesce(2)
    found = {r.id: r.group_id for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(1001), 0) | {5000: 5000, 6000: 6000, 6001: 6000}


def test_versions_beyond_six_digits(spark):
    folder = new_run_folder(spark, "versions")
    for version in (999_999, 1_000_000):
        write_version(spark.range(version, version + 1), folder, version)
    assert read_version(spark, folder).first().id == 1_000_000
    assert write_version(spark.range(1), folder)[0] == 1_000_001


def test_numbers_convert_exactly(spark):
    texts = ["12\n", "9007199254740993", "12.00000000000000000001", "1e1", " -2.9 ", ".5", "+7.", "1e20", "99999999999999999999", "3.0", "abc", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    found = rows.select(canonical_int("t"), truncated("t"), whole_value("t")).collect()
    assert [r[0] for r in found] == [None, 9007199254740993, None, None, None, None, None, None, None, None, None, None]
    assert [r[1] for r in found] == [12, 9007199254740993, 12, 10, -2, 0, 7, None, None, 3, None, None]
    assert [r[2] for r in found] == [12, 9007199254740993, None, 10, None, None, 7, None, None, 3, None, None]


def test_checkout_order_is_exact_for_large_numbers(spark):
    seq = 180_000_000_000_000_001
    assert spark.range(1).select(F.lit(2 * seq + 1).alias("seq")).select(F.expr("seq div 2")).first()[0] == seq
