from pyspark.sql import functions as F

from rechargewatch.llm.key_filter import KeyFilter


def test_known_keys_are_found_and_no_row_is_lost(spark):
    keys = spark.range(-500, 500).select(F.xxhash64("id").alias("key"))
    rows = spark.range(-2000, 2000).withColumn("words", F.lit("a column named like the filter's own"))
    for bits, most in ((1 << 20, 1010), (1 << 12, 2000)):
        maybe, others = KeyFilter(keys, bits).split(rows, F.xxhash64("id"))
        found = {r.id for r in maybe.collect()}
        assert set(range(-500, 500)) <= found and len(found) <= most
        assert sorted(found | {r.id for r in others.collect()}) == list(range(-2000, 2000))
        assert maybe.columns == others.columns == rows.columns
