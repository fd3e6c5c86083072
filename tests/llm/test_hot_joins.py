import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from clareira.execution import materialize
from clareira.llm.corpus import join_salting_hot_keys
from clareira.session import temporary_settings
from tests.helpers import rows_of
from tests.llm.helpers import LARGE_DATA_CONFIG


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, how
):
    join_key = when(col("id") % 2 == 0, "hot").when(
        col("id") > 9, F.hex(col("id") % 2_501)
    )
    skewed_df = spark.range(8_000).withColumn("key", join_key)
    key_stats_df = skewed_df.groupBy("key").agg(
        F.min("id").alias("first"), count("*").alias("count")
    )
    key_stats_df = materialize(key_stats_df.filter("count > 1"))
    with temporary_settings(spark, LARGE_DATA_CONFIG):
        joined_df = join_salting_hot_keys(skewed_df, key_stats_df, "key", "id", how=how)
        assert rows_of(joined_df) == rows_of(
            skewed_df.join(key_stats_df.drop("count"), "key", how)
        )
        partition_counts = (
            joined_df.filter("key = 'hot'")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 2_000
