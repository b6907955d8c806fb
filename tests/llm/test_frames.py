"""Tests that prefix sums stay exact and distributed across tasks when keys are skewed."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.llm.frames import assign_salted_range_bucket, with_prefix_sum


def test_hot_and_null_keys_are_split_into_small_ordered_buckets(spark, as_if_large):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 1500 WHEN 1 THEN id END AS doc_id"
    df = spark.range(3000, numPartitions=4).selectExpr(
        doc_id_expr, "xxhash64(id) AS content"
    )
    bucket = assign_salted_range_bucket(df, "doc_id", col("content"))
    assert df.groupBy(bucket).count().agg(F.max("count")).first()[0] < 300

    numbered_rows = with_prefix_sum(
        df, "number", lit(1), bucket, ["doc_id", "content"]
    ).collect()
    sorted_rows = sorted(
        numbered_rows,
        key=lambda row: (row.doc_id is None, row.doc_id or 0, row.content),
    )
    assert [row.number for row in sorted_rows] == list(range(3000))
