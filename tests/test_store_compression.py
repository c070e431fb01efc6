"""Test that stored tables compress better than Parquet written with Spark's default settings."""

from tests.support import to_multiset
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.store import TableStore


def test_stored_part_is_smaller_than_default_parquet(spark, tmp_path):
    lines_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id * 97 AS feed_pos", "string(hash(id)) AS order_id"
    )
    lines_df.write.parquet(baseline_path := str(tmp_path / "plain"))
    with TableStore(spark).transaction() as transaction:
        assert to_multiset(transaction.append("lines", lines_df)) == to_multiset(
            lines_df
        )
    assert (
        HadoopDirectory(spark, transaction.parts("lines")[0]).size()
        < 0.75 * HadoopDirectory(spark, baseline_path).size()
    )
