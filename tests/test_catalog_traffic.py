"""Tests that computing catalog statistics avoids unnecessary work."""

from tillhouse.warehouse.catalog import get_catalog_stats, publish_catalog
from tillhouse.warehouse.maintenance import get_or_create_working_copy
from tillhouse.warehouse.publishing import CUSTOMER_STORE_SALES_VIEW


def test_ordered_view_is_sorted_for_queries_but_not_for_stats(spark, dirty_dir, capsys):
    publish_catalog(get_or_create_working_copy(spark, dirty_dir, None), "counted")
    view_df = spark.table(f"counted.{CUSTOMER_STORE_SALES_VIEW}")
    stats_df = get_catalog_stats(spark, "counted")
    view_df.explain()
    assert "rangepartitioning" in capsys.readouterr().out
    stats_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    sales = [row.total_sales for row in view_df.collect()]
    assert (CUSTOMER_STORE_SALES_VIEW, len(sales), sum(sales)) in map(
        tuple, stats_df.collect()
    )
