"""End-to-end CLI tests, from source files or databases to reports, using synthetic orders."""

import pytest

from tests.support import rows
from tillhouse.cli import main
from tillhouse.schemas import FACTS, REJECTS
from tillhouse.sources.store import TableStore

ORDERS_CSV = """\
feed_pos,Order ID,Order Date,ProductID,CustomerID,CustomerName,Gender,Quantity Ordered
1,11,04/20/19 08:46,1,100,Ada,Female,2
2,12,04/21/19 09:00,2,101,Ben,Male,1
"""
MASTER_CSV = """\
productID,productName,productPrice,supplierID,supplierName,storeID,storeName
1,Drone,499.99$,10,Acme,1,Depot
"""


@pytest.fixture
def paths(spark, tmp_path):
    """Write the source CSV files and return the orders, master data and warehouse paths."""
    for name, content in (("orders", ORDERS_CSV), ("master", MASTER_CSV)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.csv").write_text(content)
    return [str(tmp_path / name) for name in ("orders", "master", "warehouse")]


def test_load_retry_compact_and_report(spark, paths, tmp_path, capsys):
    _, master_path, warehouse_path = paths
    main(["load", *paths, "--format", "csv"])
    (tmp_path / "master" / "1.csv").write_text(
        MASTER_CSV + "2,Cable,7$,10,Acme,1,Depot\n"
    )
    main(["retry", master_path, warehouse_path, "--format", "csv"])
    main(["compact", warehouse_path])

    main(
        [
            "run",
            "top_weekend_products",
            warehouse_path,
            "n=1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [("Drone", 999)]
    capsys.readouterr()
    main(
        [
            "sql",
            warehouse_path,
            "SELECT SUM(Sales) FROM Transactions_Fact",
            "--camel-case",
        ]
    )
    assert "1006" in capsys.readouterr().out

    main(["create", warehouse_path, "--reset"])
    assert TableStore(spark, warehouse_path).read(FACTS.name).isEmpty()


def test_stream_ingests_input_directory(spark, paths):
    main(["stream", *paths, "--format", "csv"])
    assert rows(
        TableStore(spark, paths[2]).read(FACTS.name).select("order_id", "sales_amount")
    ) == [(11, 999)]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["load", "a", "b", "c", "--century-pivot", "120"], "century_pivot must be"),
        (["load", "a", "b", "c", "--page-length", "0"], "at least 1"),
        (["load", "a", "no-such-master", "c"], "no-such-master"),
        (["compact", "no-such-warehouse"], "needs a loaded warehouse"),
        (["run", "top_customers", "a", "year=soon"], "year must be"),
        (["run", "top_customers", "a", "colour=red"], "no parameter 'colour'"),
    ],
)
def test_invalid_arguments_exit_with_error(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_jdbc_warehouse_requires_quarantine_option(paths, capsys):
    with pytest.raises(SystemExit):
        main(["load", *paths[:2], "jdbc:mysql://db.example/retail", "--format", "csv"])
    assert "needs --quarantine" in capsys.readouterr().err
