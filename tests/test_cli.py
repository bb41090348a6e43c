"""End-to-end CLI tests, from loading raw files to querying the warehouse."""

from __future__ import annotations

import json

from starmart import catalog
from starmart.cli import main
from starmart.model import FACT_ORDER_LINES
from starmart.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.rows import to_csv_bytes, entry, create_order_feed_df, line


def test_loads_files_and_answers_queries(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "star")
    orders_path = tmp_path / "orders.csv"
    notes_path = tmp_path / "notes.txt"
    orders_path.write_bytes(
        to_csv_bytes(line(1), line(2, sales="5.5", product_name="Café"), line(None))
    )
    notes_path.write_text(
        json.dumps([{"product_key": 2, "recommendations": [entry()]}])
    )
    assert main(["load-csv", warehouse_dir, str(orders_path)]) == 0
    assert (
        main(["load-json", warehouse_dir, str(notes_path), "--load-date", "2021-05-06"])
        == 0
    )

    assert main(["ask", warehouse_dir, "What is our total revenue?"]) == 0
    assert "15.5000" in capsys.readouterr().out

    query = """
        SELECT product_name, string(recommendation_date)
        FROM dim_product JOIN dim_product_recommendations USING (product_key)
    """
    assert (
        main(["--output", str(tmp_path / "answer"), "sql", warehouse_dir, query]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Café", "2021-05-06")
    ]

    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT reason || ' ' || column_name FROM rejected_order_lines",
            ]
        )
        == 0
    )
    assert "missing row_id" in capsys.readouterr().out


def test_fact_with_late_arriving_dimensions_appears_in_reports(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "star")
    feed_dir = str(tmp_path / "delivery")
    create_order_feed_df(spark, line(1, sales="12.25")).write.parquet(feed_dir)
    assert main(["load-feed", warehouse_dir, feed_dir, "--mode", "fact"]) == 0
    assert main(["load-feed", warehouse_dir, feed_dir, "--mode", "dimensions"]) == 0
    assert main(["release", warehouse_dir]) == 0
    assert main(["compact", warehouse_dir]) == 0
    assert main(["run", warehouse_dir, "total_revenue"]) == 0
    assert "12.2500" in capsys.readouterr().out


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        == catalog.discover_jobs().keys()
        >= {"top_products", "order_batch_load"}
    )


def test_failed_job_exits_with_code_1(spark, tmp_path, capsys):
    assert (
        main(["load-csv", str(tmp_path / "star"), str(tmp_path / "missing.csv")]) == 1
    )
    assert "missing.csv" in capsys.readouterr().err
    assert main(["run", str(tmp_path / "nowhere"), "total_orders"]) == 1
    assert "no warehouse" in capsys.readouterr().err


def test_strict_load_of_invalid_export_exits_with_code_3(spark, tmp_path):
    warehouse_dir = str(tmp_path / "star")
    export_path = tmp_path / "orders.csv"
    for last_line, exit_code, row_count in (
        (line(2, sales="n/a"), 3, 0),
        (line(2), 0, 2),
    ):
        export_path.write_bytes(to_csv_bytes(line(1), last_line))
        assert (
            main(["load-csv", warehouse_dir, str(export_path), "--strict"]) == exit_code
        )
        assert (
            Warehouse.open(spark, warehouse_dir).read(FACT_ORDER_LINES).count()
            == row_count
        )
