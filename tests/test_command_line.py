"""The command line runs the jobs against a folder of extracts."""

from orderlens.__main__ import main
from orderlens.sources.publish import read_published


def test_build_then_report_from_the_warehouse(spark, sf0001, scratch, capsys):
    assert main(["build-warehouse", "--source", sf0001, "--out", f"{scratch}/wh"]) == 0
    built = capsys.readouterr().out
    assert "fact_orders\t" in built
    assert main([
        "report-set", "--warehouse", f"{scratch}/wh", "--out", f"{scratch}/reports",
        "--start", "2026-01-01", "--status", "Completed",
    ]) == 0
    assert read_published(spark, f"{scratch}/reports", "filtered_kpis").count() == 1


def test_validate_prints_every_rule(spark, sf0001, scratch, capsys):
    assert main(["validate", "--source", sf0001, "--out", scratch]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if line.count("\t") == 2]
    assert len(lines) == 12


def test_feed_snapshot_and_generate_commands(spark, sf0001, scratch, capsys):
    feed_path = f"{sf0001}/order_status_feed.parquet"
    assert main(["feed", "--feed", feed_path, "--state", f"{scratch}/feed"]) == 0
    statuses = dict(line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line)
    assert sum(int(v) for v in statuses.values()) == spark.read.parquet(feed_path).select("order_id").distinct().count()
    assert main(["snapshot-csv", "--source", sf0001, "--out", f"{scratch}/csv"]) == 0
    snapshot = [line.split("\t") for line in capsys.readouterr().out.splitlines() if line.count("\t") == 3]
    assert len(snapshot) == 4 and all(row[3] == "0" for row in snapshot)
    assert main(["generate", "--out", f"{scratch}/gen", "--customers", "40", "--products", "30", "--orders", "50"]) == 0
    generated = dict(line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line)
    assert (generated["customers"], generated["products"], generated["orders"]) == ("40", "30", "50")
