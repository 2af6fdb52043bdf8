"""Physical plan shape: one shuffle for cleaning, broadcast lookups, no Python in batch jobs."""

import re

from deskmetrics import catalog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return sum(1 for line in text.splitlines() if "Exchange" in line and "BroadcastExchange" not in line)


def test_cleaning_uses_one_shuffle_and_a_broadcast_lookup(spark, data_dir):
    plan = plan_text(catalog.clean_table(spark, str(data_dir / "sf0.001")))
    assert exchanges(plan) == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_team_report_adds_one_aggregate_shuffle_and_no_join(spark, data_dir):
    plan = plan_text(catalog.team_performance(spark, str(data_dir / "sf0.001")))
    # Cleaning shuffle, aggregate shuffle, and the final sort's range exchange.
    assert exchanges(plan) == 3
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_scan_prunes_columns(spark, data_dir):
    df = catalog.raw_tickets(spark, str(data_dir / "sf0.001")).select("customer_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:string>" in plan


def test_cleaning_code_is_short_enough_to_be_compiled(spark, data_dir, capsys):
    """Java never compiles a method of more than 8,000 bytes, and runs it many times slower."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        catalog.clean_table(spark, str(data_dir / "sf0.001")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_copies_are_counted_without_holding_whole_lines(spark, data_dir):
    plan = plan_text(catalog.exact_duplicate_count(spark, str(data_dir / "sf0.001")))
    keys = [line.split("hashpartitioning(")[1].split("),")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and not any("category" in key for key in keys)
