"""Reports in SQL over the published clean table.

The published view adds three measures that only resolved tickets have, so a
report averages them without a condition of its own. Rounding is to two
decimals, halves away from zero; a missing label is a group like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.plans.reports import with_report_labels

SQL_VIEW = "support_tickets"

# Measures of resolved tickets, NULL for all others.
RESOLVED_MEASURES = {"resolved_in_sla": "overall_sla_met", "resolved_after_hours": "resolution_hours", "resolved_reopened": "is_reopened"}

SQL_REPORTS = {
    "sql_kpi_summary": f"""
        SELECT count(*) AS total_tickets,
               sum(is_resolved) AS resolved_tickets,
               round(avg(resolved_in_sla) * 100, 2) AS sla_compliance_pct,
               round(avg(first_response_minutes), 2) AS avg_first_response_minutes,
               round(avg(resolved_after_hours), 2) AS avg_resolution_hours
        FROM {SQL_VIEW}""",
    "sql_team_performance": f"""
        SELECT assigned_team,
               count(*) AS total_tickets,
               round(avg(resolved_in_sla) * 100, 2) AS sla_compliance_pct,
               round(avg(resolved_after_hours), 2) AS avg_resolution_hours,
               round(avg(csat_score), 2) AS avg_csat
        FROM {SQL_VIEW}
        GROUP BY ALL
        ORDER BY sla_compliance_pct NULLS FIRST, assigned_team NULLS FIRST""",
    "sql_team_performance_brief": f"""
        SELECT assigned_team,
               count(*) AS total_tickets,
               round(avg(resolved_in_sla) * 100, 2) AS sla_compliance_pct,
               round(avg(resolved_after_hours), 2) AS avg_resolution_hours
        FROM {SQL_VIEW}
        GROUP BY ALL
        ORDER BY sla_compliance_pct NULLS FIRST, assigned_team NULLS FIRST""",
    "sql_top_categories": f"""
        SELECT category, count(*) AS ticket_count
        FROM {SQL_VIEW}
        GROUP BY ALL
        ORDER BY ticket_count DESC, category NULLS FIRST
        LIMIT 10""",
    "sql_priority_sla": f"""
        SELECT priority, count(*) AS tickets, round(avg(resolved_in_sla) * 100, 2) AS sla_compliance_pct
        FROM {SQL_VIEW}
        GROUP BY ALL
        ORDER BY coalesce(array_position(array('Medium', 'High', 'Critical'), priority), 0) DESC, priority""",
    "sql_priority_sla_by_volume": f"""
        SELECT priority, count(*) AS tickets, round(avg(resolved_in_sla) * 100, 2) AS sla_compliance_pct
        FROM {SQL_VIEW}
        GROUP BY ALL
        ORDER BY tickets DESC, priority NULLS FIRST""",
    "sql_monthly_trend": f"""
        SELECT created_month, count(*) AS ticket_volume
        FROM {SQL_VIEW}
        GROUP BY ALL
        ORDER BY created_month""",
    "sql_reopen_by_category": f"""
        SELECT category, count(resolved_reopened) AS resolved_tickets, round(avg(resolved_reopened) * 100, 2) AS reopen_rate_pct
        FROM {SQL_VIEW}
        GROUP BY ALL
        HAVING resolved_tickets >= 10
        ORDER BY reopen_rate_pct DESC, category NULLS FIRST""",
}

# The reports a standard run exports, under their file names.
EXPORTED_SQL_REPORTS = {
    "team_performance_sql": SQL_REPORTS["sql_team_performance_brief"],
    "top_categories_sql": SQL_REPORTS["sql_top_categories"],
    "priority_sla_sql": SQL_REPORTS["sql_priority_sla_by_volume"],
}


def publish_clean_table(clean: DataFrame, name: str = SQL_VIEW) -> DataFrame:
    """Publish the clean table to SQL under ``name``, replacing an earlier one; returns the view's frame."""
    is_resolved = F.coalesce(F.col("status") == "Resolved", F.lit(False))
    published = with_report_labels(clean).withColumns(
        {"is_resolved": is_resolved.cast("int")} | {name: F.when(is_resolved, F.col(source)) for name, source in RESOLVED_MEASURES.items()}
    )
    published.createOrReplaceTempView(name)
    return published


def run_sql_report(spark: SparkSession, clean: DataFrame, statement: str) -> DataFrame:
    """Publish ``clean`` and run one SQL statement on it."""
    publish_clean_table(clean)
    return spark.sql(statement)


def run_named_queries(spark: SparkSession, clean: DataFrame, statements: dict[str, str]) -> dict[str, DataFrame]:
    """Publish ``clean`` once and run every named statement on it (lazily)."""
    publish_clean_table(clean)
    return {name: spark.sql(sql) for name, sql in statements.items()}
