"""Who worked on the tickets: performance and daily workload of agents.

An agent holds a ticket from one entry of the assignment log until the
ticket's next entry. Of entries at the same time the greatest number is last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.numbers import pct, r2
from deskmetrics.plans.reports import resolved
from deskmetrics.session import work_root


def agent_performance(clean: DataFrame, assignments: DataFrame) -> DataFrame:
    """Resolved tickets, SLA compliance, hours, CSAT and reopen rate by the agent who held them when resolved.

    Tickets that nobody held then count under a NULL agent.
    """
    measures = ["overall_sla_met", "resolution_hours", "csat_score", "is_reopened"]
    tickets = clean.filter(resolved()).select("ticket_id", "resolved_at", *measures)
    entries = assignments.select("ticket_id", "agent_id", F.col("assigned_at").cast("timestamp_ntz").alias("assigned_at"), "assignment_id")
    held = tickets.join(entries, (tickets.ticket_id == entries.ticket_id) & (entries.assigned_at <= tickets.resolved_at), "left").groupBy(tickets.ticket_id)
    last = held.agg(F.max_by("agent_id", F.struct("assigned_at", "assignment_id")).alias("agent_id"), *[F.first(c).alias(c) for c in measures])
    return (
        last.groupBy("agent_id")
        .agg(
            F.count("*").alias("resolved_tickets"),
            pct(F.avg("overall_sla_met")).alias("sla_compliance"),
            r2(F.avg("resolution_hours")).alias("avg_resolution_hours"),
            r2(F.avg("csat_score")).alias("avg_csat"),
            pct(F.avg("is_reopened")).alias("reopen_rate"),
        )
        .orderBy("agent_id")
    )


def agent_daily_workload(clean: DataFrame, assignments: DataFrame) -> DataFrame:
    """Open tickets that each agent holds at the end of each day, from the first to the last creation day.

    Each stretch of days in which an agent holds an open ticket adds one on
    its first day and takes one off on the day after its last. These changes
    are summed by agent and day, so that later steps read a small table; running sums
    then give the tickets held. Tickets held by nobody count under a NULL agent.
    """
    spark = clean.sparkSession
    # Only a ticket's last entry of a day says who holds it at the day's end.
    daily = (
        assignments.where("ticket_id is not null")
        .groupBy("ticket_id", F.to_date("assigned_at").alias("day"))
        .agg(F.max_by("agent_id", F.struct("assigned_at", "assignment_id")).alias("agent_id"))
    )
    holders = daily.groupBy("ticket_id").agg(F.sort_array(F.collect_list(F.struct("day", "agent_id"))).alias("holders"))
    closed = F.when(resolved(), F.to_date("resolved_at"))
    tickets = clean.select("ticket_id", F.to_date("created_at").alias("opened"), closed.alias("closed")).join(holders, "ticket_id", "left")
    nobody = F.array(F.struct(F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("agent_id")))
    stretches = tickets.withColumn("holders", F.concat(nobody, F.coalesce("holders", F.slice(nobody, 1, 0)))).select(
        "opened", "closed", F.posexplode("holders").alias("i", "holder"), F.get("holders", F.col("i") + 1)["day"].alias("next")
    )
    held = stretches.select("opened", F.col("holder.agent_id").alias("agent_id"), F.greatest("opened", "holder.day").alias("start"), F.least("closed", "next").alias("stop"))
    # Stretches outside the time in which the ticket was open change nothing, but their tickets count for the last day.
    one = F.when(F.col("stop").isNull() | (F.col("start") < F.col("stop")), 1).otherwise(0)
    changes = held.select(
        "agent_id", "opened", F.explode(F.array(F.struct(F.col("start").alias("day"), one.alias("change")), F.struct(F.col("stop").alias("day"), (-one).alias("change")))).alias("x")
    )
    work_root(spark)
    summed = changes.where("x.day is not null").groupBy("agent_id", "x.day").agg(F.sum("x.change").alias("change"), F.max("opened").alias("opened")).checkpoint()
    last_day = summed.agg(F.max("opened").alias("last_day"))
    by_day = Window.partitionBy("agent_id").orderBy("day")
    levels = summed.select("agent_id", "day", F.sum("change").over(by_day).alias("open_tickets"), F.date_sub(F.lead("day").over(by_day), 1).alias("until")).crossJoin(last_day)
    until = F.least(F.coalesce("until", "last_day"), "last_day")
    days = levels.where(F.col("open_tickets") > 0).where(F.col("day") <= until).select(F.explode(F.sequence("day", until)).alias("date"), "agent_id", "open_tickets")
    return days.select(F.col("date").cast("string").alias("open_date"), "agent_id", "open_tickets").orderBy("open_date", "agent_id")
