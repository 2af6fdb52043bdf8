"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 ticket fields of an export line, in file order.
TICKET_FIELDS = [
    "ticket_id",
    "created_at",
    "resolved_at",
    "updated_at",
    "customer_id",
    "channel",
    "priority",
    "category",
    "assigned_team",
    "status",
    "first_response_minutes",
    "csat_score",
    "reopened_count",
    "source_system",
]

# Columns that describe where an export line came from; together they give
# the input order (exported_at, export_file, line_no) used to break ties.
ORIGIN_FIELDS = ["export_file", "line_no", "exported_at"]
INPUT_ORDER = ["exported_at", "export_file", "line_no"]

LABEL_FIELDS = ["priority", "category", "assigned_team", "status", "channel", "source_system"]
TIME_FIELDS = ["created_at", "resolved_at", "updated_at"]
NUMERIC_FIELDS = ["first_response_minutes", "csat_score", "reopened_count"]

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TICKET_FIELDS]
    + [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("resolved_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("assigned_team", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_response_minutes", T.DoubleType()),
        T.StructField("csat_score", T.DoubleType()),
        T.StructField("reopened_count", T.DoubleType()),
        T.StructField("source_system", T.StringType()),
    ]
)

TARGET_FIELDS = ["first_response_target_min", "resolution_target_hours"]

DERIVED_FIELDS = [
    "resolution_hours",
    "first_response_sla_met",
    "resolution_sla_met",
    "overall_sla_met",
    "is_reopened",
    "created_date",
    "created_month",
    "created_week",
]

CLEAN_SCHEMA = T.StructType(
    list(TYPED_SCHEMA.fields)
    + [
        T.StructField("first_response_target_min", T.IntegerType()),
        T.StructField("resolution_target_hours", T.IntegerType()),
        T.StructField("resolution_hours", T.DoubleType()),
        T.StructField("first_response_sla_met", T.IntegerType()),
        T.StructField("resolution_sla_met", T.IntegerType()),
        T.StructField("overall_sla_met", T.IntegerType()),
        T.StructField("is_reopened", T.IntegerType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("created_month", T.StringType()),
        T.StructField("created_week", T.StringType()),
    ]
)
CLEAN_FIELDS = [f.name for f in CLEAN_SCHEMA.fields]

SLA_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.StringType()),
        T.StructField("first_response_target_min", T.IntegerType()),
        T.StructField("resolution_target_hours", T.IntegerType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ticket_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
