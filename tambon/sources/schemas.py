"""Declared schemas of the complaint-system tables.

Every table is read with one of these schemas, never by inference, so a
file whose layout drifts fails loudly at the scan instead of producing a
silently different result downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
TS = TimestampNTZType()
B = BooleanType()
I = IntegerType()


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


STATUS_MASTER = _schema(
    ("status_id", S), ("tenant_id", S), ("status_name", S), ("status_code", S),
    ("description", S), ("color_code", S), ("is_final", B), ("display_order", I),
    ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

PRIORITY_LEVELS = _schema(
    ("priority_id", S), ("tenant_id", S), ("priority_name", S), ("priority_code", S),
    ("color_code", S), ("sla_response_time_min", I), ("sla_resolution_time_min", I),
    ("display_order", I), ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

CATEGORIES = _schema(
    ("category_id", S), ("tenant_id", S), ("category_name", S), ("category_code", S),
    ("description", S), ("icon_url", S), ("color_code", S), ("display_order", I),
    ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

SUBCATEGORIES = _schema(
    ("subcategory_id", S), ("category_id", S), ("tenant_id", S), ("subcategory_name", S),
    ("subcategory_code", S), ("description", S), ("icon_url", S), ("display_order", I),
    ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

CHANNELS = _schema(
    ("channel_id", S), ("tenant_id", S), ("channel_code", S), ("channel_name", S),
    ("config", S), ("is_active", B), ("created_at", TS), ("updated_at", TS),
)

TEAMS = _schema(
    ("team_id", S), ("tenant_id", S), ("department_id", S), ("team_name", S),
    ("team_code", S), ("description", S), ("parent_team_id", S), ("is_active", B),
    ("created_at", TS), ("updated_at", TS),
)

COMPLAINTS = _schema(
    ("complaint_id", S), ("complaint_no", S), ("tenant_id", S), ("channel_id", S),
    ("user_id", S), ("category_id", S), ("subcategory_id", S), ("priority_id", S),
    ("latitude", DecimalType(10, 7)), ("longitude", DecimalType(10, 7)),
    ("district", S), ("province", S), ("location_text", S), ("geocoded_at", TS),
    ("location_accuracy", DecimalType(8, 2)), ("current_status_id", S),
    ("assigned_team_id", S), ("assigned_user_id", S), ("is_public_view", B),
    ("due_date", TS), ("resolved_at", TS), ("closed_at", TS), ("created_at", TS),
    ("updated_at", TS), ("detail", S), ("additional_detail", S), ("location_deatails", S),
)

WORKFLOW_LOGS = _schema(
    ("workflow_log_id", S), ("complaint_id", S), ("from_status_id", S), ("to_status_id", S),
    ("action_type", S), ("action_by", S), ("action_role_id", S), ("action_note", S),
    ("action_datetime", TS), ("pending_reason", S), ("assigned_team_id", S),
    ("assigned_user", S),
)

COMPLAINT_FEEDBACK = _schema(
    ("feedback_id", S), ("complaint_id", S), ("user_id", S), ("score_overall", ShortType()),
    ("comment", S), ("feedback_round", ShortType()), ("trigger_event", S), ("submitted_at", TS),
)

AI_ANALYSIS = _schema(
    ("analysis_id", S), ("complaint_id", S), ("model_version", S), ("category_id", S),
    ("subcategory_id", S), ("priority_id", S), ("sentiment_score", DecimalType(5, 2)),
    ("sentiment_label", S), ("trend_score", DecimalType(5, 2)), ("risk_score", DecimalType(5, 2)),
    ("confidence_score", DecimalType(5, 2)), ("recommendation", S), ("keywords", S),
    ("analyzed_at", TS), ("analyzed_by", S),
)

AUDIT_LOGS = _schema(
    ("audit_id", S), ("tenant_id", S), ("user_id", S), ("action", S), ("entity_type", S),
    ("entity_id", S), ("old_values", S), ("new_values", S), ("ip_address", S),
    ("user_agent", S), ("created_at", TS),
)

API_LOGS = _schema(
    ("log_id", S), ("tenant_id", S), ("method", S), ("endpoint", S), ("request_time", TS),
    ("response_time_ms", I), ("status_code", I), ("ip_address", S), ("user_agent", S),
    ("request_body", S), ("response_body", S),
)

SCHEMAS: dict[str, StructType] = {
    "status_master": STATUS_MASTER,
    "priority_levels": PRIORITY_LEVELS,
    "categories": CATEGORIES,
    "subcategories": SUBCATEGORIES,
    "channels": CHANNELS,
    "teams": TEAMS,
    "complaints": COMPLAINTS,
    "workflow_logs": WORKFLOW_LOGS,
    "complaint_feedback": COMPLAINT_FEEDBACK,
    "ai_analysis": AI_ANALYSIS,
    "audit_logs": AUDIT_LOGS,
    "api_logs": API_LOGS,
}

LOOKUP_TABLES = ("status_master", "priority_levels", "categories", "subcategories", "channels", "teams")
FEED_TABLES = ("complaints", "workflow_logs", "complaint_feedback", "ai_analysis", "audit_logs", "api_logs")

# Columns the source declares NOT NULL (or primary key), per table.
NOT_NULL = {
    "status_master": ["created_at", "display_order", "is_active", "is_final", "status_code",
                      "status_id", "status_name", "tenant_id", "updated_at"],
    "priority_levels": ["created_at", "display_order", "is_active", "priority_code",
                        "priority_id", "priority_name", "tenant_id", "updated_at"],
    "categories": ["category_code", "category_id", "category_name", "created_at",
                   "display_order", "is_active", "tenant_id", "updated_at"],
    "subcategories": ["category_id", "created_at", "is_active", "subcategory_code",
                      "subcategory_id", "subcategory_name", "tenant_id", "updated_at"],
    "channels": ["channel_code", "channel_id", "channel_name", "created_at", "is_active",
                 "tenant_id", "updated_at"],
    "teams": ["created_at", "is_active", "team_id", "team_name", "tenant_id", "updated_at"],
    "complaints": ["complaint_id", "complaint_no", "created_at", "district", "is_public_view",
                   "tenant_id", "updated_at"],
    "workflow_logs": ["action_datetime", "action_type", "complaint_id", "to_status_id",
                      "workflow_log_id"],
    "complaint_feedback": ["complaint_id", "feedback_id", "feedback_round", "score_overall",
                           "submitted_at"],
    "ai_analysis": ["analysis_id", "analyzed_at", "complaint_id"],
    "audit_logs": ["action", "audit_id", "created_at", "entity_type", "tenant_id"],
    "api_logs": ["endpoint", "log_id", "method", "request_time"],
}

# The code column that is unique per tenant in each lookup table.
LOOKUP_CODE = {
    "status_master": "status_code",
    "priority_levels": "priority_code",
    "categories": "category_code",
    "subcategories": "subcategory_code",
    "channels": "channel_code",
    "teams": "team_code",
}
