"""Declared schemas of the input tables. Files are read with these; nothing is inferred."""

from pyspark.sql import types as T

S, TS, D, B, DBL, L = (T.StringType(), T.TimestampNTZType(), T.DateType(), T.BooleanType(),
                       T.DoubleType(), T.LongType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


TASKS = _struct(
    ("task_id", S), ("owner_id", S), ("who_id", S), ("subject", S),
    ("activity_timestamp", TS), ("activity_date", D), ("contact_flag", B),
    ("call_attempt_flag", B), ("call_disposition", S), ("call_minutes", DBL),
    ("five_9_wrap_time_c", S), ("experiment_tag_c", S), ("lead_cohort_c", S),
    ("description", S), ("loaded_at", TS),
)

TASK_NOTES = _struct(("task_id", S), ("owner_id", S), ("activity_timestamp", TS), ("description", S))

LEADS = _struct(
    ("id", S), ("holdout_group", S), ("submarket_c", S), ("experiment_tag_c", S),
    ("lead_tier_c", S), ("lead_source", S), ("owner_id", S), ("created_date", TS),
    ("application_date_c", D), ("criminal_bgc_start_date_time_c", TS),
    ("criminal_bgc_passed_date_time_c", TS), ("orientation_date_c", D),
    ("activation_date_c", D), ("first_delivery_date_c", D),
    ("ownership_assigned_date_c", D), ("lead_received_date_c", D),
    ("first_outbound_contact_attempt_date", D), ("first_contact_date", D),
    ("last_modified_date", TS),
)

LEAD_CHANGES = _struct(
    ("change_id", L), ("lead_id", S), ("field", S), ("new_value", S),
    ("changed_at", TS), ("loaded_at", TS), ("source", S),
)

PERSONNEL = _struct(
    ("user_id", S), ("sales_rep", S), ("manager", S), ("team", S), ("title", S),
    ("hire_date", D), ("termination_date", D), ("is_active", B),
)

MARKETS = _struct(
    ("submarket_c", S), ("province", S), ("country", S), ("time_zone", S),
    ("launch_phase", S), ("launch_date", D),
)

SCHEMAS = {
    "tasks": TASKS,
    "task_exports": TASKS,
    "task_notes": TASK_NOTES,
    "leads": LEADS,
    "lead_changes": LEAD_CHANGES,
    "personnel": PERSONNEL,
    "markets": MARKETS,
}

# Key columns: a table's rows are identified by these.
KEYS = {
    "tasks": "task_id",
    "leads": "id",
    "lead_changes": "change_id",
    "personnel": "user_id",
    "markets": "submarket_c",
}
