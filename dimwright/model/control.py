"""Control table schemas for configuring and logging loads, and execution log constants."""

from __future__ import annotations

from datetime import datetime

from dimwright.model.schema import (
    BIGINT,
    FLAG,
    INT,
    TEXT,
    TIME,
    Default,
    Field,
    TableSchema,
)

DEFAULT_CONNECTION = "Main CRM"
DEFAULT_REMOTE_TABLE = "Source_Customer"

DEFAULT_RUN_TIME = datetime(2026, 2, 28)
"""Default run time for the built-in queries; fixed so that results are reproducible."""

# Step statuses.
STARTED = "Started"
SUCCESS = "Success"
FAILED = "Failed"

# Procedures that write to the log.
MASTER = "master"
EXTRACT = "extract"
LOAD = "load"
CONFIGURE = "configure"

# Load step names. A successful merge replaces its step name with the insert and update counts.
RUN_STEP = "Pipeline Start"
EXTRACT_STEP = "Step 1: Extract"
LOAD_STEP = "Step 2: Load"
START_STEP = "Start"
TRUNCATE_STEP = "Truncate Staging"
COUNTS_STEP = "Inserts: %d, Updates: %d"

CONNECTION_CONFIG = TableSchema(
    "connection_config",
    (
        Field("config_id", BIGINT, required=True),
        Field("connection_name", TEXT, required=True),
        Field("server_name", TEXT, required=True),
        Field("database_name", TEXT, required=True),
        Field("schema_name", TEXT, required=True, default="dbo"),
        Field("provider_name", TEXT, required=True, default="jdbc"),
        Field("auth_type", TEXT, required=True, default="SQL"),
        Field("remote_login_user", TEXT),
        Field("remote_login_password", TEXT),
        Field("linked_server_name", TEXT),
        Field("is_active", FLAG, required=True, default=True),
        Field("created_date", TIME, required=True, default=Default.RUN_TIME),
        Field("modified_date", TIME, required=True, default=Default.RUN_TIME),
    ),
    unique=("config_id", "connection_name"),
    description="Named connections to upstream databases",
)

_STEP_FIELDS = (
    Field("job_id", BIGINT, required=True),
    Field("config_id", BIGINT, required=True),
    Field("procedure_name", TEXT, max_length=256, required=True),
    Field("step_name", TEXT, max_length=256),
    Field("status", TEXT, max_length=20, required=True),
    Field("rows_affected", BIGINT),
    Field("error_message", TEXT, max_length=4000),
)

EXECUTION_LOG = TableSchema(
    "execution_log",
    (
        Field("log_id", BIGINT, required=True),
        *_STEP_FIELDS,
        Field("start_time", TIME, required=True, default=Default.RUN_TIME),
        Field("end_time", TIME),
    ),
    unique=("log_id",),
    description="One row per step of every load",
)

LOG_EVENTS = TableSchema(
    "log_events",
    (
        Field("log_id", BIGINT, required=True),
        Field(
            "seq",
            INT,
            "1 opens a step; a higher one closes or corrects it",
            required=True,
        ),
        *_STEP_FIELDS,
        Field("event_time", TIME, required=True),
    ),
    description="The execution log as it is written: events that are only ever appended",
)
