"""Configure upstream connections for extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimwright.functions.sql import literal
from dimwright.model.control import CONFIGURE, DEFAULT_REMOTE_TABLE, START_STEP, SUCCESS
from dimwright.sources.connections import (
    USES_OWN_LOGIN,
    active_connection,
    is_active_and_named,
)
from dimwright.sources.journal import JobLog
from dimwright.sources.stored import ValidatedTable

ALIAS_PREFIX = "LS_"


def configure_connections(
    connections: ValidatedTable,
    journal: JobLog,
    run_time: datetime,
    *,
    name: str | None = None,
    remote_table: str = DEFAULT_REMOTE_TABLE,
) -> DataFrame:
    """Assign missing aliases to all active connections, or the named one, and return their details.

    New aliases are saved and each connection is logged. An unknown or inactive name raises
    ``UnusableConnectionError``. Passwords are never returned or logged.
    """
    log = journal.new_run()
    with log.step(CONFIGURE, START_STEP) as step:
        is_selected = "is_active"
        if name is not None:
            log.config_id = active_connection(connections.read(), name).config_id
            is_selected = is_active_and_named(name)
        needs_alias = f"{is_selected} AND linked_server_name IS NULL"
        alias = f"concat('{ALIAS_PREFIX}', replace(connection_name, ' ', '_'))"
        column_updates = {
            "linked_server_name": expr(
                f"IF({needs_alias}, {alias}, linked_server_name)"
            ),
            "modified_date": expr(
                f"IF({needs_alias}, {literal(run_time)}, modified_date)"
            ),
        }
        connections.replace(connections.read().withColumns(column_updates))
        configured_df = connections.read().filter(is_selected)
        log_entries_df = configured_df.selectExpr(
            "config_id",
            "'Ready as ' || linked_server_name AS step_name",
            f"'{SUCCESS}' AS status",
        )
        if name is None:
            log.record_all(CONFIGURE, log_entries_df, ["config_id"])
        else:
            step.step_name = log_entries_df.first().step_name
    name_parts = (
        f"linked_server_name, database_name, schema_name, {literal(remote_table)}"
    )
    return configured_df.selectExpr(
        "config_id",
        "connection_name",
        "linked_server_name",
        f"format_string('[%s].[%s].[%s].[%s]', {name_parts}) AS remote_table",
        f"{USES_OWN_LOGIN} AS uses_own_login",
        f"IF({USES_OWN_LOGIN}, remote_login_user, NULL) AS login_user",
        "modified_date",
    )
