"""Independent DuckDB SQL implementations of the operator queries, used as test references."""

from __future__ import annotations

RUN_TIME = "TIMESTAMP '2026-02-28 00:00:00'"

AMOUNT_COLUMNS = ["annual_income", "total_purchase_amount"]
UNTRACKED_COLUMNS = [
    "date_of_birth",
    "address_line2",
    "postal_code",
    "account_open_date",
]
COPIED = """first_name last_name email phone date_of_birth gender marital_status address_line1
    address_line2 city state_province postal_code country annual_income total_purchase_amount
    account_open_date account_status""".split()
TRACKED_COLUMNS = [name for name in COPIED if name not in UNTRACKED_COLUMNS]
DIMENSION_COLUMNS = (
    """customer_key customer_id first_name last_name full_name email phone
    date_of_birth age gender marital_status address_line1 address_line2 city state_province
    postal_code country annual_income income_category total_purchase_amount customer_segment
    account_open_date account_status is_active load_date""".split()
)
TEXT_LIMITS = {
    "customer_id": 20,
    "first_name": 100,
    "last_name": 100,
    "email": 256,
    "phone": 50,
    "gender": 10,
    "marital_status": 20,
    "address_line1": 256,
    "address_line2": 256,
    "city": 100,
    "state_province": 100,
    "postal_code": 20,
    "country": 100,
    "account_status": 20,
    "preferred_contact_method": 50,
}


def normalise_text(expr: str) -> str:
    return f"lower(rtrim({expr}, ' '))"


def customer_join_condition(left: str = "s", right: str = "d") -> str:
    return f"{normalise_text(f'{left}.customer_id')} = {normalise_text(f'{right}.customer_id')}"


def segment_expr(amount: str) -> str:
    return f"""CASE WHEN {amount} IS NULL THEN 'Unknown' WHEN {amount} >= 50000 THEN 'Platinum'
        WHEN {amount} >= 10000 THEN 'Gold' WHEN {amount} >= 1000 THEN 'Silver' ELSE 'Bronze' END"""


def derived(alias: str, as_of: str = RUN_TIME) -> dict[str, str]:
    birth_date = f"{alias}.date_of_birth"
    income = f"{alias}.annual_income"
    years = f"CAST(year({as_of}) - year({birth_date}) AS INT)"
    return {
        "full_name": f"trim(concat_ws(' ', {alias}.first_name, {alias}.last_name), ' ')",
        "age": f"""CASE WHEN {birth_date} <= {as_of}
            THEN {years} - CAST({birth_date} + to_years({years}) > {as_of} AS INT) END""",
        "income_category": f"""CASE WHEN {income} IS NULL THEN 'Unknown'
            WHEN {income} >= 150000 THEN 'Very High' WHEN {income} >= 75000 THEN 'High'
            WHEN {income} >= 30000 THEN 'Medium' ELSE 'Low' END""",
        "customer_segment": segment_expr(f"{alias}.total_purchase_amount"),
        "is_active": f"({normalise_text(f'{alias}.account_status')} IS NOT DISTINCT FROM 'active')",
    }


def differs_loosely(name: str, fold: str = "lower") -> str:
    if name in AMOUNT_COLUMNS:
        return f"coalesce(s.{name}, 0) <> coalesce(d.{name}, 0)"
    return " <> ".join(
        f"{fold}(rtrim(coalesce({alias}.{name}, ''), ' '))" for alias in "sd"
    )


def matching_names_expr(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {cond} THEN '{name}' END" for name, cond in conditions.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def union_all_sql(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


CHANGED = " OR ".join(map(differs_loosely, TRACKED_COLUMNS))
CHANGED_EXACTLY = " OR ".join(f"s.{name} IS DISTINCT FROM d.{name}" for name in COPIED)


def merge_action_expr(changed: str = CHANGED) -> str:
    return f"""CASE WHEN d.customer_id IS NULL THEN 'INSERT' WHEN s.customer_id IS NULL
        THEN 'RETAINED' WHEN {changed} THEN 'UPDATE' ELSE 'UNCHANGED' END"""


def build_merge_query(
    source: str = "source_customer",
    changed: str = CHANGED,
    target: str = "dim_customer",
):
    """Build a query that returns the merged dimension with each row's merge action."""
    new_values = (
        {name: f"s.{name}" for name in COPIED} | derived("s") | {"load_date": RUN_TIME}
    )
    columns = ", ".join(
        f"IF(merge_action IN ('INSERT', 'UPDATE'), {new_values[name]}, d.{name}) AS {name}"
        for name in DIMENSION_COLUMNS[2:]
    )
    return f"""
        SELECT {merge_action_expr(changed)} AS merge_action,
            coalesce(d.customer_key, (SELECT coalesce(max(customer_key), 0) FROM {target})
                + row_number() OVER (ORDER BY d.customer_key NULLS FIRST, {normalise_text("s.customer_id")})
            ) AS customer_key,
            coalesce(d.customer_id, s.customer_id) AS customer_id, {columns}
        FROM {source} s FULL JOIN {target} d ON {customer_join_condition()}"""


def _try_parse_expr(name: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({name}, ' ')"
    is_valid = (
        f"regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000-%'"
    )
    return f"CASE WHEN {is_valid} THEN TRY_CAST({trimmed} AS {data_type}) END"


_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + " ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?"
)
_AMOUNT_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"
_PARSE_RULES = {
    "date_of_birth": (
        "bad_date",
        _try_parse_expr("date_of_birth", _DATE_PATTERN, "DATE"),
    ),
    "account_open_date": (
        "bad_date",
        _try_parse_expr("account_open_date", _DATE_PATTERN, "DATE"),
    ),
    "last_modified_date": (
        "bad_time",
        _try_parse_expr("last_modified_date", _TIMESTAMP_PATTERN, "TIMESTAMP"),
    ),
    **{
        name: ("bad_amount", _try_parse_expr(name, _AMOUNT_PATTERN, "DECIMAL(18, 2)"))
        for name in AMOUNT_COLUMNS
    },
}


def _utf16_length(expr: str) -> str:
    return rf"length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"


_VIOLATIONS = [
    ("customer_id", "null", "customer_id IS NULL"),
    *(
        (name, "too_long", f"{_utf16_length(name)} > {limit}")
        for name, limit in TEXT_LIMITS.items()
    ),
    *(
        (name, violation, f"trim({name}, ' ') <> '' AND {expr} IS NULL")
        for name, (violation, expr) in _PARSE_RULES.items()
    ),
]

SCHEMA_VIOLATIONS = union_all_sql(
    f"""SELECT landing_id, '{name}' AS column_name, '{violation}' AS violation, {name} AS raw_value
        FROM customer_landing WHERE {cond}"""
    for name, violation, cond in _VIOLATIONS
)

CONFORMED_LANDING = f"""
    SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, (_, expr) in _PARSE_RULES.items())})
    FROM customer_landing ANTI JOIN ({SCHEMA_VIOLATIONS}) USING (landing_id)"""

DUPLICATE_LANDING_IDS = f"""
    SELECT batch_id, {normalise_text("customer_id")} AS loose_id, count(*) AS row_count,
        count(DISTINCT customer_id) AS spellings,
        min(landing_id) AS first_landing_id, max(landing_id) AS last_landing_id
    FROM customer_landing WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

MISSING_LANDING_IDS = """
    SELECT 'customer_id' AS column_name, count(*) AS row_count,
        count(*) FILTER (customer_id IS NULL) AS null_count
    FROM customer_landing"""

ACCOUNT_STATE_WITH_DEFAULTS = f"""
    SELECT customer_id, CAST(NULL AS VARCHAR) AS full_name, account_status, false AS is_active,
        last_modified_date, {RUN_TIME} AS load_date
    FROM source_customer"""

COPIED_COLUMNS = f"SELECT customer_id, {', '.join(COPIED)} FROM staging_customer"


def _select_from_staging(*names: str) -> str:
    columns = ", ".join(f"{derived('s').get(name, name)} AS {name}" for name in names)
    return f"SELECT customer_id, {columns} FROM staging_customer s"


FULL_NAMES = _select_from_staging("first_name", "last_name", "full_name")
AGES = _select_from_staging("date_of_birth", "age")
INCOME_CATEGORIES = _select_from_staging("annual_income", "income_category")
CUSTOMER_SEGMENTS = _select_from_staging("total_purchase_amount", "customer_segment")
ACTIVE_FLAGS = _select_from_staging("account_status", "is_active")
CUSTOMER_ATTRIBUTES = _select_from_staging(*DIMENSION_COLUMNS[2:-1])

GOLD_CUSTOMERS = """
    SELECT customer_id, full_name, is_active FROM dim_customer WHERE customer_segment = 'Gold'"""
ACTIVE_CUSTOMERS = """
    SELECT customer_id, full_name, customer_segment FROM dim_customer WHERE is_active"""
HIGH_INCOME_CUSTOMERS = """
    SELECT customer_id, annual_income FROM dim_customer WHERE income_category = 'High'"""

MERGED_DIMENSION = build_merge_query()


def _select_merged_rows(columns: str, *actions: str) -> str:
    return f"SELECT {columns} FROM ({MERGED_DIMENSION}) WHERE merge_action IN {list(actions)}"


MERGE_CLASSES = f"""
    SELECT coalesce(d.customer_id, s.customer_id) AS customer_id, customer_key,
        {merge_action_expr()} AS merge_action
    FROM source_customer s FULL JOIN dim_customer d ON {customer_join_condition()}"""

MERGE_ACTIONS = _select_merged_rows("customer_id, merge_action", "INSERT", "UPDATE")
UPDATED_ROWS = _select_merged_rows("* EXCLUDE merge_action", "UPDATE")
INSERTED_ROWS = _select_merged_rows("* EXCLUDE merge_action", "INSERT")
UNMODIFIED_ROWS = _select_merged_rows("* EXCLUDE merge_action", "UNCHANGED", "RETAINED")

SURROGATE_KEYS = f"""
    SELECT s.customer_id, d.customer_key, merge_action = 'INSERT' AS is_new
    FROM source_customer s JOIN ({MERGED_DIMENSION}) d ON {customer_join_condition()}"""

COLUMN_CHANGES = union_all_sql(f"""SELECT customer_key, '{name}' AS column_name,
            CAST(d.{name} AS VARCHAR) AS old_value, CAST(s.{name} AS VARCHAR) AS new_value,
            CASE WHEN {name in UNTRACKED_COLUMNS} THEN 'untracked'
                WHEN {"false" if name in UNTRACKED_COLUMNS else differs_loosely(name)} THEN 'triggering'
                ELSE 'cosmetic' END AS change_kind,
            {CHANGED} AS is_written
        FROM source_customer s JOIN dim_customer d ON {customer_join_condition()}
        WHERE s.{name} IS DISTINCT FROM d.{name}""" for name in COPIED)

MERGE_COUNTS = union_all_sql(
    f"""SELECT '{comparison}' AS comparison, count(*) FILTER (d.customer_id IS NULL) AS inserts,
            count(d.customer_id) FILTER ({changed}) AS updates, inserts + updates AS rows_affected,
            'Inserts: ' || inserts || ', Updates: ' || updates AS step_name
        FROM source_customer s LEFT JOIN dim_customer d ON {join_condition}"""
    for comparison, join_condition, changed in [
        ("default", customer_join_condition(), CHANGED),
        ("strict", customer_join_condition(), CHANGED_EXACTLY),
        (
            "case_sensitive",
            "rtrim(s.customer_id, ' ') = rtrim(d.customer_id, ' ')",
            " OR ".join(differs_loosely(name, fold="") for name in TRACKED_COLUMNS),
        ),
    ]
)

_UPDATE_CONDITIONS = {name: differs_loosely(name) for name in TRACKED_COLUMNS}
UNSTAMPED_CHANGES = f"""
    SELECT s.customer_id, last_modified_date, customer_key,
        IF(customer_key IS NULL, [], {matching_names_expr(_UPDATE_CONDITIONS)}) AS changed_columns
    FROM source_customer s LEFT JOIN dim_customer d ON {customer_join_condition()}
    WHERE last_modified_date <= (SELECT max(load_date) FROM dim_customer)
        AND {merge_action_expr()} <> 'UNCHANGED'
"""

_EXTRACT_DIFFERENCES = {
    name: f"s.{name} IS DISTINCT FROM d.{name}"
    for name in [*COPIED, "preferred_contact_method", "last_modified_date"]
}
SNAPSHOT_DIFF = f"""
    SELECT coalesce(s.customer_id, d.customer_id) AS customer_id,
        CASE WHEN d.customer_id IS NULL THEN 'added' WHEN s.customer_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        IF(change_kind = 'changed', {matching_names_expr(_EXTRACT_DIFFERENCES)}, []) AS changed_columns
    FROM source_customer s FULL JOIN staging_customer d ON {customer_join_condition()}
    WHERE change_kind <> 'changed' OR len(changed_columns) > 0"""

SEGMENT_SUMMARY = """
    SELECT {customer_segment} AS customer_segment, {income_category} AS income_category,
        count(*) AS customers, count(*) FILTER ({is_active}) AS active_customers,
        sum(total_purchase_amount) AS purchase_total
    FROM source_customer s GROUP BY ALL""".format(**derived("s"))

SEGMENT_MIGRATION = f"""
    SELECT IF(d.customer_id IS NULL, '(new)', coalesce(d.customer_segment, '(none)'))
            AS old_segment,
        coalesce(m.customer_segment, '(none)') AS new_segment, count(*) AS customers,
        count(*) FILTER (m.is_active AND NOT d.is_active) AS activated,
        count(*) FILTER (d.is_active AND NOT m.is_active) AS deactivated
    FROM ({MERGED_DIMENSION}) m LEFT JOIN dim_customer d USING (customer_key) GROUP BY ALL"""

FEED_WITH_SURROGATE_KEYS = f"""
    SELECT DISTINCT change_id, s.customer_id, customer_key, customer_segment,
        d.customer_id IS NOT NULL AS is_known
    FROM customer_feed s LEFT JOIN dim_customer d ON {customer_join_condition()}"""
