"""Data quality rules and health checks for customer data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from dimwright.functions.sql import Sql, literal
from dimwright.functions.text import normalize_text, normalized_in
from dimwright.model.control import FAILED, STARTED
from dimwright.model.customer import ACCOUNT_STATUSES, CONTACT_METHODS, CUSTOMER
from dimwright.quality.checks import never_null_columns
from dimwright.quality.health import Check

_EMAIL_PART = r"[^@ \t\r\n]+"
_EMAIL = rf"\A{_EMAIL_PART}@{_EMAIL_PART}\.{_EMAIL_PART}\z"
_INVALID_CONTACT_METHOD = (
    f"NOT {normalized_in('preferred_contact_method', CONTACT_METHODS)}"
)

INVALID_STATUS = f"NOT {normalized_in('account_status', ACCOUNT_STATUSES)}"
NEGATIVE_AMOUNT = "annual_income < 0 OR total_purchase_amount < 0"


def source_violation_conditions(as_of: datetime) -> dict[str, Sql]:
    """Return the violation condition for each source column that has a validation rule."""
    as_of_date = literal(as_of.date())
    return {
        "account_status": INVALID_STATUS,
        "preferred_contact_method": _INVALID_CONTACT_METHOD,
        "date_of_birth": f"date_of_birth > {as_of_date}",
        "account_open_date": f"account_open_date > {as_of_date}",
        "annual_income": "annual_income < 0",
        "total_purchase_amount": "total_purchase_amount < 0",
        "email": f"email NOT RLIKE {literal(_EMAIL)}",
    }


def _count_violations_sql(table: str, conditions: Iterable[Sql]) -> str:
    return f"SELECT count_if({' OR '.join(conditions)}) FROM {table}"


def _count_duplicate_keys_sql(key: Sql) -> str:
    return f"SELECT count(*) FROM (SELECT 1 FROM dim_customer GROUP BY {key} HAVING count(*) > 1)"


def health_checks(as_of: datetime) -> list[Check]:
    """Return two checks for each of the six categories that a mapping document must cover."""
    reasons = never_null_columns(CUSTOMER)

    def count_nulls_sql(reason: str) -> str:
        columns = (name for name in reasons if reasons[name] == reason)
        return _count_violations_sql(
            "dim_customer", (f"{name} IS NULL" for name in columns)
        )

    def count_mismatches_sql(time_dependent: bool) -> str:
        rules = (
            rule for rule in CUSTOMER.derivations if rule.goes_stale == time_dependent
        )
        return _count_violations_sql(
            "dim_customer", (rule.mismatch(as_of) for rule in rules)
        )

    return [
        Check(
            "Row Counts",
            "Staging matches the source",
            "Difference between the number of source rows and staged rows",
            "SELECT abs((SELECT count(*) FROM source_customer)"
            " - (SELECT count(*) FROM staging_customer))",
            "High",
        ),
        Check(
            "Row Counts",
            "Staged customers are loaded",
            "Staged ids that the dimension lacks",
            "SELECT count(*) FROM staging_customer s LEFT ANTI JOIN dim_customer d"
            f" ON {normalize_text('s.customer_id')} = {normalize_text('d.customer_id')}",
            "Critical",
        ),
        Check(
            "Duplicates",
            "Business keys are unique",
            "Customer ids on more than one dimension row",
            _count_duplicate_keys_sql(normalize_text("customer_id")),
            "Critical",
        ),
        Check(
            "Duplicates",
            "Surrogate keys are unique",
            "Customer keys on more than one dimension row",
            _count_duplicate_keys_sql("customer_key"),
            "Critical",
        ),
        Check(
            "Nulls",
            "Required columns are filled",
            "Dimension rows without a key, active flag or load date",
            count_nulls_sql("required"),
            "Critical",
        ),
        Check(
            "Nulls",
            "Derived columns are filled",
            "Dimension rows with a null that no rule can produce",
            count_nulls_sql("derived"),
            "High",
        ),
        Check(
            "Transformations",
            "Ages are current",
            "Dimension rows whose age is not what the date of birth gives today",
            count_mismatches_sql(time_dependent=True),
            "Low",
            "Monthly",
        ),
        Check(
            "Transformations",
            "Names, bands and flags follow their rules",
            "Dimension rows where another derived column disagrees with its rule",
            count_mismatches_sql(time_dependent=False),
            "High",
        ),
        Check(
            "Audit",
            "No step failed",
            "Logged steps that ended in failure",
            _count_violations_sql("execution_log", [f"status = '{FAILED}'"]),
            "High",
            "Daily",
        ),
        Check(
            "Audit",
            "No step is left open",
            "Logged steps that started and never ended",
            _count_violations_sql("execution_log", [f"status = '{STARTED}'"]),
            "Medium",
            "Daily",
        ),
        Check(
            "Data Quality",
            "Nobody is born in the future",
            "Dimension rows with a date of birth after today",
            _count_violations_sql(
                "dim_customer", [f"date_of_birth > {literal(as_of.date())}"]
            ),
            "Medium",
            "Weekly",
        ),
        Check(
            "Data Quality",
            "Amounts are not negative",
            "Dimension rows with a negative income or purchase total",
            _count_violations_sql("dim_customer", [NEGATIVE_AMOUNT]),
            "Medium",
            "Weekly",
        ),
    ]
