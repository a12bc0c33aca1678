"""The customer dimension and its source and staging tables."""

from __future__ import annotations

from dataclasses import replace

from dimwright.functions.derivations import (
    Bands,
    banded,
    completed_years,
    status_flag,
    joined_name,
)
from dimwright.model.dimension import DimensionSpec
from dimwright.model.schema import (
    AMOUNT,
    BIGINT,
    DATE,
    FLAG,
    INT,
    TEXT,
    TIME,
    Default,
    Field,
    TableSchema,
)

# Business-defined band thresholds and the values expected from upstream.
INCOME_BANDS = Bands(
    {"Low": 30_000, "Medium": 75_000, "High": 150_000}, top="Very High"
)
PURCHASE_BANDS = Bands(
    {"Bronze": 1_000, "Silver": 10_000, "Gold": 50_000}, top="Platinum"
)
ACCOUNT_STATUSES = ("Active", "Inactive", "Closed", "Suspended")
CONTACT_METHODS = ("Email", "Phone", "Mail", "SMS")

SOURCE_CUSTOMER = TableSchema(
    "source_customer",
    (
        Field("customer_id", TEXT, "The customer's id upstream", 20, required=True),
        Field("first_name", TEXT, "Given name", 100),
        Field("last_name", TEXT, "Family name", 100),
        Field("email", TEXT, "Email address", 256),
        Field("phone", TEXT, "Phone number as entered", 50),
        Field("date_of_birth", DATE, "Date of birth"),
        Field("gender", TEXT, "Gender as stated", 10),
        Field("marital_status", TEXT, "Marital status as stated", 20),
        Field("address_line1", TEXT, "Street address", 256),
        Field("address_line2", TEXT, "Unit, floor or box", 256),
        Field("city", TEXT, "City", 100),
        Field("state_province", TEXT, "State or province", 100),
        Field("postal_code", TEXT, "Postal code", 20),
        Field("country", TEXT, "Country", 100),
        Field("annual_income", AMOUNT, "Yearly income"),
        Field("total_purchase_amount", AMOUNT, "Value of all purchases so far"),
        Field("account_open_date", DATE, "Day on which the account was opened"),
        Field("account_status", TEXT, "State of the account", 20),
        Field(
            "preferred_contact_method", TEXT, "How the customer wants to be reached", 50
        ),
        Field(
            "last_modified_date", TIME, "Last change upstream", default=Default.RUN_TIME
        ),
    ),
    unique=("customer_id",),
    description="The upstream customer table",
)

STAGING_CUSTOMER = replace(
    SOURCE_CUSTOMER,
    name="staging_customer",
    fields=tuple(replace(field, default=None) for field in SOURCE_CUSTOMER),
    description="The latest validated extract",
)

DIM_CUSTOMER = TableSchema(
    "dim_customer",
    (
        Field("customer_key", BIGINT, "The warehouse's permanent key", required=True),
        *SOURCE_CUSTOMER.pick("customer_id", "first_name", "last_name"),
        Field("full_name", TEXT, "Name for display", 201),
        *SOURCE_CUSTOMER.pick("email", "phone", "date_of_birth"),
        Field("age", INT, "Age when the row was last written"),
        *SOURCE_CUSTOMER.pick(
            "gender", "marital_status", "address_line1", "address_line2"
        ),
        *SOURCE_CUSTOMER.pick(
            "city", "state_province", "postal_code", "country", "annual_income"
        ),
        Field("income_category", TEXT, "Band of yearly income", 20),
        SOURCE_CUSTOMER["total_purchase_amount"],
        Field("customer_segment", TEXT, "Band of purchases", 20),
        *SOURCE_CUSTOMER.pick("account_open_date", "account_status"),
        Field(
            "is_active",
            FLAG,
            "Whether the account is active",
            required=True,
            default=False,
        ),
        Field(
            "load_date",
            TIME,
            "Last insert or update",
            required=True,
            default=Default.RUN_TIME,
        ),
    ),
    unique=("customer_key", "customer_id"),
    description="One row for every customer ever loaded",
)

CUSTOMER_FEED = TableSchema(
    "customer_feed",
    (
        Field(
            "change_id", BIGINT, "Message number; repeated on redelivery", required=True
        ),
        Field("sent_at", TIME, "When upstream sent the message", required=True),
        *STAGING_CUSTOMER,
    ),
    description="Customer rows as they stood after each change",
)

CUSTOMER_LANDING = TableSchema(
    "customer_landing",
    (
        Field("landing_id", BIGINT, "Order of arrival", required=True),
        Field("batch_id", BIGINT, "The delivery that the row came in", required=True),
        *(Field(field.name, TEXT, field.description) for field in SOURCE_CUSTOMER),
    ),
    unique=("landing_id",),
    description="Extracts delivered as unchecked text",
)

# Excluded from change detection; new values are only written with the next tracked change.
_UNTRACKED_COLUMNS = (
    "date_of_birth",
    "address_line2",
    "postal_code",
    "account_open_date",
)

CUSTOMER = DimensionSpec(
    source=SOURCE_CUSTOMER,
    staging=STAGING_CUSTOMER,
    target=DIM_CUSTOMER,
    business_key="customer_id",
    surrogate_key="customer_key",
    tracked=tuple(
        name
        for name in SOURCE_CUSTOMER.names
        if name in DIM_CUSTOMER.names
        and name not in ("customer_id", *_UNTRACKED_COLUMNS)
    ),
    derivations=(
        joined_name("full_name", "first_name", "last_name"),
        completed_years("age", "date_of_birth"),
        banded("income_category", "annual_income", INCOME_BANDS),
        banded("customer_segment", "total_purchase_amount", PURCHASE_BANDS),
        status_flag("is_active", "account_status", "Active"),
    ),
    modified_stamp="last_modified_date",
    lookup_columns=("customer_segment", "income_category", "is_active"),
)
