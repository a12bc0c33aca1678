"""The layout of a mapping document: a header and seven sections, each rendered as one sheet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Section:
    """A document section (an array of records) and its sheet layout.

    ``columns`` maps canonical keys to headings. ``highlight`` is a ``(heading, value)`` pair that
    selects the rows to highlight. ``labels`` maps fields to their allowed values.
    """

    name: str
    columns: Mapping[str, str]
    highlight: tuple[str, str] | None = None
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def headings(self) -> list[str]:
        return list(self.columns.values())


HEADER = "header"
HEADER_HEADINGS = ("Field", "Value")

# The document schema: the header keys, then the canonical key and display heading of each
# section's columns, all in sheet order.
HEADER_KEYS = (
    "document_title",
    "project_name",
    "module",
    "stored_procedure",
    "source_system",
    "target_system",
    "source_table",
    "target_table",
    "load_strategy",
    "author",
    "created_date",
    "version",
    "status",
    "description",
    "dependencies",
    "execution_frequency",
    "estimated_row_volume",
    "error_handling",
)

SECTIONS = (
    Section(
        "data_sets",
        {
            "name": "Data Set Name",
            "database": "Database",
            "schema": "Schema",
            "table_name": "Table/View",
            "type": "Type",
            "row_count_estimate": "Row Count (Est.)",
            "description": "Description",
        },
    ),
    Section(
        "source_data",
        {
            "column_number": "#",
            "column_name": "Column Name",
            "data_type": "Data Type",
            "nullable": "Nullable",
            "primary_key": "Primary Key",
            "description": "Description",
            "sample_value": "Sample Value",
        },
    ),
    Section(
        "target_data",
        {
            "column_number": "#",
            "column_name": "Column Name",
            "data_type": "Data Type",
            "nullable": "Nullable",
            "primary_key": "Primary Key",
            "is_unique": "Unique",
            "default_value": "Default",
            "column_type": "Column Type",
            "description": "Description",
            "sample_value": "Sample Value",
        },
        highlight=("Column Type", "Transformed"),
        labels={
            "column_type": (
                "Surrogate Key",
                "Business Key",
                "1:1 Mapping",
                "Transformed",
                "System",
            )
        },
    ),
    Section(
        "data_dictionary",
        {
            "column_number": "#",
            "column_name": "Column Name",
            "business_name": "Business Name",
            "data_type": "Data Type",
            "length_precision": "Length/Precision",
            "nullable": "Nullable",
            "domain_valid_values": "Domain / Valid Values",
            "business_definition": "Business Definition",
            "source_system": "Source System",
            "notes": "Notes",
        },
    ),
    Section(
        "mapping",
        {
            "mapping_number": "#",
            "source_column": "Source Column",
            "source_data_type": "Source Data Type",
            "target_column": "Target Column",
            "target_data_type": "Target Data Type",
            "mapping_type": "Mapping Type",
            "mapping_rule": "Mapping Rule / Logic",
            "join_key": "Join Key",
            "null_handling": "NULL Handling",
            "notes": "Notes",
        },
        highlight=("Mapping Type", "Transformation"),
        labels={"mapping_type": ("1:1 Direct", "Transformation", "System Generated")},
    ),
    Section(
        "health_checks",
        {
            "check_number": "#",
            "check_category": "Check Category",
            "check_name": "Check Name",
            "check_description": "Check Description",
            "sql_query": "SQL Query / Validation",
            "expected_result": "Expected Result",
            "severity": "Severity",
            "frequency": "Frequency",
        },
        labels={"severity": ("Critical", "High", "Medium", "Low")},
    ),
    Section(
        "transformations",
        {
            "transformation_number": "#",
            "transformation_name": "Transformation Name",
            "target_column": "Target Column",
            "source_columns": "Source Column(s)",
            "transformation_type": "Transformation Type",
            "business_rule": "Business Rule",
            "sql_logic": "SQL Logic",
            "null_handling": "NULL Handling",
            "edge_cases": "Edge Cases",
            "example_input": "Example Input",
            "example_output": "Example Output",
        },
    ),
)

SECTION_BY_NAME = {section.name: section for section in SECTIONS}

PARTS = (HEADER, *SECTION_BY_NAME)
"""The top-level keys of a document, which are also the names of its sheets."""

MIN_HEALTH_CHECKS = 10


def key_to_label(key: str) -> str:
    """Convert a snake_case key to a display label, e.g. document_title to 'Document Title'."""
    return key.replace("_", " ").title()


def get_headings(sheet: str) -> list[str]:
    """Return the column headings of a sheet."""
    return list(HEADER_HEADINGS) if sheet == HEADER else SECTION_BY_NAME[sheet].headings
