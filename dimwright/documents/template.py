"""The built-in prompt template, generated from the document layout to keep the two in sync."""

from __future__ import annotations

from dimwright.documents.layout import (
    HEADER,
    HEADER_KEYS,
    MIN_HEALTH_CHECKS,
    SECTIONS,
    Section,
)
from dimwright.documents.uploads import EXAMPLE_PLACEHOLDER, SQL_PLACEHOLDER

_SECTION_GRAIN = {
    "data_sets": "table that is read or written",
    "source_data": "column of the source",
    "target_data": "column of the target",
    "data_dictionary": "column of the target, explained for business readers",
    "mapping": "column of the target, saying where its value comes from",
    "health_checks": f"read-only query that tests the load; give {MIN_HEALTH_CHECKS} or more",
    "transformations": "rule that computes a value instead of copying it",
}


def _describe_section(section: Section) -> str:
    choices = (
        f" {key} is one of: {', '.join(labels)}."
        for key, labels in section.labels.items()
    )
    return (
        f'- "{section.name}": an array with an object for each {_SECTION_GRAIN[section.name]}.'
        f" Keys: {', '.join(section.columns)}.{''.join(choices)}"
    )


BUILT_IN_TEMPLATE = "\n".join(
    [
        "Document how the stored procedure below moves data from its sources to its target.",
        "Name only tables and columns that occur in it, and leave a value empty if it cannot tell.",
        "A program will parse the reply, so send one bare JSON object with just these members:",
        "",
        f'- "{HEADER}": an object. Keys: {", ".join(HEADER_KEYS)}.',
        *map(_describe_section, SECTIONS),
        "",
        "An example whose style to follow:",
        EXAMPLE_PLACEHOLDER,
        "",
        "The procedure:",
        SQL_PLACEHOLDER,
    ]
)
