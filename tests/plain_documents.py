"""Pure-Python reference implementations of the document queries, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

from dimwright.documents.layout import HEADER_KEYS, PARTS, SECTIONS, get_headings
from dimwright.documents.strict_json import ENVELOPE_KEYS

INVALID = object()


def _try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def _to_text(value) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _deduplicate_responses(responses):
    by_id = {response["response_id"]: response for response in responses}
    return sorted(
        by_id.values(), key=lambda row: (row["received_at"], row["response_id"])
    )


def _extract_payload(response):
    if response["http_status"] is None or response["http_status"] >= 400:
        return "http_error", None
    match _try_parse_json(response["body"]):
        case str(text):
            return "string", text
        case dict(body):
            candidates = [
                (key, body[key])
                for key in ENVELOPE_KEYS
                if type(body.get(key)) in (str, dict)
            ]
            return [*candidates, ("whole", body)][0]
        case other:
            return "not_json" if other is INVALID else "bad_shape", None


def documents(responses):
    """Yield (response, parsed document) pairs, oldest first."""
    for response in _deduplicate_responses(responses):
        payload = _extract_payload(response)[1]
        parsed = _try_parse_json(payload) if isinstance(payload, str) else payload
        if isinstance(parsed, dict):
            yield response, parsed


def _get_latest_documents(responses) -> dict:
    return {
        response["file_id"]: (response, doc) for response, doc in documents(responses)
    }


def _get_part(document, name, kind):
    return document[name] if isinstance(document.get(name), kind) else kind()


def _get_normalized_field(record, canonical_key):
    values = [
        value
        for key, value in record.items()
        if key.lower().replace(" ", "_") == canonical_key
    ]
    return (
        values[0].strip(" ").lower() or None
        if values and isinstance(values[0], str)
        else None
    )


def _fields(document, section, *canonical_keys):
    records = (
        entry for entry in _get_part(document, section, list) if isinstance(entry, dict)
    )
    return [
        tuple(_get_normalized_field(record, key) for key in canonical_keys)
        for record in records
    ]


def _extract_names(document, section, canonical_key):
    return [name for (name,) in _fields(document, section, canonical_key) if name]


def _best_matching_key(record, heading):
    """Return the lowest (rule, position, key) matching the heading, or (0, 0, None) if none do."""
    snake_case = re.sub(r"[().]", "", re.sub("[ /]", "_", heading.lower()))
    matches = []
    for position, key in enumerate(record):
        shorter, longer = sorted(
            [key.lower().replace("_", " "), heading.lower()], key=len
        )
        normalized_match = (
            key.lower() == heading.lower()
            or key.lower().replace(" ", "_") == snake_case
        )
        rule_results = [
            key == heading,
            key == snake_case,
            normalized_match,
            shorter in longer,
        ]
        matches += [
            (rule, position, key)
            for rule, matched in enumerate(rule_results, start=1)
            if matched
        ]
    return min(matches, default=(0, 0, None))


def unwrap_responses(responses):
    for response in _deduplicate_responses(responses):
        found_in, payload = _extract_payload(response)
        text = payload if isinstance(payload, str) else None
        payload_json = _to_text(payload) if isinstance(payload, dict) else None
        yield response["response_id"], response["file_id"], found_in, text, payload_json


def parse_payloads(responses):
    keys_by_response = {
        response["response_id"]: list(doc) for response, doc in documents(responses)
    }
    for response_id, _, _, text, _ in unwrap_responses(responses):
        if response_id in keys_by_response:
            yield response_id, "ok", keys_by_response[response_id], None
        elif text is not None:
            outcome = (
                "invalid_json" if _try_parse_json(text) is INVALID else "not_object"
            )
            yield response_id, outcome, None, text[:500]


def unpivot_header(responses):
    for response, document in documents(responses):
        for row_number, key in enumerate(HEADER_KEYS, start=1):
            label = " ".join(word.capitalize() for word in key.split("_"))
            value = _get_part(document, "header", dict).get(key)
            yield response["response_id"], row_number, label, _to_text(value)


def _explode_sections(responses):
    for response, document in documents(responses):
        for section in SECTIONS:
            for row_number, entry in enumerate(
                _get_part(document, section.name, list), start=1
            ):
                yield response["response_id"], section, row_number, entry


def resolve_fields(responses):
    counts = Counter()
    for _, section, _, entry in _explode_sections(responses):
        for heading in section.headings if isinstance(entry, dict) else []:
            rule, _, key = _best_matching_key(entry, heading)
            counts[section.name, heading, rule, key or ""] += 1
    return [(*match, count) for match, count in counts.items()]


def flatten_sections(responses):
    flag_rules = {"target_data": (7, "transformed"), "mapping": (5, "transformation")}
    for response_id, section, row_number, entry in _explode_sections(responses):
        record = entry if isinstance(entry, dict) else {}
        cells = [
            _to_text(record.get(_best_matching_key(record, heading)[2]))
            for heading in section.headings
        ]
        position, label = flag_rules.get(section.name, (0, None))
        yield response_id, section.name, row_number, cells, cells[
            position
        ].lower() == label


def export_sections(responses):
    sheets = {
        (row["response_id"], part): []
        for row, _ in documents(responses)
        for part in PARTS
    }
    for response_id, _, *cells in unpivot_header(responses):
        sheets[response_id, "header"].append(cells)
    for response_id, name, _, cells, _ in flatten_sections(responses):
        sheets[response_id, name].append(cells)
    for sheet, rows in sheets.items():
        cells = [cell for row in rows for cell in row if cell]
        yield *sheet, len(rows), len(cells), sum(map(len, cells))


def validate_documents(responses):
    for response, document in documents(responses):
        expected_types = dict.fromkeys(PARTS, list) | {"header": dict}
        schema_error_counts = (
            len(expected_types.keys() - document.keys()),
            len(document.keys() - expected_types.keys()),
            sum(
                not isinstance(document.get(part, kind()), kind)
                for part, kind in expected_types.items()
            ),
        )
        health_check_count = len(_fields(document, "health_checks"))
        invalid_label_count = sum(
            label not in map(str.lower, allowed_labels)
            for section in SECTIONS
            for key, allowed_labels in section.labels.items()
            for (label,) in _fields(document, section.name, key)
        )
        passed = (
            health_check_count >= 10
            and not any(schema_error_counts)
            and not invalid_label_count
        )
        yield response[
            "response_id"
        ], *schema_error_counts, health_check_count, invalid_label_count, passed


def mapping_coverage(responses):
    for response, document in documents(responses):
        sources = set(_extract_names(document, "source_data", "column_name"))
        targets = set(_extract_names(document, "target_data", "column_name"))
        mapped_sources = set(_extract_names(document, "mapping", "source_column"))
        mapped_targets = Counter(_extract_names(document, "mapping", "target_column"))
        findings = {
            "unmapped_target": targets - mapped_targets.keys(),
            "unused_source": sources - mapped_sources,
            "unknown_target": mapped_targets.keys() - targets,
            "unknown_source": mapped_sources - sources,
            "mapped_twice": [
                name for name, count in mapped_targets.items() if count > 1
            ],
        }
        for finding, names in findings.items():
            yield from ((response["response_id"], finding, name) for name in names)


def _try_decode_utf8(file):
    try:
        return file["file_bytes"].decode()
    except UnicodeDecodeError:
        return None


def ungrounded_columns(responses, files):
    texts = {file["file_id"]: _try_decode_utf8(file) for file in files}
    for response, document in documents(responses):
        if (text := texts.get(response["file_id"])) is None:
            continue
        words = {word.lower() for word in re.findall("[A-Za-z0-9_]+", text)}
        pairs = _fields(document, "mapping", "source_column", "target_column")
        for name, count in Counter(name for pair in pairs for name in pair).items():
            if name and name not in words:
                yield response["response_id"], name, response["file_id"], count


def document_revision_diff(responses):
    revisions = defaultdict(list)
    keys = ("target_column", "source_column", "mapping_type", "mapping_rule")
    for response, document in documents(responses):
        rules = defaultdict(set)
        for target, *rule in _fields(document, "mapping", *keys):
            rules[target].add(tuple(rule))
        revisions[response["file_id"]].append((response["response_id"], rules))
    for file_id, history in revisions.items():
        if len(history) < 2:
            continue
        (old_id, old), (new_id, new) = history[-2:]
        for target in (old.keys() | new.keys()) - {None}:
            if old[target] != new[target]:
                change_type = (
                    "added"
                    if not old[target]
                    else "changed" if new[target] else "removed"
                )
                yield file_id, target, change_type, old_id, new_id


def column_lineage(responses):
    mappings_by_edge = defaultdict(list)
    for file_id, (_, document) in _get_latest_documents(responses).items():
        header = _get_part(document, "header", dict)
        mappings = _fields(
            document, "mapping", "source_column", "target_column", "mapping_type"
        )
        for source, target, mapping_type in mappings:
            edge = (
                _get_normalized_field(header, "source_table"),
                source,
                _get_normalized_field(header, "target_table"),
                target,
            )
            mappings_by_edge[edge].append((file_id, mapping_type))
    for edge, edge_mappings in mappings_by_edge.items():
        if all(edge):
            file_ids, mapping_types = zip(*edge_mappings, strict=True)
            yield *edge, len(set(file_ids)), "transformation" in mapping_types


def table_links(responses) -> set[tuple[str, str]]:
    edges = set()
    for _, document in _get_latest_documents(responses).values():
        tables = defaultdict(list)
        for schema, name, table_type in _fields(
            document, "data_sets", "schema", "table_name", "type"
        ):
            tables[table_type] += [f"{schema}.{name}"] if schema and name else []
        edges |= {
            (src, dst)
            for src in tables["source"]
            for dst in tables["target"]
            if src != dst
        }
    return edges


def document_catalog(responses):
    latest_documents = _get_latest_documents(responses)
    accepted_counts = Counter(
        response["file_id"] for response, _ in documents(responses)
    )
    for file_id, count in Counter(
        row["file_id"] for row in _deduplicate_responses(responses)
    ).items():
        latest_summary = (None, None, None)
        if file_id in latest_documents:
            response, document = latest_documents[file_id]
            target = _get_part(document, "header", dict).get("target_table")
            row_count = len(_get_part(document, "mapping", list))
            latest_summary = (
                response["response_id"],
                target if isinstance(target, str) else None,
                row_count,
            )
        yield file_id, count, count - accepted_counts[file_id], *latest_summary


def unsupported_headings(workbook_rows):
    supported = {
        "",
        *(heading.lower() for sheet in PARTS for heading in get_headings(sheet)),
    }
    header_rows = {}
    workbooks_by_heading = defaultdict(list)
    for row in sorted(workbook_rows, key=lambda row: row["row_no"]):
        if row["cells"] is not None:
            header_rows.setdefault((row["workbook_id"], row["sheet_no"]), row["cells"])
    for (workbook_id, _), cells in header_rows.items():
        for heading in {(cell or "").strip(" ").lower() for cell in cells} - supported:
            workbooks_by_heading[heading].append(workbook_id)
    return [
        (heading, len(ids), len(set(ids)))
        for heading, ids in workbooks_by_heading.items()
    ]


def generate_mapping_documents(responses, files, workbook_rows, templates):
    workbook_ids = {None, *(row["workbook_id"] for row in workbook_rows)}
    template_names = {template["template_name"] for template in templates}
    latest_responses = {
        response["file_id"]: response for response in _deduplicate_responses(responses)
    }
    for file in files:
        latest_response = latest_responses.get(file["file_id"])
        parsed = [
            document
            for _, document in documents([latest_response] if latest_response else [])
        ]
        template = (file["template_name"] or "").strip(" ") or "standard"
        error_flags = {
            "not_sql": file["file_name"][-4:].lower() != ".sql",
            "not_utf8": _try_decode_utf8(file) is None,
            "no_workbook": file["workbook_id"] not in workbook_ids,
            "no_template": template not in template_names,
            "no_response": latest_response is None,
            "http_error": latest_response
            and _extract_payload(latest_response)[0] == "http_error",
            "bad_payload": not parsed,
        }
        if outcome := next(filter(error_flags.get, error_flags), None):
            yield file["file_id"], outcome, None, None, None
        else:
            row_count = sum(
                len(_get_part(parsed[0], section.name, list)) for section in SECTIONS
            )
            name = "MappingDocument_" + file["file_name"][:-4]
            yield file["file_id"], "ok", name, latest_response["response_id"], row_count
