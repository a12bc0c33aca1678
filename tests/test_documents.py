"""Test document queries against a Python reference, using stored responses and edge cases."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from dimwright.documents import audits, duckdb_sql, export, queries, sheets, workbooks
from dimwright.documents.generate import DOCUMENT_IDS
from dimwright.documents.layout import (
    HEADER,
    HEADER_KEYS,
    PARTS,
    SECTION_BY_NAME,
    Section,
    get_headings,
)
from dimwright.documents.responses import read_documents
from dimwright.documents.uploads import NO_EXAMPLE, scan_procedures
from dimwright.lineage import queries as lineage
from dimwright.model.customer import DIM_CUSTOMER, SOURCE_CUSTOMER
from dimwright.model.uploads import (
    MODEL_RESPONSES,
    PROMPT_TEMPLATES,
    SQL_FILES,
    WORKBOOK_ROWS,
)
from dimwright.sources.versions import VersionedFolder
from tests import plain_documents, plain_graphs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    index_by_key,
    make_df,
    read_stored_rows,
    write_tables,
)

# Synthetic responses, files and workbooks; some are intentionally malformed.
EDGE_CASE_CELLS = [
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    " x ",
    "a\r\nb",
    "\r",
    "\n",
    "#",
    "\0",
    "\ufeff𠮷",
]
EDGE_CASE_BODIES = [
    '{"data": "x", "response": "", "result": {"a": 1}}',
    '{"response": [1], "Result": "x", "text": 5, "content": {"mapping": []}}',
    '{"response": "first", "response": {"header": {"status": "a", "module": 1, "status": "b"}}}',
    '{"response": "{\\"a\\": 1} trailing"}',
    '{"a": 1} {"b": 2}',
    '{"a": NaN}',
    "{'a': 1}",
    '\ufeff{"a": 1}',
    '{"a": "raw\ttab"}',
    ' \n{"header": "{\\"module\\": \\"in a string\\"}", "mapping": "[{}]", "data_sets": null} ',
    '"\\"twice\\""',
    '"null"',
    "null",
    "",
    "{}",
    json.dumps(
        {"mapping": ['{"target_column": "text"}', [], None, {}, {"": "blank key"}]}
    ),
    json.dumps(
        {
            "mapping": [
                {"Target Column": 7, "target_column": "2nd", "#": [1, {"a": None}]}
            ]
        }
    ),
    json.dumps(
        {
            "mapping": [{"TARGET COLUMN": " \u212a ", "Mapping Type": "TRANSFORMATION"}]
            * 2
        }
    ),
    json.dumps(
        {"data_sets": [{"data_type": "first", "column_type": "x", "Schema": None}]}
    ),
    json.dumps({"mapping": [{"#": cell, "notes": cell} for cell in EDGE_CASE_CELLS]}),
]
EDGE_CASE_FILES = [
    {
        "file_name": ".SQL",
        "file_bytes": "\ufeff\u212a {reference_content} $1 \\\r\n".encode(),
    },
    {"file_name": "half.sql", "file_bytes": b"\xed\xa0\x80"},
    {"file_name": "overlong.sql", "file_bytes": b"\xc0\xaf"},
    {
        "file_name": "with example.sql",
        "file_bytes": b"{reference_content}",
        "workbook_id": -1,
    },
]
EDGE_CASE_WORKBOOK = [
    (2, "Empty", 1, None),
    (1, "Named here", -5000, None),
    (1, "Not here", -1, ["a|b\n{sql_content}", None, "h" * 300]),
    (1, "Not here", 0, []),
    (1, "Not here", 9000, ["x|y\nz\r", None, "𠮷" * 201]),
    (1, "Not here", 2000, None),
]


def response(response_id: int, body: str) -> dict:
    ids = {"response_id": response_id, "file_id": -1}
    return {
        **ids,
        "received_at": datetime(2026, 1, 1),
        "http_status": 200,
        "body": body,
    }


@pytest.fixture(scope="module")
def tables(data_dir):
    edge_case_rows = {
        MODEL_RESPONSES: [
            response(-n, body) for n, body in enumerate(EDGE_CASE_BODIES, 1)
        ]
        * 2,
        SQL_FILES: [
            dict.fromkeys(SQL_FILES.names) | file | {"file_id": -n}
            for n, file in enumerate(EDGE_CASE_FILES, start=1)
        ],
        WORKBOOK_ROWS: [
            dict(zip(WORKBOOK_ROWS.names, (-1, *row))) for row in EDGE_CASE_WORKBOOK
        ],
        PROMPT_TEMPLATES: [],
    }
    return {
        schema: read_stored_rows(data_dir, schema) + rows
        for schema, rows in edge_case_rows.items()
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("documents"), tables)


@pytest.fixture(scope="module")
def responses(tables):
    return tables[MODEL_RESPONSES]


def get_published_folder(spark, output_dir) -> str:
    (current_folder,) = VersionedFolder(spark, output_dir).current().folders
    return current_folder


def read_json_lines(folder: str) -> list:
    files = Path(folder).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.unwrap_responses,
        queries.unpivot_header,
        queries.resolve_fields,
        queries.flatten_sections,
        queries.validate_documents,
        queries.mapping_coverage,
        queries.document_revision_diff,
        lineage.column_lineage,
    ],
)
def test_query_matches_python_reference(spark, folder, responses, query):
    assert_rows_equal(
        query(spark, folder), getattr(plain_documents, query.__name__)(responses)
    )


def test_ungrounded_columns(spark, folder, tables, responses, no_broadcast):
    expected = plain_documents.ungrounded_columns(responses, tables[SQL_FILES])
    assert_rows_equal(queries.ungrounded_columns(spark, folder), expected)


def test_table_lineage(spark, folder, responses):
    edges = plain_documents.table_links(responses)
    assert_rows_equal(
        lineage.lineage_impact(spark, folder), plain_graphs.fewest_hops(edges)
    )
    in_degrees = Counter(dst for _, dst in edges)
    depths = plain_graphs.longest_depths(edges)
    expected = [
        (table, in_degrees[table], depth, depth is None) for table, depth in depths
    ]
    assert_rows_equal(lineage.lineage_load_order(spark, folder), expected)


def test_column_impact(spark, folder, responses):
    edges = [
        (mapping[:2], mapping[2:4])
        for mapping in plain_documents.column_lineage(responses)
    ]
    paths = plain_graphs.fewest_hops(edges)
    changed_column = max(paths, key=lambda path: (path[2], path))[0]
    impact_df = lineage.column_impact(
        spark, folder, changed=f"no.such, {'.'.join(changed_column).upper()}"
    )
    downstream = [
        (*src, *dst, hops) for src, dst, hops in paths if src == changed_column
    ]
    assert_rows_equal(
        impact_df,
        [
            ("no", "such", "no", "such", 0),
            (*changed_column, *changed_column, 0),
            *downstream,
        ],
    )


def test_revised_mapping_reports_each_downstream_column_once(spark, tmp_path):
    def make_mapping_response(response_id, table_no, rule):
        header = {"source_table": f"t{table_no}", "target_table": f"t{table_no + 1}"}
        mapping = [
            {"source_column": "a", "target_column": "a", "mapping_rule": rule},
            {"source_column": "b", "target_column": "b"},
        ]
        body = json.dumps({"header": header, "mapping": mapping})
        return response(response_id, body) | {"file_id": table_no}

    response_rows = [
        *(make_mapping_response(n, n, "old") for n in range(5)),
        make_mapping_response(5, 0, "new"),
        make_mapping_response(6, 2, "new"),
    ]
    impact_df = lineage.column_impact(
        spark, write_tables(tmp_path, {MODEL_RESPONSES: response_rows})
    )
    expected_paths = [
        ("t1", "t1", 0),
        ("t1", "t2", 1),
        ("t3", "t3", 0),
        ("t3", "t4", 1),
        ("t3", "t5", 2),
    ]
    assert_rows_equal(
        impact_df, [(src, "a", dst, "a", hops) for src, dst, hops in expected_paths]
    )


def test_narrowing_flags_only_smaller_targets_in_same_type_family(spark):
    risks = {
        ("nvarchar(80)", "varchar (40)"): "too_long",
        ("nvarchar(max)", "nchar(4000)"): "too_long",
        ("decimal(14,2)", "numeric(14, 4)"): "overflow",
        ("decimal(9,4)", "decimal(18)"): "lost_digits",
        ("nvarchar(9)", "nvarchar(10)"): None,
        ("char(9)", "nvarchar(max)"): None,
        ("decimal(14,2)", "nvarchar(4)"): None,
        ("datetime2(7)", "datetime2(3)"): None,
        ("nvarchar", "nvarchar(1)"): None,
        (None, "int"): None,
    }
    mapping = [
        {"source_data_type": source_type, "Target Data Type": target_type}
        for source_type, target_type in risks
    ]
    superseded = {
        "mapping": [{"source_data_type": "char(2)", "target_data_type": "char(1)"}]
    }
    bodies = map(json.dumps, [superseded, {"mapping": mapping * 2}])
    responses_df = make_df(
        spark,
        MODEL_RESPONSES,
        [response(*id_and_body) for id_and_body in enumerate(bodies)],
    )
    assert_rows_equal(
        audits.narrowing_mappings(responses_df).select(
            "source_data_type", "target_data_type", "risk"
        ),
        [(*types, risk) for types, risk in risks.items() if risk],
    )


def test_unsupported_example_headings(spark, folder, tables):
    expected = plain_documents.unsupported_headings(tables[WORKBOOK_ROWS])
    assert_rows_equal(queries.unsupported_example_headings(spark, folder), expected)


def test_parsing_writes_documents_and_rejects(spark, folder, responses, tmp_path):
    expected = list(plain_documents.parse_payloads(responses))
    assert_rows_equal(
        queries.parse_payloads(spark, folder, output_dir=tmp_path), expected
    )
    published_dir = get_published_folder(spark, tmp_path)
    saved_documents = {
        record["response_id"]: record["document"]
        for record in read_json_lines(f"{published_dir}/documents")
    }
    assert saved_documents == {
        row["response_id"]: doc for row, doc in plain_documents.documents(responses)
    }
    assert len(read_json_lines(f"{published_dir}/rejects")) == len(expected) - len(
        saved_documents
    )


def test_export_round_trip_preserves_cells(spark, folder, responses, tmp_path):
    summary_df = queries.export_sections(spark, folder, output_dir=tmp_path)
    assert_rows_equal(summary_df, plain_documents.export_sections(responses))
    sheets_df = export.read_sheets(
        spark, get_published_folder(spark, tmp_path), {"response_id": "bigint"}
    )
    sections_df = sheets_df.filter("sheet <> 'header'")
    assert_rows_equal(
        sections_df.select("response_id", "sheet", "row_no", "cells", "highlighted"),
        plain_documents.flatten_sections(responses),
    )


def test_pipeline_writes_document_or_failure_for_every_upload(
    spark, folder, tables, tmp_path
):
    expected = list(plain_documents.generate_mapping_documents(*tables.values()))
    assert_rows_equal(
        queries.generate_mapping_documents(spark, folder, output_dir=tmp_path), expected
    )
    published_dir = get_published_folder(spark, tmp_path)
    successes = [
        (file_id, 18 + row_count)
        for file_id, outcome, _, _, row_count in expected
        if outcome == "ok"
    ]
    assert_rows_equal(
        export.read_sheets(spark, published_dir, DOCUMENT_IDS)
        .groupBy("file_id")
        .count(),
        successes,
    )
    assert len(read_json_lines(f"{published_dir}/documents")) == len(successes)
    assert len(read_json_lines(f"{published_dir}/failures")) == len(expected) - len(
        successes
    )


def test_multi_block_sheets_and_model_requests_match_sql(
    spark, folder, monkeypatch, no_broadcast, tmp_path
):
    monkeypatch.setattr(workbooks, "ROWS_PER_BLOCK", 2)
    markdown_df = queries.workbooks_to_markdown(spark, folder)
    assert_matches_sql(markdown_df, folder, duckdb_sql.WORKBOOK_MARKDOWN)
    requests_df = queries.build_model_requests(spark, folder, output_dir=tmp_path)
    assert_matches_sql(requests_df, folder, duckdb_sql.MODEL_REQUESTS)
    rejected_df = spark.read.parquet(
        f"{get_published_folder(spark, tmp_path)}/uploads/status=refused"
    )
    assert_rows_equal(
        rejected_df.filter("file_id < 0").select("refusal"), [("not_utf8",)] * 2
    )


def extract_header_values(spark, body: str) -> list[str]:
    documents_df = read_documents(
        make_df(spark, MODEL_RESPONSES, [response(1, body)]), [HEADER]
    )
    rows = sheets.unpivot_header(documents_df, []).orderBy("field_no").collect()
    return [row.field_value for row in rows if row.field_value]


def test_json_numbers_preserve_original_formatting(spark):
    body = '{"header": {"module": 1.50, "author": [1E2, -0, true], "status": 1%s}}' % (
        "0" * 5000
    )
    assert extract_header_values(spark, body) == [
        "1.50",
        "[1E2,-0,true]",
        "1" + "0" * 5000,
    ]


def test_unpaired_surrogates_do_not_fail_job(spark):
    body = r'{"header": {"module": "\ud842 \\ud842 \ud842\udfb7"}}'
    assert extract_header_values(spark, body) == ["\ufffd \\ud842 𠮷"]


def test_nested_documents_are_rejected_only_when_too_deep_to_parse(spark, tmp_path):
    deep_array, too_deep_array = ("[" * depth + "]" * depth for depth in (1500, 10**6))
    deep_body, too_deep_body = (
        '{"header":{"module":%s}}' % value for value in (deep_array, too_deep_array)
    )
    bodies = [deep_body, json.dumps({"result": too_deep_body}), too_deep_body]
    response_rows = [
        response(n, body) | {"file_id": n} for n, body in enumerate(bodies)
    ]
    tables = {
        MODEL_RESPONSES: response_rows,
        SQL_FILES: [
            {"file_id": n, "file_name": "a.sql", "file_bytes": b""} for n in range(3)
        ],
        PROMPT_TEMPLATES: [{"template_name": "standard", "template_text": ""}],
        WORKBOOK_ROWS: [],
    }
    folder = write_tables(tmp_path / "data", tables)
    assert extract_header_values(spark, deep_body) == [deep_array]
    assert_rows_equal(
        queries.unwrap_responses(spark, folder).select("found_in", "payload_object"),
        [("whole", deep_body), ("result", None), ("too_deep", None)],
    )
    parsed_df = queries.parse_payloads(spark, folder, output_dir=tmp_path).select(
        "outcome", "excerpt"
    )
    assert_rows_equal(
        parsed_df, [("ok", None), *[("too_deep", too_deep_body[:500])] * 2]
    )
    assert len(read_json_lines(f"{get_published_folder(spark, tmp_path)}/rejects")) == 2
    assert_rows_equal(
        queries.export_sections(spark, folder).select("response_id"), [(0,)] * 8
    )
    outcomes_df = queries.generate_mapping_documents(spark, folder).select(
        "file_id", "outcome"
    )
    assert_rows_equal(outcomes_df, enumerate(["ok", "bad_payload", "bad_payload"]))


def test_sections_support_custom_headings_and_default_key_fallback(spark):
    body = {"glossary": [{"TERM": "SCD"}], "data_sets": [{"table_name": "t"}]}
    glossary = Section("glossary", {"term": "Term"})
    data_sets = Section("data_sets", {"table_name": "Table/View"})
    responses_df = make_df(spark, MODEL_RESPONSES, [response(1, json.dumps(body))])
    documents_df = read_documents(responses_df, ["glossary", "data_sets"])
    for use_default_keys, expected_table in [(False, ""), (True, "t")]:
        sections_df = sheets.flatten_sections(
            documents_df, [], [glossary, data_sets], use_default_keys
        )
        assert_rows_equal(
            sections_df.select("cells"), [(["SCD"],), ([expected_table],)]
        )


def test_scan_finds_all_sql_files(spark, tmp_path):
    files = {
        "top.sql": b"\xef\xbb\xbfSELECT 1\r\n",
        "a/_hidden.SQL": b"",
        "a/.b/c/c\xf3pia [1]: 100%.sql": "𠮷".encode(),
        "a/latin.sql": b"\xe9",
        "a/notes.sql.bak": b"x",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    procedures_df, unreadable_df = scan_procedures(spark, str(tmp_path))
    assert_rows_equal(
        procedures_df.select("document_name", "sql_text", "byte_count", "char_count"),
        [
            ("MappingDocument_top", "\ufeffSELECT 1\r\n", 13, 11),
            ("MappingDocument__hidden", "", 0, 0),
            ("MappingDocument_cópia [1]: 100%", "𠮷", 4, 1),
        ],
    )
    assert_rows_equal(unreadable_df, [("a/latin.sql", 1)])


def test_folder_yields_requests_then_documents_once_responses_exist(spark, tmp_path):
    files = {
        "a/load.sql": b"ONE",
        "b/load.SQL": b"TWO",
        "latin.sql": b"\xe9",
        "notes.txt": b"",
    }
    for name, content in files.items():
        (tmp_path / "sql" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "sql" / name).write_bytes(content)

    def run_job(response_rows):
        folder = write_tables(tmp_path, {MODEL_RESPONSES: response_rows})
        result_df = queries.document_folder(spark, folder, output_dir=tmp_path / "out")
        return index_by_key(result_df, "file_name")

    pending = run_job([])["load.sql"]
    assert pending["outcome"] == "no_response" and pending["prompt"].endswith("ONE")
    assert all(part in pending["prompt"] for part in (*PARTS, NO_EXAMPLE))
    body = json.dumps({"header": {"module": "m"}, "mapping": [{"notes": "n"}]})
    completed = run_job([response(1, body) | {"file_id": pending["file_id"]}])[
        "load.sql"
    ]
    assert (completed["document_name"], completed["row_count"]) == (
        "MappingDocument_load",
        19,
    )
    assert completed["total_chars"] == len("".join(HEADER_KEYS)) + 2
    failures = read_json_lines(
        f"{get_published_folder(spark, tmp_path / 'out')}/failures"
    )
    reasons = {failure["file_name"]: failure["outcome"] for failure in failures}
    assert reasons == {"load.SQL": "no_response", "latin.sql": "not_utf8"}


def test_document_from_tables_is_complete_and_matches_data(spark, small_dir):
    rows = queries.document_from_tables(spark, small_dir).collect()
    row_counts = Counter(row.sheet for row in rows)
    assert row_counts == dict(zip(PARTS, [18, 5, 20, 25, 25, 25, 12, 5], strict=True))
    sheet_rows = {
        (row.sheet, row.row_no): dict(
            zip(get_headings(row.sheet), row.cells, strict=True)
        )
        for row in rows
    }
    assert all(sheet_rows[HEADER, row_no]["Value"] for row_no in range(1, 19))
    source_count = len(read_stored_rows(small_dir, SOURCE_CUSTOMER))
    assert sheet_rows["data_sets", 1]["Row Count (Est.)"] == str(source_count)
    dimension_rows = read_stored_rows(small_dir, DIM_CUSTOMER)
    for row_no, name in enumerate(DIM_CUSTOMER.names, start=1):
        domain = sheet_rows["data_dictionary", row_no]["Domain / Valid Values"]
        listed_values, _, suffix = domain.partition("; values ")[2].rpartition("]")
        distinct_count = len({row[name] for row in dimension_rows} - {None})
        assert len(json.loads(f"{listed_values}]")) == min(distinct_count, 50)
        assert suffix == (
            f" and {distinct_count - 50} more" if distinct_count > 50 else ""
        )
    assert sheet_rows["mapping", 5]["Source Column"] == "first_name, last_name"
    assert Counter(row.sheet for row in rows if row.highlighted) == {
        "target_data": 5,
        "mapping": 5,
    }
    for (name, _), cells in sheet_rows.items():
        section = SECTION_BY_NAME.get(name)
        for key, labels in section.labels.items() if section else []:
            assert cells[section.columns[key]] in labels
