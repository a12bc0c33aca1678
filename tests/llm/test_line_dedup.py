"""Test line deduplication against a reference implementation that uses exact counts."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from dimwright.llm import duckdb_sql, queries
from dimwright.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal

FOOTER = "Subscribe to our newsletter for more stories like this"
COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_dedup_lines(rows, select_canonical_id):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 5
            or doc_id in (None, select_canonical_id(doc_ids_by_line[normalize(line)]))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_edge_case_rows():
    rng = Random(1)
    shared_lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        f" {FOOTER}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    texts = [
        "\n".join(
            [
                *rng.choices(shared_lines, k=3),
                generate_text(n, 12),
                generate_text(-1 - n // 4, 12),
            ]
        )
        for n in range(60)
    ]
    texts += [generate_text(-100 - n // 5, 12) for n in range(10)]
    texts += [*EDGE_CASE_TEXTS, "\n".join([FOOTER, "short"] * 20_000)]
    return [*enumerate(texts), (3, texts[3]), (4, f"other\n{FOOTER}"), (None, FOOTER)]


@pytest.mark.parametrize(("keep", "keeper"), [("first", min), ("last", max)])
def test_drop_repeated_lines_matches_reference(spark, keep, keeper):
    rows = make_edge_case_rows()
    assert_rows_equal(
        drop_repeated_lines(documents(spark, rows), keep=keep),
        reference_dedup_lines(rows, keeper),
    )


def test_matches_reference_with_saturated_bloom_filter_and_shuffle_joins(
    spark, no_broadcast
):
    rows = make_edge_case_rows()
    input_df = with_colliding_columns(documents(spark, rows))
    result_df = drop_repeated_lines(input_df, max_filter_bytes=8)
    assert result_df.columns == [*input_df.columns, "n_dropped"]
    expected = ((*row, "dropped", "lines") for row in reference_dedup_lines(rows, min))
    assert_rows_equal(result_df.select(*COLUMNS, "dropped", "lines"), expected)


def test_unique_lines_are_not_shuffled(spark):
    rows = [
        (n, f"{generate_text(n, 12)}\n{generate_text(-1 - n, 12)}\n{FOOTER}")
        for n in range(500)
    ]
    assert 500 <= find_candidate_lines(documents(spark, rows), 40).count() <= 510


def test_empty_input_returns_no_rows(spark):
    result_df = drop_repeated_lines(documents(spark, []))
    assert result_df.columns == COLUMNS and result_df.collect() == []


def test_report_matches_reference_sql(spark, data_dir):
    report_df = queries.repeated_line_report(spark, data_dir)
    assert_matches_sql(report_df, data_dir, duckdb_sql.REPEATED_LINE_REPORT)
