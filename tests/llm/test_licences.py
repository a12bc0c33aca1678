"""Test licence detection against brute-force matching of all passages, windows and templates."""

from __future__ import annotations

import re
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest

from dimwright.llm import queries
from dimwright.llm.licence_templates import FULL_TEXTS, TEMPLATES
from dimwright.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_executed_plan


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def bigrams(text):
    return set(pairwise(tokenize_words(text)))


TEMPLATE_BIGRAMS = [(licence, bigrams(template)) for licence, template in TEMPLATES]


def find_window_matches(lines):
    token_line_numbers = [
        n for n, line in enumerate(lines, 1) for _ in tokenize_words(line)
    ]
    doc_bigrams = list(pairwise(tokenize_words("\n".join(lines))))
    distinct_bigrams = set(doc_bigrams)
    candidates = []
    selected_spans = []
    for (licence, template), (_, template_bigrams) in zip(TEMPLATES, TEMPLATE_BIGRAMS):
        if not template_bigrams & distinct_bigrams:
            continue
        width = len(tokenize_words(template)) - 1
        for start in range(len(doc_bigrams) - width + 1):
            window = set(doc_bigrams[start : start + width])
            if (
                dice := 2
                * len(window & template_bigrams)
                / (len(window) + len(template_bigrams))
            ) >= 0.8:
                positions = [
                    i
                    for i in range(start, start + width)
                    if doc_bigrams[i] in template_bigrams
                ]
                candidates.append(
                    (
                        -dice,
                        positions[0] - positions[-1],
                        positions[0],
                        positions[-1],
                        licence,
                    )
                )
    for neg_dice, _, first, last, licence in sorted(candidates):
        if not any(
            lo <= last and first <= hi and 2 * (hi - lo) >= last - first
            for lo, hi in selected_spans
        ):
            selected_spans.append((first, last))
            yield licence, -neg_dice, token_line_numbers[first], token_line_numbers[
                last + 1
            ]


def reference_detect_licences(doc_id, text):
    lines = (text or "").split("\n")
    line_numbers = range(1, len(lines) + 1)
    runs = groupby(line_numbers, lambda n: bool(re.search(r"[^\W_]", lines[n - 1])))
    paragraphs = [list(run) for has_words, run in runs if has_words]
    spans = {(n, n) for n in line_numbers} | {(run[0], run[-1]) for run in paragraphs}
    matches = []
    for first, last in spans | ({(1, len(lines))} if len(paragraphs) > 1 else set()):
        span_bigrams = bigrams("\n".join(lines[first - 1 : last]))
        candidates = (
            (-2 * len(span_bigrams & b) / (len(span_bigrams) + len(b)), name)
            for name, b in TEMPLATE_BIGRAMS
        )
        neg_dice, licence = min(candidates)
        if -neg_dice >= 0.8:
            matches.append((licence, -neg_dice, first, last))
    best_matches = {
        (match[0], *match[2:]): match
        for match in sorted([*matches, *find_window_matches(lines)])
    }
    matches = sorted(
        best_matches.values(), key=lambda m: (-m[1], m[2] - m[3], m[2], m[0])
    )
    return doc_id, *(matches[0][:2] if matches else (None, None)), matches


def test_pruning_preserves_all_matches(spark):
    notices = "All rights reserved.\nReleased under the MIT License"
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(1, 50_000)}\n{notices}"]
    for seed, template in enumerate(FULL_TEXTS.values()):
        texts += [
            replace_random_words(template, seed, n_changes)
            for n_changes in (0, 3, 12, 20)
        ]
        texts += [template[: len(template) * tenths // 10] for tenths in (6, 7)]
        texts += [
            f"{template} {generate_text(seed, 45)}",
            f"{generate_text(seed, 200)}\n\n{template}\n \nThe end",
        ]
        texts.append(template.replace("\n", "\n\n"))
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    result_df = scan_licences(with_colliding_columns(documents(spark, rows)))
    assert_rows_equal(result_df, (reference_detect_licences(*row) for row in rows))


def test_detects_multi_paragraph_licence_in_long_text(spark):
    rows, expected = [], []
    for n, (licence, template) in enumerate(FULL_TEXTS.items()):
        double_spaced = template.replace("\n", "\n\n")
        rows.append(
            (
                n,
                f"{generate_text(n, 900)}\n\n{double_spaced}\n\n{generate_text(~n, 900)}",
            )
        )
        expected.append(
            (n, licence, 1.0, [(licence, 1.0, 3, 3 + double_spaced.count("\n"))])
        )
    assert_rows_equal(scan_licences(documents(spark, rows)), expected)


def test_detects_notice_inline_and_after_copyright_statement(spark):
    # The copyright holders are fictitious.
    lines = [
        "This project is released under the MIT License.",
        f"{generate_text(1, 300)} released under the MIT License {generate_text(2, 300)}",
        "Copyright (c) 2020 A. Holder. Released under the MIT License.",
        "// © 2020 Some Holder, released under the MIT License",
    ]
    rows = [
        (n, f"{generate_text(3, 50)}\n{line}\n{generate_text(4, 50)}")
        for n, line in enumerate(lines)
    ]
    expected = [(n, "MIT", 1.0, [("MIT", 1.0, 2, 2)]) for n, _ in rows]
    rows.append(
        (
            9,
            f"{generate_text(5, 50)} This work is licensed under the usual terms {generate_text(6, 50)}",
        )
    )
    assert_rows_equal(
        scan_licences(documents(spark, rows)), [*expected, (9, None, None, [])]
    )


def test_detects_consecutive_licences(spark):
    names = ["MIT", "MIT", "BSD-3-Clause", "BSD-2-Clause", "GPL-2.0", "LGPL-3.0"]
    text = "\n".join(
        replace_random_words(FULL_TEXTS[name], n, n % 2) for n, name in enumerate(names)
    )
    matches = scan_licences(documents(spark, [(1, text)])).first().matches
    assert [m.licence for m in sorted(matches, key=lambda m: m.first_line)] == names


def test_ignores_comment_markers_copyright_holders_urls_and_spelling_variants(spark):
    # The copyright holder and URL are fictitious.
    header = f"Copyright (c) 2020 Some Holder\nhttps://example.com/terms\n{FULL_TEXTS['GPL-3.0']}"
    commented = "\r\n".join(f" * {line}" for line in header.upper().split("\n"))
    result = scan_licences(
        documents(spark, [(1, commented.replace("LICENSE", "LICENCE"))])
    ).first()
    assert (result.licence, result.dice) == ("GPL-3.0", 1)


def test_custom_templates_tie_breaking_and_threshold(spark):
    templates = [("second", "a b c d e"), ("first", "a b c d f"), ("it's", "x ${y} z")]
    input_df = documents(spark, [(1, "a b c d g"), (2, "a b c h g"), (3, "X, y; Z")])
    result_df = scan_licences(input_df, templates, threshold=0.75).drop("matches")
    assert_rows_equal(
        result_df, [(1, "first", 0.75), (2, None, None), (3, "it's", 1.0)]
    )
    with pytest.raises(ValueError, match="two words"):
        scan_licences(input_df, [("short", "word")])


def test_empty_input_returns_no_matches(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs_or_joins(spark, data_dir):
    source_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = [
        reference_detect_licences(row["doc_id"], row["text"]) for row in source_rows
    ]
    result_df = queries.licence_matches(spark, data_dir)
    assert not re.search("Python|Arrow|Join", get_executed_plan(result_df))
    assert len({row[1] for row in expected}) > 3
    assert_rows_equal(result_df, expected)
