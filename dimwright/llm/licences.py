"""Detect licence texts and notices in documents, using pure Spark SQL expressions.

A passage and a template with a and b distinct word bigrams, c of them shared, have the Dice
coefficient 2c / (a + b). Since c is bounded by b and by the number of passage bigrams in the
template vocabulary, a size filter prunes nearly all templates before any set intersection. The
templates are embedded in the query plan as a literal, so the scan needs no shuffle.

A licence may start or end mid-line, so a sliding window of each template's length is also applied.
Since a is at least c, only windows containing enough of the template's bigrams need to be scored.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimwright.functions.sql import Sql, literal, explode_structs, record
from dimwright.llm.frames import let, repartition_if_small
from dimwright.llm.licence_templates import TEMPLATES

MAX_TEMPLATE_CHARS = 2_000_000
"""Limit on the total template length, since every task holds all templates in memory."""

# URLs and copyright statements vary between copies of the same licence. A statement runs to the end
# of its sentence or line; the full stop after an initial is not a sentence boundary.
_URL = r"https?://\S+"
_COPYRIGHT_STATEMENT = (
    r"(?md)^[^\p{L}\n©]{0,8}(?:copyright[ :]*(?:\(c\)|©|\d{4})|©)"
    r".*?(?=all rights|;|(?<!\b\p{L})\.\s|$)"
)
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def _normalise(text: Sql) -> Sql:
    """Lowercase the text, replace "licence" with "license", and remove URLs."""
    lowercased = f"replace(lower(coalesce({text}, '')), 'licence', 'license')"
    return f"regexp_replace({lowercased}, {literal(_URL)}, '')"


def _strip_copyright_statements(text: Sql) -> Sql:
    return f"regexp_replace({text}, {literal(_COPYRIGHT_STATEMENT)}, '')"


def _tokenise_lines(text: Sql) -> Sql:
    lines = f"split({text}, {literal(chr(10))})"
    return f"transform({lines}, line -> array_remove(split(line, {literal(_WORD_SEPARATOR)}), ''))"


def _all_bigrams(words: Sql) -> Sql:
    """Hash each pair of adjacent words, preserving order and duplicates."""
    pairs = f"transform(sequence(1, size({words}) - 1), i -> xxhash64({words}[i - 1], {words}[i]))"
    return f"IF(size({words}) < 2, array(), {pairs})"


def _distinct_bigrams(words: Sql) -> Sql:
    return f"array_distinct({_all_bigrams(words)})"


def _passage_spans(lines: Sql) -> Sql:
    """Return the 1-based, inclusive line range of each line, each paragraph and the full text."""

    def make_span(first: Sql, last: Sql) -> Sql:
        return record(first_line=first, last_line=last)

    indices = f"sequence(0, size({lines}) + 1)"
    paragraph = make_span("blanks[i - 1] + 1", "blanks[i] - 1")
    return let(
        {
            "blanks": f"filter({indices}, n -> coalesce(array_size(get({lines}, n - 1)), 0) = 0)",
            "paragraphs": f"transform(sequence(1, size(blanks) - 1), i -> {paragraph})",
        },
        f"""concat(
            transform(sequence(1, size({lines})), n -> {make_span("n", "n")}),
            filter(paragraphs, p -> p.last_line > p.first_line),
            IF(size(filter(paragraphs, p -> p.last_line >= p.first_line)) > 1,
                array({make_span("1", f"size({lines})")}), array()))""",
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute template bigrams in Spark, so templates are normalised exactly like documents."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must hold 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = explode_structs(
        record(licence=literal(name), text=literal(t)) for name, t in templates
    )
    words = f"flatten({_tokenise_lines(_strip_copyright_statements(_normalise('text')))}) AS words"
    templates_df = (
        spark.range(1, numPartitions=1).selectExpr(rows).selectExpr("licence", words)
    )
    columns = (
        "licence",
        f"{_distinct_bigrams('words')} AS bigrams",
        "size(words) - 1 AS width",
    )
    parsed_templates = [
        row.asDict() for row in templates_df.selectExpr(*columns).collect()
    ]
    if not all(template["bigrams"] for template in parsed_templates):
        raise ValueError("A template needs at least two words")
    return parsed_templates


def _templates_literal(templates: list[dict]) -> Sql:
    schema = "array<struct<licence: string, bigrams: array<long>, width: int>>"
    return f"from_json({literal(json.dumps(templates))}, '{schema}')"


def _in_vocabulary(bigram: Sql, templates: list[dict]) -> Sql:
    vocabulary = ", ".join(
        f"{b}L" for b in sorted({b for t in templates for b in t["bigrams"]})
    )
    return f"{bigram} IN ({vocabulary})"


def _best_match(words: Sql, templates: list[dict], threshold: float) -> Sql:
    """Return the best template's ``licence`` and ``rank`` (negated Dice); null below threshold."""
    templates_sql = _templates_literal(templates)
    cutoff = literal(float(threshold))

    def dice(overlap: Sql, template_size: Sql = "size(t.bigrams)") -> Sql:
        return f"2D * {overlap} / (size(bigrams) + {template_size})"

    candidates = f"filter({templates_sql}, t -> {dice('least(size(known), size(t.bigrams))')} >= {cutoff})"
    scored = record(
        rank=f"-{dice('size(array_intersect(known, t.bigrams))')}", licence="t.licence"
    )
    return let(
        {
            "words": words,
            "bigrams": _distinct_bigrams("words"),
            "known": f"filter(bigrams, bigram -> {_in_vocabulary('bigram', templates)})",
        },
        f"""IF(size(known) > 0 AND {dice("size(known)", "size(known)")} >= {cutoff},
            array_min(filter(transform({candidates}, t -> {scored}), s -> -s.rank >= {cutoff})),
            NULL)""",
    )


def _passage_matches(lines: Sql, templates: list[dict], threshold: float) -> Sql:
    """Return the line ``span``, ``licence`` and ``rank`` of each matching passage."""
    words = (
        f"flatten(transform(sequence(p.first_line, p.last_line), n -> {lines}[n - 1]))"
    )
    scored = record(span="p", best=_best_match(words, templates, threshold))
    matched = f"filter(transform({_passage_spans(lines)}, p -> {scored}), j -> j.best IS NOT NULL)"
    match = record(span="j.span", licence="j.best.licence", rank="j.best.rank")
    return f"transform({matched}, j -> {match})"


def _candidate_windows(
    bigrams: Sql, vocab_positions: Sql, template: Sql, threshold: float
) -> Sql:
    """Return the template-length windows of ``bigrams`` whose Dice score meets ``threshold``.

    ``vocab_positions`` are the indices of the bigrams that occur in any template. A window's
    ``head`` and ``tail`` are the indices of its first and last bigrams that occur in this template.
    """
    cutoff = literal(float(threshold))
    target = f"{template}.bigrams"
    width = f"{template}.width"
    # Bound the start positions of windows whose first hit is hits[k] and that contain enough hits.
    min_start = (
        f"greatest(IF(k = 0, 0, hits[k - 1] + 1), hits[k + needed - 1] - {width} + 1)"
    )
    max_start = f"least(hit, size({bigrams}) - {width})"
    scored = let(
        {
            "own": f"array_distinct(slice({bigrams}, start + 1, {width}))",
            "tail": f"array_max(filter(slice(hits, k + 1, {width}), i -> i < start + {width}))",
        },
        record(
            rank=f"-2D * size(array_intersect(own, {target})) / (size(own) + size({target}))",
            brevity="hit - tail",
            head="hit",
            tail="tail",
            licence=f"{template}.licence",
        ),
    )
    hit_windows = f"""IF(k + needed <= size(hits) AND {min_start} <= {max_start},
        transform(sequence({min_start}, {max_start}), start -> {scored}), array())"""
    return let(
        {
            "needed": f"greatest(1, int(try_divide({cutoff} * size({target}), 2 - {cutoff})))",
            "hits": f"""IF(size({vocab_positions}) < needed, array(),
                filter({vocab_positions}, i -> array_contains({target}, {bigrams}[i])))""",
        },
        f"filter(flatten(transform(hits, (hit, k) -> {hit_windows})), w -> -w.rank >= {cutoff})",
    )


def _suppress_overlaps(windows: Sql) -> Sql:
    """Select windows best first, skipping any that overlaps a selected one at least half as long.

    The length condition stops a short notice from suppressing an edited licence that starts with it.
    """
    overlaps = "o.head <= w.tail AND w.head <= o.tail AND 2 * (o.tail - o.head) >= w.tail - w.head"
    merge = f"IF(exists(taken, o -> {overlaps}), taken, concat(array(w), taken))"
    return let(
        {"ranked": f"sort_array({windows})"},
        f"aggregate(ranked, slice(ranked, 1, 0), (taken, w) -> {merge})",
    )


def _window_matches(lines: Sql, templates: list[dict], threshold: float) -> Sql:
    """Like ``_passage_matches``, but for sliding windows that ignore line and paragraph breaks."""
    positions = (
        f"transform(pairs, (pair, i) -> IF({_in_vocabulary('pair', templates)}, i, -1))"
    )
    windows = _candidate_windows("pairs", "known", "t", threshold)
    span = record(first_line="line_of[w.head]", last_line="line_of[w.tail + 1]")
    matches = let(
        {
            "chosen": _suppress_overlaps(
                f"flatten(transform({_templates_literal(templates)}, t -> {windows}))"
            ),
            "line_of": f"flatten(transform({lines}, (line, n) -> array_repeat(n + 1, size(line))))",
        },
        f"transform(chosen, w -> {record(span=span, licence='w.licence', rank='w.rank')})",
    )
    return let(
        {
            "words": f"flatten({lines})",
            "pairs": _all_bigrams("words"),
            "known": f"array_remove({positions}, -1)",
        },
        f"IF(size(known) = 0, array(), {matches})",
    )


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``licence``, its ``dice`` score, and all ``matches``.

    ``templates`` are (licence, text) pairs. They are compared with each line, each paragraph and
    the full ``text``, regardless of length, ignoring case, punctuation, URLs and copyright
    statements. A passage matches its best template if the score meets ``threshold``. Each template
    is also compared with every sliding window of the same word count. Among overlapping windows
    the best is reported, spanning the lines from its first to its last shared bigram.

    ``matches`` lists licence, dice, first_line and last_line in descending score order,
    deduplicated by licence and line range. Ties are broken by longer passage, then earlier
    passage, then licence sort order.

    If nothing matches, as with null or empty text, ``matches`` is empty and ``licence`` and
    ``dice`` are null. Rows are scanned independently, including those with null or duplicate ids.
    Other columns are ignored, and empty input gives empty output.
    """
    bigrams = _template_bigrams(documents.sparkSession, templates)
    # A notice may follow the holder's name mid-sentence, so windows also scan copyright statements.
    variants = (
        f"IF(bare = whole, array(lines), array(lines, {_tokenise_lines('whole')}))"
    )
    window_matches = (
        f"transform({variants}, read -> {_window_matches('read', bigrams, threshold)})"
    )
    passage_matches = _passage_matches("lines", bigrams, threshold)
    is_best = (
        "i = 0 OR m.span <> found[i - 1].span OR m.licence <> found[i - 1].licence"
    )
    sort_key = record(
        rank="m.rank", brevity="m.span.first_line - m.span.last_line", m="m"
    )
    match = record(
        licence="r.m.licence",
        dice="-r.rank",
        first_line="r.m.span.first_line",
        last_line="r.m.span.last_line",
    )
    matches = let(
        {
            "whole": _normalise("text"),
            "bare": _strip_copyright_statements("whole"),
            "lines": _tokenise_lines("bare"),
            "found": f"sort_array(concat({passage_matches}, flatten({window_matches})))",
            "best": f"filter(found, (m, i) -> {is_best})",
        },
        f"transform(sort_array(transform(best, m -> {sort_key})), r -> {match})",
    )
    return (
        repartition_if_small(documents.select("doc_id", "text"))
        .selectExpr("doc_id", f"{matches} AS matches")
        .selectExpr(
            "doc_id",
            "get(matches, 0).licence AS licence",
            "get(matches, 0).dice AS dice",
            "matches",
        )
    )
