"""SQL expressions that extract values from decoded model records with inconsistent key names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from dimwright.functions.sql import Sql, array, literal, record

_SNAKE_CASE_TRANSLATION = str.maketrans(" /", "__", "().")


def _at(values: Sql, position: Sql) -> Sql:
    """Return the element at a 1-based position, or null for position 0 (not found)."""
    return f"get({values}, CAST({position} AS INT) - 1)"


def _string_at(source: Sql, position: Sql) -> Sql:
    return f"IF({_at(f'{source}.is_string', position)}, {_at(f'{source}.texts', position)}, NULL)"


def exact_text(source: Sql, key: Sql) -> Sql:
    """Look up a record's value as text by exact key match."""
    return _at(f"{source}.texts", f"array_position({source}.keys, {key})")


def exact_string(source: Sql, key: str) -> Sql:
    """Look up a record's value by exact key match, returning null if it is not a string."""
    return _string_at(source, f"array_position({source}.keys, {literal(key)})")


def _snake_keys(keys: Sql) -> Sql:
    return f"transform({keys}, key -> replace(lower(key), ' ', '_'))"


def _bind_keys(keys: Sql, values: Mapping[str, Sql]) -> Sql:
    """Build a struct of ``values``, with ``keys`` evaluated once and bound to ``spelled``."""
    return f"transform(array({keys}), spelled -> {record(**values)})[0]"


def fields(source: Sql, keys: Sequence[str]) -> Sql:
    """Extract a record's name and label fields into a struct, trimmed and lowercased.

    Key matching is case-insensitive and treats spaces as underscores. A field is null if its key is
    missing or its value is blank or not a string.
    """

    def extract_field(key: str) -> Sql:
        value = _string_at(source, f"array_position(spelled, {literal(key)})")
        return f"nullif(lower(trim({value})), '')"

    return _bind_keys(
        _snake_keys(f"{source}.keys"), {key: extract_field(key) for key in keys}
    )


def verbatim_values(source: Sql, columns: Mapping[str, str]) -> Sql:
    """Extract a record's raw text values into a struct, matching by canonical key or heading.

    Matching ignores case and punctuation, so variants such as sqlQuery also match.
    """

    def normalize(key: Sql) -> Sql:
        return f"translate(lower({key}), ' _-/().', '')"

    def get_value(*names: str) -> Sql:
        positions = (
            f"array_position(spelled, {normalize(literal(name))})" for name in names
        )
        return f"coalesce({', '.join(_at(f'{source}.texts', position) for position in positions)})"

    keys = f"transform({source}.keys, key -> {normalize('key')})"
    return _bind_keys(
        keys, {key: get_value(key, heading) for key, heading in columns.items()}
    )


def section_fields(section: str, keys: Sequence[str]) -> Sql:
    """Apply ``fields`` to each object in a section. A missing or non-array section yields []."""
    objects = f"array_compact(coalesce({section}, array()))"
    return f"transform({objects}, entry -> {fields('entry', keys)})"


def heading_variants(columns: Mapping[str, str]) -> Sql:
    """Build the variants used by ``heading_rules`` from a sheet's canonical keys and headings."""
    return array(
        record(
            text=literal(heading),
            lowered=literal(heading.lower()),
            snake=literal(heading.lower().translate(_SNAKE_CASE_TRANSLATION)),
            usual_key=literal(canonical_key),
        )
        for canonical_key, heading in columns.items()
    )


def key_variants(keys: Sql) -> Sql:
    """Build a struct of the record key variants that ``heading_rules`` compares."""
    return record(
        given=keys,
        lowered=f"transform({keys}, key -> lower(key))",
        snake=_snake_keys(keys),
        spaced=f"transform({keys}, key -> replace(lower(key), '_', ' '))",
    )


def heading_rules(keys: Sql, heading: Sql) -> list[Sql]:
    """Return each rule's first matching key position (or null) for a heading, in priority order.

    ``keys`` comes from ``key_variants``, and ``heading`` is an element of ``heading_variants``.

    1. Exact match.
    2. Match on the snake_case heading: 'Source Column(s)' matches source_columns.
    3. Either of the above, ignoring case and treating spaces as underscores.
    4. Substring match in either direction on the key's words: 'Unique' matches is_unique.
    """

    def find_position(key_variant: str, heading_variant: str) -> Sql:
        return f"nullif(array_position({keys}.{key_variant}, {heading}.{heading_variant}), 0)"

    is_substring = (
        f"contains(words, {heading}.lowered) OR contains({heading}.lowered, words)"
    )
    return [
        find_position("given", "text"),
        find_position("given", "snake"),
        f"least({find_position('lowered', 'lowered')}, {find_position('snake', 'snake')})",
        f"array_min(transform({keys}.spaced, (words, nth) -> IF({is_substring}, nth + 1L, NULL)))",
    ]


def heading_positions(key_lists: Sql, headings: Sql, try_canonical_keys: bool) -> Sql:
    """Return the position of the key matching each heading, for each list of keys."""
    rules = heading_rules("spelled", "heading")
    if try_canonical_keys:
        rules.append("array_position(spelled.snake, heading.usual_key)")
    positions = f"transform({headings}, heading -> coalesce({', '.join(rules)}))"
    return f"transform(transform({key_lists}, keys -> {key_variants('keys')}), spelled -> {positions})"


def cells_at(source: Sql, positions: Sql) -> Sql:
    """Return a record's text values at ``positions``, using '' for unmatched keys and nulls."""
    return (
        f"transform({positions}, nth -> coalesce({_at(f'{source}.texts', 'nth')}, ''))"
    )
