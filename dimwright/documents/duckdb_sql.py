"""Independent DuckDB SQL reference implementations of the text queries, used in tests."""

WORKBOOK_MARKDOWN = r"""
    WITH shown AS (
        SELECT *, list_transform(cells, lambda cell: coalesce(cell, '')) AS texts,
            row_no = min(row_no) FILTER (cells IS NOT NULL)
                OVER (PARTITION BY workbook_id, sheet_no) AS is_first
        FROM workbook_rows
    ), lines AS (
        SELECT *, IF(is_first,
            '| ' || array_to_string(texts, ' | ') || E' |\n| '
                || array_to_string(list_transform(texts, lambda cell: '---'), ' | ') || ' |',
            '| ' || array_to_string(list_transform(texts,
                lambda cell: replace(replace(cell, E'\n', ' '), '|', '/')[:200]), ' | ') || ' |'
        ) AS line FROM shown
    ), sheets AS (
        SELECT workbook_id, sheet_no, '### Sheet: ' || arg_min(sheet_name, row_no) || E'\n'
            || coalesce(string_agg(line, E'\n' ORDER BY row_no), '(empty)') AS text
        FROM lines GROUP BY 1, 2
    )
    SELECT workbook_id, CAST(count(*) AS INT) AS sheet_count,
        string_agg(text, E'\n\n' ORDER BY sheet_no) AS markdown
    FROM sheets GROUP BY 1"""

MODEL_REQUESTS = f"""
    SELECT file_id, workbook_id IS NOT NULL AS has_example,
        replace(replace(template_text, '{{sql_content}}', sql_text), '{{reference_content}}',
            coalesce(markdown,
                'No reference document provided. Use the default structure described above.')
        ) AS prompt,
        length(prompt) AS prompt_chars
    FROM (SELECT *, TRY(decode(file_bytes)) AS sql_text FROM sql_files) f
    JOIN prompt_templates t
        ON t.template_name = coalesce(nullif(trim(f.template_name, ' '), ''), 'standard')
    LEFT JOIN ({WORKBOOK_MARKDOWN}) USING (workbook_id)
    WHERE file_name ILIKE '%.sql' AND sql_text IS NOT NULL
        AND (workbook_id IS NULL OR markdown IS NOT NULL)"""
