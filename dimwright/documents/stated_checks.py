"""Run the validation queries defined in mapping documents.

Many documents share the same few queries, so each distinct query runs once in Spark SQL and its
result is joined back. The SQL is model-generated and untrusted: it runs only if it is a single
query that calls allowlisted functions and reads only the given tables.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, broadcast, col, count, sha2

from dimwright.documents.fields import verbatim_values
from dimwright.documents.layout import SECTION_BY_NAME
from dimwright.documents.responses import read_documents
from dimwright.functions.sql import Sql, literal, explode_structs, record
from dimwright.model.schema import upstream_name
from dimwright.session import run_concurrently
from dimwright.sources.scratch import materialize

MAX_QUERIES = 1000
"""Maximum number of distinct queries. Each scans the warehouse, so the job fails fast above this."""

_MAX_CONCURRENT_QUERIES = 8
_NUMERIC_TYPE = "DECIMAL(38, 6)"
_DATA_EXCEPTION_CLASS = "22"

_STRING_OR_COMMENT = re.compile(
    r"(?:\bN)?'((?:[^']|'')*+)'|--[^\n]*|/\*.*?\*/", re.DOTALL
)
_WRITE_KEYWORD = re.compile(
    r"(?i)\b(insert|update|delete|merge|truncate|drop|alter|create|into|exec|execute)\b"
)
_PLAIN_CODE = re.compile(r"[\w\s(),.*+\-/%=<>!]*", re.ASCII)
_ALLOWED_BEFORE_PAREN = frozenset(
    """select from join on using where and or not in exists any all between like case when then else
    as by having distinct union except intersect over filter cast decimal varchar if ifnull coalesce
    nullif abs round floor ceiling len length lower upper trim ltrim rtrim left right substring
    replace concat concat_ws year month day dateadd datediff count count_if sum min max avg
    row_number rank dense_rank lag lead""".split()
)


class _QueryResult(NamedTuple):
    problem: str | None = None
    row_count: int | None = None
    observed: Decimal | None = None


def extract_documented_checks(documents_df: DataFrame) -> DataFrame:
    """Extract the health checks verbatim from the ``body`` of each saved document."""
    headings = SECTION_BY_NAME["health_checks"].columns
    keys = ("check_name", "severity", "sql_query", "expected_result")
    check_struct = verbatim_values("entry", {key: headings[key] for key in keys})
    responses_df = documents_df.selectExpr(
        "document_id", "200 AS http_status", "to_json(struct(body AS response)) AS body"
    )
    return (
        read_documents(responses_df, ["health_checks"])
        .selectExpr("document_id", "posexplode(health_checks) AS (position, entry)")
        .filter("entry IS NOT NULL")
        .selectExpr(
            "document_id", "position + 1 AS row_no", f"{check_struct} AS stated"
        )
        .select("document_id", "row_no", "stated.*")
    )


@contextmanager
def _views(tables: Mapping[str, DataFrame]) -> Iterator[dict[str, Sql]]:
    """Register temp views and yield a mapping from each allowed table name to its SELECT query."""
    view_names = {name: f"dimwright_{uuid.uuid4().hex}" for name in tables}
    templates_by_type = {"string": "rtrim({}) COLLATE UTF8_LCASE", "boolean": "int({})"}
    queries = {}
    for name, df in tables.items():
        df.createTempView(view_names[name])
        for alias, rename in (
            (name, str),
            (f"dbo_{upstream_name(name)}", upstream_name),
        ):
            columns = (
                f"{templates_by_type.get(t, '{}').format(c)} AS {rename(c)}"
                for c, t in df.dtypes
            )
            queries[alias.lower()] = (
                f"SELECT {', '.join(columns)} FROM {view_names[name]}"
            )
    try:
        yield queries
    finally:
        for name, df in tables.items():
            df.sparkSession.catalog.dropTempView(view_names[name])


def _translate_statement(stated: str, run_time: datetime) -> tuple[str, Sql]:
    """Return the statement without string literals or comments, and its Spark SQL translation."""
    parts, code_parts, query_parts = _STRING_OR_COMMENT.split(stated), [], []
    for code, string_value in zip(parts[::2], [*parts[1::2], None]):
        code = re.sub(r"(?i)\bdbo\.", "dbo_", re.sub(r"\[(\w+)\]", r"\1", code))
        code = re.sub(r"(?i)\bisnull\b", "ifnull", code)
        segments = re.split(r"(?i)\bgetdate\s*\(\s*\)", code)
        code_parts += segments
        query_parts.append(f" {literal(run_time)} ".join(segments))
        query_parts.append(
            ""
            if string_value is None
            else literal(string_value.replace("''", "'").rstrip(" ") or string_value)
        )
    return tuple(
        re.sub(r";\s*\Z", "", " ".join(fragments))
        for fragments in (code_parts, query_parts)
    )


def _run_query(
    spark: SparkSession, stated: str, known: Mapping[str, Sql], run_time: datetime
) -> _QueryResult:
    code, query = _translate_statement(stated, run_time)
    if not query.strip():
        return _QueryResult("no_query")
    if _WRITE_KEYWORD.search(code) or ";" in code:
        return _QueryResult("refused")
    if not _PLAIN_CODE.fullmatch(code) or "/*" in code:
        return _QueryResult("invalid")
    try:
        plan = (
            spark._jsparkSession.sessionState()
            .sqlParser()
            .parseQuery(query)
            .treeString()
        )
    except (ParseException, Py4JJavaError):
        return _QueryResult("invalid")
    if "ScriptTransformation" in plan or re.search(r"(?i)\brecursive\b", code):
        return _QueryResult("refused")
    if not set(re.findall(r"([a-z_]\w*)\s*\(", code.lower())) <= _ALLOWED_BEFORE_PAREN:
        return _QueryResult("unknown_function")
    cte_names = re.findall(r"\w+", " ".join(re.findall(r"CTE \[(.*?)\]", plan)).lower())
    # Stub each CTE name so an out-of-scope reference cannot resolve to a session catalog table.
    allowed_tables = dict.fromkeys(cte_names, "SELECT NULL AS unknown_table") | known
    referenced_tables = {
        name.lower() for name in re.findall(r"UnresolvedRelation \[(.*?)\]", plan)
    }
    if not referenced_tables <= allowed_tables.keys():
        return _QueryResult("unknown_table")
    table_ctes = ", ".join(
        f"{name} AS ({allowed_tables[name]})" for name in sorted(referenced_tables)
    )
    try:
        df = spark.sql(
            f"WITH {table_ctes} SELECT * FROM ({query})" if referenced_tables else query
        )
        if re.search(
            "Cartesian|NestedLoop", df._jdf.queryExecution().sparkPlan().toString()
        ):
            return _QueryResult("refused")
        df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        scalar_expr = any_value(col("c0").cast("string").try_cast(_NUMERIC_TYPE))
        row_count, value = df.agg(count("*"), scalar_expr).collect()[0]
    except PySparkException as error:
        is_data_error = (error.getSqlState() or "").startswith(_DATA_EXCEPTION_CLASS)
        if not (is_data_error or isinstance(error, AnalysisException)):
            raise
        return _QueryResult("error")
    return _QueryResult(
        None, row_count, value if row_count == len(df.columns) == 1 else None
    )


def _result_row(key: str, result: _QueryResult) -> Sql:
    return record(
        query_key=literal(key),
        problem=f"string({literal(result.problem)})",
        row_count=f"bigint({literal(result.row_count)})",
        observed=f"CAST({literal(result.observed)} AS {_NUMERIC_TYPE})",
    )


def run_checks(
    checks_df: DataFrame,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    max_queries: int = MAX_QUERIES,
) -> DataFrame:
    """Run documented checks against ``tables`` and add row_count, observed and outcome.

    ``checks_df`` comes from ``extract_documented_checks``. Queries may also use upstream names,
    such as dbo.DimCustomer. Strings compare as they do in the load, booleans are 1 or 0, and
    GETDATE() is ``run_time``. ``observed`` is set when a query returns a numeric scalar.

    The outcome is 'passed' or 'failed' if the check expects "no rows", "3 rows" or a number. An
    expected 0 means no rows unless the result is a numeric scalar. Otherwise the outcome is
    'no_expectation' or the reason the query did not run: 'no_query'; 'refused' for writes, multiple
    statements or Cartesian joins; 'invalid'; 'unknown_function'; 'unknown_table'; or 'error'.
    """
    spark = checks_df.sparkSession
    keyed_df = materialize(checks_df.withColumn("query_key", sha2("sql_query", 256)))
    queries_df = keyed_df.select("query_key", "sql_query").dropna()
    queries_by_key = dict(queries_df.distinct().take(max_queries + 1))
    if len(queries_by_key) > max_queries:
        raise ValueError(
            f"The documents state more than {max_queries} different queries"
        )
    results = []
    with _views(tables) as table_queries:
        tasks = (
            partial(_run_query, spark, query, table_queries, run_time)
            for query in queries_by_key.values()
        )
        for batch in batched(tasks, _MAX_CONCURRENT_QUERIES):
            results += run_concurrently(spark, batch)
    result_rows = [*map(_result_row, queries_by_key, results)] or [
        _result_row("", _QueryResult())
    ]
    results_df = spark.range(1, numPartitions=1).selectExpr(
        explode_structs(result_rows)
    )

    expected_text = "regexp_replace(lower(trim(expected_result)), '^no ', '0 ')"
    expected_rows = (
        f"try_cast(regexp_extract({expected_text}, '^([0-9]+) rows?$') AS BIGINT)"
    )
    expected_value = f"try_cast({expected_text} AS {_NUMERIC_TYPE})"
    passed = (
        f"coalesce(row_count = {expected_rows}, observed = {expected_value},"
        f" row_count = 0 AND {expected_value} = 0)"
    )
    outcome = f"""CASE
        WHEN sql_query IS NULL THEN 'no_query'
        WHEN problem IS NOT NULL THEN problem
        WHEN {expected_rows} IS NULL AND {expected_value} IS NULL THEN 'no_expectation'
        ELSE IF({passed}, 'passed', 'failed')
    END"""
    return keyed_df.join(broadcast(results_df), "query_key", "left").selectExpr(
        *checks_df.columns, "row_count", "observed", f"{outcome} AS outcome"
    )
