"""SQL equivalents of the CSV ingestion jobs."""

from pyspark.sql.types import StructType

from bandcast.schema import HISTORY_RECORD_SCHEMA, SCORING_RECORD_SCHEMA

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL')"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_FIELDS = r"""
    list_transform(
        regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1),
        lambda field: trim(regexp_replace(field, '^"(.*)"$', '\1'), ' '))"""


def _safe_cast_sql(expr: str, dtype: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS {dtype})"
    in_range = {
        "double": f"isfinite({cast_expr})",
        "date": f"year({cast_expr}) > 0",
    }.get(dtype, "true")
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}') AND {in_range} THEN {cast_expr} END"


def _parsed_lines_sql(table: str, schema: StructType) -> str:
    """Build a subquery that returns every line with its typed fields and parse status."""
    fields = [
        (f"fields[{i}]", f.name, f.dataType.simpleString())
        for i, f in enumerate(schema, 1)
    ]
    typed_cols = ", ".join(
        f"{_safe_cast_sql(expr, dtype)} AS {name}" for expr, name, dtype in fields
    )
    all_fields_valid = " AND ".join(
        f"({name} IS NOT NULL OR {expr} IN {_NULL_TOKENS})" for expr, name, _ in fields
    )
    return f"""(
        SELECT *,
               CASE WHEN line_text = '' THEN 'empty'
                    WHEN line_text = '{",".join(schema.names)}' THEN 'header'
                    WHEN len(fields) = {len(schema)} AND product_id IS NOT NULL AND {all_fields_valid}
                    THEN 'accepted' ELSE 'rejected' END AS status
        FROM (SELECT *, {typed_cols} FROM (SELECT *, {_FIELDS} AS fields FROM {table})))"""


def _accepted_records_sql(table: str, schema: StructType) -> str:
    return f"""
        SELECT line_no, product_id::VARCHAR AS product_id, {", ".join(schema.names[1:])}
        FROM {_parsed_lines_sql(table, schema)} WHERE status = 'accepted'"""


def _file_audit_sql(table: str, schema: StructType) -> str:
    return f"""
        SELECT '{table}' AS table_name, file_name, count(*) AS n_lines,
               count(*) FILTER (status = 'header') AS n_header,
               count(*) FILTER (status = 'empty') AS n_empty,
               count(*) FILTER (status = 'accepted') AS n_accepted,
               count(*) FILTER (status = 'rejected') AS n_rejected,
               min(line_no) FILTER (status = 'rejected') AS first_rejected_line,
               arg_min(status, line_no) = 'header' AS starts_with_header
        FROM {_parsed_lines_sql(table, schema)} GROUP BY file_name"""


HISTORY_RECORDS = _accepted_records_sql("history_csv", HISTORY_RECORD_SCHEMA)

SCORING_RECORDS = f"""
SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_id, *
FROM ({_accepted_records_sql("scoring_csv", SCORING_RECORD_SCHEMA)})"""

CSV_FILE_AUDIT = f"""
{_file_audit_sql("history_csv", HISTORY_RECORD_SCHEMA)} UNION ALL {_file_audit_sql("scoring_csv", SCORING_RECORD_SCHEMA)}"""

CSV_TYPE_INFERENCE = f"""
WITH cells AS (
    SELECT unnest(fields) AS x, generate_subscripts(fields, 1) AS column_no
    FROM (SELECT *, {_FIELDS} AS fields FROM history_csv)
    WHERE len(fields) = {len(HISTORY_RECORD_SCHEMA)} AND line_text <> '{",".join(HISTORY_RECORD_SCHEMA.names)}'),
kinds AS (
    SELECT column_no,
           CASE WHEN x IN {_NULL_TOKENS} THEN 'missing'
                WHEN {_safe_cast_sql("x", "bigint")} IS NOT NULL THEN 'integer'
                WHEN {_safe_cast_sql("x", "double")} IS NOT NULL THEN 'decimal'
                WHEN {_safe_cast_sql("x", "date")} IS NOT NULL THEN 'date'
                ELSE 'other' END AS kind
    FROM cells),
counts AS (
    SELECT {HISTORY_RECORD_SCHEMA.names}[column_no] AS column_name, column_no::INT AS column_no,
           count(*) FILTER (kind = 'missing') AS n_missing,
           count(*) FILTER (kind = 'integer') AS n_integer,
           count(*) FILTER (kind = 'decimal') AS n_decimal,
           count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'other') AS n_other
    FROM generate_series(1, {len(HISTORY_RECORD_SCHEMA)}) places(column_no)
    LEFT JOIN kinds USING (column_no) GROUP BY places.column_no)
SELECT *,
       CASE n_integer + n_decimal + n_date + n_other
            WHEN 0 THEN 'double' WHEN n_integer THEN 'bigint'
            WHEN n_integer + n_decimal THEN 'double' WHEN n_date THEN 'date'
            ELSE 'string' END AS inferred_type
FROM counts"""


def _inferred_cells_sql(table: str) -> str:
    date_field = "fields[list_position(names, 'dt')]"
    datetime_pattern = "(.{10})([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    parsed_date = _safe_cast_sql(
        f"regexp_extract({date_field}, '^{datetime_pattern}$', 1)", "date"
    )
    dtypes = ("bigint", "double", "date")
    all_castable = {
        dtype: f"count(text) = count({_safe_cast_sql('text', dtype)})"
        for dtype in dtypes
    }
    typed_cols = ", ".join(
        f"CASE WHEN stored_type = '{dtype}' THEN TRY_CAST(text AS {dtype}) END AS {dtype}_value"
        for dtype in (*dtypes, "string")
    )
    return f"""(
        WITH lines AS (
            SELECT *, {_FIELDS} AS fields FROM {table} WHERE line_text <> ''
        ), headers AS (
            SELECT file_name, arg_min(line_text, line_no) AS header,
                   arg_min(fields, line_no) AS names
            FROM lines GROUP BY file_name
        ), delivered AS (
            SELECT line_no, unnest(names) AS column_name, unnest(fields) AS field
            FROM lines JOIN headers USING (file_name)
            WHERE line_text <> header AND len(fields) = len(names)
              AND fields[list_position(names, 'product_id')] NOT IN {_NULL_TOKENS}
              AND (coalesce({date_field}, '') IN {_NULL_TOKENS} OR {parsed_date} IS NOT NULL)
        ), cells AS (
            SELECT line_no, column_name,
                   CASE WHEN field IN {_NULL_TOKENS} THEN NULL
                        WHEN column_name = 'dt' THEN field[:10]
                        ELSE replace(field, '""', '"') END AS text
            FROM delivered
        ), types AS (
            SELECT column_name,
                   CASE WHEN column_name = 'product_id' THEN 'string'
                        WHEN column_name = 'dt' THEN 'date'
                        WHEN count(text) > 0 AND {all_castable["bigint"]} THEN 'bigint'
                        WHEN {all_castable["double"]} THEN 'double'
                        WHEN {all_castable["date"]} THEN 'date' ELSE 'string' END AS stored_type
            FROM cells GROUP BY column_name
        )
        SELECT '{table}' AS table_name, line_no, column_name, stored_type, {typed_cols}
        FROM cells JOIN types USING (column_name))"""


INFERRED_CELLS = f"{_inferred_cells_sql('history_csv')} UNION ALL {_inferred_cells_sql('scoring_csv')}"
