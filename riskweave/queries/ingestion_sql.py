"""DuckDB SQL for parsing, validating and merging incoming data."""

from __future__ import annotations

from riskweave.features.application import BINARY_COLUMNS, CATEGORY_COLUMNS
from riskweave.features.history import CARD_AGGREGATIONS
from riskweave.queries.common_sql import (
    FORM_NUMERIC_COLUMNS,
    FORM_STRING_COLUMNS,
    IS_ELIGIBLE,
    cells,
    nan_to_null,
    string_list_literal,
    union,
)
from riskweave.queries.features_sql import (
    measure_statistics_sql,
    filter_by_applicants,
    row_count_sql,
)
from riskweave.sources.schemas import (
    HISTORY_TABLES,
    SCHEMAS,
    double_columns,
    string_columns,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_IS_INTEGER = "(regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)"
_IS_DECIMAL = """coalesce(
    regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(field AS DOUBLE)), false)"""
_TYPED_COLUMNS = ", ".join(
    [
        f"try_cast(max(field) FILTER (name = '{column}') AS DOUBLE) AS {column}"
        for column in FORM_NUMERIC_COLUMNS
    ]
    + [
        f"max(field) FILTER (name = '{column}') AS {column}"
        for column in FORM_STRING_COLUMNS
    ]
)

# CTEs: ``headers`` (columns per file), ``named_fields`` (fields of well-formed lines), ``entry_lines``
# (all data lines with their validation status) and ``entry_applications`` (valid lines only).
PARSED_ENTRY_FILES = rf"""
    cut_lines AS MATERIALIZED (
        SELECT file_id, sent_at, line_no::INT AS line_no,
            CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
                regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1),
                lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            ) END AS fields
        FROM (
            SELECT file_id, sent_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                  FROM entry_files)
        )
        WHERE line <> ''
    ),
    headers AS MATERIALIZED (
        SELECT file_id, lower(name) AS name, min(place) AS place, max(width) AS width
        FROM (SELECT file_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS place, len(fields) AS width
              FROM cut_lines WHERE line_no = 1)
        GROUP BY ALL
    ),
    named_fields AS MATERIALIZED (
        SELECT file_id, line_no, name, nullif(fields[place], '') AS field
        FROM cut_lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = width
    ),
    entry_lines AS MATERIALIZED (
        SELECT file_id, sent_at, line_no,
            max(try_cast(field AS BIGINT)) FILTER (name = 'sk_id_curr' AND {_IS_INTEGER}) AS sk_id_curr,
            CASE
                WHEN count(name) = 0 THEN 'bad_shape'
                WHEN sk_id_curr IS NULL THEN 'bad_key'
                WHEN bool_or(name IN {string_list_literal(FORM_NUMERIC_COLUMNS)} AND field IS NOT NULL AND NOT {_IS_DECIMAL})
                    THEN 'bad_number'
                ELSE 'ok'
            END AS status,
            {_TYPED_COLUMNS}
        FROM cut_lines LEFT JOIN named_fields USING (file_id, line_no)
        WHERE line_no > 1 GROUP BY file_id, sent_at, line_no
    ),
    entry_applications AS (FROM entry_lines WHERE status = 'ok')"""


def _unpivot_by_type(source: str, id_columns: str) -> str:
    numeric_values = f"""
        SELECT {id_columns}, name AS column_name, {nan_to_null("x")} AS num_value, NULL::VARCHAR AS text_value
        FROM {cells(source, id_columns, FORM_NUMERIC_COLUMNS)}"""
    return union(
        [
            numeric_values,
            f"SELECT {id_columns}, name, NULL, x FROM {cells(source, id_columns, FORM_STRING_COLUMNS)}",
        ]
    )


def _ingestion_counts_sql(table: str) -> str:
    text_columns = string_columns(SCHEMAS[table])
    numeric_columns = double_columns(SCHEMAS[table])
    value_exprs = [f"nullif({column}, '')" for column in text_columns] + [
        nan_to_null(column) for column in numeric_columns
    ]
    null_count_expr = " + ".join(f"({expr} IS NULL)::INT" for expr in value_exprs)
    char_count_expr = (
        " + ".join(f"coalesce(length({column}), 0)" for column in text_columns) or "0"
    )
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, count(*) AS rows_kept,
            count(DISTINCT {"sk_id_bureau" if table == "bureau_balance" else "sk_id_curr"}) AS distinct_keys,
            coalesce(sum({null_count_expr}), 0)::BIGINT AS missing_cells, coalesce(sum({char_count_expr}), 0)::BIGINT AS text_chars
        FROM {filter_by_applicants(table, "application_test")}"""


BATCH_INGESTION_COUNTS = union(
    _ingestion_counts_sql(table) for table in ("application_test", *HISTORY_TABLES)
)

BATCH_BUREAU_MONTHS = (
    f"SELECT * FROM {filter_by_applicants('bureau_balance', 'application_test')}"
)

ENTRY_LINE_VALUES = f"""
    WITH {PARSED_ENTRY_FILES},
    masked AS (
        FROM (SELECT file_id, line_no, status FROM entry_lines)
        LEFT JOIN entry_applications USING (file_id, line_no, status)
    )
    {_unpivot_by_type("masked", "file_id, line_no, status, sk_id_curr")}"""

INFERRED_COLUMN_TYPES = f"""
    WITH {PARSED_ENTRY_FILES}
    SELECT file_id, name AS column_name, count(field) AS filled, count(line_no) - count(field) AS blank,
        CASE
            WHEN count(line_no) = 0 THEN NULL
            WHEN bool_or(field IS NOT NULL AND NOT {_IS_DECIMAL}) THEN 'string'
            WHEN bool_and(field IS NOT NULL AND {_IS_INTEGER}) THEN 'bigint'
            ELSE 'double'
        END AS inferred_type,
        CASE
            WHEN name = 'sk_id_curr' THEN 'bigint'
            WHEN name IN {string_list_literal(FORM_NUMERIC_COLUMNS)} THEN 'double'
            WHEN name IN {string_list_literal(FORM_STRING_COLUMNS)} THEN 'string'
        END AS declared_type,
        coalesce((inferred_type = 'string') <> (declared_type = 'string'), false) AS conflicts
    FROM headers LEFT JOIN named_fields USING (file_id, name) GROUP BY file_id, name"""

EXPORTED_APPLICATIONS = f"""
    SELECT * REPLACE (nullif(text_value, '') AS text_value)
    FROM ({_unpivot_by_type("application_train", "sk_id_curr, target")})"""


def _observed_indicators_sql(applications: str, id_columns: str) -> str:
    return f"""
        SELECT DISTINCT {id_columns}, name || '_OHE_' || x AS feature
        FROM {cells(f"(FROM {applications} WHERE {IS_ELIGIBLE})", id_columns, CATEGORY_COLUMNS)} WHERE x IS NOT NULL"""


MISSING_COLUMNS_PER_FILE = f"""
    WITH {PARSED_ENTRY_FILES},
    trained AS (
        SELECT DISTINCT feature, true AS fillable FROM ({_observed_indicators_sql("application_train", "target")})
        UNION ALL SELECT unnest({string_list_literal([*BINARY_COLUMNS, *FORM_NUMERIC_COLUMNS])}), false
    ),
    present AS (({_observed_indicators_sql("entry_applications", "file_id")}) UNION ALL SELECT file_id, name FROM headers)
    FROM (SELECT file_id, feature, fillable FROM entry_files, trained) ANTI JOIN present USING (file_id, feature)"""

LATEST_ENTRY_APPLICATIONS = """
    FROM entry_applications
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY sent_at DESC, file_id DESC, line_no DESC) = 1"""

MERGED_APPLICATIONS = f"""
    WITH {PARSED_ENTRY_FILES},
    merged AS (
        ({LATEST_ENTRY_APPLICATIONS})
        UNION ALL BY NAME (FROM application_test ANTI JOIN entry_applications USING (sk_id_curr))
    )
    {_unpivot_by_type("merged", "sk_id_curr, file_id, line_no")}"""

CARD_MEASURE_STATISTICS = union(
    [
        measure_statistics_sql("credit_card_balance", CARD_AGGREGATIONS, "cc_"),
        row_count_sql("credit_card_balance", "cc_count"),
    ]
)
