"""SQL implementations of the ingestion jobs."""

from riskloom.plans.common_sql import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT,
    encode_categories_sql,
    codes,
    render_for_each,
    derive_features_sql,
    fill_missing_sql,
)

# Strings that are parsed as null in raw CSV files.
_NULL_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]
_IS_NUMBER = (
    r"regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
_IS_INTEGER = (
    "(regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
)

_COLUMNS = ["sk_id_curr", "target", *TEXT, *NUMERIC_FEATURES]
_INTEGER_COLUMNS = (
    "sk_id_curr days_birth days_employed days_id_publish cnt_children region_rating late_payments flag_mobile"
).split()
_DOUBLE_COLUMNS = [name for name in NUMERIC_FEATURES if name not in _INTEGER_COLUMNS]

_RECORDS_CTES = f"""
    split_lines AS (
        SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1)] AS fields
        FROM csv_lines),
    headers AS (
        SELECT table_name, any_value(fields) AS names, count(*) AS files FROM split_lines WHERE line_no = 0 GROUP BY 1),
    records AS (
        SELECT table_name, names, len(fields) > len(names) AS too_long,
            [if(f IN {_NULL_MARKERS}, NULL, f) FOR f IN list_resize(fields, len(names))] AS cells
        FROM split_lines JOIN headers USING (table_name) WHERE line_no > 0 AND line <> '')"""

INFERRED_COLUMN_TYPES = f"""
    WITH {_RECORDS_CTES},
    cells AS (
        SELECT table_name, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell, 1 AS one
        FROM records WHERE NOT too_long)
    SELECT table_name, position::INT AS position, column_name,
        CASE WHEN count(*) FILTER (NOT {_IS_NUMBER.format("cell")}) > 0 THEN 'string'
             WHEN bool_and(cell IS NOT NULL AND {_IS_INTEGER.format("cell")}) THEN 'bigint'
             ELSE 'double' END AS inferred_type,
        count(one) - count(cell) AS missing_count, count(*) FILTER (NOT {_IS_NUMBER.format("cell")}) AS text_count
    FROM (SELECT table_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
    LEFT JOIN cells USING (table_name, position)
    GROUP BY table_name, position, column_name"""

RAW_TABLE_SIZES = f"""
    WITH {_RECORDS_CTES},
    expected AS (
        SELECT unnest(['application_train', 'application_test', 'bureau', 'bureau_balance', 'previous_application',
                       'POS_CASH_balance', 'installments_payments', 'credit_card_balance']) AS table_name)
    SELECT table_name, if(any_value(files) IS NULL, 'missing', 'loaded') AS status,
        coalesce(any_value(files), 0) AS files, coalesce(len(any_value(headers.names)), 0)::INT AS column_count,
        count(*) FILTER (NOT too_long) AS row_count, count(*) FILTER (too_long) AS rejected_rows,
        coalesce(sum(len(cells) - list_count(cells)) FILTER (NOT too_long), 0)::BIGINT AS missing_values
    FROM expected LEFT JOIN headers USING (table_name) LEFT JOIN records USING (table_name)
    GROUP BY table_name"""

ACCEPTED_APPLICATIONS = f"""
    WITH {_RECORDS_CTES},
    forms AS (
        SELECT {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(_COLUMNS, start=1))}
        FROM records WHERE table_name = 'application_train' AND NOT too_long)
    SELECT * REPLACE (
        try_cast(target AS INT) AS target,
        {render_for_each("try_cast({0} AS BIGINT) AS {0}", _INTEGER_COLUMNS)}, {render_for_each("try_cast({0} AS DOUBLE) AS {0}", _DOUBLE_COLUMNS)})
    FROM forms
    WHERE sk_id_curr IS NOT NULL AND target IN ('0', '1')
        AND {render_for_each("({0} IS NULL OR " + _IS_INTEGER + ")", _INTEGER_COLUMNS, " AND ")}
        AND {render_for_each("({0} IS NULL OR " + _IS_NUMBER + ")", _DOUBLE_COLUMNS, " AND ")}"""

# Omits the split column because it is randomly assigned.
PREPARED_INGESTED_APPLICATIONS = f"""
    WITH accepted AS MATERIALIZED ({ACCEPTED_APPLICATIONS}), {codes(fill_missing_sql("accepted"))}
    SELECT sk_id_curr, target, {render_for_each("{0}::DOUBLE AS {0}", FEATURES)} FROM {encode_categories_sql(derive_features_sql("accepted"))}"""
