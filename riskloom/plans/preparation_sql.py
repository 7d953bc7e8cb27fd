"""SQL equivalents of the data preparation jobs."""

from riskloom.plans.common_sql import (
    DERIVED_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    TEXT,
    encode_categories_sql,
    codes,
    render_for_each,
    derive_features_sql,
    fill_missing_sql,
)

_CODES_CTE = codes(fill_missing_sql("application_train"))
_SIDE_STRING_COLUMNS = [
    "contract_type",
    "contract_status",
    "goods_category",
    "seller_name",
]
_SIDE_NUMERIC_COLUMNS = [
    "amt_application",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_decision",
    "cnt_payment",
]
_FILLED_SIDE_TABLE = fill_missing_sql(
    "previous_application", _SIDE_STRING_COLUMNS, _SIDE_NUMERIC_COLUMNS
)


def _unpivot_sql(table: str) -> str:
    columns = render_for_each("{0}", TEXT)
    return f"(UNPIVOT (SELECT sk_id_curr, {columns} FROM {table}) ON {columns} INTO NAME column_name VALUE value)"


def _onehot_sql(table: str) -> str:
    order_by = f"ORDER BY list_position({TEXT}, column_name), codes.value"
    return f"""
        SELECT sk_id_curr, list((cells.value = codes.value)::DOUBLE {order_by}) AS indicators,
            coalesce(list(column_name || '_' || codes.value {order_by}) FILTER (cells.value = codes.value), [])
                AS active_names
        FROM {_unpivot_sql(fill_missing_sql(table))} cells JOIN codes USING (column_name) WHERE narrow GROUP BY sk_id_curr"""


FILLED_APPLICATIONS = f"SELECT * FROM {fill_missing_sql('application_train')}"

TENURE_YEARS = """
    SELECT sk_id_curr, trunc(-days_birth / 365)::BIGINT AS age,
        if(days_employed <= -101 * 365, -999, trunc(-days_employed / 365))::BIGINT AS years_employed,
        try_cast(trunc(-days_registration / 365) AS BIGINT) AS years_registration,
        trunc(-days_id_publish / 365)::BIGINT AS years_id_publish
    FROM application_train"""

AFFORDABILITY_RATIOS = """
    SELECT sk_id_curr,
        nullif(amt_credit / nullif(amt_income_total, 0), 'NaN'::DOUBLE) AS credit_income_ratio,
        nullif(amt_annuity / nullif(amt_income_total, 0), 'NaN'::DOUBLE) AS annuity_income_ratio,
        nullif(amt_goods_price / nullif(amt_credit, 0), 'NaN'::DOUBLE) AS goods_credit_ratio
    FROM application_train"""

WIDENED_APPLICATIONS = f"SELECT * REPLACE ({render_for_each('{0}::DOUBLE AS {0}', NUMERIC_FEATURES)}) FROM application_test"

CLASS_WEIGHTS = """
    SELECT sk_id_curr, target, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
        if(target = 0, 1, sum(1 - target) OVER () / sum(target) OVER ()) AS ratio_weight
    FROM application_train"""

CATEGORY_PROFILE = f"""
    SELECT column_name, value, count(*) AS frequency,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position,
        count(*) OVER (PARTITION BY column_name) AS distinct_values, distinct_values <= 30 AS is_narrow
    FROM {_unpivot_sql("application_train")} GROUP BY column_name, value"""

_ENCODED_VALUES = f"""
    WITH {_CODES_CTE}
    SELECT sk_id_curr, column_name, value, code
    FROM {_unpivot_sql(fill_missing_sql("application_train"))} JOIN codes USING (column_name, value)"""

LOW_CARDINALITY_CODES = f"{_ENCODED_VALUES} WHERE narrow"

HIGH_CARDINALITY_CODES = f"{_ENCODED_VALUES} WHERE NOT narrow"

NEW_APPLICATION_INDICATORS = f"WITH {_CODES_CTE} {_onehot_sql('application_test')}"

PREPARED_APPLICATIONS = f"""
    WITH {_CODES_CTE}
    SELECT sk_id_curr, target, {render_for_each("{0}::DOUBLE AS {0}", FEATURES)} FROM {encode_categories_sql(derive_features_sql("application_train"))}"""

PREPARED_NEW_APPLICATIONS = f"""
    WITH {_CODES_CTE}
    SELECT sk_id_curr, {render_for_each("{0}::DOUBLE AS {0}", FEATURES)} FROM {encode_categories_sql(derive_features_sql("application_test"))}"""

ONEHOT_FEATURE_LISTS = f"""
    WITH {_CODES_CTE},
    wide AS (
        SELECT sk_id_curr, list(code::DOUBLE ORDER BY list_position({TEXT}, column_name)) AS wide_codes
        FROM {_unpivot_sql(fill_missing_sql("application_train"))} JOIN codes USING (column_name, value)
        WHERE NOT narrow GROUP BY sk_id_curr)
    SELECT sk_id_curr, target,
        list_concat(wide_codes, [{render_for_each("{0}::DOUBLE", NUMERIC_FEATURES + DERIVED_FEATURES)}], indicators) AS features
    FROM {derive_features_sql("application_train")}
    LEFT JOIN wide USING (sk_id_curr) LEFT JOIN ({_onehot_sql("application_train")}) USING (sk_id_curr)"""

PREPARED_SIDE_TABLE = f"""
    WITH {codes(_FILLED_SIDE_TABLE, _SIDE_STRING_COLUMNS)}
    SELECT *, coalesce(amt_goods_price / nullif(amt_credit, 0), -999) AS goods_credit_ratio
    FROM {encode_categories_sql(_FILLED_SIDE_TABLE, _SIDE_STRING_COLUMNS)}"""
