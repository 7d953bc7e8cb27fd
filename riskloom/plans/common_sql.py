"""Shared DuckDB SQL fragments for the jobs' reference queries.

The ``*_sql`` modules define each job's expected output as simply as possible, without optimizing for scale. They share
no code with the jobs, so tests can compare the two. Input tables must be registered as views of the same name.
"""

TEXT = (
    "contract_type income_type education family_status housing_type occupation owns_car sales_channel region_code "
    "organization_type employer_name"
).split()
NUMERIC_FEATURES = (
    "days_birth days_employed days_registration days_id_publish amt_income_total amt_credit amt_annuity "
    "amt_goods_price ext_score_1 ext_score_2 ext_score_3 cnt_children cnt_household region_rating car_age "
    "dwelling_area bureau_enquiries late_payments flag_mobile"
).split()
DERIVED_FEATURES = (
    "age years_employed years_registration years_id_publish credit_income_ratio annuity_income_ratio goods_credit_ratio"
).split()
FEATURES = TEXT + NUMERIC_FEATURES + DERIVED_FEATURES


def render_for_each(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def fill_missing_sql(
    table: str,
    categorical_cols: list[str] = TEXT,
    numeric_cols: list[str] = NUMERIC_FEATURES,
) -> str:
    """Return a subquery that fills missing categorical values with ``UNK`` and missing numeric values with -999."""
    return f"""(
        SELECT * REPLACE (
            {render_for_each("coalesce({0}, 'UNK') AS {0}", categorical_cols)},
            {render_for_each("if({0} IS NULL OR isnan({0}), -999, {0}) AS {0}", numeric_cols)})
        FROM {table})"""


def derive_features_sql(table: str) -> str:
    """Return a subquery that fills missing values and adds the derived features."""
    return f"""(
        SELECT *,
            trunc(-days_birth / 365) + 0.0 AS age,
            if(trunc(-days_employed / 365) > 100, -999, trunc(-days_employed / 365)) + 0.0 AS years_employed,
            trunc(-days_registration / 365) + 0.0 AS years_registration,
            trunc(-days_id_publish / 365) + 0.0 AS years_id_publish,
            coalesce(amt_credit / nullif(amt_income_total, 0), -999) AS credit_income_ratio,
            coalesce(amt_annuity / nullif(amt_income_total, 0), -999) AS annuity_income_ratio,
            coalesce(amt_goods_price / nullif(amt_credit, 0), -999) AS goods_credit_ratio
        FROM {fill_missing_sql(table)})"""


def codes(table: str, categorical_cols: list[str] = TEXT) -> str:
    """Return CTEs defining the ``codes(column_name, value, narrow, code)`` lookup. Categorical values must be non-null."""
    return f"""
    code_counts AS (
        SELECT column_name, value, count(*) AS n
        FROM (UNPIVOT (SELECT {render_for_each("{0}", categorical_cols)} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE value)
        GROUP BY ALL),
    codes AS MATERIALIZED (
        SELECT column_name, value, count(*) OVER (PARTITION BY column_name) <= 30 AS narrow,
            CASE WHEN narrow THEN row_number() OVER (PARTITION BY column_name ORDER BY value) - 1
                 WHEN value = 'OTHER' THEN 29
                 ELSE least(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1, 29)
            END::INT AS code
        FROM code_counts)"""


def encode_categories_sql(table: str, categorical_cols: list[str] = TEXT) -> str:
    """Return a subquery that label-encodes the categorical columns using the ``codes`` CTE."""
    lookup_template = """coalesce(
        (SELECT code FROM codes WHERE column_name = '{0}' AND value = t.{0}),
        (SELECT if(bool_and(narrow), count(*), 29)::INT FROM codes WHERE column_name = '{0}')) AS {0}"""
    return f"(SELECT * REPLACE ({render_for_each(lookup_template, categorical_cols)}) FROM {table} t)"


LATEST_MODELS = """(
    SELECT * FROM model_registry
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY registered_at DESC, model_id) = 1)"""

# Each deployment left-joined to the registered model version it references.
ROUTES = f"""(
    SELECT d.deployment, d.status, m.model_id, m.model_name, m.model_version, m.threshold
    FROM deployments d
    LEFT JOIN (SELECT *, model_id IN (SELECT model_id FROM {LATEST_MODELS}) AS is_latest FROM model_registry) m
        ON m.model_name = d.model_name
        AND if(d.model_version = 'latest', m.is_latest, m.model_version = d.model_version))"""

SERVED_REQUESTS = f"""(
    SELECT * FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests) JOIN {ROUTES} USING (deployment)
    WHERE status = 'active' AND model_id IS NOT NULL)"""


def cross_join_models_sql(table: str, models: str) -> str:
    """Return a subquery that cross joins the applications in ``table`` with ``models``, as input to :func:`scoring_ctes`."""
    return f"(SELECT *, sk_id_curr AS id, unnest((SELECT list(model_id) FROM {models})) AS model_id FROM {table})"


def latest(*families: str) -> str:
    """Return a subquery that selects the latest version of each given model family."""
    return f"(SELECT * FROM {LATEST_MODELS} WHERE model_name IN {list(families)})"


def scoring_ctes(applications: str) -> str:
    """Return CTEs defining ``vals``, ``reached`` and ``scores`` for raw applications with an ``id`` and a ``model_id``."""
    return f"""
    inputs AS MATERIALIZED (
        SELECT model_id, generate_subscripts(inputs, 1) AS i, unnest(inputs, max_depth := 2), background
        FROM model_registry),
    nodes AS MATERIALIZED (
        SELECT n.*, i FROM (SELECT model_id, unnest(nodes, max_depth := 2) FROM model_registry) n
        LEFT JOIN inputs USING (model_id, feature)),
    vals AS MATERIALIZED (
        SELECT id, model_id, i, feature, weight, center, spread, background_mean,
            CASE feature
                {render_for_each("WHEN '{0}' THEN coalesce(list_position(levels, {0}) - 1, len(levels))", TEXT, " ")}
                {render_for_each("WHEN '{0}' THEN {0}", NUMERIC_FEATURES + DERIVED_FEATURES, " ")}
            END::DOUBLE AS x
        FROM {derive_features_sql(applications)}
        JOIN (SELECT *, list_avg([b[i] FOR b IN background]) AS background_mean FROM inputs) USING (model_id)),
    walk(id, model_id, tree, node) AS (
        SELECT id, model_id, tree, node FROM vals JOIN nodes USING (model_id) WHERE vals.i = 1 AND node = 0
        UNION ALL
        SELECT id, model_id, tree, if(x <= cut, low, high)
        FROM walk JOIN nodes USING (model_id, tree, node) JOIN vals USING (id, model_id, i)),
    reached AS (
        SELECT id, model_id, tree, leaf FROM walk JOIN nodes USING (model_id, tree, node) WHERE feature IS NULL),
    units(id, model_id, depth, v) AS (
        SELECT id, model_id, 0, list((x - center) / spread ORDER BY i)
        FROM vals JOIN model_registry USING (model_id) WHERE model_name = 'mlp' GROUP BY id, model_id
        UNION ALL
        SELECT id, model_id, depth + 1,
            [CASE WHEN depth + 1 = len(layers) THEN u WHEN activation = 'relu' THEN greatest(u, 0) ELSE tanh(u) END
             FOR u IN [layers[depth + 1].bias[j] + list_dot_product(w, v) FOR w, j IN layers[depth + 1].weights]]
        FROM units JOIN model_registry USING (model_id) WHERE depth < len(layers)),
    outputs AS (
        SELECT id, model_id, sum(weight * x ORDER BY i) AS total, 1 AS trees
        FROM vals JOIN model_registry USING (model_id) WHERE model_name = 'logistic' GROUP BY id, model_id
        UNION ALL SELECT id, model_id, list_sum(list(leaf ORDER BY tree)), count(*) FROM reached GROUP BY id, model_id
        UNION ALL SELECT id, model_id, arg_max(v[1], depth), 1 FROM units GROUP BY id, model_id),
    scores AS MATERIALIZED (
        SELECT id, model_id, model_name, model_version, threshold,
            CASE model_name WHEN 'forest' THEN total / trees WHEN 'mlp' THEN 1 / (1 + exp(-total))
                 ELSE 1 / (1 + exp(-intercept - total)) END AS score,
            (score >= threshold)::INT AS prediction
        FROM outputs JOIN model_registry USING (model_id))"""


def auc(table: str, group_cols: str) -> str:
    """Return a subquery that computes ROC AUC per group from ``label`` and ``score``, using the rank-sum formula."""
    return f"""(
        SELECT {group_cols}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
            (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS midrank
            FROM {table})
        GROUP BY {group_cols})"""


def average_precision(table: str, group_cols: str) -> str:
    """Return a subquery for average precision per group: the mean precision with each positive's score as the threshold."""
    return f"""(
        SELECT {group_cols}, count(*) AS cases, count(*) FILTER (label = 1) AS positives,
            coalesce(avg(hit_rate) FILTER (label = 1), 0) AS average_precision
        FROM (SELECT *, avg(label) OVER (PARTITION BY {group_cols} ORDER BY score DESC) AS hit_rate FROM {table})
        GROUP BY {group_cols})"""


def cost_curve(table: str, group_cols: str) -> str:
    """Return a subquery for confusion matrix counts and cost (5 per FN, 1 per FP) at thresholds 0, 1 and every score."""
    return f"""(
        SELECT *, (5 * fn + fp)::DOUBLE AS cost,
            coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
            coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
        FROM (
            SELECT DISTINCT {group_cols}, score AS threshold,
                count(*) FILTER (label = 1) OVER above AS tp, count(*) FILTER (label = 0) OVER above AS fp,
                count(*) FILTER (label = 0) OVER whole - fp AS tn, count(*) FILTER (label = 1) OVER whole - tp AS fn
            FROM (
                SELECT {group_cols}, label, score FROM {table}
                UNION ALL SELECT {group_cols}, NULL, unnest([0, 1]) FROM (SELECT DISTINCT {group_cols} FROM {table}))
            WINDOW whole AS (PARTITION BY {group_cols}), above AS (PARTITION BY {group_cols} ORDER BY score DESC)))"""


def min_cost_threshold_sql(table: str, group_cols: str) -> str:
    """Return a subquery that selects each group's minimum-cost row from :func:`cost_curve`."""
    return f"""(
        SELECT * FROM {cost_curve(table, group_cols)}
        QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY cost, threshold) = 1)"""


def outcomes(label: str, is_rejected: str) -> str:
    """Return aggregate expressions for the confusion matrix counts and their misclassification cost."""
    return f"""
        count(*) FILTER ({label} = 1 AND {is_rejected}) AS tp, count(*) FILTER ({label} = 0 AND {is_rejected}) AS fp,
        count(*) FILTER ({label} = 0 AND NOT {is_rejected}) AS tn, count(*) FILTER ({label} = 1 AND NOT {is_rejected}) AS fn,
        (5 * fn + fp)::DOUBLE AS cost"""
