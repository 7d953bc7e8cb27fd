"""SQL equivalents of the registry, scoring and backtesting jobs."""

from riskloom.plans.common_sql import (
    LATEST_MODELS,
    ROUTES,
    SERVED_REQUESTS,
    auc,
    average_precision,
    min_cost_threshold_sql,
    outcomes,
    cross_join_models_sql,
    scoring_ctes,
)

_CASH_MODEL = (
    f"(SELECT * FROM {ROUTES} WHERE deployment = 'cash_prod' AND status = 'active')"
)
_BOOSTED_MODELS = "(SELECT * FROM model_registry WHERE model_name IN ('boost_leaf', 'boost_weighted'))"

LATEST_MODEL_SCORES = f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql("application_test", LATEST_MODELS))}
    SELECT id AS sk_id_curr, model_name, model_version, score, 1 - score AS probability_repaid,
        (score > 0.5)::INT AS predicted_class
    FROM scores"""

CASH_DEPLOYMENT_DECISIONS = f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql("application_test", _CASH_MODEL))}
    SELECT id AS sk_id_curr, model_name, model_version, score, prediction FROM scores"""

PROMOTED_VERSIONS = """
    SELECT model_id, model_name, model_version,
        if(action_id IS NULL, m.stage, coalesce(a.stage, 'production')) AS stage,
        coalesce(acted_at, promoted_at) AS promoted_at, count(action_id) OVER (PARTITION BY model_id) AS promotions
    FROM model_registry m
    LEFT JOIN (SELECT DISTINCT * FROM registry_actions WHERE action_type = 'promote') a
        USING (model_name, model_version)
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY acted_at DESC, action_id DESC) = 1"""

UPDATED_DEPLOYMENTS = f"""
    WITH history AS (
        SELECT *, NULL AS action_id FROM deployments
        UNION ALL
        SELECT coalesce(deployment, model_name || '_deployment'), model_name, coalesce(model_version, 'latest'),
            'active', acted_at, action_id
        FROM registry_actions WHERE action_type = 'deploy'),
    resolved AS (
        SELECT h.*, if(h.model_version = 'latest', newest.model_id, named.model_id) AS model_id
        FROM history h
        LEFT JOIN {LATEST_MODELS} newest ON newest.model_name = h.model_name
        LEFT JOIN model_registry named ON named.model_name = h.model_name AND named.model_version = h.model_version)
    SELECT * EXCLUDE (action_id) FROM resolved WHERE action_id IS NULL OR model_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deployment ORDER BY action_id IS NULL, deployed_at DESC, action_id DESC) = 1"""

UNSERVED_REQUESTS = f"""
    SELECT DISTINCT request_id, call_id, deployment, called_at,
        CASE WHEN status IS NULL THEN 'unknown_deployment' WHEN status <> 'active' THEN 'inactive'
             WHEN model_id IS NULL THEN 'model_not_found' END AS reason
    FROM scoring_requests LEFT JOIN {ROUTES} USING (deployment) WHERE reason IS NOT NULL"""

BACKTESTED_VERSIONS = f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql("application_train", "model_registry"))},
    labelled AS (SELECT scores.*, target AS label FROM scores JOIN application_train ON id = sk_id_curr),
    counted AS (
        SELECT model_id, model_name, model_version, {outcomes("label", "prediction = 1")}
        FROM labelled GROUP BY model_id, model_name, model_version)
    SELECT model_id, model_name, model_version, auc, average_precision AS pr_auc, tp, fp, tn, fn, cost,
        row_number() OVER (ORDER BY cost, model_id)::INT AS position
    FROM counted
    JOIN {auc("labelled", "model_id")} USING (model_id)
    JOIN {average_precision("labelled", "model_id")} USING (model_id)"""

EARLY_STOPPING_AUCS = f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql("application_train", _BOOSTED_MODELS))},
    paths AS (SELECT id, model_id, list(leaf ORDER BY tree) AS leaves FROM reached GROUP BY id, model_id),
    margins AS (
        SELECT model_id, target AS label, generate_subscripts(leaves, 1)::INT AS boost_round,
            intercept + unnest([list_sum(leaves[:r]) FOR r IN generate_series(1, len(leaves))]) AS score
        FROM paths JOIN model_registry USING (model_id) JOIN application_train ON id = sk_id_curr),
    curve AS (
        SELECT *, arg_max(boost_round, (auc, -boost_round)) OVER (PARTITION BY model_id ORDER BY boost_round) AS best
        FROM {auc("margins", "model_id, boost_round")} WHERE auc IS NOT NULL),
    stops AS (
        SELECT model_id, coalesce(min(boost_round) FILTER (boost_round = best + 50), max(boost_round)) AS stop
        FROM curve GROUP BY model_id)
    SELECT model_id, boost_round, auc, boost_round = max(best) OVER (PARTITION BY model_id) AS is_best
    FROM curve JOIN stops USING (model_id) WHERE boost_round <= stop"""

REVIEWED_THRESHOLDS = f"""
    WITH RECURSIVE known AS (SELECT *, request_id AS id FROM {SERVED_REQUESTS} WHERE target IN (0, 1)),
    {scoring_ctes("known")},
    labelled AS (SELECT deployment, target AS label, scores.* FROM scores JOIN known USING (id)),
    saved AS (
        SELECT deployment, threshold, count(*) AS requests, {outcomes("label", "prediction = 1")}
        FROM labelled GROUP BY deployment, threshold)
    SELECT deployment, requests AS labelled_requests, saved.threshold AS saved_threshold, saved.cost AS saved_cost,
        best.threshold AS best_threshold, best.cost AS best_cost
    FROM saved JOIN {min_cost_threshold_sql("labelled", "deployment")} best USING (deployment)"""
