"""SQL equivalents of the final output tables of streaming jobs that have no batch counterpart."""

from riskloom.plans.common_sql import (
    LATEST_MODELS,
    SERVED_REQUESTS,
    outcomes,
    scoring_ctes,
)
from riskloom.plans.monitoring_sql import DISTINCT_CALLS

_SCORED_REQUESTS_CTES = f"WITH RECURSIVE served AS (SELECT *, request_id AS id FROM {SERVED_REQUESTS}), {scoring_ctes('served')}"

REQUEST_DECISIONS = f"""
    {_SCORED_REQUESTS_CTES}
    SELECT request_id, call_id, deployment, called_at, sk_id_curr, scores.model_name, scores.model_version,
        score, prediction
    FROM served JOIN scores USING (id)"""

POINT_IN_TIME_DECISIONS = f"""
    WITH RECURSIVE history AS (
        SELECT deployment, model_name, model_version, status, NULL::BIGINT AS action_id,
            '-infinity'::TIMESTAMP AS acted_at
        FROM deployments
        UNION ALL
        SELECT coalesce(deployment, model_name || '_deployment'), model_name, coalesce(model_version, 'latest'),
            'active', action_id, acted_at
        FROM registry_actions WHERE action_type = 'deploy'),
    version_labels AS (
        SELECT model_name, model_version, model_id FROM model_registry WHERE model_version <> 'latest'
        UNION ALL SELECT model_name, 'latest', model_id FROM {LATEST_MODELS}),
    routed AS (
        SELECT r.*, request_id AS id, status, action_id, model_id
        FROM scoring_requests r
        JOIN history h ON h.deployment = r.deployment AND acted_at <= called_at
        LEFT JOIN version_labels USING (model_name, model_version)
        WHERE action_id IS NULL OR model_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY acted_at DESC, action_id DESC) = 1),
    served AS (SELECT * FROM routed WHERE status = 'active' AND model_id IS NOT NULL),
    {scoring_ctes("served")}
    SELECT request_id, call_id, deployment, called_at, action_id, scores.model_id, score, prediction
    FROM served JOIN scores USING (id)"""

DECISION_QUALITY = f"""
    {_SCORED_REQUESTS_CTES}
    SELECT deployment, count(*) AS requests, sum(prediction)::BIGINT AS predicted_defaults, avg(score) AS mean_score,
        {outcomes("target", "prediction = 1")}
    FROM served JOIN scores USING (id) GROUP BY deployment"""

DECLINE_REASONS = f"""
    {_SCORED_REQUESTS_CTES}
    SELECT request_id, row_number() OVER (PARTITION BY id ORDER BY round(abs(phi), 9) DESC, feature)::INT AS position,
        deployment, score, feature, phi
    FROM served JOIN scores USING (id) JOIN (SELECT *, weight * (x - background_mean) AS phi FROM vals) USING (id)
    WHERE scores.model_name = 'logistic' AND prediction = 1 QUALIFY position <= 10"""

DAILY_TRAFFIC = f"""
    SELECT deployment, called_at::DATE AS call_date, count(*) AS calls,
        sum(coalesce(input_shape[1], input_length, 0))::BIGINT AS total_rows,
        sum(coalesce(len(true_labels), 0))::BIGINT AS labelled_rows,
        sum(coalesce(len([label FOR label IN true_labels IF label = 1]), 0))::BIGINT AS defaults
    FROM {DISTINCT_CALLS} GROUP BY ALL"""
