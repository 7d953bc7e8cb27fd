"""SQL implementations of the call log monitoring jobs."""

from riskloom.plans.common_sql import SERVED_REQUESTS

DISTINCT_CALLS = "(SELECT DISTINCT ON (call_id) * FROM call_log)"

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY deployment ORDER BY called_at DESC, call_id DESC)"
)

SERVED_CALL_RECORDS = f"""
    SELECT call_id, deployment, min(called_at) AS called_at, [count(*), 37] AS input_shape,
        if(model_name LIKE 'boost%', [count(*)], [count(*), 2]) AS prediction_shape,
        coalesce(first(metadata ORDER BY request_id), '{{}}') AS metadata,
        if(count(*) FILTER (target IN (0, 1)) = count(*), list(target ORDER BY request_id), NULL) AS true_labels
    FROM {SERVED_REQUESTS} GROUP BY call_id, deployment, model_name"""

RETAINED_CALLS = f"""
    SELECT call_id, deployment, called_at, input_shape, input_length, prediction_shape, metadata, true_labels,
        {_RECENCY_RANK}::INT AS recency
    FROM {DISTINCT_CALLS} QUALIFY recency <= 1000"""

DEPLOYMENT_STATISTICS = f"""
    SELECT deployment, count(*) AS total_predictions, min(called_at) AS start_time, max(called_at) AS end_time,
        trunc(avg(input_shape[1]))::BIGINT AS avg_input_rows, trunc(avg(input_shape[2]))::BIGINT AS avg_input_columns,
        trunc(avg(prediction_shape[1]))::BIGINT AS avg_prediction_rows,
        trunc(avg(prediction_shape[2]))::BIGINT AS avg_prediction_columns,
        avg(input_length) AS avg_input_length, sum(coalesce(input_shape[1], input_length, 0))::BIGINT AS total_rows
    FROM ({RETAINED_CALLS}) GROUP BY deployment"""

MERGED_CALLS = f"""
    SELECT * FROM (
        SELECT call_id, deployment, coalesce(served.called_at, logged.called_at) AS called_at,
            coalesce(served.input_shape[1], logged.input_shape[1], logged.input_length) AS input_rows,
            CASE WHEN served.called_at IS NULL THEN 'kept' WHEN logged.called_at IS NULL THEN 'added'
                 ELSE 'replaced' END AS origin
        FROM {DISTINCT_CALLS} logged FULL JOIN ({SERVED_CALL_RECORDS}) served USING (call_id, deployment))
    QUALIFY {_RECENCY_RANK} <= 1000"""
