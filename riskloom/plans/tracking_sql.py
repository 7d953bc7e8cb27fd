"""SQL equivalents of the experiment tracking jobs."""


def _metric_sql(name: str) -> str:
    return f"nullif([m.value FOR m IN metrics IF m.name = '{name}'][-1], 'NaN'::DOUBLE)"


def _finished_runs_sql(run_kind: str) -> str:
    return f"""(
        SELECT DISTINCT ON (run_id) * FROM experiment_runs
        WHERE run_kind = '{run_kind}' AND status = 'FINISHED' AND model_name IS NOT NULL)"""


LATEST_TRAINING_RESULTS = f"""
    SELECT experiment_id, model_name, run_id, start_time, {_metric_sql("auc")} AS auc, {_metric_sql("pr_auc")} AS pr_auc
    FROM {_finished_runs_sql("training")}
    QUALIFY row_number() OVER (PARTITION BY experiment_id, model_name ORDER BY start_time DESC, run_id DESC) = 1"""

LEADERBOARD = f"""
    SELECT experiment_id, model_name, auc AS metric_value, run_id,
        row_number() OVER (PARTITION BY experiment_id ORDER BY auc DESC, model_name)::INT AS position
    FROM ({LATEST_TRAINING_RESULTS}) WHERE auc IS NOT NULL"""

GOOD_RUNS_WITH_LOW_LEARNING_RATE = rf"""
    WITH runs AS (
        SELECT DISTINCT run_id, experiment_id, model_name, start_time,
            [p.value FOR p IN params IF p.name = 'learning_rate'][-1] AS rate, {_metric_sql("cv_auc")} AS cv_auc
        FROM experiment_runs WHERE status = 'FINISHED')
    SELECT run_id, experiment_id, model_name, start_time, try_cast(rate AS DOUBLE) AS learning_rate, cv_auc,
        row_number() OVER (PARTITION BY experiment_id ORDER BY cv_auc DESC, start_time DESC, run_id) AS position
    FROM runs
    WHERE cv_auc > 0.75 AND learning_rate <= 0.1
        AND regexp_full_match(rate, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"""

BEST_TRIALS = f"""
    WITH best AS (
        SELECT *, {_metric_sql("cv_auc")} AS best_cv_auc, count(*) OVER (PARTITION BY experiment_id, model_name) AS n_trials
        FROM {_finished_runs_sql("trial")} WHERE best_cv_auc IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY experiment_id, model_name ORDER BY best_cv_auc DESC, start_time, run_id) = 1),
    settings AS (
        SELECT * FROM (SELECT run_id, generate_subscripts(params, 1) AS i, unnest(params, max_depth := 2) FROM best)
        QUALIFY i = max(i) OVER (PARTITION BY run_id, name))
    SELECT experiment_id, model_name, n_trials, run_id, best_cv_auc,
        coalesce(list(name || '=' || value ORDER BY name) FILTER (name || value IS NOT NULL), []) AS best_params
    FROM best LEFT JOIN settings USING (run_id) GROUP BY ALL"""
