"""SQL implementations of the model evaluation jobs."""

from riskloom.plans.common_sql import (
    auc,
    average_precision,
    min_cost_threshold_sql,
    cost_curve,
    outcomes,
)

VALID_SCORES = "(SELECT * FROM holdout_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"

_MODEL_KEYS = "experiment_id, model_name"
_FOLD_KEYS = f"{_MODEL_KEYS}, fold"

FOLD_AUCS = f"SELECT * FROM {auc(VALID_SCORES, _FOLD_KEYS)}"

AVERAGE_PRECISIONS = f"SELECT * FROM {average_precision(VALID_SCORES, _MODEL_KEYS)}"

FAMILY_RANKING_METRICS = f"""
    SELECT model_name, positives, negatives, auc, average_precision
    FROM {auc(VALID_SCORES, "model_name")} JOIN {average_precision(VALID_SCORES, "model_name")} USING (model_name, positives)"""

PRECISION_RECALL_CURVES = f"""
    SELECT model_name, threshold, tp, fp, "precision", recall FROM {cost_curve(VALID_SCORES, "model_name")}
    SEMI JOIN (SELECT model_name, score AS threshold FROM {VALID_SCORES}) USING (model_name, threshold)"""

CONFUSION_MATRICES = f"""
    SELECT {_MODEL_KEYS}, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS cases
    FROM (SELECT {_MODEL_KEYS}, {outcomes("label", "score >= 0.5")} FROM {VALID_SCORES} GROUP BY {_MODEL_KEYS})"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class::VARCHAR AS entry, count(*) FILTER (label = class AND said = class) AS hits,
            coalesce(hits / nullif(count(*) FILTER (said = class), 0), 0) AS p,
            count(*) FILTER (label = class) AS n, coalesce(hits / nullif(n, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, (score >= 0.5)::INT AS said, unnest([0, 1]) AS class FROM {VALID_SCORES})
        GROUP BY model_name, class),
    entries AS (
        SELECT model_name, entry, p, r, f, n FROM classes
        UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes GROUP BY 1
        UNION ALL SELECT model_name, 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n) FROM classes GROUP BY 1)
    SELECT model_name, entry, p AS "precision", r AS recall, f AS f1, n::BIGINT AS support, accuracy, auc
    FROM entries
    JOIN (SELECT model_name, sum(hits) / sum(n) AS accuracy FROM classes GROUP BY 1) USING (model_name)
    JOIN {auc(VALID_SCORES, "model_name")} USING (model_name)"""

FOLD_SUMMARIES = f"""
    SELECT {_MODEL_KEYS}, count(*)::INT AS folds, list(auc ORDER BY fold) AS cv_scores, avg(auc) AS mean_auc,
        stddev_pop(auc) AS std_auc,
        row_number() OVER (
            PARTITION BY experiment_id
            ORDER BY round(avg(auc), 9) DESC,
                list_position(['logistic', 'forest', 'boost_leaf', 'boost_weighted', 'mlp'], model_name)
        )::INT AS position
    FROM ({FOLD_AUCS}) WHERE auc IS NOT NULL GROUP BY {_MODEL_KEYS}"""

BEST_FAMILIES = f"""
    WITH ranked AS ({FOLD_SUMMARIES})
    SELECT best.experiment_id, best.model_name AS best_model_name, best.mean_auc AS cv_auc, best.std_auc,
        behind.model_name AS runner_up, best.mean_auc - behind.mean_auc AS auc_lead
    FROM ranked best LEFT JOIN ranked behind ON behind.experiment_id = best.experiment_id AND behind.position = 2
    WHERE best.position = 1"""

COST_CURVES = f"SELECT * FROM {cost_curve(VALID_SCORES, _MODEL_KEYS)}"

OPTIMAL_THRESHOLDS = f"""
    SELECT {_MODEL_KEYS}, threshold, cost, "precision", recall, f1, average_precision AS pr_auc, tp, fp, tn, fn
    FROM {min_cost_threshold_sql(VALID_SCORES, _MODEL_KEYS)} JOIN {average_precision(VALID_SCORES, _MODEL_KEYS)} USING ({_MODEL_KEYS})"""

OPTIMAL_FAMILY_THRESHOLDS = f"""
    SELECT model_name, tp + fp + tn + fn AS cases, threshold, cost, tp, fp, tn, fn
    FROM {min_cost_threshold_sql(VALID_SCORES, "model_name")}"""

THRESHOLDS_BY_COST_RATIO = f"""
    SELECT model_name, fn_cost, threshold, (fn_cost * fn + fp)::DOUBLE AS cost, tp, fp, tn, fn,
        (tp + fp) / (tp + fp + tn + fn) AS refusal_rate
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS fn_cost FROM {cost_curve(VALID_SCORES, "model_name")})
    QUALIFY row_number() OVER (PARTITION BY model_name, fn_cost ORDER BY fn_cost * fn + fp, threshold) = 1"""

CROSS_VALIDATED_THRESHOLDS = f"""
    WITH elsewhere AS (
        SELECT {_MODEL_KEYS}, held.fold, label, score
        FROM (SELECT DISTINCT {_FOLD_KEYS} FROM {VALID_SCORES}) held JOIN {VALID_SCORES} used USING ({_MODEL_KEYS})
        WHERE held.fold <> used.fold)
    SELECT {_FOLD_KEYS}, threshold, {outcomes("label", "score >= threshold")}, best_cost
    FROM {VALID_SCORES}
    JOIN (SELECT {_FOLD_KEYS}, threshold FROM {min_cost_threshold_sql("elsewhere", _FOLD_KEYS)}) USING ({_FOLD_KEYS})
    JOIN (SELECT {_FOLD_KEYS}, cost AS best_cost FROM {min_cost_threshold_sql(VALID_SCORES, _FOLD_KEYS)}) USING ({_FOLD_KEYS})
    GROUP BY {_FOLD_KEYS}, threshold, best_cost"""

BEST_FAMILY_THRESHOLDS = f"""
    SELECT experiment_id, model_name AS best_model_name, mean_auc AS cv_auc, tp + fp + tn + fn AS samples,
        threshold, cost AS opt_cost, "precision", recall, f1
    FROM ({FOLD_SUMMARIES}) JOIN {min_cost_threshold_sql(VALID_SCORES, _MODEL_KEYS)} USING ({_MODEL_KEYS}) WHERE position = 1"""
