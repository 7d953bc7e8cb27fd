"""SQL implementations of the explainability jobs that produce exact results."""

from riskloom.plans.common_sql import latest, cross_join_models_sql, scoring_ctes
from riskloom.plans.preparation_sql import PREPARED_APPLICATIONS

_ATTRIBUTION_RANK_WINDOW = "PARTITION BY id ORDER BY round(abs(phi), 9) DESC, feature"


def _tree_shap_ctes(table: str, *families: str) -> str:
    """Build the CTEs defining ``phis``: Shapley values summed per leaf over coalitions of the features on its path.

    A feature in the coalition multiplies the leaf's weight by 1 if the row follows the path and by 0 otherwise. A
    feature outside it multiplies the weight by the fraction of the cover that follows the path. Coalitions are
    encoded as bitmasks over the path's features.
    """
    return f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql(table, latest(*families)))},
    edges AS (
        SELECT p.model_id, p.tree, p.node AS parent, c.node AS child, p.i, c.cover / p.cover AS share,
            if(c.node = p.high, p.cut, '-inf'::DOUBLE) AS above, if(c.node = p.low, p.cut, 'inf'::DOUBLE) AS up_to
        FROM nodes p JOIN nodes c ON c.model_id = p.model_id AND c.tree = p.tree AND c.node IN (p.low, p.high)
        WHERE p.feature IS NOT NULL),
    leaves AS (SELECT * FROM nodes SEMI JOIN vals USING (model_id) WHERE feature IS NULL),
    ancestry(model_id, tree, node, child) AS (
        SELECT model_id, tree, node, node FROM leaves
        UNION ALL SELECT model_id, tree, node, parent FROM ancestry JOIN edges USING (model_id, tree, child)),
    conditions AS MATERIALIZED (
        SELECT model_id, tree, node, i, product(share) AS share, max(above) AS above, min(up_to) AS up_to,
            1 << (row_number() OVER (PARTITION BY model_id, tree, node ORDER BY i) - 1) AS flag,
            count(*) OVER (PARTITION BY model_id, tree, node)::INT AS k
        FROM ancestry JOIN edges USING (model_id, tree, child) GROUP BY model_id, tree, node, i),
    followed AS MATERIALIZED (
        SELECT id, model_id, tree, node, bit_or(if(x > above AND x <= up_to, flag, 0)) AS pattern
        FROM conditions JOIN vals USING (model_id, i) GROUP BY id, model_id, tree, node),
    worths AS (
        SELECT model_id, tree, node, known, product(if(known & flag > 0, 1, share)) * any_value(leaf) AS worth
        FROM (SELECT *, unnest(range(1 << k)) AS known FROM conditions) JOIN leaves USING (model_id, tree, node)
        GROUP BY model_id, tree, node, known),
    credits AS (
        SELECT model_id, tree, node, pattern, i,
            sum(if(known & flag > 0, worth, -worth) * gamma(bit_count(known & ~flag) + 1)
                * gamma(k - bit_count(known & ~flag)) / gamma(k + 1)) AS credit
        FROM (SELECT DISTINCT model_id, tree, node, pattern FROM followed)
        JOIN worths USING (model_id, tree, node) JOIN conditions USING (model_id, tree, node)
        WHERE known & pattern = known GROUP BY model_id, tree, node, pattern, i),
    bases AS (
        SELECT model_id, model_name, if(model_name = 'forest', count(DISTINCT tree), 1) AS divisor,
            if(model_name = 'forest', 0, intercept) + sum(leaves.leaf * leaves.cover / roots.cover) / divisor
                AS base_value
        FROM leaves JOIN (SELECT * FROM nodes WHERE node = 0) roots USING (model_id, tree)
        JOIN model_registry USING (model_id) GROUP BY model_id, model_name, intercept),
    totals AS (
        SELECT id, model_id, i, sum(credit) AS total
        FROM followed JOIN credits USING (model_id, tree, node, pattern) GROUP BY id, model_id, i),
    phis AS (
        SELECT id, model_name, feature, x AS value, coalesce(total, 0) / divisor AS phi, base_value
        FROM vals JOIN bases USING (model_id) LEFT JOIN totals USING (id, model_id, i))"""


GAIN_IMPORTANCES = """
    WITH splits AS (
        SELECT *, sum(gain) OVER (PARTITION BY model_id, tree) AS tree_gain
        FROM (SELECT model_id, unnest(nodes, max_depth := 2) FROM model_registry) WHERE feature IS NOT NULL),
    measured AS (
        SELECT model_id, model_name, feature,
            coalesce(CASE model_name
                WHEN 'boost_leaf' THEN sum(gain) WHEN 'boost_weighted' THEN avg(gain)
                ELSE sum(gain / tree_gain) FILTER (tree_gain > 0) / any_value(trees) END, 0) AS importance
        FROM (SELECT model_id, model_name, unnest(inputs).feature AS feature FROM model_registry)
        LEFT JOIN splits USING (model_id, feature)
        LEFT JOIN (SELECT model_id, count(DISTINCT tree) AS trees FROM splits WHERE tree_gain > 0 GROUP BY 1)
            USING (model_id)
        WHERE model_name IN ('forest', 'boost_leaf', 'boost_weighted') GROUP BY model_id, model_name, feature)
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY round(importance, 9) DESC, feature)::INT AS position
    FROM measured"""

_ALL_APPLICATIONS = """(
    SELECT * REPLACE ({'is_new': true, 'id': sk_id_curr} AS sk_id_curr) FROM application_test
    UNION ALL BY NAME SELECT * REPLACE ({'is_new': false, 'id': sk_id_curr} AS sk_id_curr) FROM application_train)"""

LINEAR_ATTRIBUTIONS = f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql(_ALL_APPLICATIONS, latest("logistic")))},
    means AS (SELECT i, avg(x) AS mean FROM vals WHERE NOT id.is_new GROUP BY i)
    SELECT id.id AS sk_id_curr, feature, x AS value, weight * (x - mean) AS phi,
        intercept + sum(weight * mean) OVER (PARTITION BY id) AS base_value
    FROM vals JOIN means USING (i) JOIN model_registry USING (model_id) WHERE id.is_new"""

WATERFALL_STEPS = f"""
    WITH RECURSIVE {scoring_ctes(cross_join_models_sql("application_test", latest("logistic")))}
    SELECT id AS sk_id_curr, row_number() OVER steps::INT AS step, feature, x AS value, phi,
        intercept + sum(weight * background_mean) OVER (PARTITION BY id) + sum(phi) OVER steps - phi AS start_value,
        start_value + phi AS end_value
    FROM (SELECT *, weight * (x - background_mean) AS phi FROM vals) JOIN model_registry USING (model_id)
    WINDOW steps AS ({_ATTRIBUTION_RANK_WINDOW})"""

TREE_ATTRIBUTIONS = f"""
    {_tree_shap_ctes("application_test", "forest", "boost_leaf", "boost_weighted")}
    SELECT id AS sk_id_curr, model_name, feature, value, phi, base_value FROM phis"""

TOP_ATTRIBUTIONS = f"""
    {_tree_shap_ctes("application_test", "boost_weighted")}
    SELECT id AS sk_id_curr, row_number() OVER ({_ATTRIBUTION_RANK_WINDOW})::INT AS position, feature, value, phi, base_value
    FROM phis QUALIFY position <= 10"""

MEAN_ABSOLUTE_ATTRIBUTIONS = f"""
    {_tree_shap_ctes("application_train", "boost_leaf")}
    SELECT feature, avg(abs(phi)) AS importance,
        row_number() OVER (ORDER BY round(avg(abs(phi)), 9) DESC, feature)::INT AS position
    FROM phis GROUP BY feature"""

QUARTILE_BINS = f"""
    WITH cells AS (
        UNPIVOT (SELECT * EXCLUDE (sk_id_curr, target) FROM ({PREPARED_APPLICATIONS}))
        ON COLUMNS(*) INTO NAME feature VALUE x),
    ordered AS (SELECT feature, list(x ORDER BY x) AS xs, count(*) AS n FROM cells GROUP BY feature),
    quartiles AS (
        SELECT feature, n, xs[1] AS least_x, xs[-1] AS greatest_x,
            list_sort(list_distinct([
                xs[q // 4 + 1] + (xs[(q + 3) // 4 + 1] - xs[q // 4 + 1]) * (q % 4 / 4)
                FOR q IN [n - 1, 2 * (n - 1), 3 * (n - 1)]])) AS edges
        FROM ordered),
    binned AS (
        SELECT *, len([edge FOR edge IN edges IF edge < x])::INT AS bin FROM cells JOIN quartiles USING (feature))
    SELECT feature, bin, if(bin = 0, least_x, edges[bin]) AS lower_bound,
        coalesce(edges[bin + 1], greatest_x) AS upper_bound, count(*) AS row_count, count(*) / any_value(n) AS share,
        avg(x) AS mean, stddev_pop(x) AS std
    FROM binned GROUP BY ALL"""
