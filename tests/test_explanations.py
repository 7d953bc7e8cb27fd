import csv
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from riskloom.conventions import MODEL_FAMILIES
from riskloom.models.lookup import find_model
from riskloom.models.model import Model
from riskloom.models.predictors import DenseNetwork, Tree
from riskloom.models.scoring import predict_routed, with_inputs
from riskloom.plans import explanation, explanation_sql
from riskloom.plans.common_sql import SERVED_REQUESTS
from riskloom.plans.serving import load_router
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    physical_plan,
    records,
    run_sql,
    stored,
    write_with_source_schema,
)


def brute_force_shapley(value_fn, num_features: int) -> np.ndarray:
    coalition_values = {
        coalition: value_fn(coalition)
        for size in range(num_features + 1)
        for coalition in combinations(range(num_features), size)
    }
    phis = np.zeros(num_features)
    for coalition, value in coalition_values.items():
        for feature in set(range(num_features)) - set(coalition):
            contribution = (
                coalition_values[tuple(sorted((*coalition, feature)))] - value
            )
            phis[feature] += contribution / (
                num_features * math.comb(num_features - 1, len(coalition))
            )
    return phis


def tree_expected_value(
    tree: Tree, instance: np.ndarray, coalition: tuple, node: int = 0
) -> float:
    feature = tree.feature[node]
    children = tree.children[node]
    if feature < 0:
        return tree.leaf[node]
    if feature in coalition:
        return tree_expected_value(
            tree, instance, coalition, children[int(instance[feature] > tree.cut[node])]
        )
    return (
        sum(
            tree.cover[child] * tree_expected_value(tree, instance, coalition, child)
            for child in children
        )
        / tree.cover[node]
    )


def random_tree(rng: np.random.Generator, num_splits: int, num_features: int) -> Tree:
    num_nodes = 2 * num_splits + 1
    feature = np.full(num_nodes, -1)
    children = np.repeat(np.arange(num_nodes), 2).reshape(-1, 2)
    cover = np.full(num_nodes, 1000.0)
    for left in range(1, num_nodes, 2):
        node = rng.choice(np.flatnonzero(feature[:left] < 0))
        feature[node], children[node] = rng.integers(num_features), (left, left + 1)
        cover[left : left + 2] = cover[node] * rng.dirichlet([1, 1])
    thresholds = rng.integers(0, 4, num_nodes).astype(float)
    leaf_values = rng.normal(size=num_nodes)
    return Tree(
        feature, thresholds, children, leaf_values, cover, gain=np.zeros(num_nodes)
    )


def load_model_and_inputs(
    spark, folder: str, family: str, table: str
) -> tuple[Model, dict[int, np.ndarray]]:
    model = find_model(read_table(spark, folder, "model_registry"), family)
    rows = records(with_inputs(read_table(spark, folder, table), model, ["sk_id_curr"]))
    return model, {row["sk_id_curr"]: np.array(row["inputs"]) for row in rows}


def group_rows_by(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def random_network(rng: np.random.Generator) -> DenseNetwork:
    shapes = (16, 12), (1, 16)
    layers = tuple(
        (rng.normal(0, 0.3, shape), rng.normal(0, 0.3, shape[0])) for shape in shapes
    )
    return DenseNetwork(np.ones(12), np.full(12, 1.5), layers, "relu", input_limit=2.0)


def test_mlp_attributions_match_brute_force_shapley(spark, awkward_dir):
    model, instances = load_model_and_inputs(
        spark, awkward_dir, "mlp", "application_test"
    )
    actual = group_rows_by(
        records(explanation.shap_permutation(spark, awkward_dir)), "sk_id_curr"
    )
    assert actual.keys() == instances.keys()
    for rows in actual.values():
        assert rows[0]["base_value"] + sum(row["phi"] for row in rows) == pytest.approx(
            rows[0]["score"], abs=1e-9
        )
    for key in sorted(instances)[:4]:

        def value_fn(coalition, instance=instances[key]):
            return model.predictor.score(
                np.where(
                    np.isin(range(len(instance)), coalition), instance, model.background
                )
            ).mean()

        expected = dict(
            zip(model.features, brute_force_shapley(value_fn, len(model.features)))
        )
        assert {row["feature"]: row["phi"] for row in actual[key]} == pytest.approx(
            expected, abs=1e-9
        )


def test_model_comparison_reports_mean_absolute_attribution_per_family(
    spark, small_dir
):
    by_family = group_rows_by(
        run_sql(small_dir, explanation_sql.TREE_ATTRIBUTIONS), "model_name"
    )
    by_family["logistic"] = run_sql(small_dir, explanation_sql.WATERFALL_STEPS)
    by_family["mlp"] = records(explanation.shap_permutation(spark, small_dir))
    comparison = records(explanation.shap_compare_models(spark, small_dir))
    assert {row["feature"] for row in comparison} == {
        row["feature"] for rows in by_family.values() for row in rows
    }
    for family in MODEL_FAMILIES:
        by_feature = group_rows_by(by_family[family], "feature")
        for row in comparison:
            assert row[family] == pytest.approx(
                np.mean(
                    [abs(entry["phi"]) for entry in by_feature[row["feature"]]] or 0
                )
            )


def test_deployment_top_features_use_deployed_model_and_deduplicated_requests(
    spark, awkward_dir, tmp_path
):
    actual = group_rows_by(
        records(explanation.shap_by_deployment(spark, awkward_dir)), "deployment"
    )
    assert actual.keys() == {
        row["deployment"] for row in run_sql(awkward_dir, f"FROM {SERVED_REQUESTS}")
    }

    requests = run_sql(
        awkward_dir, f"FROM {SERVED_REQUESTS} WHERE deployment = 'cash_prod'"
    )
    write_with_source_schema(
        awkward_dir,
        tmp_path,
        "application_train",
        (row | {"sk_id_curr": row["request_id"]} for row in requests),
    )
    write_with_source_schema(
        awkward_dir,
        tmp_path,
        "model_registry",
        stored(f"{awkward_dir}/model_registry.parquet"),
    )
    expected = [
        row
        for row in run_sql(tmp_path, explanation_sql.MEAN_ABSOLUTE_ATTRIBUTIONS)
        if row["position"] <= 10
    ]
    assert {row["row_count"] for row in actual["cash_prod"]} == {len(requests)}
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual["cash_prod"]],
        expected,
    )


def test_each_served_request_is_explained_once_with_its_routed_model(
    spark, awkward_dir, tmp_path
):
    rows = records(explanation.explain_served_requests(spark, awkward_dir, tmp_path))
    by_request = group_rows_by(rows, "request_id")
    router = load_router(spark, awkward_dir)
    assert by_request.keys() == {
        row["request_id"] for row in run_sql(awkward_dir, f"FROM {SERVED_REQUESTS}")
    }
    assert len(stored(tmp_path / "attributions")) == len(rows)
    assert {model.family for model in router.models} == set(MODEL_FAMILIES)

    served_df = router.served(read_table(spark, awkward_dir, "scoring_requests"))
    for model in router.models:
        in_probability_space = model.family in ("forest", "mlp")
        requests_df = with_inputs(
            served_df.filter(served_df.model_id == model.model_id),
            model,
            ["request_id", "deployment"],
        )
        for request in records(requests_df):
            attributions, instance = by_request[request["request_id"]], np.array(
                [request["inputs"]]
            )
            assert sorted(
                (row["feature"], row["value"]) for row in attributions
            ) == sorted(zip(model.features, instance[0]))
            assert {(row["deployment"], row["model_id"]) for row in attributions} == {
                (request["deployment"], model.model_id)
            }
            total = attributions[0]["base_value"] + sum(
                row["phi"] for row in attributions
            )
            scores = attributions[0]["score"], (
                total if in_probability_space else (1 + math.tanh(total / 2)) / 2
            )
            assert scores == pytest.approx(
                [model.predictor.score(instance)[0]] * 2, abs=1e-8
            )


def test_no_served_requests_overwrites_attributions_with_empty_output(
    spark, small_dir, tmp_path
):
    for name in ("scoring_requests", "model_registry"):
        write_with_source_schema(
            small_dir, tmp_path, name, stored(f"{small_dir}/{name}.parquet")
        )
    write_with_source_schema(small_dir, tmp_path, "deployments", [])
    spark.range(3).write.parquet(f"{tmp_path}/out/attributions")
    result_df = explanation.explain_served_requests(spark, tmp_path, tmp_path / "out")
    assert (
        len(result_df.columns) == 8
        and records(result_df) == stored(tmp_path / "out" / "attributions") == []
    )


def test_sampled_importance_approximates_full_table_importance(spark, medium_dir):
    exact_by_feature = group_rows_by(
        records(explanation.shap_global_importance(spark, medium_dir, family="forest")),
        "feature",
    )
    estimates = records(explanation.shap_global_sampled(spark, medium_dir))
    assert len(estimates) == len(exact_by_feature)
    for row in estimates:
        exact = exact_by_feature[row["feature"]][0]["importance"]
        assert (
            row["sample_rows"] == 1000
            and abs(row["importance"] - exact) <= 0.15 * exact + 0.001
        )


def test_attributions_are_computed_once_and_ranked_without_a_window(spark, small_dir):
    plan = physical_plan(explanation.shap_local(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Window" not in plan


@pytest.mark.parametrize(
    "job", [explanation.shap_tree, explanation.shap_compare_models]
)
def test_multiple_models_are_explained_in_a_single_scan(spark, small_dir, job):
    assert physical_plan(job(spark, small_dir)).count("FileScan") == 1


def test_logistic_routes_are_scored_without_python_udfs(spark, small_dir):
    router = load_router(spark, small_dir)
    requests_df = router.served(read_table(spark, small_dir, "scoring_requests"))
    models = [model for model in router.models if model.family == "logistic"]
    assert models and "Python" not in physical_plan(
        predict_routed(requests_df, models, ["request_id"])
    )


def test_feature_importance_is_written_in_rank_order_per_model(
    spark, small_dir, tmp_path
):
    ranked = records(explanation.model_importance(spark, small_dir, tmp_path))
    for model_id, rows in group_rows_by(ranked, "model_id").items():
        [file] = (tmp_path / "feature_importance" / f"model_id={model_id}").glob(
            "*.csv"
        )
        written = [
            row["feature"] for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert written == [
            row["feature"] for row in sorted(rows, key=lambda row: row["position"])
        ]


def rejection_sample_neighbours(
    values: np.ndarray, edges: np.ndarray, size: int, rng
) -> tuple[np.ndarray, ...]:
    """Sample one feature's bins by training frequency, then rejection-sample values from a normal fitted to each bin."""
    training_bins = np.sum(values[:, None] > edges, axis=1)
    bins = rng.choice(training_bins, size)
    samples = np.empty(size)
    bounds = [values.min(), *edges, values.max()]
    for bin_index in np.unique(bins):
        bin_values = values[training_bins == bin_index]
        offsets = bin_values - bin_values[0]
        candidates = bin_values[0] + rng.normal(offsets.mean(), offsets.std(), 4 * size)
        accepted = candidates[
            (bounds[bin_index] <= candidates) & (candidates <= bounds[bin_index + 1])
        ]
        samples[bins == bin_index] = accepted[: np.sum(bins == bin_index)]
    return bins, samples


def test_lime_weights_approximate_large_sample_reference(spark, small_dir):
    model, train_inputs = load_model_and_inputs(
        spark, small_dir, "logistic", "application_train"
    )
    _, instances = load_model_and_inputs(
        spark, small_dir, "logistic", "application_test"
    )
    columns = np.array(list(train_inputs.values())).T
    rng = np.random.default_rng(7)
    edges = [np.unique(np.quantile(values, [0.25, 0.5, 0.75])) for values in columns]
    neighbours = [
        rejection_sample_neighbours(values, bin_edges, 40_000, rng)
        for values, bin_edges in zip(columns, edges)
    ]
    bins, values = (np.array(part).T for part in zip(*neighbours))
    scores, errors = model.predictor.score(values), []

    for key, rules in group_rows_by(
        records(explanation.lime_local(spark, small_dir)), "sk_id_curr"
    ).items():
        rules.sort(key=lambda rule: rule["position"])
        weights = [rule["weight"] for rule in rules]
        feature_indices = [model.features.index(rule["feature"]) for rule in rules]
        assert len(set(feature_indices)) == 10 and weights == sorted(
            weights, key=abs, reverse=True
        )
        instance_bins = np.array(
            [
                np.sum(value > bin_edges)
                for value, bin_edges in zip(instances[key], edges)
            ]
        )
        for rule, index in zip(rules, feature_indices):
            expected = [None, *edges[index], None][
                instance_bins[index] : instance_bins[index] + 2
            ]
            assert [rule["lower_edge"], rule["upper_edge"]] == pytest.approx(expected)

        kernel_weights = (
            np.exp(
                -np.sum(bins != instance_bins, axis=1) / (1.125 * len(instance_bins))
            )
            * 5000
            / len(bins)
        )
        design = np.column_stack(
            [(bins == instance_bins)[:, feature_indices], np.ones(len(bins))]
        )
        coefficients = np.linalg.solve(
            design.T * kernel_weights @ design + np.diag([1] * 10 + [0]),
            design.T * kernel_weights @ scores,
        )
        errors.extend(np.abs(coefficients[:10] - weights))
    assert len(errors) == 10 * len(instances) and np.quantile(errors, 0.99) < 0.03


def test_categorical_lime_reports_applicant_category_and_approximates_reference_weights(
    spark, awkward_dir
):
    model, train_inputs = load_model_and_inputs(
        spark, awkward_dir, "boost_leaf", "application_train"
    )
    _, instances = load_model_and_inputs(
        spark, awkward_dir, "boost_leaf", "application_test"
    )
    applications = {
        row["sk_id_curr"]: row
        for row in stored(f"{awkward_dir}/application_test.parquet")
    }
    columns = np.array(list(train_inputs.values())).T
    rng = np.random.default_rng(7)
    is_categorical = np.isin(model.features, list(model.levels))
    edges = [np.unique(np.quantile(values, [0.25, 0.5, 0.75])) for values in columns]
    neighbours = [
        (
            [rng.choice(values, 200_000)] * 2
            if categorical
            else rejection_sample_neighbours(values, bin_edges, 200_000, rng)
        )
        for values, bin_edges, categorical in zip(columns, edges, is_categorical)
    ]
    bins, values = (np.array(part).T for part in zip(*neighbours))
    scores = model.predictor.score(values).reshape(40, 5000, 1)
    within_tolerance = []
    has_category = set()

    for key, rules in group_rows_by(
        records(explanation.lime_categorical(spark, awkward_dir)), "sk_id_curr"
    ).items():
        rules.sort(key=lambda rule: (-abs(rule["weight"]), rule["feature"]))
        assert [rule["position"] for rule in rules] == list(range(1, 11))
        feature_indices = [model.features.index(rule["feature"]) for rule in rules]
        instance_bins = np.where(
            is_categorical,
            instances[key],
            [np.sum(x > bin_edges) for x, bin_edges in zip(instances[key], edges)],
        ).astype(int)
        for rule, index in zip(rules, feature_indices):
            if is_categorical[index]:
                category = (
                    "UNK"
                    if applications[key][rule["feature"]] is None
                    else applications[key][rule["feature"]]
                )
                expected = [
                    category if category in model.levels[rule["feature"]] else None,
                    None,
                    None,
                ]
                has_category.add(rule["category"] is not None)
            else:
                expected = [
                    None,
                    *[None, *edges[index], None][
                        instance_bins[index] : instance_bins[index] + 2
                    ],
                ]
            assert [
                rule["category"],
                rule["lower_edge"],
                rule["upper_edge"],
            ] == pytest.approx(expected)
            assert rule["value"] == instances[key][index]

        # Fit 40 samples of 5000 neighbours. Few neighbours share a rare category, so its weight has higher variance.
        kernel_weights = np.exp(
            -np.sum(bins != instance_bins, axis=1) / (1.125 * len(instance_bins))
        ).reshape(40, 1, 5000)
        design = np.column_stack(
            [(bins == instance_bins)[:, feature_indices], np.ones(len(bins))]
        ).reshape(40, 5000, 11)
        weighted_design = design.mT * kernel_weights
        coefficients = np.linalg.solve(
            weighted_design @ design + np.diag([1] * 10 + [0]), weighted_design @ scores
        )[:, :10, 0]
        errors = np.abs(coefficients.mean(axis=0) - [rule["weight"] for rule in rules])
        within_tolerance.extend(
            errors <= np.maximum(0.01, 4 * coefficients.std(axis=0))
        )
    assert (
        has_category == {True, False}
        and len(within_tolerance) == 10 * len(instances)
        and np.mean(within_tolerance) >= 0.99
    )


def test_only_selected_string_features_are_treated_as_categorical(spark, awkward_dir):
    model = find_model(read_table(spark, awkward_dir, "model_registry"), "boost_leaf")
    selected_feature = max(model.levels, key=lambda name: len(model.levels[name]))
    rules = group_rows_by(
        records(
            explanation.lime_categorical(
                spark, awkward_dir, categories=[selected_feature], top=99
            )
        ),
        "feature",
    )
    assert rules.keys() == set(model.features)
    for rule in rules.pop(selected_feature):
        expected = (
            [*model.levels[selected_feature], None][int(rule["value"])],
            None,
            None,
        )
        assert (rule["category"], rule["lower_edge"], rule["upper_edge"]) == expected
    other_rules = [rule for feature_rules in rules.values() for rule in feature_rules]
    assert all(
        rule["category"] is None and {rule["lower_edge"], rule["upper_edge"]} != {None}
        for rule in other_rules
    )
    with pytest.raises(ValueError, match="not ext_score_2"):
        explanation.lime_categorical(spark, awkward_dir, categories=["ext_score_2"])


def test_string_feature_rules_cover_a_single_code_only_with_text_as_categories(
    spark, small_dir
):
    model = find_model(read_table(spark, small_dir, "model_registry"), "logistic")

    def max_codes_per_rule(text_as_categories: bool) -> float:
        rules_df = explanation.lime_local(
            spark, small_dir, top=99, text_as_categories=text_as_categories
        )
        codes = {name: np.arange(len(levels)) for name, levels in model.levels.items()}
        bounded_rules = records(
            rules_df.filter(rules_df.feature.isin(*codes)).fillna(
                {"lower_edge": -1, "upper_edge": 999}
            )
        )
        return max(
            sum(
                r["lower_edge"] < code <= r["upper_edge"]
                for code in codes[r["feature"]]
            )
            for r in bounded_rules
        )

    assert max_codes_per_rule(True) == 1 < max_codes_per_rule(False)


def test_decision_record_combines_shap_and_lime_explanations(spark, small_dir):
    steps = group_rows_by(
        run_sql(small_dir, f"{explanation_sql.WATERFALL_STEPS} ORDER BY step"),
        "sk_id_curr",
    )
    rules = group_rows_by(
        records(explanation.lime_local(spark, small_dir).orderBy("position")),
        "sk_id_curr",
    )
    decisions = records(explanation.explain_decision(spark, small_dir))
    assert len(decisions) == len(steps)
    for row in decisions:
        applicant_steps, applicant_rules = (
            steps[row["sk_id_curr"]],
            rules[row["sk_id_curr"]],
        )
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-applicant_steps[-1]["end_value"]))
        )
        assert row["predicted_class"] == (row["score"] > 0.5)
        assert row["base_value"] == pytest.approx(applicant_steps[0]["start_value"])
        assert row["top_features"] == [step["feature"] for step in applicant_steps[:10]]
        assert row["top_phis"] == pytest.approx(
            [step["phi"] for step in applicant_steps[:10]]
        )
        assert row["surrogate_weights"] == pytest.approx(
            [rule["weight"] for rule in applicant_rules], abs=1e-6
        )
        assert all(
            rule["feature"] in text and "<" in text
            for rule, text in zip(applicant_rules, row["surrogate_rules"])
        )


def test_shap_and_lime_explanations_can_be_disabled(spark, small_dir):
    shap_only_df = explanation.explain_decision(
        spark, small_dir, "forest", use_rules=False
    )
    score_only_df = explanation.explain_decision(
        spark, small_dir, use_attributions=False, use_rules=False
    )
    assert shap_only_df.dtypes == score_only_df.dtypes
    assert all(column(shap_only_df, "top_phis")) and not any(
        column(shap_only_df, "surrogate_rules")
    )
    assert all(column(score_only_df, "score")) and not any(
        column(score_only_df, "top_phis")
    )
