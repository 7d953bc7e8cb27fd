"""The model class and its serialization to a registry row, using one schema for all model families."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from riskloom.conventions import MODEL_FAMILIES, TREE_FAMILIES
from riskloom.models.external import EXTERNAL_SCHEMA, ExternalPredictor
from riskloom.models.predictors import (
    TreeEnsemble,
    LinearPredictor,
    DenseNetwork,
    Predictor,
    Tree,
)

# Registry columns that define a model's scores and predictions. The last three may be missing from a table.
DEFINITION_SCHEMA = (
    "inputs array<struct<feature: string, levels: array<string>, weight: double, center: double, spread: double>>, "
    "intercept double, "
    "nodes array<struct<tree: int, node: int, feature: string, cut: double, low: int, high: int, "
    "leaf: double, cover: double, gain: double>>, "
    "activation string, "
    "layers array<struct<weights: array<array<double>>, bias: array<double>>>, "
    "background array<array<double>>, threshold double, input_schema string, input_limit double, "
    f"external {EXTERNAL_SCHEMA}"
)


@dataclass(frozen=True, eq=False)
class Model:
    """A predictor with the metadata needed to score raw applications and explain its predictions.

    ``levels`` holds the encoding of the categorical features. ``background`` holds the input values of a small,
    representative sample of applications. The last three fields are set once the model is registered.
    """

    family: str
    features: tuple[str, ...]
    levels: Mapping[str, Sequence[str | None]]
    predictor: Predictor | ExternalPredictor
    background: np.ndarray
    threshold: float = 0.5
    input_schema: str | None = None
    model_id: int | None = None
    name: str | None = None
    version: str | None = None

    @classmethod
    def from_record(cls, record: Mapping) -> Self:
        """Deserialize a model from a registry row. A missing ``family`` falls back to ``model_name``."""
        family = record.get("family") or record["model_name"]
        features = tuple(entry["feature"] for entry in record["inputs"])
        return cls(
            family=family,
            features=features,
            levels={
                entry["feature"]: tuple(entry["levels"])
                for entry in record["inputs"]
                if entry["levels"]
            },
            predictor=_deserialize_predictor(family, features, record),
            background=np.array(record["background"], dtype=float).reshape(
                -1, len(features)
            ),
            threshold=record["threshold"],
            input_schema=record.get("input_schema"),
            model_id=record["model_id"],
            name=record["model_name"],
            version=record["model_version"],
        )

    def definition(self) -> dict:
        """Serialize the model to a ``DEFINITION_SCHEMA`` row. For external models, the caller must set ``external``."""
        predictor = self.predictor
        record = {"intercept": 0.0, "nodes": [], "activation": "none", "layers": []}
        input_params = {}
        if isinstance(predictor, LinearPredictor):
            input_params = {"weight": predictor.weights}
            record["intercept"] = predictor.intercept
        elif isinstance(predictor, TreeEnsemble):
            record["intercept"] = predictor.intercept
            for tree_index, tree in enumerate(predictor.trees):
                record["nodes"] += _serialize_tree(tree_index, tree, self.features)
        elif isinstance(predictor, DenseNetwork):
            input_params = {"center": predictor.center, "spread": predictor.spread}
            record["activation"], record["input_limit"] = (
                predictor.activation,
                predictor.input_limit,
            )
            record["layers"] = [
                {"weights": w.tolist(), "bias": b.tolist()} for w, b in predictor.layers
            ]
        record["inputs"] = [
            {"feature": name, "levels": list(self.levels.get(name, ()))}
            | {k: v[i] for k, v in input_params.items()}
            for i, name in enumerate(self.features)
        ]
        record["background"] = self.background.tolist()
        return record | {"threshold": self.threshold, "input_schema": self.input_schema}


def _deserialize_predictor(
    family: str, features: Sequence[str], record: Mapping
) -> Predictor | ExternalPredictor:
    def get_input_field(field: str) -> np.ndarray:
        return np.array([entry[field] for entry in record["inputs"]], dtype=float)

    if record.get("external"):
        return ExternalPredictor.load(record["external"])
    if family == "logistic":
        return LinearPredictor(get_input_field("weight"), record["intercept"])
    if family == "mlp":
        layers = tuple(
            (np.array(layer["weights"]), np.array(layer["bias"]))
            for layer in record["layers"]
        )
        input_limit = record.get("input_limit")
        return DenseNetwork(
            get_input_field("center"),
            get_input_field("spread"),
            layers,
            record["activation"],
            input_limit,
        )
    if family in TREE_FAMILIES:
        nodes_by_tree = defaultdict(list)
        for node in sorted(
            record["nodes"], key=lambda node: (node["tree"], node["node"])
        ):
            nodes_by_tree[node["tree"]].append(node)
        trees = tuple(
            _deserialize_tree(tree_nodes, features)
            for tree_nodes in nodes_by_tree.values()
        )
        return (
            TreeEnsemble(trees, averaged=True)
            if family == "forest"
            else TreeEnsemble(trees, record["intercept"])
        )
    raise ValueError(f"unknown model family {family!r}; use one of {MODEL_FAMILIES}")


def _deserialize_tree(nodes: Sequence[Mapping], features: Sequence[str]) -> Tree:
    node_indices = {node["node"]: index for index, node in enumerate(nodes)}
    feature_indices = {None: -1} | {name: index for index, name in enumerate(features)}
    child_ids = [
        (n["node"], n["node"]) if n["feature"] is None else (n["low"], n["high"])
        for n in nodes
    ]
    numeric_fields = {
        name: np.array([node[name] or 0.0 for node in nodes])
        for name in ("cut", "leaf", "cover", "gain")
    }
    return Tree(
        feature=np.array([feature_indices[node["feature"]] for node in nodes]),
        children=np.array(
            [(node_indices[left], node_indices[right]) for left, right in child_ids]
        ),
        **numeric_fields,
    )


def _serialize_tree(tree_index: int, tree: Tree, features: Sequence[str]) -> list[dict]:
    nodes = []
    for node, (feature, (left, right)) in enumerate(
        zip(tree.feature.tolist(), tree.children.tolist())
    ):
        entry = {"tree": tree_index, "node": node, "cover": tree.cover[node]}
        if feature < 0:
            entry |= {
                "feature": None,
                "cut": None,
                "low": None,
                "high": None,
                "gain": None,
                "leaf": tree.leaf[node],
            }
        else:
            entry |= {
                "feature": features[feature],
                "cut": tree.cut[node],
                "low": left,
                "high": right,
            }
            entry |= {"gain": tree.gain[node], "leaf": None}
        nodes.append(entry)
    return nodes
