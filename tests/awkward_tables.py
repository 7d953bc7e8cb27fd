"""Edge cases to add to the input tables. All of these rows are synthetic test data, including the corrupted text."""

from datetime import datetime, timedelta
from pathlib import Path

from riskloom.sources.tables import FORM_COLUMNS
from tests.support import stored, write_with_source_schema

NAN = float("nan")
NOON = datetime(2025, 3, 30, 12)

# Values that differ only in case, padding or Unicode form, that sort differently in UTF-16, or that need escaping.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "UNK",
    "unk",
    "OTHER",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "a.b`c",
    "'\\\"",
    "${x}",
]


def write_edge_case_tables(source: Path, folder: Path) -> None:
    transforms = {
        "application_train": lambda rows: rows
        + _edge_case_applications(rows, EDGE_CASE_STRINGS),
        "application_test": lambda rows: rows
        + _edge_case_applications(rows, [*EDGE_CASE_STRINGS[::2], "never seen"]),
        "previous_application": _edge_case_previous_applications,
        "csv_lines": _edge_case_lines,
        "holdout_scores": _edge_case_scores,
        "experiment_runs": _edge_case_runs,
        "scoring_requests": _edge_case_requests,
        "call_log": _edge_case_calls,
        "model_registry": _edge_case_models,
        "deployments": _deployments,
        "registry_actions": _edge_case_actions,
    }
    for name, transform in transforms.items():
        write_with_source_schema(
            source,
            folder,
            name,
            reversed(transform(stored(source / f"{name}.parquet"))),
        )


def _edge_case_applications(rows: list[dict], texts: list[str]) -> list[dict]:
    double_columns = [
        name for name, data_type in FORM_COLUMNS.items() if data_type == "double"
    ]
    overrides = [
        dict.fromkeys(FORM_COLUMNS),
        dict.fromkeys(double_columns, NAN),
        dict.fromkeys(double_columns, -0.0),
        {
            "amt_income_total": 0.0,
            "amt_credit": 0.0,
            "days_birth": -10949,
            "days_employed": -36864,
        },
        {
            "amt_income_total": 1e9,
            "days_birth": -10950,
            "days_employed": -36865,
            "days_registration": 364.9,
        },
        *({"housing_type": text, "employer_name": text} for text in texts * 3),
        *({"employer_name": "OTHER", "organization_type": "OTHER"} for _ in range(20)),
    ]
    ids = [2**63 - 1, -(2**63), *range(len(overrides) - 2)]
    return [
        rows[n % len(rows)] | override | {"sk_id_curr": key}
        for n, (key, override) in enumerate(zip(ids, overrides))
    ]


def _edge_case_previous_applications(rows: list[dict]) -> list[dict]:
    null_row = dict.fromkeys(rows[0]) | {"sk_id_prev": -1}
    return [
        *rows,
        null_row,
        null_row,
        rows[0] | {"sk_id_prev": -2, "amt_credit": 0.0, "amt_annuity": NAN},
        *[rows[1]] * 200,
    ]


def _edge_case_lines(rows: list[dict]) -> list[dict]:
    headers = {row["table_name"]: row["line"] for row in rows if row["line_no"] == 0}
    empty_fields = "," * 11
    files = [
        ("credit_card_balance", ["ONLY,A HEADER"]),
        (
            "Bureau",
            [
                '"a,b","c""d",e.f,g',
                "1,+2,.5,9223372036854775807",
                '"3",-0,5.,9223372036854775808',
            ],
        ),
        (
            "bureau",
            [
                headers["bureau"],
                headers["bureau"],
                " ",
                "",
                ",,,,,,",
                '"",""""',
                "#1,Infinity,1d",
            ],
        ),
        (
            "application_train",
            [
                headers["application_train"],
                headers["application_train"],
                "1,0",
                "1,0",
                '"2","1","a, ""b""", NA,"NA",XNA',
                "3,2",
                "4,+1",
                "5, 1",
                "6.0,1",
                "NULL,0",
                "99999999999999999999,0",
                f"7,1{empty_fields},+12,-0,1E2",
                f"8,1{empty_fields},12.0",
                f"9,1{empty_fields},1,1,\u0661",
                f"10,1{empty_fields},1,1,0x1p3",
                f"11,1{empty_fields},1,1, 5",
                "12,0" + "," * 30,
                "13,0" + "," * 31,
            ],
        ),
    ]
    return rows + [
        {
            "file_id": -1 - file_index,
            "table_name": name,
            "line_no": line_no,
            "line": line,
        }
        for file_index, (name, lines) in enumerate(files)
        for line_no, line in enumerate(lines)
    ]


def _edge_case_scores(rows: list[dict]) -> list[dict]:
    mixed_cases = [
        (0, 0.1),
        (0, 0.2),
        (1, 0.3),
        (0, 0.3),
        (0, 0.5),
        (1, 0.7),
        (0, 0.8),
        (1, 0.9),
    ]
    groups = {
        (1, "logistic", 0): [(0, 0.0), (1, -0.0), (0, 1.0), (1, 1.0), (1, 0.5)],
        (1, "logistic", 1): [
            (None, 0.5),
            (2, 0.5),
            (1, None),
            (1, NAN),
            (1, 1.5),
            (0, -0.1),
            (0, 0.4),
        ],
        (2, "forest", 0): [(0, 0.2), (0, 0.6)],
        (2, "mlp", 5): [(1, 0.2), (1, 1.0)],
        (3, "mlp", 0): [(None, NAN)],
        (4, "boost_leaf", 0): [(int(n % 7 == 0), 0.25) for n in range(3000)],
        (4, "boost_weighted", 0): [
            (int(n % 9 == 0 or n > 2700), 0.25 + n * 1e-12) for n in range(3000)
        ],
        **{
            (5, family, fold): mixed_cases
            for family in ("mlp", "forest")
            for fold in (0, 1)
        },
        **{
            (6, "logistic", fold): [
                (label, score ** (fold + 3)) for label, score in mixed_cases
            ]
            for fold in range(-2, 10)
        },
    }
    return rows + [
        {
            "experiment_id": e,
            "model_name": family,
            "fold": fold,
            "label": label,
            "score": score,
            "scored_at": NOON,
        }
        for (e, family, fold), cases in groups.items()
        for label, score in cases
    ]


def _edge_case_runs(rows: list[dict]) -> list[dict]:
    rates = [" 1e-2 ", ".1", "0.1d", "NaN", "-Infinity", "\t0.01", "None", None, "0.11"]
    runs = [
        ("training", "mlp", None, [("auc", 0.9)]),
        ("training", "mlp", None, [("auc", 0.8), ("auc", NAN), ("pr_auc", 0.1)]),
        ("training", "forest", [], [("auc", None), (None, 1.0), ("auc", 0.7)]),
        ("training", "Forest", [], [("auc", 0.7)]),
        ("training", "logistic", [], None),
        ("trial", "mlp", None, [("cv_auc", 0.8)]),
        ("trial", "mlp", [("a", "1")], [("cv_auc", 0.8)]),
        (
            "trial",
            "forest",
            [("b", "1"), ("a=", "2"), (None, "3"), ("a", "4"), ("b", None)],
            [("cv_auc", 0.0)],
        ),
        *(
            (
                None,
                None,
                [("learning_rate", "0.05"), ("learning_rate", rate)],
                [("cv_auc", 0.76)],
            )
            for rate in rates
        ),
    ]
    extra_rows = [
        {
            "run_id": f"r{n:02}",
            "experiment_id": 1,
            "status": "FINISHED",
            "start_time": NOON,
        }
        | {
            "run_kind": kind,
            "model_name": model,
            "params": _to_name_value_entries(params),
            "metrics": _to_name_value_entries(metrics),
        }
        for n, (kind, model, params, metrics) in enumerate(runs)
    ]
    return rows + extra_rows * 2


def _to_name_value_entries(pairs: list[tuple] | None) -> list[dict] | None:
    return pairs and [{"name": name, "value": value} for name, value in pairs]


def _edge_case_requests(rows: list[dict]) -> list[dict]:
    overrides = [
        {
            "call_id": -1,
            "deployment": "card_prod",
            "metadata": None,
            "target": 1,
            **dict.fromkeys(FORM_COLUMNS),
        },
        {
            "call_id": -1,
            "deployment": "card_prod",
            "target": 0,
            "received_at": NOON + timedelta(days=400),
        },
        {
            "call_id": -1,
            "deployment": "cash_prod",
            "metadata": "",
            "target": 2,
            "sk_id_curr": None,
        },
        {
            "call_id": -2,
            "deployment": "web_prod",
            "called_at": NOON - timedelta(days=900),
        },
        {
            "call_id": -1150,
            "deployment": "web_prod",
            "called_at": NOON + timedelta(days=900),
        },
        *(
            {"deployment": name}
            for name in (
                "",
                None,
                "web_prod ",
                "re\u0301gion_sud",
                "shouting",
                "orphan",
            )
        ),
    ]
    extra_rows = [
        row | override | {"request_id": n - 100}
        for n, (row, override) in enumerate(zip(rows, overrides))
    ]
    return [*rows, *extra_rows, *[extra_rows[0]] * 130]


def _edge_case_calls(rows: list[dict]) -> list[dict]:
    shapes = [None, [], [3], [4, 37], [5, 37, 2]]
    extra_rows = [
        {
            "call_id": -n,
            "deployment": "web_prod",
            "called_at": NOON - timedelta(hours=n // 7),
        }
        | {
            "received_at": NOON + timedelta(days=n % 300),
            "true_labels": [None, [], [1, 0, 2]][n % 3],
        }
        | {
            "input_shape": shapes[n % 5],
            "input_length": [None, n][n % 2],
            "prediction_shape": shapes[n % 4],
        }
        for n in range(1, 1200)
    ]
    minimal_row = {
        "call_id": -5000,
        "deployment": "",
        "called_at": NOON,
        "received_at": NOON,
    }
    return [*rows, *extra_rows, *extra_rows[::3], *[extra_rows[0]] * 1100, minimal_row]


def _edge_case_models(rows: list[dict]) -> list[dict]:
    for model in rows:
        if model["nodes"]:
            last_tree = max(node["tree"] for node in model["nodes"])
            model["nodes"] = [
                {"tree": last_tree + 1, "node": 0, "leaf": 0.25, "cover": 10.0},
                *reversed(model["nodes"]),
            ]
        if model["model_name"] == "logistic":
            model["registered_at"] = NOON
    return rows


def _deployments(rows: list[dict]) -> list[dict]:
    uppercase_status = {
        "deployment": "shouting",
        "status": "ACTIVE",
        "model_version": "none",
    }
    unregistered_model = {
        "deployment": "orphan",
        "status": "active",
        "model_name": "svm",
        "model_version": "latest",
    }
    return [*rows, rows[0] | uppercase_status, rows[0] | unregistered_model]


def _edge_case_actions(rows: list[dict]) -> list[dict]:
    old_timestamp = NOON - timedelta(days=9000)
    actions = [
        {
            "action_type": "deploy",
            "model_name": "mlp",
            "deployment": "shouting",
            "acted_at": old_timestamp,
        },
        {
            "action_type": "deploy",
            "model_name": "svm",
            "deployment": "orphan",
            "acted_at": NOON,
        },
        {"action_type": "deploy", "acted_at": NOON},
        {
            "action_type": "promote",
            "model_name": "mlp",
            "model_version": "latest",
            "acted_at": NOON,
        },
        {
            "action_type": "Deploy",
            "model_name": "mlp",
            "deployment": "ignored",
            "acted_at": NOON,
        },
    ]
    return rows * 2 + [
        action | {"action_id": -1 - n} for n, action in enumerate(actions)
    ]
