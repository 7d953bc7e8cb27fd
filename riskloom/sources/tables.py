"""Input table reader and streaming schemas. Each table is one Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import DERIVED_FEATURES
from riskloom.session import apply_sql_defaults
from riskloom.sources import files

# Application form columns and their types, in schema order.
FORM_COLUMNS = {
    "contract_type": "string",
    "income_type": "string",
    "education": "string",
    "family_status": "string",
    "housing_type": "string",
    "occupation": "string",
    "owns_car": "string",
    "sales_channel": "string",
    "region_code": "string",
    "organization_type": "string",
    "employer_name": "string",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "days_registration": "double",
    "days_id_publish": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "ext_score_1": "double",
    "ext_score_2": "double",
    "ext_score_3": "double",
    "cnt_children": "bigint",
    "cnt_household": "double",
    "region_rating": "bigint",
    "car_age": "double",
    "dwelling_area": "double",
    "bureau_enquiries": "double",
    "late_payments": "bigint",
    "flag_mobile": "bigint",
}
APPLICATION_COLUMNS = {"sk_id_curr": "bigint", "target": "int", **FORM_COLUMNS}
APPLICATION_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in APPLICATION_COLUMNS.items()
)
FEATURE_COUNT = len(FORM_COLUMNS) + len(DERIVED_FEATURES)

SCHEMAS = {
    "scoring_requests": (
        "request_id bigint, call_id bigint, deployment string, called_at timestamp_ntz, received_at timestamp_ntz, "
        f"metadata string, {APPLICATION_SCHEMA}"
    ),
    "call_log": (
        "call_id bigint, deployment string, called_at timestamp_ntz, received_at timestamp_ntz, metadata string, "
        "true_labels array<int>, input_shape array<bigint>, input_length bigint, prediction_shape array<bigint>"
    ),
    "holdout_scores": (
        "experiment_id bigint, model_name string, fold int, label int, score double, scored_at timestamp_ntz"
    ),
    "experiment_runs": (
        "run_id string, experiment_id bigint, run_kind string, model_name string, status string, "
        "start_time timestamp_ntz, params array<struct<name: string, value: string>>, "
        "metrics array<struct<name: string, value: double>>"
    ),
    "deployments": (
        "deployment string, model_name string, model_version string, status string, deployed_at timestamp_ntz"
    ),
    "registry_actions": (
        "action_id bigint, action_type string, model_name string, model_version string, stage string, "
        "deployment string, acted_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or raise ``FileNotFoundError`` naming the missing table or directory.

    Every job starts by reading a table, so this also applies the library's SQL defaults to the caller's session.
    """
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        error_prefix = (
            f"table {name} is not in"
            if files.exists(spark, str(data_dir))
            else "there is no data folder"
        )
        raise FileNotFoundError(f"{error_prefix} {data_dir}")
    return apply_sql_defaults(spark).read.load(path, "parquet", SCHEMAS.get(name))
