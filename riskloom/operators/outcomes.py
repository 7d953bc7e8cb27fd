"""Merge outcomes reported by callers into the labelled applications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN
from riskloom.functions.columns import quoted


def upsert_labelled_requests(applications: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert each applicant's latest labelled request by ``called_at``, breaking ties by highest ``request_id``.

    Requests with a null applicant ID or a label other than 0 or 1 are ignored. Partial aggregation reduces each
    applicant to one request per task before the shuffle, so frequently submitted applicants do not cause skew.
    """
    labelled_requests = requests.filter(
        col(ID_COLUMN).isNotNull() & col(LABEL_COLUMN).isin(0, 1)
    )
    latest_application = max_by(
        struct(*map(quoted, applications.columns)), struct("called_at", "request_id")
    )
    updates = labelled_requests.groupBy(ID_COLUMN).agg(latest_application.alias("form"))
    return applications.join(updates, ID_COLUMN, "left_anti").unionByName(
        updates.select("form.*")
    )
