"""Names and defaults shared by the whole library."""

from datetime import UTC, datetime

ID_COLUMN = "sk_id_curr"
LABEL_COLUMN = "target"
SEED = 42

SPLITS = ("train", "validation", "test")

# Model families, in tie-breaking order.
MODEL_FAMILIES = ("logistic", "forest", "boost_leaf", "boost_weighted", "mlp")
BOOSTED_FAMILIES = ("boost_leaf", "boost_weighted")
TREE_FAMILIES = ("forest", *BOOSTED_FAMILIES)

# Alias for a model's most recently registered version.
LATEST = "latest"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
