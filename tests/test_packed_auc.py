"""Test AUCs computed from packed score counts against a brute-force pairwise reference."""

import numpy as np
import pytest

from riskloom.operators import packed_auc
from tests.support import pairwise_auc


@pytest.mark.parametrize("range_rows", [40, 1000], ids=["ranges", "whole"])
def test_aucs_are_exact_with_ties_and_none_without_both_classes(
    spark, monkeypatch, range_rows
):
    def score_batch(batch) -> list[tuple]:
        ids = batch.column("id").to_numpy()
        labels = (ids % 7 < 2).astype(int)
        noise = np.sin(ids)
        score_sets = noise + labels, np.round(noise + labels / 4), np.zeros(len(ids))
        return [
            *((index, scores, labels) for index, scores in enumerate(score_sets)),
            (3, noise, labels * 0),
        ]

    monkeypatch.setattr(packed_auc, "_RANGE_ROWS", range_rows)
    df = spark.range(0, 300, numPartitions=3)
    expected = [
        pairwise_auc(labels, scores)
        for _, scores, labels in score_batch(df.toArrow())[:3]
    ]
    assert packed_auc.compute_aucs(df, 300, score_batch, 5) == pytest.approx(
        [*expected, None, None], abs=1e-12
    )


def test_batch_is_packed_into_one_row_per_range_and_class():
    assert (
        packed_auc._pack_score_counts(
            0, np.arange(9000.0), np.arange(9000) % 2, np.array([10.0, 5000, 1e9])
        ).num_rows
        == 6
    )
