"""Quantile binning of features, so that the rows of a tree node aggregate into a fixed-size histogram."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql.functions import col

from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.training.blocks import Block, stored
from riskloom.training.dataset import TrainingSet


@dataclass(frozen=True, eq=False)
class Bins:
    """The bins of all features, numbered consecutively. Bin ``b`` holds values of ``feature[b]`` up to ``upper[b]``."""

    feature: np.ndarray
    upper: np.ndarray

    def __len__(self) -> int:
        return len(self.upper)

    def of(self, x: np.ndarray) -> np.ndarray:
        """Return the bin index of every value in a feature matrix."""
        binned = np.empty(x.shape, dtype=np.int16)
        for feature, values in enumerate(x.T):
            feature_bins = np.flatnonzero(self.feature == feature)
            binned[:, feature] = feature_bins[
                np.searchsorted(self.upper[feature_bins], values)
            ]
        return binned


def learn_bins(data: TrainingSet, max_bins: int) -> Bins:
    """Compute at most ``max_bins`` bins per feature, with edges at exact quantiles of all training rows."""
    if not 2 <= max_bins <= np.iinfo(np.int16).max // len(data.features):
        raise ValueError("use at least two bins per feature, and at most 32767 in all")
    train_df = data.table().filter(col("split") == "train")
    edges = compute_exact_quantiles(
        train_df, data.features, [i / max_bins for i in range(max_bins)]
    )
    # The minimum is kept as an edge only if duplicate quantiles leave a spare bin.
    # This gives a rare missing-value sentinel its own bin.
    upper_edges = [
        np.append(np.unique(edges[name])[1 - max_bins :], np.inf)
        for name in data.features
    ]
    return Bins(
        np.repeat(np.arange(len(upper_edges)), list(map(len, upper_edges))),
        np.concatenate(upper_edges),
    )


@contextmanager
def binned_blocks(data: TrainingSet, count: int) -> Iterator[tuple[Bins, RDD]]:
    """Yield the bins and the binned blocks, with keys dropped. All tree fits share them via ``data.shared``."""
    bins = learn_bins(data, count)
    binned_rdd = data.blocks.map(Block._make).map(
        lambda block: tuple(block._replace(key=(), x=bins.of(block.x)))
    )
    with stored(data.spark, binned_rdd) as blocks:
        yield bins, blocks
