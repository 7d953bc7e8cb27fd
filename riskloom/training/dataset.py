"""The preprocessed, labelled training set, and the specification and result of a single fit."""

import math
import threading
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from riskloom.conventions import ID_COLUMN, LABEL_COLUMN, SEED
from riskloom.functions.columns import quoted
from riskloom.functions.draws import draw
from riskloom.functions.features import MISSING_NUMBER
from riskloom.models.external import ExternalPredictor
from riskloom.models.model import Model
from riskloom.models.predictors import Predictor, arrow_to_matrix
from riskloom.models.scoring import INPUTS_COLUMN, add_score
from riskloom.operators.packed_auc import compute_aucs
from riskloom.operators.preparation import Preprocessor
from riskloom.operators.sampling import build_fold_column, stratified_split
from riskloom.runtime import checkpoint, collect_bounded, run_concurrently, union_all
from riskloom.training.blocks import Block, cache_blocks, to_blocks
from riskloom.training.passes import add_up, aggregate_blocks

# The "part" column holds the zero-based fold index for training rows, and one of these values for all other rows.
VALIDATION = -1
TEST = -2

HELD_OUT_SHARE = 0.2
BACKGROUND_ROWS = 100
MIN_PARTITIONS = 3
MAX_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class FitSpec:
    """A model to fit on the training rows outside the ``held_out`` part, and to evaluate on that part."""

    params: Any
    held_out: int = VALIDATION


@dataclass(frozen=True)
class FitResult:
    """A fitted predictor and the ``metrics`` recorded during training."""

    predictor: Predictor | ExternalPredictor
    metrics: dict = field(default_factory=dict)


class DataProfile(NamedTuple):
    """Class counts, and each feature's mean and standard deviation (1 for a constant feature)."""

    negatives: int
    positives: int
    center: np.ndarray
    spread: np.ndarray

    def balanced_weights(self) -> np.ndarray:
        """Return the row weights for labels 0 and 1 that give both classes equal total weight."""
        return (self.negatives + self.positives) / (
            2.0 * np.array([self.negatives, self.positives])
        )


class TrainingSet:
    """Applications with an assigned ``part``, preprocessed once, shuffled, checkpointed and cached for reuse by fits.

    ``rows`` holds all rows, ``train`` the training rows, and ``blocks`` the non-test rows in the format that fits scan.
    Partitioning and row order depend only on the keys and row count, never on the cluster or the input files, so fits
    are reproducible. Use it as a context manager to release the cache; its DataFrames remain usable afterwards.
    """

    def __init__(
        self, applications: DataFrame, preprocessor: Preprocessor, seed: int = SEED
    ):
        total_rows = applications.count()
        self.spark = applications.sparkSession
        self.preparation = preprocessor
        self.features = tuple(preprocessor.feature_names)
        self.partitions = partitions_for(total_rows)
        assembled_df = preprocessor.assemble(applications).select(
            ID_COLUMN,
            col(LABEL_COLUMN).cast("int").alias("label"),
            "part",
            draw([ID_COLUMN], "fit", seed).alias("draw"),
            col("features").alias(INPUTS_COLUMN),
        )
        self.rows = checkpoint(
            assembled_df.repartition(self.partitions, "draw").sortWithinPartitions(
                "draw"
            )
        )
        self.train = self.rows.filter(col("part") >= 0)
        self.blocks = cache_blocks(
            to_blocks(self.rows.filter(col("part") != TEST), len(self.features))
        )
        self._shared = {}
        self._sharing = threading.RLock()
        self._opened = ExitStack()

        self._moments = aggregate_blocks(
            self.blocks, _moments_by_part, [256 * len(self.features)]
        )
        validation_rows = self.part_rows(VALIDATION)
        train_rows = (
            sum(int(moments[0]) for moments in self._moments.values()) - validation_rows
        )
        self.sizes = {
            "train": train_rows,
            "validation": validation_rows,
            "test": total_rows - train_rows - validation_rows,
        }

    @classmethod
    def split(
        cls,
        applications: DataFrame,
        folds: int | None = None,
        seed: int = SEED,
        test_share: float = HELD_OUT_SHARE,
        validation_share: float = HELD_OUT_SHARE,
        preprocessor: Preprocessor | None = None,
    ) -> Self:
        """Hold out test and validation rows, and optionally assign the training rows to stratified folds.

        Multiple splits of the same table can share a ``preprocessor``; if none is given, one is fitted here.
        """

        def assign_parts() -> DataFrame:
            split_df = stratified_split(
                applications, test_share, validation_share, seed=seed
            )
            split = col("split")
            fold = (
                build_fold_column(split_df.filter(split == "train"), folds, seed=seed)
                if folds
                else lit(0)
            )
            part = (
                when(split == "test", TEST)
                .when(split == "validation", VALIDATION)
                .otherwise(fold)
            )
            return split_df.withColumn("part", part)

        tasks = assign_parts, lambda: preprocessor or Preprocessor.fit(applications)
        return cls(*run_concurrently(applications.sparkSession, *tasks), seed)

    @classmethod
    def whole(
        cls, applications: DataFrame, folds: int | None = None, seed: int = SEED
    ) -> Self:
        """Use every application as a training row, optionally in stratified folds."""
        fold = build_fold_column(applications, folds, seed=seed) if folds else lit(0)
        return cls(
            applications.withColumn("part", fold), Preprocessor.fit(applications), seed
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._opened.close()
        self._shared.clear()
        self.blocks.unpersist()

    def shared[T](
        self, factory: Callable[..., AbstractContextManager[T]], *args: Hashable
    ) -> T:
        """Return the resource from ``factory(self, *args)``, opened once for all fits and closed with the training set."""
        with self._sharing:
            if (factory, args) not in self._shared:
                self._shared[factory, args] = self._opened.enter_context(
                    factory(self, *args)
                )
            return self._shared[factory, args]

    def fingerprint(self) -> str:
        """Return an order-independent digest of the training rows' keys, labels, folds, random draws and features."""
        row_count, digest = self.train.agg(
            count("*"), F.sum(xxhash64("*").cast("decimal(20, 0)"))
        ).first()
        return f"{row_count}:{digest}"

    def part_rows(self, part: int) -> int:
        """Return the row count of a fold or of the validation part."""
        return int(self._moments[part][0]) if part in self._moments else 0

    def profile(
        self, held_out: int = VALIDATION, skip_missing: bool = False
    ) -> DataProfile:
        """Profile the training rows outside ``held_out``. Raises ``ValueError`` unless both classes are present.

        With ``skip_missing``, the missing-value sentinel is excluded from the feature statistics.
        """
        train_moments = [
            moments
            for part, moments in sorted(self._moments.items())
            if part not in (VALIDATION, held_out)
        ]
        row_count, positives, missing_counts, sums, squared_sums = add_up(
            (0, 0, 0, 0.0, 0.0), *train_moments
        )
        if not 0 < positives < row_count:
            raise ValueError("the train labels must hold both classes, 0 and 1")
        counts, fill_value = (
            (np.maximum(row_count - missing_counts, 1), 0)
            if skip_missing
            else (row_count, MISSING_NUMBER)
        )
        mean = (sums + missing_counts * fill_value) / counts
        variance = (squared_sums + missing_counts * fill_value**2) / counts - mean**2
        has_variance = variance > 1e-13 * mean**2
        return DataProfile(
            row_count - positives,
            positives,
            mean,
            np.sqrt(np.where(has_variance, variance, 1.0)),
        )

    def model(self, family: str, predictor: Predictor | ExternalPredictor) -> Model:
        """Bundle a fitted predictor with the categorical encodings, input schema and a background training sample."""
        sample_df = (
            self.train.orderBy("draw").limit(BACKGROUND_ROWS).select(INPUTS_COLUMN)
        )
        background = np.array(
            [
                row[INPUTS_COLUMN]
                for row in collect_bounded(
                    sample_df, BACKGROUND_ROWS, "background rows"
                )
            ]
        )
        levels = {
            encoding.column: encoding.levels for encoding in self.preparation.codings
        }
        return Model(
            family,
            self.features,
            levels,
            predictor,
            background,
            input_schema=self.preparation.input_schema,
        )

    def scores(self, predictor: Predictor | ExternalPredictor) -> DataFrame:
        """Return every application's key, label, ``split`` and ``score``."""
        return add_score(self.rows, predictor).select(*_identity(), "score")

    def held_out_scores(
        self, judged: Mapping[int, tuple[int, Predictor | ExternalPredictor]]
    ) -> DataFrame:
        """Return ``(key, part, label, fit, score)`` rows, given a mapping of fit index to held-out part and predictor.

        All predictors share one scan, unless any is external, in which case each transforms its own rows.
        """
        if any(
            isinstance(predictor, ExternalPredictor) for _, predictor in judged.values()
        ):
            return union_all(
                add_score(
                    self.rows.filter(col("part") == part).withColumn("fit", lit(index)),
                    predictor,
                )
                for index, (part, predictor) in judged.items()
            ).select(*self.held_out_schema().names)
        num_features = len(self.features)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = arrow_to_matrix(batch.column(INPUTS_COLUMN), num_features)
                part = batch.column("part").to_numpy()
                for index, (held_out, predictor) in judged.items():
                    is_held_out = part == held_out
                    rows = batch.select([ID_COLUMN, "part", "label"]).filter(
                        is_held_out
                    )
                    rows = rows.append_column(
                        "fit", pa.array(np.full(len(rows), index, dtype=np.int32))
                    )
                    yield rows.append_column(
                        "score", pa.array(predictor.score(x[is_held_out]))
                    )

        held_out_df = self.rows.filter(
            col("part").isin([part for part, _ in judged.values()])
        )
        return held_out_df.mapInArrow(score_batches, self.held_out_schema())

    def held_out_aucs(
        self, judged: Sequence[tuple[int, Predictor]]
    ) -> list[float | None]:
        """Compute each predictor's exact AUC on its held-out part in a single scan, without persisting the scores."""
        num_features = len(self.features)
        parts = sorted({part for part, _ in judged})

        def score_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for part in parts:
                part_batch = batch.filter(batch.column("part").to_numpy() == part)
                x = arrow_to_matrix(part_batch.column(INPUTS_COLUMN), num_features)
                labels = part_batch.column("label").to_numpy(zero_copy_only=False)
                for index, (held_out, predictor) in enumerate(judged):
                    if held_out == part:
                        yield index, predictor.score(x), labels

        row_count = sum(map(self.part_rows, parts))
        return compute_aucs(
            self.rows.filter(col("part").isin(parts)),
            row_count,
            score_batch,
            len(judged),
        )

    def held_out_schema(self) -> StructType:
        """Return the output schema of :meth:`held_out_scores`."""
        return (
            self.rows.select(ID_COLUMN, "part", "label")
            .schema.add("fit", "integer")
            .add("score", "double")
        )

    def table(self) -> DataFrame:
        """Return every application's key, label and ``split``, plus one column per feature."""
        feature_columns = (
            expr(f"{INPUTS_COLUMN}[{index}] AS {quoted(name)}")
            for index, name in enumerate(self.features)
        )
        return self.rows.select(*_identity(), *feature_columns)


def partitions_for(rows: int) -> int:
    """Choose a partition count that scales with size. Small tables get few, as merging more would outweigh the gain."""
    return max(
        MIN_PARTITIONS,
        min(math.isqrt(rows // 2000), 8),
        math.ceil(rows / MAX_PARTITION_ROWS),
    )


def _identity() -> list[Column]:
    split = (
        when(col("part") == TEST, "test")
        .when(col("part") == VALIDATION, "validation")
        .otherwise("train")
    )
    return [col(ID_COLUMN), col("label").alias(LABEL_COLUMN), split.alias("split")]


def _moments_by_part(blocks: Iterator[Block]) -> Iterator[tuple[int, tuple]]:
    """Yield each part's row and positive counts, and per-feature missing counts, sums and sums of squares.

    Missing values are excluded from both sums.
    """
    for block in blocks:
        for part in np.unique(block.part).tolist():
            x = block.x[block.part == part]
            label = block.label[block.part == part]
            is_missing = x == MISSING_NUMBER
            zero_filled = np.where(is_missing, 0.0, x).T.copy()
            yield part, (
                len(x),
                int(label.sum()),
                is_missing.sum(axis=0),
                zero_filled.sum(axis=1),
                (zero_filled**2).sum(axis=1),
            )
