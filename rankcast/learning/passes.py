"""Spark jobs for gradient boosting: packing the training rows into blocks and running passes over them.

Rows are hash-partitioned, packed once into blocks of bin codes, checkpointed and cached. Each pass maps over
the blocks and aggregates the per-task results. Only aggregates of bounded size are collected to the driver:
larger histograms, such as those of high-cardinality categorical features, stay sparse and their splits are
evaluated on the executors. Tasks are stateless, so a lost partition is simply read again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rankcast.functions.columns import quote_identifiers, column, cast_features, number
from rankcast.functions.scores import sigmoid
from rankcast.learning.binning import FeatureBins, histogram_offsets
from rankcast.learning.block import (
    Block,
    FitRequest,
    HistogramRequest,
    RecentTrees,
    to_single_row_batch,
    block_schema,
    pack_block,
)
from rankcast.learning.growth import SplitResult, SplitFinder
from rankcast.learning.params import Metric
from rankcast.learning.training import TrainingSet
from rankcast.operators.batches import (
    broadcast_with_code,
    limit_arrow_batches,
    map_batches,
)
from rankcast.operators.partitioning import default_parallelism
from rankcast.operators.series_auc import (
    SCORE_COUNTS_SCHEMA,
    ScoreSeries,
    compute_cut_points,
    series_auc,
    explode_score_counts,
    count_scores,
)
from rankcast.sources.storage import reliable_checkpoint
from rankcast.trees.ensemble import Split, Tree

# Bounds on task size, measured as rows times fits. Below the minimum, task startup overhead dominates.
MIN_TASK_SIZE = 100_000
LARGEST_TASK = 20_000_000
# Up to this many tasks, partial sums are collected directly. Beyond that, they are first merged in a shuffle.
DIRECTLY_SUMMED_TASKS = 16
# Collect histograms if the total bin count over all fits and leaves is within this limit. Does not affect the trees.
FETCHED_CELLS = 1 << 24
# Materialise scores once passes have re-evaluated this many tree nodes per fit.
REPLAYED_NODES = 3000
UPDATES_PER_CHECKPOINT = 20

_SPLIT_RESULT_SCHEMA = (
    "cover double, total double, gain double, "
    "split struct<feature string, threshold double, categories array<string>, default_left boolean>, "
    "sides array<array<double>>"
)


class PackedRows(NamedTuple):
    """A training set stored as checkpointed blocks in ``tasks`` partitions, reusable across fits."""

    training: TrainingSet
    blocks: DataFrame
    tasks: int


def pack(training: TrainingSet, fits_at_once: int) -> PackedRows:
    """Bin the rows and pack them into blocks. Rows without a ``fold`` default to fold 0."""
    spec = training.spec
    bins = training.bins
    key_cols = quote_identifiers(training.spec.key)
    workload = training.row_count * fits_at_once
    num_tasks = max(
        min(math.ceil(workload / MIN_TASK_SIZE), default_parallelism(training.rows)),
        math.ceil(workload / LARGEST_TASK),
    )
    label = column(spec.label)
    fold = col("fold") if "fold" in training.rows.columns else lit(0)
    partitioned_df = training.rows.repartition(num_tasks, *key_cols).select(
        *cast_features(spec.features),
        col("gap").alias("_gap"),
        number(spec.position).alias("_position"),
        when(label.isin(0, 1), label).otherwise(-1).cast("tinyint").alias("_label"),
        coalesce(fold, lit(0)).cast("smallint").alias("_fold"),
        shiftright(shiftleft(xxhash64(*key_cols), 32), 32).cast("int").alias("_draw"),
    )
    blocks_df = map_batches(
        partitioned_df, lambda batch: [pack_block(batch, bins)], block_schema(bins)
    )
    return PackedRows(training, reliable_checkpoint(blocks_df), num_tasks)


class _BlockReader(NamedTuple):
    """Metadata needed to decode blocks, broadcast once and shared by all passes."""

    bins: FeatureBins
    requests: Sequence[FitRequest]

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        return Block.read(batches, self.bins, self.requests)


class BlockTable:
    """Cached blocks with the scores of several fits. Use as a context manager to unpersist them on exit."""

    def __init__(self, packed: PackedRows, requests: Sequence[FitRequest]):
        limits = packed.training.limits
        if any(request.params.max_bin > limits.max_bin for request in requests):
            raise ValueError(
                f"The training set was prepared for at most {limits.max_bin} bins"
            )
        if any(
            request.params.min_category_rows < limits.min_category_rows
            for request in requests
        ):
            raise ValueError(
                f"The training set was prepared for categories of {limits.min_category_rows} rows or more"
            )
        self._bins = packed.training.bins
        self._requests = requests
        self._fits = len(requests)
        self._rows = packed.training.row_count
        self._tasks = packed.tasks
        self._updates = 0
        self._replayed = 0.0
        self._reader = broadcast_with_code(
            packed.blocks.sparkSession, _BlockReader(self._bins, requests)
        )
        self._blocks = packed.blocks.persist()
        # Each block is a single row, so a default-sized Arrow batch would hold dozens of blocks.
        limit_arrow_batches(packed.blocks.sparkSession)

    def __enter__(self) -> BlockTable:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        self._reader.unpersist()

    def _map(
        self, func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], columns: str
    ) -> DataFrame:
        reader = self._reader
        return self._blocks.mapInArrow(
            lambda batches: func(reader.value.blocks(batches)), columns
        )

    def _total(
        self,
        shape: tuple[int, ...],
        accumulate: Callable[[Block, np.ndarray, np.ndarray], None],
    ) -> np.ndarray:
        """Aggregate counts and sums by calling ``accumulate`` on every block, and return both arrays stacked."""

        def aggregate_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(shape), np.zeros(shape)
            for block in blocks:
                accumulate(block, counts, sums)
            cells = np.flatnonzero(counts)
            yield to_single_row_batch(
                {"cell": cells, "n": counts.take(cells), "total": sums.take(cells)}
            )

        partials_df = self._map(
            aggregate_partition,
            "cell array<bigint>, n array<double>, total array<double>",
        )
        if self._tasks > DIRECTLY_SUMMED_TASKS:
            merged_df = (
                partials_df.selectExpr("inline(arrays_zip(cell, n, total))")
                .groupBy("cell")
                .sum("n", "total")
            )
            columns = merged_df.toArrow().columns
        else:
            columns = map(pc.list_flatten, partials_df.toArrow().columns)
        cells, *aggregates = (values.to_numpy() for values in columns)
        totals = [
            np.bincount(cells, weights, math.prod(shape)) for weights in aggregates
        ]
        return np.array(totals, float).reshape(2, *shape)

    def target_totals(self) -> np.ndarray:
        """Return the training row count and target sum for each fit."""

        def accumulate(block: Block, counts: np.ndarray, sums: np.ndarray) -> None:
            for fit_no in range(len(counts)):
                target = block.target(fit_no)[block.is_fitted(fit_no)]
                counts[fit_no] += len(target)
                sums[fit_no] += target.sum()

        return self._total((self._fits,), accumulate).T

    @property
    def has_small_histograms(self) -> bool:
        total_leaves = sum(request.params.num_leaves for request in self._requests)
        return total_leaves * histogram_offsets(self._bins)[-1] <= FETCHED_CELLS

    def histograms(self, requests: Sequence[HistogramRequest]) -> list[np.ndarray]:
        """Compute row counts and residual sums by leaf and bin for each request, all in a single pass."""
        end_offsets = np.cumsum([len(request.leaves) for request in requests])

        def accumulate(block: Block, counts: np.ndarray, sums: np.ndarray) -> None:
            for request, *buffers in zip(
                requests, np.split(counts, end_offsets), np.split(sums, end_offsets)
            ):
                block.add_histograms(request, *buffers)

        self._count_replays(requests)
        return np.split(
            self._total(
                (end_offsets[-1], histogram_offsets(self._bins)[-1]), accumulate
            ),
            end_offsets[:-1],
            axis=1,
        )

    def best_splits(
        self, requests: Sequence[HistogramRequest]
    ) -> list[list[SplitResult]]:
        """Find the best split per request and leaf. Tasks process one leaf at a time; no histogram is collected."""
        reader = self._reader
        schema = StructType.fromDDL(_SPLIT_RESULT_SCHEMA)
        slot_offsets = np.cumsum([0, *(len(request.leaves) for request in requests)])
        leaf_configs = [
            (request.features, self._requests[request.fit_no].params)
            for request in requests
            for _ in request.leaves
        ]

        def build_sparse_histograms(
            blocks: Iterator[Block],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                for request, first_slot in zip(requests, slot_offsets):
                    yield from block.sparse_histograms(request, first_slot)

        def find_leaf_split(leaf: pa.Table) -> pa.Table:
            bins = reader.value.bins
            slot = leaf["slot"][0].as_py()
            histogram = np.zeros((2, 1, histogram_offsets(bins)[-1]))
            histogram[:, 0, leaf["cell"].to_numpy()] = (
                leaf["n"].to_numpy(),
                leaf["total"].to_numpy(),
            )
            splits = SplitFinder(bins, *leaf_configs[slot]).choose(histogram)
            return pa.table(
                {"slot": [slot], "choice": pa.array(splits, to_arrow_type(schema))}
            )

        partials_df = self._map(
            build_sparse_histograms, "slot bigint, cell bigint, n bigint, total double"
        )
        totals_df = partials_df.groupBy("slot", "cell").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        splits_df = totals_df.groupBy("slot").applyInArrow(
            find_leaf_split, f"slot bigint, choice struct<{_SPLIT_RESULT_SCHEMA}>"
        )
        # A root with an empty bagging sample produces no histogram rows, so it keeps this default.
        splits = [SplitResult(0.0, 0.0)] * len(leaf_configs)
        for slot, split_row in splits_df.collect():
            splits[slot] = _to_split_result(split_row)
        self._count_replays(requests)
        return [splits[start:end] for start, end in pairwise(slot_offsets)]

    def _count_replays(self, requests: Sequence[HistogramRequest]) -> None:
        self._replayed += sum(
            len(tree) for request in requests for tree in request.ensemble.trees[:-1]
        ) / len(requests)

    def losses(self, trees_by_fit: Mapping[int, RecentTrees]) -> dict[int, list[float]]:
        """Return each fit's training mean squared error after each new tree."""

        def accumulate(block: Block, counts: np.ndarray, sums: np.ndarray) -> None:
            for fit_no, recent_trees in trees_by_fit.items():
                train_indices = np.flatnonzero(block.is_fitted(fit_no))
                target = block.target(fit_no).take(train_indices)
                counts[fit_no] += len(train_indices)
                for stage, scores in enumerate(block.stages(fit_no, recent_trees)):
                    sums[fit_no, stage] += np.square(
                        target - scores.take(train_indices)
                    ).sum()

        counts, sums = self._total(
            (self._fits, max(len(new_trees) for _, new_trees in trees_by_fit.values())),
            accumulate,
        )
        return {
            fit_no: (sums[fit_no] / counts[fit_no])[: len(new_trees)].tolist()
            for fit_no, (_, new_trees) in trees_by_fit.items()
        }

    def watch(
        self, trees_by_fit: Mapping[int, RecentTrees], metric: Metric | None = None
    ) -> dict[int, list[float]]:
        """Compute the metric on each fit's evaluation rows after each new tree.

        Defaults to the exact AUC, which is omitted unless the evaluation rows contain both classes.
        """
        series_ids = {
            fit_no: range(fit_no, self._fits * len(new_trees), self._fits)
            for fit_no, (_, new_trees) in trees_by_fit.items()
        }

        def score_eval_rows(block: Block) -> Iterator[tuple[ScoreSeries, np.ndarray]]:
            for fit_no, recent_trees in trees_by_fit.items():
                eval_block = block.subset(
                    np.flatnonzero(block.is_watched(fit_no)), fit_no
                )
                yield zip(
                    series_ids[fit_no], eval_block.stages(fit_no, recent_trees)
                ), eval_block.parts["label"]

        def sample_scores(stride: int) -> ScoreSeries:
            for staged_scores, _ in score_eval_rows(self._thinned(stride)):
                yield from staged_scores

        cut_points = (
            compute_cut_points(sample_scores, self._rows) if metric is None else {}
        )

        def count_partition_scores(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                for staged_scores, labels in score_eval_rows(block):
                    yield from count_scores(staged_scores, labels, cut_points)

        score_counts_df = self._map(count_partition_scores, SCORE_COUNTS_SCHEMA)
        if metric is None:
            metrics_df = series_auc(score_counts_df, cut_points).select("series", "auc")
        else:
            scored_df = explode_score_counts(score_counts_df).withColumn(
                "pred_prob", sigmoid(col("score"))
            )
            metrics_df = metric.measure(scored_df, ["series"]).select(
                "series", number(metric.name).alias("value")
            )
        values = dict(metrics_df.dropna().collect())
        if metric and len(values) < sum(map(len, series_ids.values())):
            raise ValueError(
                f"The metric {metric.name!r} must have a value after every round"
            )
        return {
            fit_no: [values[series_id] for series_id in ids if series_id in values]
            for fit_no, ids in series_ids.items()
        }

    def _thinned(self, stride: int) -> Block:
        """Sample every ``stride``-th row of each partition and collect the sample as a single block."""

        def sample_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for block in blocks:
                if offset < block.size:
                    yield block.thinned(offset, stride)
                offset = (offset - block.size) % stride

        table = self._map(sample_partition, self._blocks.schema.toDDL()).toArrow()
        block_arrays = [
            block.parts
            for block in Block.read(table.to_batches(), self._bins, self._requests)
        ]
        merged_arrays = {
            name: np.concatenate([arrays[name] for arrays in block_arrays])
            for name in table.column_names
        }
        return Block(self._bins, self._requests, merged_arrays)

    @property
    def should_catch_up(self) -> bool:
        return self._replayed >= REPLAYED_NODES

    def catch_up(self, trees_by_fit: Mapping[int, Sequence[Tree]]) -> None:
        """Add the active fits' recent trees to the cached scores, so later passes need not re-evaluate them."""
        previous_df = self._blocks
        schema = block_schema(self._bins, trees_by_fit)
        updated_df = self._map(
            lambda blocks: (block.caught_up(trees_by_fit) for block in blocks), schema
        )
        self._updates, self._replayed = self._updates + 1, 0.0
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            updated_df = reliable_checkpoint(updated_df)
        self._blocks = updated_df.persist()
        self._blocks.count()
        previous_df.unpersist()


def _to_split_result(row: Row) -> SplitResult:
    if row.split is None:
        return SplitResult(*row)
    categories = None if row.split.categories is None else tuple(row.split.categories)
    return SplitResult(*row)._replace(
        split=Split(*row.split)._replace(categories=categories)
    )
