"""Naive reference implementations, independent of the library's algorithms and of Spark."""

from __future__ import annotations

import csv
import math
import re
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd

from rankcast.sources.exports import FIELDS


def auc(labels, scores) -> float | None:
    pdf = pd.DataFrame(
        {"label": np.asarray(labels, float), "score": np.asarray(scores, float)}
    )
    pdf = pdf[pdf.label.isin([0, 1])]
    positives = (pdf.label == 1).sum()
    negatives = (pdf.label == 0).sum()
    rank_sum = pdf.score.rank()[pdf.label == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
        if positives * negatives
        else None
    )


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def split_non_winners(
    runs: pd.DataFrame, key_cols=("row_id",)
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split runs 70/30 by date and return the non-winners of the train and test sets."""
    sorted_runs = runs.sort_values(["race_date", *key_cols])
    split_index = int(0.7 * len(runs))
    return tuple(
        subset[subset.finish_pos > 1]
        for subset in (sorted_runs[:split_index], sorted_runs[split_index:])
    )


def assign_soft_labels(
    rows: pd.DataFrame, alpha: float = 3, gamma: float = 0.3
) -> pd.DataFrame:
    """Return the non-winners that have a race ID and margin, with their soft label in ``y_soft``."""
    rows = rows[rows.finish_pos > 1].dropna(subset=["race_id", "margin"])
    margin_gap = rows.margin - rows.race_id.map(rows.groupby("race_id").margin.min())
    return rows.assign(
        y_soft=np.exp(-alpha * margin_gap - gamma * (rows.finish_pos - 2)).clip(
            1e-6, 1 - 1e-6
        )
    )


def goes_left(node, rows: pd.DataFrame) -> np.ndarray:
    values = rows[node.feature]
    matches_split = (
        values <= node.threshold
        if node.node_kind == "number"
        else values.isin(list(node.left_categories))
    )
    return np.where(values.isna(), node.default_left, matches_split)


def members(tree: pd.DataFrame, rows: pd.DataFrame) -> dict[int, np.ndarray]:
    """Map each node in a single tree's node table to a boolean mask of the rows that reach it."""
    nodes = tree.set_index("node_no")
    node_masks = {0: np.ones(len(rows), bool)}
    stack = [0]
    while stack:
        node = nodes.loc[node_no := stack.pop()]
        if node.node_kind != "leaf":
            left_mask = goes_left(node, rows)
            node_masks |= {
                node.left_child: node_masks[node_no] & left_mask,
                node.right_child: node_masks[node_no] & ~left_mask,
            }
            stack += [node.left_child, node.right_child]
    return node_masks


def staged_scores(nodes: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Return the cumulative raw scores after each tree in a node table, with shape (trees, rows)."""
    tree_scores = []
    for _, tree in nodes.groupby("tree_no"):
        node_masks = members(tree, rows)
        leaves = tree[tree.node_kind == "leaf"]
        tree_scores.append(
            sum(
                leaf.leaf_value * node_masks[leaf.node_no]
                for leaf in leaves.itertuples()
            )
        )
    return np.cumsum(tree_scores, axis=0)


def compute_coalition_values(
    nodes: pd.DataFrame, rows: pd.DataFrame, feature_names: list[str]
) -> dict[frozenset, np.ndarray]:
    """Return each row's expected score for every coalition (subset of known features)."""
    trees = [
        {node.node_no: node for node in tree.itertuples()}
        for _, tree in nodes.groupby("tree_no")
    ]
    left_masks = {
        id(node): goes_left(node, rows)
        for tree in trees
        for node in tree.values()
        if node.node_kind != "leaf"
    }

    def compute_expected_score(tree: dict, node_no: int, coalition: frozenset):
        node = tree[node_no]
        if node.node_kind == "leaf":
            return np.full(len(rows), node.leaf_value)
        left_weight = (
            left_masks[id(node)]
            if node.feature in coalition
            else tree[node.left_child].cover / node.cover
        )
        return left_weight * compute_expected_score(
            tree, node.left_child, coalition
        ) + (1 - left_weight) * compute_expected_score(
            tree, node.right_child, coalition
        )

    coalitions = [
        frozenset(subset)
        for size in range(len(feature_names) + 1)
        for subset in combinations(feature_names, size)
    ]
    return {
        coalition: sum(compute_expected_score(tree, 0, coalition) for tree in trees)
        for coalition in coalitions
    }


def shapley_values(
    nodes: pd.DataFrame, rows: pd.DataFrame, feature_names: list[str]
) -> np.ndarray:
    """Compute exact Shapley values by summing each feature's weighted marginal contributions over all coalitions."""
    coalition_values = compute_coalition_values(nodes, rows, feature_names)
    contributions = [
        sum(
            (coalition_values[coalition | {name}] - coalition_values[coalition])
            / (len(feature_names) * math.comb(len(feature_names) - 1, len(coalition)))
            for coalition in coalition_values
            if name not in coalition
        )
        for name in feature_names
    ]
    return np.transpose(contributions)


def _parse_value(value: str, sql_type: str):
    if value in ("", "NA", "N/A", "NaN", "null"):
        return None
    if sql_type == "string":
        return value
    if sql_type == "date" and re.fullmatch("[0-9]{8}", value):
        return date(int(value[:4]), int(value[4:6]), int(value[6:]))
    if sql_type == "double" and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value):
        return float(value)
    bits = {"int": 31, "bigint": 63}.get(sql_type)
    if (
        bits
        and re.fullmatch(" *[+-]?[0-9]+ *", value)
        and -(2**bits) <= int(value) < 2**bits
    ):
        return int(value)
    raise ValueError(value)


def read_export(content: bytes) -> tuple[list[str], dict[int, dict | None]]:
    """Parse a CSV export into its header and records keyed by line number. Malformed lines map to None."""
    header_line, *data_lines = re.split("\r?\n", content.decode("cp932"))
    header = next(csv.reader([header_line]))
    records = {}
    for line_no, line in enumerate(data_lines, 2):
        if line:
            raw_values = next(csv.reader([line]))
            raw_record = dict(zip(header, raw_values))
            try:
                record = {
                    field.name: _parse_value(
                        raw_record.get(field.header, ""), field.sql_type
                    )
                    for field in FIELDS
                }
            except ValueError:
                record = None
            records[line_no] = record if len(raw_values) <= len(header) else None
    return header, records


def expected_lines(files: dict[int, bytes]) -> list[dict]:
    null_record = dict.fromkeys(field.name for field in FIELDS)
    rows = []
    for file_id, content in files.items():
        header, records = read_export(content)
        has_all_columns = all(field.header in header for field in FIELDS)
        for line_no, record in records.items():
            status = (
                "missing_columns"
                if not has_all_columns
                else "ok" if record else "bad_line"
            )
            rows.append(
                {
                    "file_id": file_id,
                    "line_no": line_no,
                    "status": status,
                    **(has_all_columns and record or null_record),
                }
            )
    return rows


def read_archived_exports(data_dir: str) -> dict[int, bytes]:
    return (
        pd.read_parquet(f"{data_dir}/run_exports.parquet")
        .set_index("file_id")
        .file_bytes.to_dict()
    )
