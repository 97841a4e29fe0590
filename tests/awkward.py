"""A small copy of the tables with the most extreme edge cases their constraints allow.

The data is skewed: one race, one date, one upcoming race and one score each account for a third of their table.
It also has missing values, duplicate rows and names that need escaping, and every table spans several files.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from rankcast.sources.tables import SCHEMAS
from tests.compare import connect

FILES_PER_TABLE = 3

_EDGE_CASE_QUERIES = {
    "race_runs": """
        SELECT * REPLACE (
            -row_id AS row_id,
            CASE WHEN hash(row_id, 1) % 3 = 0 THEN 7 WHEN hash(row_id, 2) % 20 > 0 THEN race_id END AS race_id,
            CASE WHEN hash(row_id * 3) % 3 = 0 THEN DATE '2021-06-06' ELSE race_date END AS race_date,
            CASE WHEN hash(row_id * 5) % 25 = 0 THEN 'NaN' ELSE margin END AS margin,
            CASE hash(row_id * 7) % 12 WHEN 0 THEN 'NaN' WHEN 1 THEN NULL ELSE body_weight END AS body_weight,
            CASE hash(row_id * 11) % 40 WHEN 0 THEN '' WHEN 1 THEN '𠮷' WHEN 2 THEN 'ｾ' ELSE sex END AS sex,
            CASE WHEN hash(row_id * 13) % 30 > 0 THEN next_top3 END AS next_top3)
        FROM race_runs WHERE hash(row_id // 12) % 10 = 0""",
    "race_cards": """
        SELECT * EXCLUDE (copy_no) REPLACE (
            CASE WHEN hash(entry_id) % 3 = 0 THEN 7 ELSE card_race_id END AS card_race_id,
            card_date + CAST(revision % 2 AS INTEGER) AS card_date,
            CASE WHEN hash(entry_id * 7 + revision) % 10 > 0 THEN finish_pos END AS finish_pos)
        FROM (SELECT *, unnest(range(1 + CAST(entry_id % 7 = 0 AS INTEGER))) AS copy_no FROM race_cards)
        WHERE entry_id % 3 = 0""",
    "score_log": """
        SELECT * REPLACE (
            CASE model_tag WHEN 'elm' THEN '' WHEN 'cedar' THEN '../a b=%2F' WHEN 'hazel' THEN '007'
                           ELSE model_tag END AS model_tag,
            CASE WHEN model_tag = 'fir' THEN 0 WHEN hash(score_id) % 3 = 0 THEN 5e-1
                 WHEN hash(score_id) % 100 = 1 THEN 1 ELSE pred_prob END AS pred_prob)
        FROM score_log""",
    "search_trials": "SELECT * REPLACE (trial_no // 2 * 1000 AS trial_no) FROM search_trials",
    "trial_curves": "FROM trial_curves UNION ALL FROM trial_curves WHERE trial_id % 2 = 0",
    # Synthetic test data: malformed manifests that a lenient JSON parser would accept.
    "model_packages": """
        FROM model_packages UNION ALL VALUES
            ('trailing', '{"feature_names": ["sex"]} and more'),
            ('two', '{"feature_names": ["sex"]}, {}'),
            ('list', '[{"feature_names": ["sex"]}]'),
            ('single_quotes', '{''feature_names'': [''sex'']}'),
            ('nothing', ''),
            ('no_features', ' {"feature_names": []} ')""",
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    connection = connect(source_dir)
    for name in SCHEMAS:
        table = connection.sql(
            _EDGE_CASE_QUERIES.get(name, f"FROM {name}")
        ).to_arrow_table()
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            row_indices = list(range(part, table.num_rows, FILES_PER_TABLE))
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
