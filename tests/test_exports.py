import csv
from datetime import date

import pandas as pd
import pytest

from rankcast.functions.csv_fields import ParseOptions
from rankcast.jobs.ingest import ingest_exports, recover_exports
from rankcast.jobs.prediction import annotate_exports
from rankcast.plans import prediction, workflows
from rankcast.sources import exports, reports
from rankcast.sources.exports import FIELDS
from rankcast.sources.packages import save_package
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import CORE_FEATURES, RACE_SPEC
from tests import plain
from tests.compare import assert_same_rows, collect_records, read_report_lines
from tests.made_up import HEADER, VALID_CSV_LINE, TWO_TREE_MODEL
from tests.plain import read_archived_exports, expected_lines

# Synthetic lines and their expected parse status. Each covers one edge case or format error.
LINES = {
    VALID_CSV_LINE: "ok",
    '"9223372036854775807","20200101"," +3 ", -0.40 ,NA,"N/A",NaN,null,"",,2,"ソ,""表"" ",0': "ok",
    '1,15821010,2,0.4,480,2,55,0.1,7,4,2,5"x,1': "ok",
    "1,20200101": "ok",
    ",": "ok",
    VALID_CSV_LINE + ",": "bad_line",
    HEADER: "bad_line",
    " ": "bad_line",
    "9223372036854775808": "bad_line",
    "1,20210229": "bad_line",
    "1,2020-1-1": "bad_line",
    "1,00000101": "bad_line",
    "1,20200101,3.0": "bad_line",
    "1,20200101,３": "bad_line",
    "1,20200101,2147483648": "bad_line",
    "1,20200101,3,1e3": "bad_line",
    "1,20200101,3,Infinity": "bad_line",
    "1,20200101,3, NA": "bad_line",
}
FILES = {
    1: "\r\n".join([HEADER, "", *LINES, ""]),
    2: "\n".join(
        ",".join(f'"{field}"' for field in reversed(f"{line},x".split(",")))
        for line in (HEADER, VALID_CSV_LINE)
    ),
    3: HEADER.replace("～", "~") + "\n" + VALID_CSV_LINE + "\n",
    4: HEADER + "\r\n",
    5: "",
}


@pytest.fixture
def encoded():
    return {file_id: text.encode("cp932") for file_id, text in FILES.items()}


@pytest.fixture
def archive(spark, encoded):
    rows = [
        (file_id, f"{file_id}.csv", content) for file_id, content in encoded.items()
    ]
    return create_small_dataframe(
        spark, rows, "file_id bigint, file_name string, file_bytes binary"
    )


def write_files(directory, contents_by_name) -> str:
    for name, text in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode("cp932"))
    return str(directory)


def test_edge_case_lines_are_parsed_or_rejected(spark, archive, encoded):
    parsed_df = exports.parse_lines(exports.read_archive_lines(archive))
    statuses = [
        row.status
        for row in parsed_df.where("file_id = 1").orderBy("line_no").collect()
    ]
    assert dict(zip(LINES, statuses, strict=True)) == LINES
    assert_same_rows(
        collect_records(parsed_df.drop("file_name", "text", "reason", "absent")),
        expected_lines(encoded),
    )
    (reordered_row,) = parsed_df.where("file_id = 2").collect()
    assert (
        reordered_row.race_date,
        reordered_row.weight_change,
        reordered_row.sex,
    ) == (date(2020, 2, 29), 2.0, "牡")
    assert (
        parsed_df.where("file_id = 3").first().reason
        == "the file lacks starts_since_break"
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_empty_and_header_only_files_are_reported(archive):
    check_df = exports.check_columns(exports.read_archive_lines(archive)).where(
        "column_name = 'starts_since_break'"
    )
    file_stats = {
        row.file_id: (row.header_position, row.header_fields, row.data_lines)
        for row in check_df.collect()
    }
    assert file_stats == {
        1: (11, 13, len(LINES)),
        2: (4, 14, 1),
        3: (None, 13, 1),
        4: (11, 13, 0),
        5: (None, 0, 0),
    }


def test_directory_ingest_handles_input_splits_and_is_idempotent(
    spark, encoded, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", 500)
    numbered_lines = [
        f"{number},20200101" if number % 7 else "" for number in range(900)
    ]
    encoded[6] = "\r\n".join([HEADER, *numbered_lines]).encode("cp932")
    (tmp_path / "in").mkdir()
    for file_id, content in encoded.items():
        (tmp_path / "in" / f"{file_id}.csv").write_bytes(content)
    (tmp_path / "in" / "notes.txt").write_text("not an export\nat all")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for _ in range(2):
            ingested = ingest_exports(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(collect_records(ingested.lines), expected_lines(encoded))
    reasons = {
        row.text: (row.file_name, row.reason) for row in ingested.quarantine.collect()
    }
    assert reasons["1,20210229"] == ("1.csv", "no valid value for race_date")
    assert reasons[VALID_CSV_LINE + ","] == ("1.csv", "more fields than the header")


@pytest.mark.parametrize("whole_file_bytes", [0, 200, 10_000])
def test_directory_and_archive_readers_return_same_lines(
    spark, archive, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", whole_file_bytes)
    input_dir = write_files(
        tmp_path / "入力 1%",
        {f"{file_id}.csv": text for file_id, text in FILES.items()},
    )
    actual_df = exports.read_lines(spark, input_dir)
    expected_df = exports.read_archive_lines(archive)
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))
    assert_same_rows(
        collect_records(exports.check_columns(actual_df)),
        collect_records(exports.check_columns(expected_df)),
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000])
def test_same_named_files_in_subdirectories_use_their_own_headers(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", whole_file_bytes)
    contents_by_name = {
        "1.csv": FILES[2],
        "day=1/1.csv": f"{HEADER}\n{VALID_CSV_LINE}",
        "2020/deep/1.csv": FILES[2],
        "2020/1.csv": "",
    }
    lines_df = exports.read_lines(spark, write_files(tmp_path, contents_by_name))
    assert {row.file_name for row in lines_df.collect()} == set(contents_by_name)
    assert exports.check_columns(lines_df).count() == len(contents_by_name) * len(
        FIELDS
    )
    assert [
        (row.body_weight, row.carried_weight)
        for row in exports.parse_lines(lines_df).collect()
    ] == [(480, 55)] * 3


def test_lenient_parsing_recovers_lines_and_nulls_invalid_fields(spark, tmp_path):
    # Synthetic data: every line except the first is malformed.
    outcomes = {
        VALID_CSV_LINE: None,
        "１２,2020-1-5,3.00 ,０.５,,,,,,,,１": (
            "recovered",
            12,
            date(2020, 1, 5),
            3,
            0.5,
            "１",
            [],
        ),
        "1.0,２０２０/02/29,2.5,▲1": (
            "recovered",
            1,
            date(2020, 2, 29),
            None,
            None,
            None,
            ["finish_pos", "margin"],
        ),
        "1,2020-1/5,3.,NA": (
            "recovered",
            1,
            None,
            None,
            None,
            None,
            ["race_date", "finish_pos"],
        ),
        "1,2021/2/29": ("recovered", 1, None, None, None, None, ["race_date"]),
        HEADER.replace("next_top3", '"next_top3"'): ("header", *[None] * 6),
        VALID_CSV_LINE + ",": ("overlong", *[None] * 6),
    }
    input_dir = write_files(
        tmp_path / "in",
        {"1.csv": "\n".join([HEADER, *outcomes]), "3.csv": FILES[3] + "word"},
    )
    for _ in range(2):
        recovered = recover_exports(spark, input_dir, str(tmp_path / "out"))
    columns = [
        "status",
        "race_id",
        "race_date",
        "finish_pos",
        "margin",
        "sex",
        "lost_fields",
    ]
    assert (
        list(map(tuple, recovered.lines.orderBy("line_no").select(columns).collect()))
        == list(outcomes.values())[1:]
    )
    assert {row.text for row in recovered.quarantine.collect()} == set(
        list(outcomes)[-2:]
    )
    lenient_options = ParseOptions(
        full_width_digits=True, whole_decimals=True, date_separators="-"
    )
    assert (
        ingest_exports(
            spark, input_dir, str(tmp_path / "out"), spellings=lenient_options
        ).runs.count()
        == 2
    )


def test_recovery_covers_exactly_the_bad_lines(spark, data_dir):
    lines = expected_lines(read_archived_exports(data_dir))
    bad_line_keys = [
        (row["file_id"], row["line_no"]) for row in lines if row["status"] == "bad_line"
    ]
    assert sorted(
        row[:2] for row in workflows.quarantine_recovery(spark, data_dir).collect()
    ) == sorted(bad_line_keys)


def test_annotation_preserves_all_input_columns(spark, tmp_path):
    input_lines = [
        f'#馬名,{HEADER},pred_prob,"a,""b""",',
        f'#007,{VALID_CSV_LINE},NA," \\ ""x"",",ｱ ',
        f"short,{VALID_CSV_LINE}",
    ]
    input_lines += ["winner,,,1", "bad,x"]
    input_dir = write_files(
        tmp_path / "in",
        {
            "1.csv": "\n".join(input_lines),
            "2.csv": f"{HEADER}\n{VALID_CSV_LINE}",
            "3.csv": "馬名\nx",
        },
    )
    save_package(spark, TWO_TREE_MODEL, str(tmp_path / "model"))
    result = annotate_exports(
        spark, input_dir, str(tmp_path / "model"), str(tmp_path / "out")
    )
    full_row, short_row, standard_row = result.predictions.orderBy(
        "file_id", "line_no"
    ).collect()
    assert full_row.extra_names == ["#馬名", "pred_prob", 'a,"b"', ""]
    assert full_row.extra_values == ["#007", None, ' \\ "x",', "ｱ "]
    assert (
        short_row.extra_values == ["short", None, None, None]
        and standard_row.extra_names == standard_row.extra_values == []
    )
    assert (
        full_row.pred_prob
        == standard_row.pred_prob
        == pytest.approx(plain.sigmoid(0.5))
    )
    ((header, *lines),) = read_report_lines(
        tmp_path / "out" / "annotated.csv" / "file_id=1" / "part=0"
    )
    assert [header, lines[0]] == [
        f"{input_lines[0]},pred_prob,pred_label",
        f"{input_lines[1]},{full_row.pred_prob},1",
    ]
    assert [len(fields) for fields in csv.reader([header, *lines])] == [19] * 3
    assert result.quarantine.count() == 2 and {
        row.file_id for row in result.absent_features.collect()
    } == {3}


def test_annotation_uses_single_cached_relation(spark, tmp_path, executed_plans):
    # Synthetic data: a duplicated file, a file with a null ID, and files that produce no scored lines.
    mixed_content = "\n".join(
        [HEADER, ",,1", VALID_CSV_LINE, "", ",", "bad", ",,2"]
    ).encode("cp932")
    contents = [
        (1, mixed_content),
        (1, mixed_content),
        (None, mixed_content),
        (2, None),
        (3, b""),
        (4, FILES[4].encode("cp932")),
    ]
    files_df = create_small_dataframe(
        spark, contents, "file_id bigint, file_bytes binary"
    ).selectExpr("*", "'x.csv' AS file_name")
    files_df.write.parquet(str(tmp_path / "in.parquet"))
    save_package(spark, TWO_TREE_MODEL, str(tmp_path / "model"))
    result = annotate_exports(
        spark,
        str(tmp_path / "in.parquet"),
        str(tmp_path / "model"),
        str(tmp_path / "out"),
    )
    assert max(plan.count(") InMemoryRelation") for plan in executed_plans()) == 1

    expected = [
        {"file_id": file_id, "line_no": line_no, "pred_prob": float(plain.sigmoid(0.5))}
        for file_id in (1, 1, None)
        for line_no in (3, 7)
    ]
    assert_same_rows(collect_records(result.predictions.select(*expected[0])), expected)
    assert [row.text for row in result.quarantine.collect()] == ["bad"] * 3
    assert {row.file_id for row in result.absent_features.collect()} == {3}
    report_dir = tmp_path / "out" / "annotated.csv"
    ((header, *lines),) = read_report_lines(report_dir / "file_id=1" / "part=0")
    assert (
        header == f"{HEADER},pred_prob,pred_label"
        and len(list(report_dir.glob("file_id=*"))) == 2
    )
    assert [line.split(",")[2] for line in lines] == ["3", "3", "2", "2"]


def test_write_annotated_orders_lines_with_single_sort(spark, tmp_path, executed_plans):
    columns = [
        "id % 3 AS file_id",
        "id + 2 AS line_no",
        "string(id) AS text",
        "'n' AS header",
        "1 AS header_fields",
    ]
    scored_df = spark.range(899, -1, -1, 5).selectExpr(
        *columns, "0.5D AS pred_prob", "1 AS pred_label"
    )
    reports.write_annotated(scored_df, str(tmp_path))
    assert (
        sum(
            plan.partition("Initial Plan")[0].count("Sort (")
            for plan in executed_plans()
        )
        == 1
    )
    for file_id in range(3):
        (lines,) = read_report_lines(
            tmp_path / reports.ANNOTATED_FILE / f"file_id={file_id}" / "part=0"
        )
        assert lines == [
            "n,pred_prob,pred_label",
            *(f"{number},0.5,1" for number in range(file_id, 900, 3)),
        ]


def test_direct_task_writes_match_spark_writer_without_extra_files(
    spark, tiny_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "出力 1%"
    report_dir = output_dir / "annotated.csv"

    def annotate_and_read_files(pattern: str) -> list:
        prediction.annotate_exports(spark, tiny_dir, output_dir=str(output_dir))
        assert (report_dir / "_SUCCESS").exists()
        return sorted(
            (path.parent, path.read_bytes())
            for path in report_dir.glob(f"*/*/{pattern}")
        )

    with monkeypatch.context() as patch:
        patch.setattr(reports, "mounted_path", lambda spark, path: None)
        expected = annotate_and_read_files("part-*.csv")
    (report_dir / "file_id=0" / "part=0").mkdir(parents=True)
    (report_dir / "file_id=0" / "part=0" / "part-00000.csv").write_text(
        "of an earlier run"
    )
    assert len(expected) > 1 and annotate_and_read_files("*") == expected


def test_decoding_error_rejects_only_affected_line(spark, tmp_path):
    # Synthetic data: the last line is truncated in the middle of a two-byte character.
    (tmp_path / "東京 1+2.CSV").write_bytes(
        f"{HEADER}\n{VALID_CSV_LINE}\n1,,,,,,,,,,,".encode("cp932") + b"\x89"
    )
    parsed_rows = (
        exports.parse_lines(exports.read_lines(spark, str(tmp_path)))
        .orderBy("line_no")
        .collect()
    )
    assert [(row.file_name, row.reason) for row in parsed_rows] == [
        ("東京 1+2.CSV", None),
        ("東京 1+2.CSV", "not valid CP932"),
    ]


def test_archive_ingest_matches_python_csv_reader(spark, data_dir):
    assert_same_rows(
        collect_records(workflows.export_ingest(spark, data_dir)),
        expected_lines(read_archived_exports(data_dir)),
    )


def test_column_check_reports_every_field_per_archived_export(spark, data_dir):
    files = {
        file_id: plain.read_export(content)
        for file_id, content in read_archived_exports(data_dir).items()
    }
    expected = [
        {
            "file_id": file_id,
            "column_name": field.name,
            "column_role": RACE_SPEC.roles[field.name],
            "present": field.header in header,
            "header_position": (
                header.index(field.header) + 1 if field.header in header else None
            ),
            "header_fields": len(header),
            "data_lines": len(lines),
        }
        for file_id, (header, lines) in files.items()
        for field in FIELDS
    ]
    assert_same_rows(
        collect_records(workflows.export_column_check(spark, data_dir)), expected
    )


def test_exports_are_scored_with_or_without_label_and_position(
    spark, data_dir, tmp_path
):
    headers = {field.name: field.header for field in FIELDS}
    eligible_rows = []
    missing_features = set()
    for file_id, content in read_archived_exports(data_dir).items():
        header, lines = plain.read_export(content)
        missing_in_file = {
            (file_id, name)
            for name in CORE_FEATURES.names
            if headers[name] not in header
        }
        missing_features |= missing_in_file
        for line_no, values in lines.items():
            if (
                values
                and not missing_in_file
                and (
                    headers["finish_pos"] not in header
                    or (values["finish_pos"] or 0) > 1
                )
            ):
                eligible_rows.append({"file_id": file_id, "line_no": line_no, **values})
    nodes_pdf = pd.read_parquet(f"{data_dir}/tree_nodes.parquet").query(
        "package_name == 'current'"
    )
    probabilities = plain.sigmoid(
        plain.staged_scores(nodes_pdf, pd.DataFrame(eligible_rows))[-1]
    ).tolist()
    expected = [
        {name: row[name] for name in ("file_id", "line_no", "race_id", "finish_pos")}
        | {"pred_prob": probability, "pred_label": int(probability >= 0.55)}
        for row, probability in zip(eligible_rows, probabilities)
    ]
    assert_same_rows(
        collect_records(
            prediction.predict_export_files(spark, data_dir, output_dir=str(tmp_path))
        ),
        expected,
    )
    assert any(row["finish_pos"] is None for row in expected)
    assert (
        set(pd.read_parquet(tmp_path / "absent_features").itertuples(index=False))
        == missing_features
    )
    assert set(pd.read_parquet(tmp_path / "quarantine").status) == {
        "bad_line",
        "missing_columns",
    }
