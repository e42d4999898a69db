"""Importing CSV files in parallel. All files, and the damage in them, are made up for the tests."""

import csv
import gzip
import random

import pytest

from brinelab.cluster import Workspace, setting
from brinelab.sources.csv_import import CsvScan, import_csv
from brinelab.sources.files import Outputs
from brinelab.sources.records import read_records
from tests.helpers import get_executed_plan, read_report

FIELD_FRAGMENTS = ["a", " ", ",", '"', '""', "\\", "é😀", "1"]


def override_max_partition_bytes(spark, n_bytes):
    return setting(spark, "spark.sql.files.maxPartitionBytes", str(n_bytes))


def write_records(path, records, line_end="\r\n"):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(records)
    return str(path)


@pytest.mark.parametrize(
    ("multi_line", "line_end"), [(False, "\r\n"), (True, "\r\n"), (True, "\n")]
)
def test_reads_single_file_in_parallel_without_data_loss(
    spark, tmp_path, multi_line, line_end
):
    rng = random.Random(0)
    fragments = (
        FIELD_FRAGMENTS
        + ["\n", "\r\n", "\n\n", '"\n', '\n",', "\n7,x,y\n"] * multi_line
    )
    records = [
        [str(n), *("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "ab")]
        for n in range(400)
    ]
    # This field spans several input splits, and its embedded newlines make it look like multiple records.
    records[200][1] = f"8,x,y{chr(10) * multi_line}" * 900
    path = write_records(tmp_path / "big.csv", [["id", "a", "b"], *records], line_end)
    with override_max_partition_bytes(spark, 900), Workspace(spark) as workspace:
        assert (
            read_records(path, workspace, multi_line=False).rdd.getNumPartitions() > 10
        )
        scan = CsvScan(path, workspace, multi_line)
        actual = sorted(
            map(list, scan.accepted().collect()), key=lambda record: int(record[0])
        )
        assert actual == [[value or None for value in record] for record in records]
        assert scan.quarantined().isEmpty() and "Python" not in get_executed_plan(
            scan.accepted()
        )


def test_infers_types_from_valid_records_and_quarantines_malformed_records(
    spark, tmp_path
):
    header = "whole,huge,mixed,padded,special,none,,Whole,a.b (c)"
    valid_lines = [
        "-9223372036854775808,9223372036854775808,1, 1,NaN,,x,1,1",
        '+7,1,"-.5e1",2,1d,"",y,,2',
    ]
    malformed = {
        "x,y": "too_few_fields",
        "x,2,3,4,5,6,7,8,9,": "too_many_fields",
        'x,a"b,3,4,5,6,7,8,9': "bad_quoting",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(
        "\n".join([header, valid_lines[0], "", *malformed])
    )
    (tmp_path / "in/2.csv.gz").write_bytes(
        gzip.compress(f"{header}\r\n{valid_lines[1]}\r\n".encode())
    )
    valid_df, quarantine_df, column_types = import_csv(
        tmp_path / "in", Outputs(spark, tmp_path), "t"
    )

    assert list(column_types.values()) == [
        "integer",
        "decimal",
        "decimal",
        *["text"] * 4,
        "integer",
        "integer",
    ]
    assert valid_df.columns[-3:] == ["column_7", "Whole_2", "a.b (c)"]
    assert sorted(map(tuple, valid_df.collect())) == [
        (-(2**63), 2.0**63, 1.0, " 1", "NaN", None, "x", 1, 1),
        (7, 1.0, -5.0, "2", "1d", None, "y", None, 2),
    ]
    assert dict(quarantine_df.select("text", "reason").collect()) == malformed
    assert read_report(tmp_path, "t_counts").values[:, 1:].tolist() == [[1, 3], [1, 0]]
    assert dict(read_report(tmp_path, "t_columns").values[:, 1:]) == column_types


def test_unbalanced_quote_quarantines_lines_up_to_next_quote_with_bounded_record_size(
    spark, tmp_path
):
    trailing_lines = [f"{number},plain" for number in range(10, 60)]
    lines = [
        "id,text",
        '1,"stray',
        "2,lost",
        '3,"quoted"',
        '4,"fine',
        'again"',
        '5,"never closed',
        *trailing_lines,
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with override_max_partition_bytes(spark, 100), Workspace(spark) as workspace:
        scan = CsvScan(
            tmp_path / "a.csv", workspace, multi_line=True, max_record_bytes=200
        )
        assert list(map(tuple, scan.accepted().collect())) == [("4", "fine\nagain")]
        expected = {"\n".join(lines[1:4]): "bad_quoting"} | dict.fromkeys(
            lines[6:], "unclosed_quote"
        )
        assert dict(scan.quarantined().select("text", "reason").collect()) == expected


def test_rejects_missing_or_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    (tmp_path / "3.csv").write_text("")
    with Workspace(spark) as workspace:
        header_only_scan = CsvScan(tmp_path / "1.csv", workspace)
        assert (
            header_only_scan.infer_kinds() == {"a": "text", "b": "text"}
            and header_only_scan.accepted().isEmpty()
        )
        for path in (tmp_path, tmp_path / "3.csv"):
            with pytest.raises(ValueError, match="header"):
                CsvScan(path, workspace)
