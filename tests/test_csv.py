from __future__ import annotations

import pytest

from ringdesk.sources.csv_files import read_csv, read_csv_inferred, write_csv
from ringdesk.sources.schemas import CALL_LOG
from tests.support import assert_rows_equal, at


def test_types_are_inferred_except_for_ids(spark, tmp_path):
    path = tmp_path / "calls.csv"
    path.write_text("id,count,share,time\n007,3,0.5,2025-03-09 02:30:00\n008,,1,\n")
    df = read_csv_inferred(spark, str(path), text=["id"])
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "int",
        "double",
        "timestamp_ntz",
    ]
    assert_rows_equal(
        df, [("007", 3, 0.5, at("2025-03-09 02:30")), ("008", None, 1.0, None)]
    )


def test_malformed_line_affects_only_its_own_fields(spark, tmp_path):
    # Synthetic malformed input: an invalid number, missing fields and an unclosed quote.
    lines = [
        ",".join(CALL_LOG),
        "a,n/a,2,end,3,4,S1",
        "b,1",
        'c,1,2,"end',
        "d,1,2,end,3,4,S1,more",
    ]
    (tmp_path / "calls.csv").write_text("\n".join(lines))
    expected = [
        ("a", None, 2.0, "end", 3.0, 4.0, "S1"),
        ("b", 1.0, None, None, None, None, None),
        ("c", 1.0, 2.0, "end", None, None, None),
        ("d", 1.0, 2.0, "end", 3.0, 4.0, "S1"),
    ]
    assert_rows_equal(read_csv(spark, str(tmp_path), CALL_LOG), expected)


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    for row_count in (5, 2):
        write_csv(spark.range(row_count), str(tmp_path))
    assert spark.read.csv(str(tmp_path), header=True).count() == 2
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"
