"""Tests for CSV ingestion with differing headers, inconsistent value formats and malformed files.

All CSV lines are synthetic test data.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest
from bandcast.plans import ingest
from tests.tables import write_tables


def write_files(base_dir, **contents):
    for name, text in contents.items():
        (base_dir / name).mkdir(parents=True)
        (base_dir / name / "rows.csv").write_text(text)
    return f"{base_dir}/*/rows.csv"


def test_inferred_schema_fits_all_accepted_rows(spark, tmp_path):
    header_a = "dt,product_id,flag,count,note,none"
    header_b = "product_id,flag,since,dt"
    lines = [
        ("a", ""),
        ("a", header_a),
        ("a", '2024-05-09 23:59:59,SKU-1,1,+7,"say ""hi"", ok",NA'),
        ("a", header_a),
        ("a", ", 007 ,0,,12,"),
        ("a", "2024-02-30,1,word,word,,"),
        ("a", "2024-05-09 24:00:00,1,,,,"),
        ("a", "2024-05-09,NA,,,,"),
        ("b", header_b),
        ("b", "8,1.0,2020-01-31,2024-05-10T00:00:00"),
        ("b", '8,"1,,'),
        ("c", "a file without a header"),
    ]
    rows = [
        {"line_no": n, "file_name": f, "line_text": text}
        for n, (f, text) in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path / "data", history_csv=rows)
    cells = ingest.load_inferred_csv(spark, data_dir, str(tmp_path / "out")).collect()

    expected = {
        "dt": ("date", date(2024, 5, 9), None, date(2024, 5, 10)),
        "product_id": ("string", "SKU-1", "007", "8"),
        "flag": ("double", 1.0, 0.0, 1.0),
        "count": ("bigint", 7, None, None),
        "note": ("string", 'say "hi", ok', "12", None),
        "none": ("double", None, None, None),
        "since": ("date", None, None, date(2020, 1, 31)),
    }
    dtypes = ("bigint", "double", "date", "string")
    assert len(cells) == 21 and set(cells) == {
        (
            "history_csv",
            line_no,
            name,
            column_type,
            *(value if dtype == column_type else None for dtype in dtypes),
        )
        for name, (column_type, *values) in expected.items()
        for line_no, value in zip((2, 4, 9), values)
    }
    rejected = pq.read_table(tmp_path / "out/history_csv/rejected").sort_by("line_no")
    assert rejected.to_pylist() == [rows[line_no] for line_no in (5, 6, 7, 10, 11)]
