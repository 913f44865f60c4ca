from __future__ import annotations

import pytest
from riskweave.plans.preprocessing import read_features
from riskweave.sources.csv_files import read_csv
from tests.helpers import make_feature_table


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    csv_dir = tmp_path / "sent.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text("﻿x,TARGET,y,SK_ID_CURR\r\n1.5,1.0,2,7\r\n")
    (csv_dir / "2.csv").write_text("sk_id_curr,y,x,Target\n8,4,3,0\n")
    assert sorted(read_features(spark, str(csv_dir)).rows.collect()) == [
        (7, 1, [1.5, 2.0]),
        (8, 0, [3.0, 4.0]),
    ]
    assert read_features(spark, str(csv_dir / "2.csv")).names == ("y", "x")
    (csv_dir / "3.csv").write_text("sk_id_curr,x\n9,1\n")
    with pytest.raises(ValueError, match="one set of columns"):
        read_features(spark, str(csv_dir))


def test_reads_multiline_fields_from_file_or_directory(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n')
    for path in (tmp_path, tmp_path / "notes.csv"):
        assert read_csv(spark, str(path), multi_line=True).collect() == [
            (1, "two\nlines")
        ]
