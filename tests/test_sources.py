from __future__ import annotations

from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError

from riskweave.sources import entry_files, keyed_table
from riskweave.sources.csv_files import read_csv, write_csv
from riskweave.sources.keyed_table import KeyedTable, find_compaction_start
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import (
    MissingColumnsError,
    read_table,
    create_small_dataframe,
)


def test_csv_is_read_by_header_with_declared_types(spark, tmp_path):
    text = "STATUS,note,SK_ID_BUREAU,MONTHS_BALANCE\n0,x,5000000000,-1\n01,y,7,\n"
    (tmp_path / "BUREAU_balance.csv").write_text(text)
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert df.schema == SCHEMAS["bureau_balance"]
    assert df.collect() == [(5_000_000_000, -1.0, "0"), (7, None, "01")]


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b,c\n1,1.5,x\n2,,\n")
    assert read_csv(spark, str(tmp_path / "any.csv")).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("months_balance,status\n-1,C\n")
    with pytest.raises(
        MissingColumnsError, match="bureau_balance lacks required columns: sk_id_bureau"
    ):
        read_table(spark, str(tmp_path), "bureau_balance")
    with pytest.raises(
        FileNotFoundError, match="neither bureau.parquet nor bureau.csv"
    ):
        read_table(spark, str(tmp_path), "bureau")


def test_text_in_numeric_column_raises(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text(
        "sk_id_bureau,months_balance,status\n1,soon,C\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "bureau_balance").toArrow()


def test_csv_export_overwrites_and_round_trips_losslessly(spark, tmp_path):
    records = [
        (2**62, 0.1 + 0.2, ' "a",\\b\n#é '),
        (-1, float("-inf"), "null"),
        (0, 5e-324, None),
    ]
    df = create_small_dataframe(spark, records, "id long, number double, text string")
    for _ in range(2):
        path = write_csv(df, str(tmp_path), "export")
    assert sorted(
        read_csv(spark, path, df.schema, multi_line=True).collect()
    ) == sorted(records)
    assert read_csv(
        spark, write_csv(df.limit(0), str(tmp_path), "export", ["id"]), df.schema
    ).isEmpty()


# Synthetic CSV lines for the header sk_id_curr,amt_credit,occupation_type; most are intentionally malformed.
LINE_PARSING_CASES = {
    '+7,-.5E1,"a ""b"", c"': ("ok", 7, -5.0, 'a "b", c'),
    '"8","1.",""': ("ok", 8, 1.0, None),
    "9,, x ": ("ok", 9, None, " x "),
    "1,2": ("bad_shape", None, None, None),
    "1,2,3,4": ("bad_shape", None, None, None),
    '1,2,"open': ("bad_shape", None, None, None),
    '1,2,"a"b': ("bad_shape", None, None, None),
    ",x,y": ("bad_key", None, None, None),
    "1.0,2,y": ("bad_key", None, None, None),
    "9223372036854775808,2,y": ("bad_key", None, None, None),
    "1, 2,y": ("bad_number", None, None, None),
    "1,NaN,y": ("bad_number", None, None, None),
    "1,1e999,y": ("bad_number", None, None, None),
    '1,2,"'
    + 'long ""note"", ' * 20_000
    + '"': ("ok", 1, 2.0, 'long "note", ' * 20_000),
}


@pytest.mark.parametrize("lines_per_chunk", [4, 500])
def test_parse_lines_assigns_first_matching_status(spark, monkeypatch, lines_per_chunk):
    monkeypatch.setattr(entry_files, "_LINES_PER_CHUNK", lines_per_chunk)
    content = "\r\n".join(
        [
            "\N{BYTE ORDER MARK}SK_ID_CURR,amt_credit,occupation_type",
            "",
            *LINE_PARSING_CASES,
        ]
    )
    files = create_small_dataframe(
        spark,
        [(1, "a.csv", datetime(2024, 3, 4, tzinfo=UTC), content)],
        SCHEMAS["entry_files"],
    )
    lines = entry_files.parse_lines(files)
    parsed = entry_files.as_applications(lines, ["line_no", "status"]).sort("line_no")
    assert parsed.select(
        "status", "sk_id_curr", "amt_credit", "occupation_type"
    ).collect() == list(LINE_PARSING_CASES.values())
    expected = [
        (line_no, line, row[0])
        for line_no, (line, row) in enumerate(LINE_PARSING_CASES.items(), 3)
        if row[0] != "ok"
    ]
    assert (
        sorted(
            entry_files.get_rejected_lines(lines)
            .select("line_no", "line", "reason")
            .collect()
        )
        == expected
    )


def make_versioned_df(spark, *records):
    return create_small_dataframe(spark, records, "id long, version int, note string")


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_upsert_keeps_highest_version_across_snapshots(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", max_broadcast)
    monkeypatch.setattr(keyed_table, "LOOSE_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(
        make_versioned_df(spark, (1, 5, "newest"), (2, None, "unversioned")), "a"
    )
    table.upsert(make_versioned_df(spark, (2, 0, "replaces"), (3, 1, "inserted")), "b")
    table.upsert(make_versioned_df(spark, (3, 1, "later delivery")), "c")
    table.upsert(make_versioned_df(spark, (1, 4, "late")), "d")
    table.upsert(make_versioned_df(spark, (3, 9, "applied before")), "b")
    assert sorted(table.read().collect()) == [
        (1, 5, "newest"),
        (2, 0, "replaces"),
        (3, 1, "later delivery"),
    ]


def test_failed_upsert_is_not_visible_until_retried(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(make_versioned_df(spark, (1, 1, "first")), "a")

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(keyed_table.files, "publish_json", raise_connection_error)
        table.upsert(make_versioned_df(spark, (1, 2, "half written")), "b")
    assert table.has_applied("a") and not table.has_applied("b")
    assert table.read().first().note == "first"
    table.upsert(make_versioned_df(spark, (1, 2, "second")), "b")
    assert table.read().collect() == [(1, 2, "second")]


def test_small_upserts_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "LOOSE_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(
        spark.range(20_000).selectExpr("id", "3 AS version", "md5(string(id)) AS note"),
        "start",
    )
    [large_part] = table.manifest().parts
    for day in range(7):
        table.upsert(
            make_versioned_df(spark, (day, day, "changed"), (-1, 0, f"day {day}")),
            f"day-{day}",
        )
        manifest = table.manifest()
        assert (
            manifest.number == day + 2
            and manifest.parts[0] == large_part
            and len(manifest.parts) <= 4
        )
    assert (
        all(table.has_applied(f"day-{day}") for day in range(7))
        and table.read().count() == 20_001
    )
    changed_rows = sorted(table.read().where("length(note) < 32").collect())
    assert changed_rows == [
        (-1, 0, "day 6"),
        *((day, day, "changed") for day in range(3, 7)),
    ]


def test_part_count_and_write_amplification_grow_logarithmically():
    part_sizes, rewritten_size = [], 0
    for _ in range(1024):
        part_sizes.append(1)
        if (start := find_compaction_start(part_sizes)) is not None:
            part_sizes[start:] = [sum(part_sizes[start:])]
            rewritten_size += part_sizes[-1]
        assert len(part_sizes) <= 10
    assert rewritten_size <= 10 * 1024
