"""Helpers for copying a data directory with synthetic edge-case values injected into its tables."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.sources.schemas import APPLICATION_SCHEMA, SCHEMAS

EDGE_CASE_NUMBERS = [None, np.nan, np.inf, -np.inf, 0.0, -0.0, 365243.0, -1.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    "XNA",
    "xna",
    " padded ",
    "back`tick.dot",
    'say "a,b"',
    "it's \\ odd",
    "two\nlines",
    "ǅ😀",
]
EDGE_CASE_FRACTION = 0.01

# Tables that may contain duplicate rows. One row is duplicated until it makes up a third of the table.
TABLES_WITH_DUPLICATES = (
    "bureau",
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name == "entry_files":
            table = pa.concat_tables([table, _make_edge_case_entry_files(table.schema)])
        elif name != "model_nodes":
            table = pa.table(
                [_inject_edge_case_values(column, rng) for column in table.columns],
                table.schema,
            )
        if name in TABLES_WITH_DUPLICATES:
            table = pa.concat_tables(
                [table, table.take(np.full(table.num_rows // 2, 11))]
            )
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), target_dir / f"{name}.parquet"
        )


def _inject_edge_case_values(
    column: pa.ChunkedArray, rng: np.random.Generator
) -> pa.Array:
    edge_cases = {pa.float64(): EDGE_CASE_NUMBERS, pa.string(): EDGE_CASE_TEXTS}.get(
        column.type
    )
    values = column.to_pylist()
    if edge_cases:
        candidate_indices = (
            rng.choice(len(edge_cases), size=3, replace=False)
            if edge_cases is EDGE_CASE_TEXTS
            else range(len(edge_cases))
        )
        for row_index in np.flatnonzero(rng.random(len(values)) < EDGE_CASE_FRACTION):
            values[row_index] = edge_cases[rng.choice(candidate_indices)]
    return pa.array(values, column.type)


def _make_edge_case_entry_files(schema: pa.Schema) -> pa.Table:
    full_header = ",".join(APPLICATION_SCHEMA.names)
    empty_fields = "," * (len(APPLICATION_SCHEMA.names) - 1)
    contents = [
        "",
        "\n1,2\n",
        '"sk_id_curr,amt_credit\n1,2',
        '\N{BYTE ORDER MARK}"SK_ID_CURR",amt_credit,AMT_CREDIT,occupation_type,\r\n\r\n1,+.5e1,x,"a ""b"", c",\r\n',
        "sk_id_curr,amt_credit\n2,1e999\n3,NaN\n4, 5\n5,1d\n9223372036854775808,1\n6.0,1\n+7,5.\n8,1,2\n9\n10,7\r",
        'sk_id_curr,occupation_type\n11,ab"c\n12,"ab"c\n13,"open\n14,""\n15,""""\n-9223372036854775808, \n',
        "\n".join(
            [
                full_header,
                *(f"{key}{empty_fields}" for key in (70000001, 70000001, 70000001, 16)),
            ]
        ),
    ]
    sent_at = datetime(2024, 3, 9, 23, 59, 59, tzinfo=UTC)
    files = [
        {
            "file_id": 10**12 + index,
            "file_name": "odd.csv",
            "sent_at": sent_at,
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
    return pa.Table.from_pylist(files, schema)
