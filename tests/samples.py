"""Small input tables for tests. All merchants, names and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.features import FEATURES
from holdfast.sources import tables

COLUMNS = {
    "consolidated_transactions": tables.LOADED_TRANSACTIONS,
    "merchant_status": tables.STATUS,
    "status_updates": tables.STATUS_UPDATES,
    "transaction_dump": tables.DUMP_LINES,
    "prediction_log": tables.PREDICTIONS,
    "ensemble_nodes": tables.NODES,
    "orders": {
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
        "o_totalprice": "double",
    },
    "customer": {"c_custkey": "bigint"},
}

_ARROW_TYPES = {
    tables.KEY: pa.int64(),
    tables.MONEY: pa.decimal128(18, 2),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {
    tables.MONEY: Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}

NOW = datetime(2024, 7, 1, 12)
HOT_MERCHANT = 500
MAX_AMOUNT = "9999999999999999.99"

EDGE_NAMES = [
    None,
    "",
    "NULL",
    "  padded  ",
    'say "hi", then go',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    '"',
    '""',
    "Cafe\u0301 北京 🙂",
    "\ufeffmarked",
    "x" * 5000,
]

# Each merchant's name describes the edge case its transactions cover.
EDGE_STATUS = [
    (1, "window edges", "active", None),
    (2, "cut-off", "churn", "2024-03-01"),
    (3, "one transaction", "active", None),
    (4, "intraday", "active", None),
    (5, "zero denominator", "active", None),
    (6, "null status", None, None),
    (7, "no transactions", "active", None),
    (8, "null amounts", "Churn", None),
    (9, "active with a date", "active", "2024-05-01"),
    (10, "churn without a date", "churn", None),
]
EDGE_TRANSACTIONS = [
    (1, "2024-06-23 12:00:01", 2),
    *[
        (1, NOW - timedelta(days=days_ago), amount)
        for days_ago, amount in zip(
            (0, 8, 30, 31, 60, 61, 90, 91, 180, 181), (1, *(2**n for n in range(2, 11)))
        )
    ],
    (2, "2024-02-20", 10),
    (2, "2024-03-01", 30),
    (2, "2024-03-01 09:00", 500),
    (2, "2024-08-01", 900),
    (3, "2024-06-11 12:00", 50),
    (4, "2024-06-29 23:00", 10),
    (4, "2024-06-30 01:00", 20),
    (4, "2024-06-30 01:00", 30),
    (4, "2024-06-30 09:00", None),
    (5, "2024-06-20 12:00", 4),
    (5, "2024-05-01 12:00", -5),
    (6, "2024-09-01", 70),
    (8, "2024-06-01 12:00", None),
    (8, "2024-06-05 12:00", None),
    (9, "2024-04-01 12:00", 5),
    (9, "2024-06-01 12:00", 6),
    (9, None, 7),
    (10, "2023-07-02 12:00", 8),
    (10, None, 2),
    (99, "2024-10-01", 80),
    (None, "2024-11-01", 90),
]

# Raw export lines mapped to their expected validation result, or None if the line is skipped.
DUMP_LINES = {
    "LCTN_ID,TRAN_DT,TRAN_AM": None,
    "": None,
    "   ": None,
    "1,2024-02-29 23:59:59.123456,-0.5": "ok",
    " 007 , 0001-01-01 , 9999999999999999.99 ": "ok",
    "2,2024-03-10 02:30:00,1": "ok",
    "3,1582-10-10,NaN": "ok",
    ",,": "ok",
    "\t": "field_count",
    "1,2024-01-01": "field_count",
    "1,2024-01-01,1,000.00": "field_count",
    " LCTN_ID,TRAN_DT,TRAN_AM": "lctn_id",
    "-1,2024-01-01,1": "lctn_id",
    "1234567890123456789,2024-01-01,1": "lctn_id",
    "１,nonsense,1": "lctn_id",
    "1,2023-02-29,1": "tran_dt",
    "1,0000-01-01,1": "tran_dt",
    "1,2024-01-01 24:00:00,1": "tran_dt",
    "1,2024-01-01T10:00:00,1": "tran_dt",
    "1,2024-01-01 10:00:00.1234567,1": "tran_dt",
    "1,31-01-2024,x": "tran_dt",
    "1,2024-01-01,1.": "tran_am",
    "1,2024-01-01,1.234": "tran_am",
    "1,2024-01-01,+1": "tran_am",
    "1,2024-01-01,nan": "tran_am",
    "1,2024-01-01,1\n": "tran_am",
    "1,2024-01-01,12345678901234567": "tran_am",
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table. Dates, timestamps and amounts may be strings; omitted trailing values become null."""
    columns = {}
    for position, (column, dtype) in enumerate(COLUMNS[table_name].items()):
        values = [row[position] if position < len(row) else None for row in rows]
        if dtype in _PARSERS:
            values = [
                None if value is None else _PARSERS[dtype](str(value))
                for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    dtypes = {
        column: "bigint" if dtype == tables.KEY else dtype
        for column, dtype in COLUMNS[table_name].items()
    }
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ", ".join(map(" ".join, dtypes.items()))
    )


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as two Parquet files and return the data directory path."""
    for table_name, rows in rows_by_table.items():
        table_dir = Path(tables.table_path(str(data_dir), table_name))
        table_dir.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                make_arrow_table(table_name, rows[part::2]),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, covering nulls, duplicates, conflicts, extreme values and skewed keys."""
    rng = random.Random(7)
    prices = [
        1.005,
        2.675,
        -0.125,
        10.0,
        123.456,
        float("nan"),
        float("inf"),
        1e15,
        None,
    ]
    return {
        "consolidated_transactions": _edge_case_transactions(rng),
        "merchant_status": _edge_case_status(rng),
        "status_updates": _edge_case_updates(rng),
        "transaction_dump": [
            (i, f"day-{i % 3}", line) for i, line in enumerate([*DUMP_LINES] * 2)
        ],
        "prediction_log": _edge_case_predictions(rng),
        "ensemble_nodes": random_nodes(rng),
        "orders": [
            (
                rng.choice([1, 1, 2, 3, 9, None]),
                rng.choice([_random_timestamp(rng), NOW, None]),
                rng.choice(prices),
            )
            for _ in range(120)
        ],
        "customer": [(customer_id,) for customer_id in range(5)],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return NOW - timedelta(microseconds=rng.randrange(300 * 86_400_000_000))


def _edge_case_transactions(rng: random.Random) -> list[tuple]:
    def random_amount() -> Decimal | None:
        return (
            None if rng.random() < 0.05 else Decimal(rng.randrange(-2000, 20000)) / 100
        )

    rows = [
        *EDGE_TRANSACTIONS,
        *[(11, _random_timestamp(rng), MAX_AMOUNT) for _ in range(20)],
        *[(12, None, 3)] * 3,
        (13, "2024-03-09 02:30", 1),
        (13, "2024-03-10 02:30", 1),
        (13, "2024-03-11 02:29:59.999999", 1),
        (14, "1969-12-31 23:59:59.999999", 1),
        (14, "1970-01-02", 0),
        (15, "2024-06-30", 1),
        (16, "2024-06-30", 1),
        *[(HOT_MERCHANT, "2024-06-23 12:00:00", 5)] * 150,
        *[
            (
                HOT_MERCHANT,
                rng.choice([_random_timestamp(rng)] * 9 + [None]),
                random_amount(),
            )
            for _ in range(450)
        ],
        *[(None, _random_timestamp(rng), random_amount()) for _ in range(250)],
        *[
            (100 + int(60 * rng.random() ** 2), _random_timestamp(rng), random_amount())
            for _ in range(900)
        ],
    ]
    load_times = [
        None,
        NOW,
        NOW - timedelta(days=30),
        *[NOW - timedelta(days=days) for days in range(1, 200, 20)],
    ]
    rng.shuffle(rows)
    return [(*row, rng.choice(load_times)) for row in rows]


def _edge_case_status(rng: random.Random) -> list[tuple]:
    def make_status_row(merchant_id: int) -> tuple:
        status = rng.choice(["active"] * 5 + ["churn"] * 3 + ["paused", ""])
        return (
            merchant_id,
            EDGE_NAMES[merchant_id % len(EDGE_NAMES)],
            status,
            _random_timestamp(rng).date() if status == "churn" else None,
        )

    return [
        *EDGE_STATUS,
        *EDGE_STATUS[:2],
        *[
            (merchant_id, "odd transactions", "active", None)
            for merchant_id in (11, 12, 13, 14)
        ],
        (15, "left before trading", "churn", "2020-01-01"),
        *[(16, f"conflict {i % 25}", "active", None) for i in range(40)],
        (17, "Cafe\u0301", "active", None),
        (17, "Café", "active", None),
        *[(None, "no id", "active", None)] * 2,
        (HOT_MERCHANT, "hot", "active", "2024-06-28"),
        *map(make_status_row, range(100, 160)),
    ]


def _edge_case_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(90):
        operation = rng.choice(["upsert"] * 5 + ["delete", "delete", "Upsert"])
        merchant_id = rng.choice(
            [100, 100, 16, 900, None, *rng.sample(range(100, 160), 4)]
        )
        payload = (rng.choice(EDGE_NAMES), rng.choice(["active", "churn", None]), None)
        changed_at = NOW + timedelta(hours=rng.randrange(4))
        rows.append(
            (
                update_id,
                changed_at,
                operation,
                merchant_id,
                *(() if operation == "delete" else payload),
            )
        )
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _edge_case_predictions(rng: random.Random) -> list[tuple]:
    rows = [(key, "2024-02-01", "forest", "test", 0, 0.25) for key in range(5)]
    rows += [
        (key, "2024-03-01", model, "test", key, 0.5)
        for key in (0, 1)
        for model in ("boosted", "forest")
    ]
    rows += [(key, "2024-04-01", "Forest", "fold_1", 0, key / 4) for key in range(5)]
    for key in range(900):
        label = rng.choice([0, 0, 0, 0, 1, 1, None, -1])
        tied_score = rng.choice(
            [0.0, -0.0, 0.15, 0.35, 0.5, 0.5, 1.0, float("nan"), -1.0, None]
        )
        score = rng.choice([tied_score, min(rng.random() + 0.2 * (label == 1), 1.0)])
        model_and_split = rng.choice(["forest", "boosted"]), rng.choice(
            ["test", "test", "fold_1", "fold_2", "Test"]
        )
        rows.append((key, "2024-01-01", *model_and_split, label, score))
    return rows


def random_nodes(rng: random.Random, trees: int = 8, depth: int = 5) -> list[tuple]:
    """Generate shuffled nodes for both models, with unbalanced and single-leaf trees and features reused on a path."""
    node_ids = iter(rng.sample(range(100_000), 100_000))
    rows = []

    def build_subtree(
        model: str, tree_id: int, cover: float, remaining_depth: int
    ) -> int:
        node_id = next(node_ids)
        weight = 1 / trees if model == "forest" else 0.3
        if remaining_depth == 0 or rng.random() < 0.15:
            leaf_value = rng.random() ** 3 if model == "forest" else rng.uniform(-3, 2)
            rows.append(
                (
                    node_id,
                    model,
                    tree_id,
                    weight,
                    None,
                    None,
                    None,
                    None,
                    cover,
                    None,
                    leaf_value,
                )
            )
            return node_id
        left_cover = cover * rng.uniform(0.1, 0.9)
        children = build_subtree(
            model, tree_id, left_cover, remaining_depth - 1
        ), build_subtree(model, tree_id, cover - left_cover, remaining_depth - 1)
        split = rng.choice(FEATURES[::3]), rng.choice([0.0, 1.0, 3.0, 20.0, 100.0])
        rows.append(
            (
                node_id,
                model,
                tree_id,
                weight,
                *split,
                *children,
                cover,
                rng.uniform(0.1, 9),
                None,
            )
        )
        return node_id

    tree_ids = count(10, 7)
    for model in ("forest", "boosted"):
        for tree_index in range(trees):
            build_subtree(model, next(tree_ids), 100.0, min(tree_index, depth))
    rng.shuffle(rows)
    return rows


def random_features(
    spark: SparkSession, num_merchants: int = 600, seed: int = 3
) -> DataFrame:
    """Generate labelled features with a noisy signal, many ties and one constant column."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(len(FEATURES), num_merchants))
    values[::2], values[-1] = np.round(3 * values[::2]), 1.0
    label = (
        values[0] / 3 + values[1] * (values[2] > 0) + rng.normal(size=num_merchants) / 2
        > 0.9
    )
    columns = {
        "lctn_id": np.arange(num_merchants),
        **dict(zip(FEATURES, values)),
        "label": label.astype(np.int32),
    }
    return spark.createDataFrame(pa.table(columns))
