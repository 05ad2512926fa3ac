"""Small shop datasets for tests. All rows, including the malformed CSV lines, are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(18, 2)
FACTOR = pa.decimal128(5, 2)
SCHEMAS = {
    "shop_orders": {
        "order_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "landed_at": TIME,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": pa.int32(),
        "product_id": TEXT,
        "seller_id": TEXT,
        "price": MONEY,
        "freight_value": MONEY,
        "landed_at": TIME,
    },
    "products": {"product_id": TEXT, "product_category_name": TEXT},
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
    "order_updates": {
        "update_id": pa.int64(),
        "order_id": TEXT,
        "order_status": TEXT,
        "changed_at": TIME,
        "landed_at": TIME,
    },
    "csv_drops": {
        "file_name": TEXT,
        "dataset": TEXT,
        "content": TEXT,
        "landed_at": TIME,
    },
    "product_settings": {
        "setting_id": pa.int64(),
        "product_id": TEXT,
        "valid_from": pa.date32(),
        "starting_stock": pa.int64(),
        "lead_time_days": pa.int32(),
        "safety_factor": FACTOR,
    },
    "restock_scenarios": {
        "scenario_id": pa.int64(),
        "starting_stock": pa.int64(),
        "lead_time_days": pa.int32(),
        "safety_factor": FACTOR,
        "rolling_days": pa.int32(),
        "overstock_threshold_days": pa.int32(),
    },
    "etl_metadata": {"job_name": TEXT, "last_watermark_ts": TIME, "updated_at": TIME},
    "etl_runs": {
        "run_id": pa.int64(),
        "job_name": TEXT,
        "run_ts": TIME,
        "status": TEXT,
        "row_count": pa.int64(),
        "notes": TEXT,
    },
}

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "a ",
    " a",
    "A",
    "x,y",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "null",
    "～",
    "🧺",
]
STATUSES = ["delivered"] * 9 + [
    "shipped",
    "invoiced",
    "processing",
    "approved",
    "canceled",
    "Delivered",
    "",
    None,
]
CATEGORIES = ["casa", "CASA", "casa ", "café", "café", "unknown", "sem_nome", "", None]
ONE_MICROSECOND = timedelta(microseconds=1)

# Run, window and day boundaries, plus two timestamps in a DST gap or overlap in the session time zone.
BOUNDARY_TIMESTAMPS = [
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 2, 17, 23, 30),
    datetime(2016, 1, 1),
    datetime(2018, 6, 1),
    datetime(2018, 6, 15, 13),
    datetime(2018, 6, 15, 23),
    datetime(2018, 6, 16),
    datetime(2018, 7, 29),
    datetime(2018, 7, 31, 13),
    datetime(2018, 8, 12),
    datetime(2018, 8, 15, 13),
    datetime(2018, 8, 31, 13),
]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named shop table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_daily_df(
    spark: SparkSession, rows: Iterable[tuple[date, str, int]]
) -> DataFrame:
    """Create a daily sales fact DataFrame without the monetary columns."""
    schema = pa.schema(
        {"date": pa.date32(), "product_id": TEXT, "qty_sold": pa.int64()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_shop(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all shop tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shop tables with nulls, duplicates, edge-case strings, extreme values and boundary timestamps."""
    rng = random.Random(seed)
    products = EDGE_CASE_IDS + [f"p{i}" for i in range(25)]
    rng.shuffle(products)
    orders = _orders(rng)
    return {
        "shop_orders": _with_duplicates(rng, orders),
        "order_items": _with_duplicates(rng, _make_items(rng, orders, products)),
        "order_updates": _with_duplicates(rng, _make_updates(rng, orders)),
        "products": [
            (product, rng.choice(CATEGORIES))
            for product in [*products[3:], "never sold"]
        ],
        "category_translation": [
            ("casa", "home"),
            ("café", "home"),
            ("sem_nome", None),
            ("", "blank"),
            ("x", "y"),
        ],
        "csv_drops": _make_csv_drops(rng),
        "product_settings": [
            (
                setting_id,
                rng.choice([*products, None]),
                rng.choice(
                    [None, *(ts.date() for ts in BOUNDARY_TIMESTAMPS[-3:]), date.max]
                ),
            )
            + _parameters(rng)
            for setting_id in range(80)
        ],
        "restock_scenarios": [
            (
                scenario_id,
                *_parameters(rng),
                rng.choice([None, -1, 0, 1, 7, 2**31 - 1]),
                rng.choice([None, -5, 0, 400]),
            )
            for scenario_id in range(30)
        ],
        "etl_metadata": [
            (job, rng.choice(BOUNDARY_TIMESTAMPS), BOUNDARY_TIMESTAMPS[0])
            for job in ("restock_hourly", "Restock_hourly", "idle")
        ],
        "etl_runs": [
            (
                run_id,
                rng.choice(
                    [
                        "restock_hourly",
                        "restock_hourly",
                        "restock_hourly ",
                        "",
                        "Restock_hourly",
                    ]
                ),
                rng.choice(BOUNDARY_TIMESTAMPS)
                + timedelta(minutes=rng.choice([0, 0, 20, 60, -60])),
                rng.choice(
                    ["success", "success", "failed", "SUCCESS", "running", None]
                ),
                rng.choice([None, -1, 5, 70]),
                [None, "", " padded ", "🧺" * 40_000][run_id % 4 if run_id < 8 else 0],
            )
            for run_id in range(200)
        ],
    }


def with_extreme_timestamps(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Add a sale and a run at each end of the datetime range, in the Gregorian cutover gap and just before the epoch."""
    timestamps = [
        datetime.min,
        datetime(1582, 10, 10, 3),
        datetime(1970, 1, 1) - ONE_MICROSECOND,
        datetime(9999, 12, 31, 22, 59),
    ]
    extra_rows = {
        "shop_orders": [(str(ts), "shipped", ts, ts) for ts in timestamps],
        "order_items": [(str(ts), 1, "p1", "s1", 1, 1, ts) for ts in timestamps],
        "etl_runs": [
            (10_000 + ts.year, "restock_hourly", ts, "success") for ts in timestamps
        ],
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in tables.items()}


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = [row for row in rows for _ in range(rng.choice([1] * 8 + [2, 3]))]
    rng.shuffle(rows)
    return rows


def _random_landing_time(rng: random.Random, base_ts: datetime) -> datetime:
    delay = timedelta(hours=rng.choice([0, 0, 0, 0.1, 1, 7, 24, 24, -24, 25, 100, 900]))
    return base_ts + delay + rng.choice([0, 0, 1, -1, 1_500_000]) * ONE_MICROSECOND


def _orders(rng: random.Random) -> list[tuple]:
    timestamps = [
        boundary + offset * ONE_MICROSECOND
        for boundary in BOUNDARY_TIMESTAMPS
        for offset in (-1, 0, 0, 1)
    ]
    timestamps += [
        datetime(2018, 9, 1) - timedelta(minutes=15 * rng.randint(1, 20_000))
        for _ in range(600)
    ]
    order_ids = EDGE_CASE_IDS + [f"o{i}" for i in range(len(timestamps))]
    return [
        (
            order_id,
            rng.choice(STATUSES),
            None if rng.random() < 0.03 else ts,
            _random_landing_time(rng, ts),
        )
        for order_id, ts in zip(order_ids, timestamps)
    ]


def _make_items(
    rng: random.Random, orders: list[tuple], products: list[str]
) -> list[tuple]:
    weights = [1 / rank**1.3 for rank in range(1, len(products) + 1)]
    amounts = [
        None,
        None,
        *map(
            Decimal, ["0", "-7.50", "0.01", "19.99", "19.99", "120", "99999999999.99"]
        ),
    ]
    return [
        (
            order_id,
            order_item_id,
            None if rng.random() < 0.03 else rng.choices(products, weights)[0],
            rng.choice(["s1", "s2", "s2 ", None]),
            rng.choice(amounts),
            rng.choice(amounts),
            _random_landing_time(rng, landed_at),
        )
        for order_id, _, _, landed_at in [
            *orders,
            ("no such order", None, None, BOUNDARY_TIMESTAMPS[-1]),
        ]
        for order_item_id in range(
            rng.choices([0, 1, 2, 3, 70], [10, 120, 50, 20, 1])[0]
        )
    ]


def _make_updates(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    order_ids = (
        [order[0] for order in orders[:150]]
        + [None, "no such order"] * 5
        + [orders[20][0]] * 60
    )
    timestamps = [None, *BOUNDARY_TIMESTAMPS]
    return [
        (
            update_id,
            rng.choice(order_ids),
            rng.choice(STATUSES[7:]),
            rng.choice(timestamps),
            _random_landing_time(rng, rng.choice(BOUNDARY_TIMESTAMPS)),
        )
        for update_id in range(-5, 400)
    ]


def _parameters(rng: random.Random) -> tuple:
    safety_factors = [None, *map(Decimal, ["0", "0.30", "-2", "999.99"])]
    return (
        rng.choice([None, 0, -5, 25, 10**15]),
        rng.choice([None, 0, -3, 14, 2**31 - 1]),
        rng.choice(safety_factors),
    )


_CSV_TIMES = [
    f"2018-08-{day:02d}{sep}10:00:00" for day in range(1, 32, 3) for sep in " T"
] + [
    "2017-10-15 00:30:00",
    "2018-02-30 10:00:00",
    "2018-08-01 24:00:00",
    "2018-08-01 23:59:60",
    "2018-8-1 10:00:00",
    "2018-08-01",
    "2018-08-01 10:00:00.5",
    "2018-08-01 10:00:00Z",
    " 2018-08-01 10:00:00",
    "2018-08-01 10:00:00 ",
    "0000-01-01 00:00:00",
    "",
]
_CSV_AMOUNTS = ["1", "-2.5", "19.99", "007", ""] * 6
_CSV_AMOUNTS += ["12,50", "free", "1.234", "1.", "+1", "1e3", "٣", "5\x85", "9" * 17]
_CSV_VALUES = {
    "order_id": [f"c{i}" for i in range(40)] + ["", " ", "c,1", 'c"1'],
    "order_status": [status or "" for status in STATUSES],
    "order_purchase_timestamp": _CSV_TIMES,
    "order_item_id": ["1", "002", "-1", "1234567890", "x", ""],
    "product_id": [text for text in EDGE_CASE_IDS if "\n" not in text],
    "price": _CSV_AMOUNTS,
    "freight_value": _CSV_AMOUNTS,
    "product_category_name": [name or "" for name in CATEGORIES],
    "product_category_name_english": ["home", "coffee, tea", ""],
    "note": ["", "plain", '"quoted", twice "over"', "long " * 5000, '"' * 5000],
}
_CSV_COLUMNS = {
    "orders": ["order_id", "order_status", "order_purchase_timestamp"],
    "order_items": [
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
    ],
    "products": ["product_id", "product_category_name"],
    "category_translation": ["product_category_name", "product_category_name_english"],
    "returns": ["order_id"],
}


def _make_csv_drops(rng: random.Random) -> list[tuple]:
    drops = []
    for dataset, columns in _CSV_COLUMNS.items():
        contents = [None, "", "﻿", "\n\r\n", ",".join(columns)] + [
            _make_csv_content(rng, columns) for _ in range(14)
        ]
        drops += [
            (f"{dataset}/{i}.csv", dataset, text, rng.choice(BOUNDARY_TIMESTAMPS[:3]))
            for i, text in enumerate(contents)
        ]
    return drops


def _make_csv_content(rng: random.Random, columns: list[str]) -> str:
    columns = rng.sample([*columns, "note"], len(columns) + rng.choice([0, 1, 1, 1]))
    quote_all = rng.random() < 0.3

    def format_line(fields: list[str]) -> str:
        return ",".join(
            '"' + f.replace('"', '""') + '"' if quote_all or set(f) & {",", '"'} else f
            for f in fields
        )

    lines = [""] * rng.choice([0, 0, 2]) + [
        format_line([name.upper() if rng.random() < 0.03 else name for name in columns])
    ]
    for _ in range(25):
        fields = [rng.choice(_CSV_VALUES[name]) for name in columns]
        lines.append(
            format_line(
                rng.choices([fields, fields[:-1], [*fields, ""], []], [20, 1, 1, 1])[0]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "﻿"]) + line_ending.join(lines) + rng.choice(["", line_ending])
    )
