"""A small export of edge cases that still satisfy the tables' data contracts.

All values, including card numbers and corrupted bytes, are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.model import BRONZE_SCHEMA, SILVER_SCHEMA, SOURCE_SCHEMA

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_POSITION_FIELDS = {"file_name": pa.string(), "line_no": pa.int64()}
_RAW_COLUMNS = [*SOURCE_SCHEMA.names, "amount", "store_no", "discount", "coupon"]
_INVOICE_COLUMNS = "invoiceno stockcode description quantity invoicedate unitprice accountno territory".split()
_SCHEMAS = {
    "landing_files": pa.schema(
        {
            "file_name": pa.string(),
            "batch_no": pa.int32(),
            "file_arrival_time": _TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
    "processed_files": pa.schema(
        {"file_name": pa.string(), "processed_at": _TIMESTAMP_TYPE}
    ),
    "bronze_transactions": pa.schema(
        [
            *to_arrow_schema(BRONZE_SCHEMA),
            ("channel", pa.string()),
            ("remark", pa.string()),
        ]
    ),
    "silver_transactions": to_arrow_schema(SILVER_SCHEMA),
    "raw_transactions": pa.schema(
        _POSITION_FIELDS | dict.fromkeys(_RAW_COLUMNS, pa.string())
    ),
    "invoice_rows": pa.schema(
        _POSITION_FIELDS | dict.fromkeys(_INVOICE_COLUMNS, pa.string())
    ),
}

_START = datetime(2024, 2, 26, tzinfo=UTC)
_IDS = [*range(-70, 140), 4 * 10**12, 4 * 10**12 + 2, 2**62, -(2**61)]
_AMOUNTS = [
    Decimal(a) for a in "-5 0 0.0001 1 1.5 7.25 19 19.0001 21 50 50.5 1999".split()
]
_PAYMENTS = [None, "", "NULL", "pay", "Pay", "pay ", "a, b", "pä\U0001f600", "pä\uffee"]
_PRODUCTS = [None, "", "P1", "p1", "P2", "it's ${x}"]
_CARDS = [None, "", "007", "7", *(f"9{n:03}" for n in range(60))]
_DATES = [
    None,
    "",
    "3/1/2024 0:00",
    " 03/01/2024 09:05 ",
    "2/29/2024 23:59",
    "2/30/2024 1:00",
    "3/1/2024 24:00",
    "3/1/24 8:30",
    "3/1/2024 8:30\n",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59",
    "2024-3-1 1:02:03",
    "2024-03-01 00:00:60",
    "2031-01-01 00:00:00",
]
_NUMBERS = [
    *(
        None,
        "",
        " ",
        "7",
        "007",
        "7.0",
        " 8 ",
        "+9",
        "-0.00005",
        "7.5",
        "7.",
        ".5",
        "1e3",
        "NaN",
    ),
    *("$3.10", "3,10", "\t7", "7\n", "\u0667", "2147483648", "9223372036854775808"),
    *("9223372036854775807.00", "99999999999999.99994", "99999999999999.99995"),
]
_RESCUED = [
    *(
        None,
        None,
        None,
        "",
        "{}",
        "[1]",
        '{"price":"$3.10"}',
        '{"price":"20,5","cost":"-"}',
    ),
    *('{"price":"$ 3"}', '{"price":"$$3"}', '{"price":3.5}', '{"price":"1,000.5"}'),
    *(
        '{"price":"$3.1',
        '{"price":"$4"} x',
        "{'price':'$4'}",
        '{"a":1,"a":{"price":"5"}}',
    ),
]

_HEADER = ",".join(SOURCE_SCHEMA.names)
_FILES = [
    (
        "a b[1]%20+.csv",
        11,
        f"\ufeff{_HEADER},\r\n\r\n1,3/1/2024 0:00,P1,1,pay,007,T,1,1,25\r\n",
    ),
    (
        "_hidden.csv",
        11,
        "price,Transaction_ID,price\n3,1,99\n4,2.0,99\nx,3\n,,\n5,4,,,\n \n",
    ),
    (
        "é:\U0001f600.csv",
        11,
        'transaction_id,price,payment\n5,1,"a, ""b"""\n6,"2",""\n7,3,a\rb',
    ),
    (
        "new.csv",
        11,
        "transaction_id,price,Shop,a.`b`,file_name,amount,void\n8,1,4,1.5,x,9,\n",
    ),
    ("@1@x.csv", 11, "\n\r\nTRANSACTION_ID,,Unnamed: 2,PRICE,it's ${x}\n9,a,b,20,\\\n"),
    ("accent.csv", 11, "transaction_id,Qualit\u00c9\n15,a\n"),
    ("accent again.csv", 20, "QUALIT\u00e9,transaction_id\nb,16\n"),
    ("header.csv", 11, f"{_HEADER}\n"),
    ("blank.csv", 11, "\ufeff\r\n\n"),
    ("mark.csv", 11, "\ufeff"),
    ("empty.csv", 11, ""),
    (
        "latin.csv",
        11,
        "transaction_id,price,lost\n10,1,x\n11,1,caf\xe9\n".encode("latin-1"),
    ),
    ("upper.CSV", 12, "transaction_id,price\n12,1\n"),
    ("day=1/nested.csv", 12, "transaction_id,price\n13,1\n"),
    ("../outside.csv", 12, "transaction_id,price\n14,1\n"),
    (
        "later.csv",
        20,
        "transaction_id,price,SHOP,a.`b`,void\n1,5,7.0,x,1\n,2,n/a,2,\n8,,3, 4 ,\n",
    ),
    ("again.csv", 20, f"{_HEADER}\n"),
    ("known.csv", 20, "transaction_id,price\n2,77\n"),
]


def _generate_landing_files(rng: random.Random) -> list[dict]:
    timestamps = [
        _START,
        _START + timedelta(microseconds=1),
        datetime(1965, 1, 1, tzinfo=UTC),
    ]
    return [
        {
            "file_name": name,
            "batch_no": batch_no,
            "file_arrival_time": rng.choice(timestamps),
            "content": content if isinstance(content, bytes) else content.encode(),
        }
        for name, batch_no, content in _FILES
    ]


def _generate_business_values(rng: random.Random) -> dict:
    return {
        "product_id": rng.choice(_PRODUCTS),
        "payment": rng.choice(_PAYMENTS),
        "credit_card": rng.choice(_CARDS),
        "loyalty_card": rng.choice([None, "T"]),
        "cost": rng.choice([None, *_AMOUNTS[:6]]),
        "quantity": rng.choice([None, 1, 2]),
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    # Batch 5 has no valid rows, and ingestion times are not monotonic in the batch number.
    for batch_no, day in ((-1, 0), (2, 12), (5, 1), (7, 9), (9, 13)):
        for name in ("\uffee.csv", "\U0001f600.csv", f"{batch_no}.csv"):
            arrival_time = _START + timedelta(hours=rng.randrange(2))
            for line_no in rng.sample(range(1, 140), 25):
                row = _generate_business_values(rng) | {
                    "transaction_id": rng.choice([None, 0, *rng.sample(_IDS, 4)]),
                    "transactional_date": rng.choice(_DATES),
                    "customer_id": rng.choice([None, 1, 1, 2, 3]),
                    "price": (
                        None if batch_no == 5 else rng.choice([None] * 3 + _AMOUNTS)
                    ),
                    "channel": rng.choice([None, ""]) if batch_no in (2, 9) else None,
                    "remark": rng.choice(_PAYMENTS) if batch_no == 7 else None,
                    "rescued_data": rng.choice(_RESCUED),
                    "file_name": name,
                    "file_arrival_time": arrival_time,
                    "ingestion_time": _START
                    + timedelta(days=day, microseconds=line_no),
                    "batch_no": batch_no,
                    "line_no": line_no,
                }
                rows += [row] * rng.choice([1, 1, 2])
    resent_rows = [
        row | {"batch_no": 9, "file_name": "resent.csv"} for row in rows[:12]
    ]
    return rng.sample(rows + resent_rows, len(rows + resent_rows))


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    timestamps = [
        _START + timedelta(hours=12 * n, microseconds=m)
        for n in range(5)
        for m in (0, 0, 1)
    ]
    return [
        _generate_business_values(rng)
        | {
            "transaction_id": transaction_id,
            "user_id": rng.choice(
                [None, 1, 1, rng.randrange(-5, 30), rng.randrange(30)]
            ),
            "amount": rng.choice(_AMOUNTS),
            "transaction_time": rng.choice(
                [None, datetime(1969, 12, 31, 23, 0, 0, 5, UTC), *timestamps]
            ),
            "ingestion_time": _START,
            "file_name": "stored.csv",
            "file_arrival_time": _START,
            "processed_time": rng.choice(
                [*timestamps, datetime(2030, 1, 1, tzinfo=UTC)]
            ),
            "processed_flag": rng.choice([1, 1, 2]),
        }
        for transaction_id in rng.sample(_IDS, 110)
    ]


def _generate_untyped_rows(rng: random.Random, columns: list[str]) -> list[dict]:
    choices = {"transactional_date": _DATES, "payment": _PAYMENTS, "coupon": [None, ""]}
    choices |= {
        "credit_card": ["007"],
        "store_no": [" 1", "-2"],
        "discount": ["1", "0.5"],
    }
    choices |= {"description": ['7" \\ /é\U0001f600\t']}
    rows = [
        {name: rng.choice(choices.get(name, _NUMBERS)) for name in columns}
        for _ in range(150)
    ]
    return [
        row
        | {"file_name": rng.choice(["", "\uffee", "\U0001f600"]), "line_no": line_no}
        for line_no, row in enumerate([*rows, {}])
    ]


def write_edge_case_export(
    output_dir: Path, seed: int = 7, empty_tables: tuple[str, ...] = ()
) -> str:
    """Write the export to ``output_dir``; tables listed in ``empty_tables`` have no rows."""
    rng = random.Random(seed)
    tables = {
        "landing_files": _generate_landing_files(rng),
        "processed_files": [
            {"file_name": name, "processed_at": _START}
            for name in ("known.csv", "2.csv", "NEW.csv")
        ],
        "bronze_transactions": _generate_bronze_rows(rng),
        "silver_transactions": _generate_silver_rows(rng),
        "raw_transactions": _generate_untyped_rows(rng, _RAW_COLUMNS),
        "invoice_rows": _generate_untyped_rows(rng, _INVOICE_COLUMNS),
    }
    return write_export(output_dir, tables | dict.fromkeys(empty_tables, []))


def write_export(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``output_dir`` as Parquet; missing columns are null."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, _SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
