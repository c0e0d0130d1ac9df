"""A synthetic export small enough to calculate every expected query result by hand."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from tests.awkward_export import write_export

FEB_27, FEB_28 = (datetime(2024, 2, day, tzinfo=UTC) for day in (27, 28))
BATCH_LOAD_TIMES = {
    batch_no: datetime(2024, 3, batch_no, tzinfo=UTC) for batch_no in (1, 2, 3)
}


def _rows(column_names: str, *rows: tuple, **common_values: object) -> list[dict]:
    """Build row dicts from leading column values, casting integer prices and amounts to Decimal."""
    records = [dict(zip(column_names.split(), row)) | common_values for row in rows]
    money_cols = ("price", "amount")
    return [
        r | {k: Decimal(r[k]) for k in money_cols if isinstance(r.get(k), int)}
        for r in records
    ]


def write_example_export(output_dir: Path) -> str:
    """Write the example export to ``output_dir``."""
    bronze = _rows(
        "batch_no file_name line_no transaction_id customer_id price payment transactional_date "
        "rescued_data channel",
        (1, "a.csv", 1, 1, 1, 25, "visa", "2/27/2024 0:00"),
        (1, "a.csv", 2, 5, 3, 40, None, "2/29/2024 23:00"),
        (1, "a.csv", 3, 5, 3, 4, None, "2024-03-01 00:00:10"),
        (1, "a.csv", 4, None, None, 7, None, None, '{"price":"7"}'),
        (2, "b.csv", 1, 2, None, 5, "visa", "2/27/2024 12:00", None, "web"),
        (2, "b.csv", 1, 2, None, 5, "visa", "2/27/2024 12:00", None, "web"),
        (2, "b.csv", 2, 3, 2, None, "visa", "2/30/2024 0:00", '{"price":"$3,10"}'),
        (2, "b.csv", 3, 5, 3, 6, None, "3/1/2024 0:00"),
        (3, "c.csv", 1, None, None, None, None, None, '{"pri'),
        file_arrival_time=FEB_28,
    )
    tables = {
        "bronze_transactions": [
            r | {"ingestion_time": BATCH_LOAD_TIMES[r["batch_no"]]} for r in bronze
        ],
        "silver_transactions": _rows(
            "transaction_id user_id amount transaction_time processed_time product_id payment",
            (1, 1, 10, FEB_27, FEB_27, "P1", "visa"),
            (2, 1, 20, FEB_27, FEB_27, "P2", None),
            (3, 2, 30, FEB_28, FEB_28, "P1", "visa"),
            (4, None, 19, None, FEB_28, "P1", "amex"),
            file_name="stored.csv",
            file_arrival_time=FEB_27,
            ingestion_time=FEB_27,
            processed_flag=1,
        ),
        "processed_files": _rows(
            "file_name", ("a.csv",), ("b.csv",), processed_at=FEB_27
        ),
        "landing_files": _rows(
            "file_name batch_no content",
            *(
                (name, 11, b"id,price\n1,2\n")
                for name in ("a.csv", "notes.txt", "old/a.csv")
            ),
            ("copy.csv", 12, b"id,price\n1,2\n"),
            (
                "ragged.csv",
                11,
                b'Price,transaction_id,shop,\r\n1,2\r\n1,2,"x,y"\r\n1,2,3,4,5\r\n',
            ),
            ("empty.csv", 11, b""),
            file_arrival_time=FEB_28,
        ),
        "raw_transactions": _rows(
            "file_name line_no transaction_id customer_id amount price payment "
            "credit_card store_no",
            ("r1", 1, "007", None, None, "1", None, "0012", " 4"),
            ("r1", 2, "7.0", "9", "2.00005", "x"),
            ("r2", 1, "", None, None, None, "é"),
            ("r2", 2, "1", None, "", "3", ""),
        ),
        "invoice_rows": _rows(
            "file_name line_no invoiceno quantity", ("i", 1, "R1", "-2")
        ),
    }
    return write_export(output_dir, tables)
