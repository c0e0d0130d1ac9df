"""Tests for ingestion from landing to Bronze. All file contents, even corrupt, are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOW,
    columns,
    get_data_file_mtimes,
    write_landing_file,
    count_resolved_paths,
    get_physical_plan,
    reopen_warehouse,
    collect_sorted_rows,
)
from tillhouse.jobs.intake import dry_run, transcode_quarantined_files
from tillhouse.operators import records
from tillhouse.operators.drift import added_column_report
from tillhouse.plans.recovery import interrupt_after_write
from tillhouse.scratch import materialize
from tillhouse.session import configured
from tillhouse.sources import file_tasks
from tillhouse.streaming.bronze import ingest_landing, profile_new_files

HEADER = "transaction_id,price\n"


def test_maps_fields_using_per_file_headers(warehouse):
    write_landing_file(
        warehouse, "a b.csv", "\ufefftransaction_id,credit_card,price,\r\n1,007,2.5\r\n"
    )
    write_landing_file(
        warehouse, "c[1]%20+é.csv", "PRICE,,Transaction_ID,price\n3,x,2.0,99\n"
    )
    ingest_landing(warehouse)

    bronze_df = warehouse.bronze.read()
    assert collect_sorted_rows(
        bronze_df, "transaction_id", "credit_card", "price", "file_name", "rescued_data"
    ) == [
        (1, "007", Decimal("2.5"), "a b.csv", None),
        (2, None, 3, "c[1]%20+é.csv", None),
    ]


def test_supports_colons_in_file_names(warehouse):
    write_landing_file(warehouse, "sales 10:30.csv", HEADER + "1,1\n")
    write_landing_file(warehouse, "latin 10:31.csv", b"caf\xe9")
    ingest_landing(warehouse)
    assert collect_sorted_rows(warehouse.bronze.read(), "file_name") == [
        ("sales 10:30.csv",)
    ]
    assert collect_sorted_rows(
        transcode_quarantined_files(warehouse), "quarantined_as"
    ) == [("latin 10:31.csv",)]


def test_loads_wildcard_file_names_without_extra_stream_paths(warehouse):
    file_names = [
        f"till{token}{n}.csv"
        for n, token in enumerate(["[1]", *"[]{}*?\\", "_", "%5B"])
    ]
    for name in file_names:
        write_landing_file(warehouse, name, HEADER + "1,1\n")
    assert ingest_landing(warehouse).loaded_files == len(file_names)

    assert count_resolved_paths(warehouse.checkpoint("bronze")) == []
    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "file_name", "file_arrival_time"
    )
    assert bronze_rows == [(name, NOW) for name in sorted(file_names)]
    assert all(Path(warehouse.path("landing"), name).exists() for name in file_names)


def test_deduplicates_wildcard_named_files_and_their_copies(warehouse):
    longest_name = "[" * 251 + ".csv"
    files = {
        longest_name: HEADER,
        "a[1].csv": HEADER + "1,1\n",
        "b[1].csv": b"",
        "c[1].csv": b"\xff",
    }
    for name, content in files.items():
        write_landing_file(warehouse, name, content)
    warehouse.landing.copy_wildcard_names(warehouse.manifest().select("file_name"))
    write_landing_file(warehouse, "a[1].csv", HEADER + "1,1\n", NOW.replace(year=2025))

    expected = [
        (longest_name, None, 0),
        ("a[1].csv", None, 1),
        ("b[1].csv", "no_header", 0),
        ("c[1].csv", "invalid_utf8", 0),
    ]
    assert (
        collect_sorted_rows(dry_run(warehouse), "file_name", "reason", "row_count")
        == expected
    )
    ingest_landing(warehouse)
    assert ingest_landing(warehouse, stream_name="fresh").batches == []
    ledger_df = warehouse.ledger.read().fillna(0)
    assert (
        collect_sorted_rows(ledger_df, "file_name", "reason", "row_count") == expected
    )


def test_rescues_type_mismatches_malformed_lines_and_missing_keys(warehouse):
    write_landing_file(
        warehouse,
        "a.csv",
        "transaction_id,payment,price\n1,p,NaN\n#REF!,p,2\n3,p\n4,p,1,x\n,,\n",
    )
    ingest_landing(warehouse)

    rescued_rows = collect_sorted_rows(
        warehouse.bronze.read(), "line_no", "rescued_data"
    )
    assert [json.loads(rescued_json) for _, rescued_json in rescued_rows] == [
        {"price": "NaN"},
        {"transaction_id": "#REF!", "payment": "p", "price": "2"},
        {"raw_line": "3,p"},
        {"raw_line": "4,p,1,x"},
        {},
    ]


def test_loads_only_top_level_csv_files_once_regardless_of_age(warehouse):
    old_arrival_time = datetime(2001, 1, 1, tzinfo=UTC)
    write_landing_file(warehouse, "a.csv", HEADER + "1,1\n")
    ingest_landing(warehouse)
    for ignored_name in ("a.csv", "b.CSV", "b.csv.tmp", "day=1/b.csv"):
        write_landing_file(warehouse, ignored_name, HEADER + "9,9\n")
    write_landing_file(warehouse, "old.csv", HEADER + "2,2\n", old_arrival_time)

    assert ingest_landing(warehouse).loaded_files == 1
    assert ingest_landing(warehouse).batches == []
    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "transaction_id", "batch_no", "file_arrival_time"
    )
    assert bronze_rows == [(1, 1, NOW), (2, 2, old_arrival_time)]


def test_packs_small_files_into_one_bronze_file_per_core(spark, warehouse):
    cores = spark.sparkContext.defaultParallelism
    for n in range(50 * cores):
        write_landing_file(warehouse, f"{n}.csv", HEADER + f"{n},1\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        ingest_landing(warehouse)

    assert warehouse.bronze.footprint().files == cores
    assert collect_sorted_rows(warehouse.bronze.read(), "transaction_id") == [
        (n,) for n in range(50 * cores)
    ]


def test_block_splitting_preserves_header_line_order_and_file_validation(
    spark, warehouse
):
    body = "".join(f"{n},1\r\n" + "\n" * (n % 3) for n in range(1, 801))
    write_landing_file(warehouse, "large.csv", "\n" * 1500 + HEADER + body)
    write_landing_file(warehouse, "bad_tail.csv", (HEADER + body).encode() + b"\xff")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ingest_landing(warehouse)

    assert warehouse.bronze.footprint().files > 4
    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "line_no", "transaction_id", "file_name"
    )
    assert bronze_rows == [(n, n, "large.csv") for n in range(1, 801)]
    assert collect_sorted_rows(warehouse.manifest(), "file_name", "row_count") == [
        ("large.csv", 800)
    ]


@pytest.mark.parametrize("task_bytes", ["8", "40b", "1k"])
def test_read_lines_matches_spark_text_reader_across_block_sizes(
    spark, warehouse, task_bytes
):
    content = (
        "\ufeffa,é\r\n\n\ufeffb\rc\na line of several blocks\n".encode() + b"\xff\nz"
    )
    write_landing_file(warehouse, "a.csv", content)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        lines_df = warehouse.landing.read_lines().filter("line != ''")

    expected_df = spark.read.text(warehouse.path("landing"), lineSep="\n").filter(
        "value != ''"
    )
    assert collect_sorted_rows(lines_df.selectExpr("hex(line)")) == collect_sorted_rows(
        expected_df.selectExpr("hex(value)")
    )


def test_does_not_broadcast_lines_when_blocks_exceed_limit(
    warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(records, "_MAX_BROADCAST_BYTES", 0)
    write_landing_file(warehouse, "a.csv", HEADER + "1,1\n2,2\n")
    lines_df = records.number_lines(warehouse.landing.read_lines())
    materialize_blocks = partial(materialize, label="blocks")
    delivery = records.describe_delivery(
        lines_df, profile_new_files(warehouse, lines_df), materialize_blocks
    )
    bound_df = records.bind_fields(delivery, [warehouse.bronze.schema()["price"]])

    assert "Broadcast" not in get_physical_plan(bound_df, capsys)
    assert collect_sorted_rows(bound_df, "line_no", "price") == [(1, "1"), (2, "2")]


def test_quarantines_unreadable_files_once_and_loads_valid_files(warehouse):
    unreadable_files = {
        "empty.csv": b"",
        "blank.csv": b"\xef\xbb\xbf\r\n",
        "x y.csv": b"new\n\xed\xa0\x80",
    }
    for name, content in (
        unreadable_files | {"header.csv": HEADER, "good.csv": HEADER + "1,1"}
    ).items():
        write_landing_file(warehouse, name, content)

    assert ingest_landing(warehouse).quarantined_files == 3
    assert ingest_landing(warehouse).quarantined_files == 0
    assert collect_sorted_rows(
        warehouse.quarantined(), "file_name", "size_bytes", "reason"
    ) == [
        ("blank.csv", 5, "no_header"),
        ("empty.csv", 0, "no_header"),
        ("x y.csv", 7, "invalid_utf8"),
    ]
    quarantined_paths = Path(warehouse.path("quarantine/batch_no=1")).iterdir()
    assert {
        path.name: path.read_bytes() for path in quarantined_paths
    } == unreadable_files
    assert collect_sorted_rows(warehouse.manifest(), "file_name", "row_count") == [
        ("good.csv", 1),
        ("header.csv", 0),
    ]
    assert "new" not in warehouse.bronze.schema().names


def test_quarantines_single_empty_file_even_when_source_log_is_compacted(
    spark, warehouse
):
    with configured(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        for name in ("a.csv", "b.csv"):
            write_landing_file(warehouse, name, "")
            assert ingest_landing(warehouse).quarantined_files == 1
    assert collect_sorted_rows(warehouse.quarantined(), "file_name", "batch_no") == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]


def test_schema_evolution_preserves_initial_column_case_and_type(warehouse):
    file_contents = [
        HEADER + "1,1\n",
        "transaction_id,Shop,rate,file_name\n2,4,0.5,theirs\n",
        "transaction_id,SHOP,rate\n3,7.0,high\n",
    ]
    for index, content in enumerate(file_contents):
        write_landing_file(warehouse, f"{index}.csv", content)
        ingest_landing(reopen_warehouse(warehouse))

    bronze_df = warehouse.bronze.read()
    assert bronze_df.dtypes[-4:-1] == [
        ("Shop", "bigint"),
        ("rate", "double"),
        ("source_file_name", "string"),
    ]
    assert collect_sorted_rows(
        bronze_df, "file_name", "Shop", "rate", "source_file_name", "rescued_data"
    ) == [
        ("0.csv", None, None, None, None),
        ("1.csv", 4, 0.5, "theirs", None),
        ("2.csv", 7, None, None, '{"rate":"high"}'),
    ]


def test_schema_evolution_supports_wide_files_and_long_column_names(warehouse):
    column_names = [*(f"c{n}" for n in range(400)), "x" * 300]
    write_landing_file(
        warehouse,
        "wide.csv",
        f"transaction_id,{','.join(column_names)}\n1,{'a,' * 400}7\n",
    )
    ingest_landing(warehouse)
    write_landing_file(warehouse, "later.csv", "transaction_id,channel\n2,0.5\n")
    ingest_landing(warehouse)

    report_df = added_column_report(warehouse.bronze.read(), warehouse.bronze.schema())
    string_columns = [(name, 1, "string", 1, 0) for name in column_names[:-1]]
    numeric_columns = [
        (column_names[-1], 1, "bigint", 1, 0),
        ("channel", 2, "double", 1, 0),
    ]
    assert collect_sorted_rows(report_df) == sorted(string_columns + numeric_columns)


def test_maps_silver_column_names_only_when_enabled(warehouse):
    renamed_csv = (
        "transaction_id,User_ID,price,amount,transaction_time\n1,7,2,,3/1/2024 0:00\n"
    )
    write_landing_file(warehouse, "a.csv", renamed_csv)
    ingest_landing(warehouse)
    write_landing_file(warehouse, "b.csv", renamed_csv + "1,8,2,0.00005,\n")
    write_landing_file(warehouse, "c.csv", "transaction_id,customer_id,price\n1,9,4\n")
    ingest_landing(reopen_warehouse(warehouse, silver_names=True))

    selected_columns = (
        "file_name",
        "customer_id",
        "price",
        "transactional_date",
        "superseded_price",
    )
    assert collect_sorted_rows(warehouse.bronze.read(), *selected_columns) == [
        ("a.csv", None, 2, None, None),
        ("b.csv", 7, None, "3/1/2024 0:00", 2),
        ("b.csv", 8, Decimal("0.0001"), None, 2),
        ("c.csv", 9, 4, None, None),
    ]


def test_lands_loads_and_transcodes_files_with_max_length_names(spark, warehouse):
    file_names = ["a" * 251 + ".csv", "売上" * 41 + ".csv"]
    file_contents = [b"transaction_id,payment\n1,caf\xe9", b"transaction_id\n2"]
    files_df = columns(
        spark, file_name=file_names, file_arrival_time=[NOW] * 2, content=file_contents
    )
    warehouse.landing.deliver(files_df)
    ingest_landing(warehouse)
    transcode_quarantined_files(warehouse)
    ingest_landing(warehouse)

    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "transaction_id", "file_name", "file_arrival_time"
    )
    assert bronze_rows == [
        (1, file_names[0] + ".utf8.csv", NOW),
        (2, file_names[1], NOW),
    ]


def test_splits_backlog_into_batches_oldest_first(warehouse):
    for year in (2003, 2001, 2002):
        write_landing_file(
            warehouse, f"{year}.csv", HEADER + f"{year},1\n", NOW.replace(year=year)
        )
    assert ingest_landing(
        reopen_warehouse(warehouse, files_per_batch=2), 7
    ).batches == [7, 8]
    bronze_rows = collect_sorted_rows(
        warehouse.bronze.read(), "transaction_id", "batch_no"
    )
    assert bronze_rows == [(2001, 7), (2002, 7), (2003, 8)]


def test_restart_reuses_failed_batch_output_and_batches_new_files_separately(warehouse):
    write_landing_file(warehouse, "a.csv", HEADER + "1,1\n1,1\n")
    interrupt_after_write(partial(ingest_landing, warehouse, None))
    mtimes_before = get_data_file_mtimes(warehouse.path("bronze/transactions"))
    assert mtimes_before and warehouse.manifest().isEmpty()

    write_landing_file(warehouse, "b.csv", HEADER + "2,2\n")
    assert ingest_landing(reopen_warehouse(warehouse)).batches == [1, 2]
    assert (
        mtimes_before.items()
        <= get_data_file_mtimes(warehouse.path("bronze/transactions")).items()
    )
    assert collect_sorted_rows(
        warehouse.bronze.read(), "batch_no", "transaction_id"
    ) == [
        (1, 1),
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(warehouse.manifest(), "file_name", "batch_no") == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]


def test_restart_checks_for_missing_files_without_broadcast(
    warehouse, monkeypatch, capsys
):
    original_describe_delivery = records.describe_delivery
    profile_plans = []

    def capture_plan(lines, profile, store):
        profile_plans.append(get_physical_plan(profile, capsys))
        return original_describe_delivery(lines, profile, store)

    write_landing_file(warehouse, "a.csv", HEADER + "1,1\n")
    interrupt_after_write(partial(ingest_landing, warehouse, None))
    monkeypatch.setattr(records, "describe_delivery", capture_plan)

    assert ingest_landing(warehouse).loaded_files == 1
    (plan,) = profile_plans
    assert "vanished" in plan and "Broadcast" not in plan


def test_file_deleted_after_failure_does_not_block_retry(warehouse, monkeypatch):
    for name in ("gone.csv", "kept.csv"):
        write_landing_file(warehouse, name, HEADER + "1,1\n")
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(records, "delivered_columns", lambda *_: 1 / 0)
        ingest_landing(warehouse)
    Path(warehouse.path("landing/gone.csv")).unlink()

    assert ingest_landing(warehouse).loaded_files == 1
    assert collect_sorted_rows(warehouse.quarantined(), "file_name", "reason") == [
        ("gone.csv", "vanished")
    ]


def test_file_deleted_between_passes_is_not_recorded_as_loaded(warehouse, monkeypatch):
    original_bronze_rows = records.bronze_rows

    def delete_file_then_read(*args):
        Path(warehouse.path("landing/gone.csv")).unlink()
        return original_bronze_rows(*args)

    write_landing_file(warehouse, "gone.csv", HEADER + "1,1\n")
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(records, "bronze_rows", delete_file_then_read)
        ingest_landing(warehouse)

    assert ingest_landing(warehouse).loaded_files == 0
    assert collect_sorted_rows(warehouse.ledger.read(), "file_name", "reason") == [
        ("gone.csv", "vanished")
    ]


def test_does_not_reload_files_after_checkpoint_loss(warehouse, monkeypatch):
    write_landing_file(warehouse, "a.csv", HEADER + "1,1\n")
    ingest_landing(warehouse)
    monkeypatch.setattr(
        warehouse, "checkpoint", lambda name: warehouse.path(f"fresh/{name}")
    )

    assert ingest_landing(warehouse).batches == []
    assert warehouse.bronze.read().count() == 1


def test_skips_processed_files_without_broadcast(warehouse, capsys):
    write_landing_file(warehouse, "a.csv", HEADER + "1,1\n")
    ingest_landing(warehouse)
    write_landing_file(warehouse, "b.csv", HEADER + "2,2\n")
    profile_df = profile_new_files(
        warehouse, records.number_lines(warehouse.landing.read_lines())
    )

    assert "Broadcast" not in get_physical_plan(profile_df, capsys)
    assert collect_sorted_rows(profile_df, "file_name", "row_count") == [("b.csv", 1)]


def test_dry_run_previews_load_without_ingesting(warehouse):
    write_landing_file(warehouse, "a.csv", HEADER + "1,2\n2,x\n3,4,5\n")
    write_landing_file(warehouse, "b.csv", b"\xff")
    write_landing_file(warehouse, "c.csv", b"")
    assert collect_sorted_rows(dry_run(warehouse)) == [
        ("a.csv", None, 3, 2, 2, 6),
        ("b.csv", "invalid_utf8", 0, 0, 0, 0),
        ("c.csv", "no_header", 0, 0, 0, 0),
    ]
    assert get_data_file_mtimes(warehouse.settings.base_path) == {}
    assert ingest_landing(warehouse).loaded_files == 1


def test_dry_run_counts_are_stable_when_parallelism_drops(
    spark, warehouse, monkeypatch
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    original_bronze_rows = records.bronze_rows

    def reduce_parallelism_then_read(*args):
        spark.conf.set(parallelism_key, "2")
        return original_bronze_rows(*args)

    for n in range(12):
        write_landing_file(warehouse, f"{n}.csv", HEADER + "1,1\n" * 5)
    monkeypatch.setattr(records, "bronze_rows", reduce_parallelism_then_read)
    with configured(spark, {parallelism_key: "12"}):
        assert collect_sorted_rows(dry_run(warehouse), "valid_rows") == [(5,)] * 12


def test_finds_quarantined_files_to_transcode_without_broadcast(warehouse, capsys):
    # The incorrectly encoded text is synthetic test data.
    write_landing_file(warehouse, "latin.csv", b"transaction_id,payment\n1,caf\xe9\n")
    ingest_landing(warehouse)
    transcoded_df = warehouse.landing.land_recoded(
        warehouse.quarantine_folder(), warehouse.quarantined()
    )

    assert "Broadcast" not in get_physical_plan(transcoded_df, capsys)
    assert collect_sorted_rows(transcoded_df) == [("latin.csv", "latin.csv.utf8.csv")]


def test_transcodes_only_latin_1_files_in_chunks_and_loads_them_once(
    warehouse, monkeypatch
):
    monkeypatch.setattr(file_tasks, "_COPY_CHUNK_BYTES", 1)
    text = "transaction_id,payment\n1,caf\xe9\n"
    write_landing_file(warehouse, "latin.csv", text.encode("latin-1"))
    write_landing_file(warehouse, "damaged.csv", text.encode() + b"\xff")
    write_landing_file(warehouse, "junk.csv", b"\x89\xff\x00")
    for _ in range(2):
        ingest_landing(warehouse)
        assert collect_sorted_rows(transcode_quarantined_files(warehouse)) == [
            ("latin.csv", "latin.csv.utf8.csv")
        ]

    assert ingest_landing(warehouse).batches == []
    assert collect_sorted_rows(warehouse.bronze.read(), "payment") == [("caf\xe9",)]
