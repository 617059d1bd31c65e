"""Tests for source file readers and table storage. Malformed lines are deliberately synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id

from tallyloom.model import Table
from tallyloom.operators.relational import create_literal_df
from tallyloom.sources.deliveries import (
    ACCOUNT_CSV,
    CUSTOMER_CSV,
    TRANSACTION_JSON,
    SourceExtract,
)
from tallyloom.sources.files import StoragePath
from tallyloom.sources.layers import Layer
from tallyloom.sources.scratch import materialize
from tallyloom.sources.versioned import AppendTable, UpsertTable
from tests.support import (
    account,
    to_multiset,
    collect_by_key,
    csv_line,
    customer,
    to_json_line,
    session_conf,
    transaction,
    write_csv,
    write_jsonl,
    write_lines,
)

PAIRS_TABLE = Table("pairs", {"key": "string", "value": "int"})


def pairs(spark, *rows):
    return create_literal_df(spark, rows, PAIRS_TABLE.columns)


def test_csv_reader_preserves_raw_values_and_malformed_lines(spark, tmp_path):
    edge_case = customer(" 007 ", first_name='Te"st', last_name="Person, Jnr", dob=None)
    malformed_lines = [
        "C2,cut short",
        "," * 30_000,
        csv_line(customer().values()).replace("SA|CA", '"SA'),
    ]
    lines = [csv_line(edge_case), csv_line(edge_case.values()), "", *malformed_lines]
    path = tmp_path / "customers.csv"
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))

    valid_row, *malformed_rows = (
        SourceExtract(str(path)).records(spark, CUSTOMER_CSV).sort("line_no").collect()
    )
    metadata = {
        "line_no": 2,
        "file_name": "customers.csv",
        "malformed": False,
        "raw_line": None,
    }
    assert valid_row.asDict() == edge_case | metadata
    assert [
        (r.line_no, r.customer_id, r.raw_line) for r in malformed_rows if r.malformed
    ] == [(line_no, None, line) for line_no, line in enumerate(malformed_lines, 4)]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    drifted_row = {"branch": "X", "current_balance": "5", "account_id": "A9"}
    record = (
        SourceExtract(write_csv(tmp_path / "a.csv", [drifted_row]))
        .records(spark, ACCOUNT_CSV)
        .first()
    )
    assert (record.account_id, record.current_balance, record.customer_ref) == (
        "A9",
        "5",
        None,
    )


def test_csv_reader_rejects_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "1.csv", [account()])
    write_csv(tmp_path / "2.csv", [dict(reversed(account().items()))])
    with pytest.raises(Exception, match="2.csv has another header"):
        SourceExtract(str(tmp_path)).records(spark, ACCOUNT_CSV).collect()


def test_json_reader_preserves_raw_amount_tokens(spark, tmp_path):
    tokens = [
        "12.50",
        '"12.50"',
        "1234567890123456.78",
        "1.005e0",
        '" n/a"',
        '""',
        None,
    ]
    records = [transaction(str(i), amount=token) for i, token in enumerate(tokens)]
    nested_amount_line = '{"transaction_id": "7", "fee": {"amount": 1}, "amount": 2}'
    extract = SourceExtract(
        write_jsonl(tmp_path / "t.jsonl", [*records, nested_amount_line])
    )
    amounts = collect_by_key(
        extract.records(spark, TRANSACTION_JSON), "transaction_id", "amount"
    )
    assert amounts == {str(i): token for i, token in enumerate([*tokens, "2"])}


def test_json_reader_requires_one_complete_object_per_line(spark, tmp_path):
    line = to_json_line(transaction())
    malformed_lines = [
        line[:-1],
        f"{line} x",
        line * 2,
        f"{line},",
        f"[{line}]",
        "null",
        "7",
        "\t",
    ]
    malformed_lines += [
        "{'transaction_id': 'T1'}",
        '{"amount": NaN}',
        '{"a": 1,}',
        '{},"more":{}',
    ]
    valid_lines = [
        "{}",
        f"\t{line} ",
        '{"transaction_id": "T2", "location": "n/a", "new": [1]}',
    ]
    path = write_lines(tmp_path / "t.jsonl", [*malformed_lines, "  ", *valid_lines])
    records = (
        SourceExtract(path).records(spark, TRANSACTION_JSON).sort("line_no").collect()
    )
    assert [r.raw_line for r in records if r.malformed] == malformed_lines
    assert [r.transaction_id for r in records] == [None] * (
        len(malformed_lines) + 1
    ) + ["T1", "T2"]


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    lines = [f'{{"transaction_id": "{n}"}}' for n in range(900)]
    write_lines(tmp_path / "c +%é.jsonl", lines[600:])
    (tmp_path / "b.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[300:600]).encode())
    )
    write_lines(tmp_path / "a.jsonl", lines[:300])
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = SourceExtract(str(tmp_path)).records(spark, TRANSACTION_JSON)
        assert records_df.select(spark_partition_id()).distinct().count() > 10
        ids = collect_by_key(records_df, "line_no", "transaction_id")
    assert [int(ids[line_no]) for line_no in sorted(ids)] == list(range(900))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_layer_overwrites_appends_new_keys_and_rewrites_in_place(
    spark, tmp_path, table_format
):
    layer = Layer(spark, str(tmp_path), table_format)
    layer.write(PAIRS_TABLE, pairs(spark, ("gone", 0)))
    layer.write(PAIRS_TABLE, pairs(spark, ("a", 1)))
    layer.append_new(PAIRS_TABLE, pairs(spark, ("a", 9), ("b", 2)), "key")
    layer.write(
        PAIRS_TABLE, layer.read(PAIRS_TABLE).withColumn("value", col("value") * 10)
    )
    layer.expose(PAIRS_TABLE)
    assert to_multiset(spark.sql("SELECT * FROM pairs")) == to_multiset(
        [("a", 10), ("b", 20)]
    )


@pytest.mark.parametrize("change", [Layer.write, Layer.append])
def test_failed_write_preserves_previous_table_version(spark, tmp_path, change):
    layer = Layer(spark, str(tmp_path))
    layer.write(PAIRS_TABLE, pairs(spark, ("a", 1)))
    failing_df = pairs(spark, ("c", 3)).withColumn("value", raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        change(layer, PAIRS_TABLE, pairs(spark, ("b", 2)).union(failing_df))
    assert to_multiset(spark.read.parquet(layer.path(PAIRS_TABLE))) == to_multiset(
        [("a", 1)]
    )
    assert to_multiset(layer.write(PAIRS_TABLE, pairs(spark, ("b", 2)))) == to_multiset(
        [("b", 2)]
    )
    (superseded_path,) = layer.swap.superseded()
    assert to_multiset(spark.read.parquet(superseded_path)) == to_multiset([("a", 1)])


@pytest.mark.parametrize("renames_made", [1, 2, 3, 4])
def test_interrupted_partition_swap_is_recoverable(
    spark, tmp_path, monkeypatch, renames_made
):
    layer = Layer(spark, str(tmp_path))
    table = Table("pairs", PAIRS_TABLE.columns, partition_by="key")
    layer.write(table, pairs(spark, ("a", 1), ("b", 1), ("c", 1)))
    remaining_moves = [StoragePath.move_to] * renames_made
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            StoragePath, "move_to", lambda *paths: remaining_moves.pop()(*paths)
        )
        layer.replace_partitions(table, ["a", "b"], pairs(spark, ("a", 2), ("b", 2)))
    layer.swap.finish()
    assert to_multiset(layer.read(table)) == to_multiset([("a", 2), ("b", 2), ("c", 1)])


def test_replacing_partition_with_empty_df_deletes_its_rows(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    table = Table("pairs", PAIRS_TABLE.columns, partition_by="key")
    layer.write(table, pairs(spark, ("a", 1), ("b", 2)))
    layer.replace_partitions(table, ["a"], pairs(spark))
    assert to_multiset(layer.read(table)) == to_multiset([("b", 2)])


def test_append_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIRS_TABLE)
    table.append(0, pairs(spark, ("a", 1)))
    table.append(0, pairs(spark, ("again", 1)))
    write_lines(
        tmp_path / "pairs" / "batch-00000001" / "part-0.parquet", ["half written"]
    )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    table.append(1, pairs(spark, ("b", 2)))
    assert to_multiset(table.read_with_batch()) == to_multiset(
        [("a", 1, 0), ("b", 2, 1)]
    )


def test_upsert_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("still", 0)],
        [("a", 4)],
        [(None, 5), ("b", 6)],
        [("b", 7), ("b", 8)],
        [],
    ]
    expected = []
    for batch_id, rows in enumerate(batches):
        # The bucket count is fixed at table creation; later n_buckets values are ignored.
        table = UpsertTable(
            spark, str(tmp_path), PAIRS_TABLE, ["key"], n_buckets=1 + batch_id
        )
        table.upsert(
            batch_id, pairs(spark, *rows), table.buckets_of(pairs(spark, *rows))
        )
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert to_multiset(table.read()) == to_multiset(expected)
    keys_df = pairs(spark, (None, 0), ("a", 0))
    assert to_multiset(table.look_up(keys_df, [0], through=1)) == to_multiset(
        [(None, 3), ("a", 4)]
    )
    superseded_batches = ["batch-00000000", "batch-00000001"]
    assert [
        Path(directory).parent.name for directory in table.superseded()
    ] == superseded_batches
    assert spark.read.parquet(str(tmp_path / "pairs" / "batch-00000003")).count() == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
