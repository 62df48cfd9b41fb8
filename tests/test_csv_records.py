"""Records of CSV files, however the files are split. All files are made up for the tests."""

import csv
import io
import random
import time

import pytest
from pyspark.sql import functions as F

from courierscope.columns import ORDER_COLUMNS
from courierscope.operators import csv_lines
from courierscope.sources import csv_files, csv_records


def _export(seed: int, rows: int, end: str) -> tuple[str, list[list[str]]]:
    """An export whose cells hold commas, quotes, line breaks and long runs of lines."""
    draw = random.Random(seed)
    cells = ["x", "", " padded ", "a,b", 'say "hi"', "two\nlines", '\n"\n', "é漢\n", "NaN", "\n" * 40, '""', "c\rd"]
    table = [[f"0x{i}", *draw.choices(cells, k=18), draw.choice(["20", "end\n"])] for i in range(rows)]
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([csv_lines.EXPECTED_HEADER.split(","), *table])
    return out.getvalue(), table


@pytest.fixture()
def split_bytes(spark):
    """Sets how many bytes of a file a task reads at a time."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def put(size: int) -> None:
        for key in old:
            spark.conf.set(key, str(size))

    yield put
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_are_the_same_from_one_split_and_from_many(spark, tmp_path, split_bytes, end):
    expected = []
    for i, rows in enumerate([60, 1, 0]):
        text, table = _export(i, rows, end)
        (tmp_path / f"export {i}.csv").write_bytes((("﻿" if i else "") + text).encode())
        expected += [tuple(None if c in ("", "NaN") else c for c in row) for row in table]
    for size in (1 << 24, 900, 97):
        split_bytes(size)
        got = csv_files.read_raw_csv(spark, str(tmp_path))
        assert got.columns == ORDER_COLUMNS
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected)), size


def test_one_file_from_many_tasks_equals_that_of_one_task(spark, tmp_path):
    _, table = _export(7, 50, "\n")
    rows = [[None if c == "x" else c for c in row] for row in table]
    orders = spark.createDataFrame(spark.sparkContext.parallelize(rows, 60), ", ".join(f"{c} string" for c in ORDER_COLUMNS))
    for i, df in enumerate([orders, orders.where("false")]):
        csv_files.write_clean_csv(df.coalesce(1), f"{tmp_path}/one task {i}")
        csv_files.write_single_csv(df, f"file://{tmp_path}/many tasks {i}")
        (expected,), (got,) = (tmp_path / f"one task {i}").glob("*.csv"), (tmp_path / f"many tasks {i}").iterdir()
        header = (csv_lines.EXPECTED_HEADER + "\n").encode()
        assert got.read_bytes() == (expected.read_bytes() or header)
    with pytest.raises(FileExistsError):
        csv_files.write_single_csv(orders, f"file://{tmp_path}/many tasks 0")


def test_one_file_is_whole_though_its_parts_change_length(spark, tmp_path):
    changing = F.udf(lambda: "x" * (1 + time.time_ns() // 1000 % 10_007), "string").asNondeterministic()
    orders = spark.range(0, 20, 1, 2).select(*[changing().alias(c) if c == "city" else F.col("id").cast("string").alias(c) for c in ORDER_COLUMNS])
    csv_files.write_single_csv(orders, f"file:{tmp_path}/orders")
    assert [f.name for f in (tmp_path / "orders").iterdir()] == ["orders.csv"]
    got = csv_files.read_raw_csv(spark, f"{tmp_path}/orders").collect()
    assert sorted(int(r.order_id) for r in got) == list(range(20)) and all(set(r.city) == {"x"} for r in got)


def test_line_numbers_count_lines_within_cells(spark, tmp_path, split_bytes):
    (tmp_path / "a.csv").write_text('h\n"1\n2\n3",x\ny\n"open\nz\n')
    for size in (1 << 20, 5, 2):
        split_bytes(size)
        records, first = csv_records.read_csv_records(spark, str(tmp_path))
        assert sorted((r.line_no, r.line) for r in records.collect()) == [(1, "h"), (2, '"1\n2\n3",x'), (5, "y"), (6, '"open\nz')]
        assert [(r.line_no, r.line) for r in first.collect()] == [(1, "h")]


def test_a_quote_that_is_never_closed_is_cut_and_set_aside(spark, tmp_path, split_bytes):
    text, _ = _export(1, 3, "\n")
    joiner = csv_records._Joiner("f", 0, 1, False, False)
    import pyarrow as pa

    lines = pa.array(['a,"open', *["x" * 1_000_000] * 20, 'end"', "b"])
    out = [r for batch in joiner.add(lines[:21]) for r in batch.to_pylist()] + [r for batch in joiner.add(lines[21:]) for r in batch.to_pylist()]
    assert "\n".join(r["line"] for r in out) == "\n".join(lines.to_pylist())
    assert [r["line_no"] for r in out] == [1, 22, 23] and not list(joiner.close())
    (tmp_path / "bad.csv").write_text(text + '"never closed\n' + "1,2\n" * 50)
    split_bytes(500)
    classified = csv_files.read_csv_orders(spark, str(tmp_path))
    assert classified.where("kind = 'order'").count() == 3
    assert [r.reason for r in csv_lines.quarantine(classified).collect()] == [csv_lines.REASON_BAD_QUOTE]
