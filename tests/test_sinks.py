"""Test stored tables, workbooks and exports."""

import re
import zipfile
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, raise_error, when

from areapulse.files import TaskFolder
from areapulse.operators.reshape import sum_by
from areapulse.sinks.formats import (
    format_columns,
    headings,
    get_display_format,
    render_formatted_columns,
)
from areapulse.sinks.tables import (
    MergedTable,
    IdempotentStep,
    StoredTable,
    UpsertedTable,
)
from areapulse.sinks.workbooks import Sheet, Workbook
from areapulse.sinks.xlsx import Tab, export_workbooks
from areapulse.sources.downloads import read_landed_files
from areapulse.sources.workbooks import explode_cells, read_sheet_rows
from tests.support.compare import assert_same_rows


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, IdempotentStep("second"))
    assert_same_rows(table.read(), [(0,), (1,)])
    assert not table.has(IdempotentStep("second"))
    assert_same_rows(
        table.replace(
            table.read().selectExpr("id + 5 AS id"), IdempotentStep("second")
        ).read(),
        [(5,), (6,)],
    )


def test_reading_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_append_is_idempotent_per_step(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for step in (
        IdempotentStep("a", 0),
        IdempotentStep("a", 1),
        IdempotentStep("a", 1),
        IdempotentStep("a", 0),
        IdempotentStep("b", 0),
    ):
        table.append(spark.range(1), step)
    assert table.read().count() == 3
    assert not table.replace(spark.range(1)).has(IdempotentStep("a", 0))


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileExistsError):
        table.replace_files(lambda data_dir: table.replace(spark.range(1)))
    assert_same_rows(table.read(), [(0,)])


def test_merged_batches_are_compacted_without_rewriting_large_base_dir(spark, tmp_path):
    merged = MergedTable(
        StoredTable(spark, tmp_path), lambda df: sum_by(df, ["id"]), max_folders=3
    )
    for batch_id, size in enumerate([50_000, 1, 2, 3, 3]):
        merged.merge(
            spark.range(size, numPartitions=1).withColumn("n", lit(1).cast("bigint")),
            IdempotentStep("batch", batch_id),
        )
    base_dir, *delta_dirs = merged.table.folders()
    assert Path(base_dir).name.startswith("data-1-") and len(delta_dirs) == 2
    assert_same_rows(
        merged.read(lambda df: df.filter("id < 4")), [(0, 5), (1, 4), (2, 3), (3, 1)]
    )
    merged.compact()
    assert merged.table.has(IdempotentStep("batch", 4))
    assert spark.read.parquet(*merged.table.folders()).count() == 50_000


def test_upsert_replaces_rows_with_matching_keys(spark, tmp_path):
    table = UpsertedTable(StoredTable(spark, tmp_path), ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1), (None, 2), ("b", 3)], [(None, None), ("a", 4), ("c", 5)]]
    ):
        table.upsert(
            spark.createDataFrame(rows, "key string, v int"),
            IdempotentStep("batch", batch_id),
        )
    assert_same_rows(table.read(), [("a", 4), (None, None), ("b", 3), ("c", 5)])
    assert_same_rows(StoredTable(spark, tmp_path).read(), table.read())


def test_slots_are_replaced_and_cleared_independently(spark, tmp_path):
    workbook = Workbook(spark, tmp_path)
    workbook.publish(
        [format_columns(spark.range(size), {"A": "#,##0"}) for size in (5, 6, 7)],
        [0, 1, 3],
    )
    workbook.publish([spark.range(2)], [1])
    for _ in range(2):
        workbook.clear([0])
    assert [workbook.read(slot).count() for slot in (0, 1, 3)] == [0, 2, 7]
    assert get_display_format(workbook.read(0).schema["id"]) == "#,##0"


@pytest.mark.parametrize(
    ("slots", "message"),
    [([0], "cannot fill"), ([0, 1, 2], "cannot fill"), ([1, 1], "repeat")],
)
def test_publish_requires_one_unique_slot_per_table(spark, tmp_path, slots, message):
    with pytest.raises(ValueError, match=message):
        Workbook(spark, tmp_path).publish([spark.range(1)] * 2, slots)
    assert not any(tmp_path.iterdir())


def test_formats_apply_to_visible_columns_without_changing_values(spark):
    df = spark.createDataFrame(
        [(1, date(2021, 3, 7), 0.126, 0.5)], "id int, day date, a double, b double"
    )
    formatted_df = format_columns(
        df, {"A": "dd-mmm", "B:AB": "0%", "Z": "0.0"}, keys=["id"]
    )
    assert [field.metadata.get("format_type") for field in formatted_df.schema] == [
        None,
        "DATE",
        "PERCENT",
        "PERCENT",
    ]
    assert_same_rows(formatted_df, df)
    assert_same_rows(
        render_formatted_columns(formatted_df), [(1, "07-Mar", "13%", "50%")]
    )
    with pytest.raises(ValueError, match="column range"):
        format_columns(df, {"B2": "0%"})


def test_cell_range_rows_are_numbered_from_header_per_key(spark, tmp_path):
    formats = {"A:B": "0%", "B3": "0.0%", "A4:Z": "0.00", "A1": "#,##0"}
    sheet = Sheet(
        "t", "w", 0, ["id", "n"], {"a": "First", "b": "Second"}, formats, order="n"
    )
    rows = [
        (key, n, 0.5, 0.25)
        for key, count in (("x", 4), ("y", 2))
        for n in reversed(range(count))
    ]
    df = spark.createDataFrame(rows, "id string, n int, a double, b double")
    sheet_df = (
        StoredTable(spark, str(tmp_path / "slot")).replace(sheet.lay_out(df)).read()
    )
    expected = [("50%", "25%"), ("50%", "25.0%"), ("0.50", "0.25"), ("0.50", "0.25")]
    assert_same_rows(
        render_formatted_columns(sheet_df),
        [(key, n, *expected[n]) for key, n, _, _ in rows],
    )
    reformatted_df = format_columns(sheet_df, {"A:B": "0%"}, sheet.keys)
    assert_same_rows(
        render_formatted_columns(reformatted_df),
        [(key, n, *expected[0]) for key, n, _, _ in rows],
    )

    export_dir = export_workbooks(
        [Tab("t", sheet_df, "n")], "id", StoredTable(spark, str(tmp_path / "export"))
    )
    with zipfile.ZipFile(f"{export_dir}/x.xlsx") as workbook:
        codes = [
            None,
            *re.findall('formatCode="(.*?)"', workbook.read("xl/styles.xml").decode()),
        ]
        styles = re.findall(
            r'<c s="(\d+)"', workbook.read("xl/worksheets/sheet1.xml").decode()
        )
    assert [codes[int(style)] for style in styles] == [
        "0%",
        "0%",
        "0%",
        "0.0%",
        *["0.00"] * 4,
    ]


def test_export_rejects_tab_exceeding_row_limit(spark, tmp_path):
    sheet_df = Sheet("t", "w", 0, ["key"], {"id": "Id"}, {}).lay_out(
        spark.range(3).selectExpr("'x' AS key", "id")
    )
    target = StoredTable(spark, str(tmp_path))
    with pytest.raises(PythonException, match="more than 3 rows"):
        export_workbooks([Tab("t", sheet_df, "id")], "key", target, max_rows=3)
    assert not target.exists()
    assert export_workbooks([Tab("t", sheet_df, "id")], "key", target, max_rows=4)


def test_exported_workbooks_round_trip_and_are_overwritten_on_rerun(spark, tmp_path):
    sheet = Sheet(
        "t",
        "w",
        0,
        ["id"],
        {"day": "Day", "note": "A & B", "v": "Value"},
        {"A": "dd-mmm", "C": "$#,###"},
    )
    rows = [
        ("x/1", date(2021, 3, 8), None, 0.1 + 0.2),
        ("x/1", date(2021, 3, 7), " <é> & \x0b\r_x0041_", None),
        ("y", date.max, "", 1.0),
    ]
    sheet_df = sheet.lay_out(
        spark.createDataFrame(rows, "id string, day date, note string, v double")
    )
    assert headings(sheet_df) == ["id", "Day", "A & B", "Value"]
    target = StoredTable(spark, tmp_path / "with space")
    export_workbooks([Tab("empty"), Tab("data", sheet_df, "day")], "id", target)
    export_dir = export_workbooks(
        [Tab("empty"), Tab("data", sheet_df.filter("id <> 'y'"), "day")], "id", target
    )
    (file,) = Path(export_dir).iterdir()
    assert 'formatCode="$#,###"' in zipfile.ZipFile(file).read("xl/styles.xml").decode()
    cells = explode_cells(
        read_sheet_rows(read_landed_files(spark, export_dir))
    ).collect()
    assert {cell.sheet_no for cell in cells} == {1}
    values = {
        (cell.row_no, cell.column_no): cell.date_value
        or cell.number_value
        or cell.text_value
        for cell in cells
    }
    assert values == {
        (1, 1): "Day",
        (1, 2): "A & B",
        (1, 3): "Value",
        (2, 1): date(2021, 3, 7),
        (2, 2): " <é> & \x0b\r_x0041_",
        (3, 1): date(2021, 3, 8),
        (3, 3): 0.1 + 0.2,
    }


def test_task_folder_uses_session_storage_config_and_rejects_unsupported_schemes(
    spark, monkeypatch
):
    connections = []
    monkeypatch.setattr(
        "pyarrow.fs.S3FileSystem",
        lambda **options: connections.append(options) or Mock(),
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.s3a.bucket.made-up.endpoint", "storage.example"
    )
    TaskFolder(spark, "s3a://made-up/exports").open("1.xlsx")
    assert connections[0]["endpoint_override"] == "storage.example"
    with pytest.raises(ValueError, match="abfs"):
        TaskFolder(spark, "abfs://container/exports")
