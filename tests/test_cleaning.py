import gzip

import pytest
from strayscan.operators import layout
from strayscan.operators.cleaning import classify_lines, get_latest_lines, parse_points
from strayscan.sources.tables import read_table
from tests.support.compare import collect_sorted_rows

# Synthetic input lines, each mapped to its expected point or rejection reason.
LINES = {
    "1,2": (1, 2),
    "-1.5,1e3": (-1.5, 1000),
    " 1.5 ,\t2.5\x00": (1.5, 2.5),
    "5.,.5": (5, 0.5),
    "+1E3,007": (1000, 7),
    "1d,2F": (1, 2),
    "0x1.8p1,0XAP0": (3, 10),
    "5,6,7": (5, 6),
    "5,6, ": (5, 6),
    "5,6,," + "\u2713" * 20_000: (5, 6),
    "0." + "3" * 400 + ",1e-999": (1 / 3, 0),
    None: "empty",
    "": "empty",
    ",": "leading_comma",
    ",3,4": "leading_comma",
    "4,": "trailing_comma",
    "8,9,": "trailing_comma",
    "10": "one_field",
    " ": "one_field",
    "1;2": "one_field",
    "x,y": "bad_number",
    "\ufeff1,2": "bad_number",
    "1,,2": "bad_number",
    "4, ": "bad_number",
    " ,4": "bad_number",
    '"1","2"': "bad_number",
    "NaN,1": "bad_number",
    "1,-Infinity": "bad_number",
    "inf,1": "bad_number",
    "1e999,1": "bad_number",
    "1,2mm": "bad_number",
    "1,2.3.4": "bad_number",
    "1,-": "bad_number",
    "0x10,1": "bad_number",
    "1_000,1": "bad_number",
    "\uff11,2": "bad_number",
    "1,\u22122": "bad_number",
    "1,\xa02": "bad_number",
    "1,2\u2028": "bad_number",
}

FILE_SCHEMA = "line_id bigint, file_name string, line_no int, raw_line string"
FILES = [
    (1, "good", 1, "1,1"),
    (2, "good", 2, "2,"),
    (3, "good", 1, "1,1"),
    (4, "mended", 1, "x,y"),
    (5, "mended", 1, "3,3"),
    (6, "spoiled", 1, "4,4"),
    (7, "spoiled", 3, "NaN,5"),
    (8, "spoiled", 2, "6"),
    (9, "hollow", 1, None),
]


def test_lines_are_parsed_or_rejected_with_a_reason(spark):
    lines = spark.createDataFrame([(text,) for text in LINES], "raw_line string")
    classified = classify_lines(lines).collect()
    assert {row.raw_line: row.reason or (row.x, row.y) for row in classified} == LINES
    expected_points = [
        outcome for outcome in LINES.values() if isinstance(outcome, tuple)
    ]
    assert collect_sorted_rows(parse_points(lines), "x", "y") == sorted(expected_points)


@pytest.mark.parametrize("n_lines", [20_000, 80_000])
def test_deduplication_bounds_rows_per_task_regardless_of_file_size(
    spark, monkeypatch, n_lines
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 4000, raising=False)
    lines = spark.range(0, 2 * n_lines, numPartitions=1).selectExpr(
        "id AS line_id",
        "'long' AS file_name",
        f"int(id % {n_lines}) line_no",
        "'1,2' AS raw_line",
    )
    latest = get_latest_lines(classify_lines(lines.localCheckpoint()))
    result = latest.selectExpr("line_id", "spark_partition_id() AS task").toPandas()
    assert sorted(result.line_id) == list(range(n_lines, 2 * n_lines))
    assert result.task.value_counts().max() < 6000
