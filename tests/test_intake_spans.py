"""Quoted fields spanning several lines, very long ones, and quotes never
closed.  The delivery lines are made up for the test."""

import os

from oracle import assert_same

from sommelier.plans import intake_reports as ir

HEADER = "sample ref;fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;" \
         "free sulfur dioxide;total sulfur dioxide;density;pH;sulphates;alcohol;quality"
VALUES = "6.8;0.41;0.13;2.3;0.061;17;52;0.9962;3.27;0.64;10.7;5"


def _lines():
    a = [HEADER, "S-1;" + VALUES, '"S-2', "second line", 'third";' + VALUES, "S-3;" + VALUES]
    b = [HEADER + "\r", '"S-4;B";' + VALUES + "\r", '"S-5\r', 'x";' + VALUES + "\r"]
    c = [HEADER, "S-6;" + VALUES, '"S-7 never closed;' + VALUES, "S-8;" + VALUES]
    rows = []
    for name, lines in (("in/a.csv", a), ("in/b.csv", b), ("in/c.csv", c)):
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return rows


def test_long_and_unclosed_spans(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(_lines(), "file_name string, line_no int, line string").coalesce(1).write.parquet(
        os.path.join(folder, "intake_lines.parquet")
    )
    for query, sql in (
        (ir.prepare_dataset, ir.PREPARE_DATASET_SQL),
        (ir.intake_load, ir.INTAKE_LOAD_SQL),
        (ir.file_intake_summary, ir.FILE_INTAKE_SUMMARY_SQL),
        (ir.malformed_records, ir.MALFORMED_RECORDS_SQL),
    ):
        assert_same(query(spark, folder), folder, sql)
    loaded = {r["line_no"]: r["sample_ref"] for r in ir.intake_load(spark, folder).where("file_name = 'in/a.csv'").collect()}
    assert loaded == {2: "S-1", 3: "S-2\nsecond line\nthird", 6: "S-3"}


def test_two_line_spans(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    rows = [r for r in _lines() if r[0] == "in/b.csv"]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(
        os.path.join(folder, "intake_lines.parquet")
    )
    assert_same(ir.intake_load(spark, folder), folder, ir.INTAKE_LOAD_SQL)
    refs = sorted(r["sample_ref"] for r in ir.intake_load(spark, folder).collect())
    assert refs == ["S-4;B", "S-5\nx"]


def test_intake_typed_parts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(_lines(), "file_name string, line_no int, line string").write.parquet(
        os.path.join(folder, "intake_lines.parquet")
    )
    lines = spark.read.parquet(os.path.join(folder, "intake_lines.parquet"))
    kept, quarantined, rejected = ir.intake_typed(lines)
    assert_same(kept, folder, ir.INTAKE_LOAD_SQL)
    assert quarantined.count() == 0 and rejected.count() == 0


def _table(spark, scratch_dir, rows):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(
        os.path.join(folder, "intake_lines.parquet")
    )
    return folder


def test_very_long_quoted_fields(spark, scratch_dir):
    fields = ["x" * 100_000, '""' * 50_000, ";" * 100_000]
    lines = [HEADER, *(f'"{f}";{VALUES}' for f in fields), '"' + "y" * 100_000 + ";" + VALUES]
    folder = _table(spark, scratch_dir, [("in/a.csv", n, line) for n, line in enumerate(lines, 1)])
    got = {r["line_no"]: r["sample_ref"] for r in ir.intake_load(spark, folder).collect()}
    assert got == {2: fields[0], 3: '"' * 50_000, 4: fields[2], 5: '"' + "y" * 100_000}


def test_unclosed_quote_stands_alone(spark, scratch_dir):
    """In a long file, one quote that never closes spoils neither the lines
    after it nor a later field that spans two lines."""
    rows = [("in/a.csv", n, f"S-{n};{VALUES}") for n in range(2, 100_001)] + [("in/a.csv", 1, HEADER)]
    changed = {500: f'"S-500;{VALUES}', 70_000: '"S-70000', 70_001: f'more";{VALUES}'}
    rows = [(f, n, changed.get(n, line)) for f, n, line in rows]
    folder = _table(spark, scratch_dir, rows)
    lines = spark.read.parquet(os.path.join(folder, "intake_lines.parquet"))
    started = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    prepared = ir.prepare_files(lines)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup()) == started  # building the plan runs nothing
    found = {r["line_no"] for r in prepared.select("line_no").collect()}
    assert found == set(range(2, 100_001)) - {70_001}


def test_quarantine_is_written_beside_labelled_rows(spark, scratch_dir):
    lines = [HEADER, "S-1;" + VALUES, "S-2;" + VALUES.replace("6.8", "n/a"), "S-3;" + VALUES[:-1]]
    folder = _table(spark, scratch_dir, [("in/a.csv", n, line) for n, line in enumerate(lines, 1)])
    out = os.path.join(scratch_dir, "out")
    assert [r["line_no"] for r in ir.prepare_dataset(spark, folder, out).collect()] == [2]
    problems = {tuple(r) for r in spark.read.parquet(out + "/quarantine").collect()}
    assert problems == {("in/a.csv", 3, "not_numeric", "fixed_acidity"), ("in/a.csv", 4, "empty_value", "quality")}
