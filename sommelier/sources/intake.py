"""Received lab files stored as line tables ``(file_name, line_no, line)``.

A file's text is its lines in ``line_no`` order.  Line 1 is the header; the
other lines form ``;``-delimited records, where a ``"``-quoted field may
hold a ``;`` or a line break, so one record can span several lines.

Only lines that can open or close such a field matter for this: a quote opens
a field only where the field starts, and closes it only before a ``;`` or the
end of the line.  Any other quote is text.  These lines are worked out in chunks
of line numbers, so that no task holds a whole file.  A quote that the
next such line does not close is plain text: its line stands alone and the
lines after it are read as usual.  Everything is one lazy plan; adaptive
execution chooses the joins by the sizes it meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sommelier.functions.text import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    parse_decimal,
    repair_name,
    split_fields,
    strip_cr,
    trimmed,
    unquote,
    whole_in_range,
)
from sommelier.schema import (
    FEATURES,
    INT_MEASUREMENTS,
    MAX_LABEL,
    MEASUREMENTS,
    MIN_LABEL,
    REQUIRED_COLUMNS,
    SAMPLE_REF,
    TARGET,
)

# Lines of a file that one task works out at a time.
LINE_CHUNK = 1 << 16
# What a quoted field may hold, and a whole field that ends before a delimiter.
_INNER = r'(?:[^"]++|"")*+'
_WHOLE_FIELDS = rf'(?:(?:"{_INNER}"|[^";][^;]*+|);)*+'
# A line that ends inside a quoted field that starts on it.
OPENING_PATTERN = rf'\A{_WHOLE_FIELDS}"{_INNER}\z'
# A line that can end a quoted field begun earlier, and one that then opens another.
CLOSING_PATTERN = rf'\A{_INNER}"(?:;|\z)'
REOPENING_PATTERN = rf'\A{_INNER}";{_WHOLE_FIELDS}"{_INNER}\z'


def body_lines(lines: DataFrame) -> DataFrame:
    """Data lines ``(file_name, line_no, text)`` with CRLF endings removed."""
    return lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", strip_cr("line").alias("text")
    )


def quoted_breaks(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, record_line)`` of every line inside a record
    that spans several, with the record's first line.

    Whether a field is open behind a line depends on the line and on whether one
    was open before it.  Each chunk of a file is therefore worked out for both
    cases, and the chunks' outcomes then settle which case holds.
    """
    text = F.col("text")
    marks = body_lines(lines).where(text.contains('"')).select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / LINE_CHUNK).alias("chunk"),
        text.rlike(OPENING_PATTERN).cast("int").alias("opens"),
        text.rlike(CLOSING_PATTERN).alias("closes"),
        text.rlike(REOPENING_PATTERN).alias("reopens"),
    )
    # A line that is whole by itself but also closes and reopens changes nothing.
    marks = marks.where("opens = 1 OR (closes AND NOT reopens)")
    here = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    marks = marks.select("*", F.row_number().over(here).alias("n"), F.lag("line_no").over(here).alias("previous"))
    # Lines that open or close, as the case may be, take turns from the last line
    # whose outcome is the same in both cases.
    settled = F.expr("if(opens = 1 AND closes AND NOT reopens, null, (opens + n) % 2)")
    marks = marks.withColumn("settled", F.last(settled, ignorenulls=True).over(here))
    cases = (0, 1)
    marks = marks.select("*", *[((F.coalesce("settled", F.lit(i)) + F.col("n")) % 2).alias(f"open_{i}") for i in cases])
    ends = [(F.col("closes") & (F.lag(f"open_{i}", 1, i).over(here) == 1)).alias(f"ends_{i}") for i in cases]
    marks = marks.select("*", *ends)
    first = [F.last(F.when(~F.col(f"ends_{i}"), F.col("line_no")), ignorenulls=True).over(here).alias(f"first_{i}") for i in cases]
    marks = marks.select("*", *first)

    after = F.max_by(F.struct("open_0", "open_1", "first_0", "first_1", "line_no"), "n").alias("last")
    chunks = marks.groupBy("file_name", "chunk").agg(after).select("file_name", "chunk", "last.*")
    order = Window.partitionBy("file_name").orderBy("chunk")
    chunks = chunks.withColumn("turns", F.sum(F.expr("int(open_0 > open_1)")).over(order))
    settled = F.last(F.expr("if(open_0 = open_1, (open_0 + turns) % 2, null)"), ignorenulls=True).over(order)
    chunks = chunks.withColumn("open", (F.coalesce(settled, F.lit(0)) + F.col("turns")) % 2)
    chunks = chunks.withColumn("case", F.lag("open", 1, 0).over(order))
    known = F.last(F.expr("if(case = 1, first_1, first_0)"), ignorenulls=True)
    chunks = chunks.select(
        "file_name",
        "chunk",
        "case",
        known.over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("first_before"),
        F.lag("line_no").over(order).alias("line_before"),
    )
    spans = marks.join(chunks, ["file_name", "chunk"]).where("if(case = 1, ends_1, ends_0)").select(
        "file_name",
        F.coalesce("previous", "line_before").alias("start"),
        F.col("line_no").alias("stop"),
        F.expr("coalesce(if(case = 1, first_1, first_0), first_before)").alias("record_line"),
    )
    # A line that closes one field and opens the next belongs to the span before it.
    start = F.expr("if(start = record_line, start, start + 1)")
    return spans.select("file_name", F.explode(F.sequence(start, "stop")).alias("line_no"), "record_line")


def headers(lines: DataFrame) -> DataFrame:
    """``(file_name, columns)``: each file's header split at every ';' and
    repaired (quotes and a leading byte-order mark deleted, spaces to '_')."""
    h = lines.where(F.col("line_no") == 1).select("file_name", strip_cr("line").alias("text"))
    return h.select(
        "file_name",
        F.transform(F.split(F.col("text"), ";", -1), repair_name).alias("columns"),
    )


def records(lines: DataFrame) -> DataFrame:
    """Data records ``(file_name, line_no, text, physical_lines)``.

    ``line_no`` is the record's first physical line; the text of a record
    spanning lines joins them with ``\\n``.  Blank lines are not records.
    """
    tagged = body_lines(lines).join(quoted_breaks(lines), ["file_name", "line_no"], "left")
    single = tagged.where(F.col("record_line").isNull() & (F.col("text") != "")).select(
        "file_name", "line_no", "text", F.lit(1).cast("long").alias("physical_lines")
    )
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    multi = (
        tagged.where(F.col("record_line").isNotNull())
        .groupBy("file_name", F.col("record_line").alias("line_no"))
        .agg(
            F.array_join(F.transform(parts, lambda x: x["text"]), "\n").alias("text"),
            F.count(F.lit(1)).alias("physical_lines"),
        )
    )
    return single.unionByName(multi)


def header_checks(hdr: DataFrame, graded: bool = True) -> DataFrame:
    """Validate repaired headers against the required columns.

    Without ``graded`` a file may lack the grade and still be accepted.

    Adds ``missing`` (required names absent, in required order),
    ``clashing`` (names occurring more than once, sorted), ``extra`` (other
    names in header order), ``reordered`` and ``accepted``.
    """
    cols = F.col("columns")
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda x: ~F.array_contains(cols, x))
    needed = missing if graded else F.array_remove(missing, TARGET)
    clashing = F.array_sort(
        F.array_distinct(F.filter(cols, lambda x: F.size(F.filter(cols, lambda y: y == x)) > 1))
    )
    extra = F.filter(cols, lambda x: ~F.array_contains(required, x))
    seen = F.array_distinct(F.filter(cols, lambda x: F.array_contains(required, x)))
    expected = F.filter(required, lambda x: F.array_contains(cols, x))
    return hdr.select(
        "file_name",
        "columns",
        missing.alias("missing"),
        clashing.alias("clashing"),
        extra.alias("extra"),
        (seen != expected).alias("reordered"),
        ((F.size(needed) == 0) & (F.size(clashing) == 0)).alias("accepted"),
    )


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Append ``columns`` evaluated exactly once per row.

    Catalyst substitutes projected expressions into every later predicate
    and projection that references them; for the parsed fields that would
    repeat array lookups, trims and regular expressions many times per
    column.  Emitting the values from a one-element generator pins them:
    predicates are not pushed through a Generate, and its outputs are
    plain attributes.
    """
    return df.select(*df.columns, F.inline(F.array(F.struct(*columns))))


def num_col(c: str) -> str:
    """Name of the parsed-number column of field ``c``."""
    return f"{c}__num"


def bound_records(lines: DataFrame, graded: bool = True) -> DataFrame:
    """Records with their file's header, bound by repaired name.

    Columns: ``file_name, line_no, physical_lines, accepted, fields,
    n_fields, n_header``; for each required column and ``sample_ref`` its
    field value (quotes removed; null when the file lacks the column or the
    record is too short); and for each required column ``<name>__num``, the
    value as a double when it is a decimal number after trimming spaces.
    """
    checks = header_checks(headers(lines), graded).select("file_name", "columns", "accepted")
    j = records(lines).join(checks, "file_name").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "physical_lines", "columns", "accepted", "text"
    )
    j = computed_once(j, F.transform(split_fields("text"), unquote).alias("fields")).drop("text")
    values = []
    for c in (*REQUIRED_COLUMNS, SAMPLE_REF):
        pos = F.array_position(F.col("columns"), c).cast("int")
        values.append(F.when(pos > 0, F.try_element_at("fields", pos)).alias(c))
    j = computed_once(j, F.size("fields").alias("n_fields"), F.size("columns").alias("n_header"), *values)
    j = computed_once(j, *[parse_decimal(F.col(c)).alias(num_col(c)) for c in REQUIRED_COLUMNS])
    return j.drop("columns")


def is_empty(c: Column) -> Column:
    return c.isNull() | (trimmed(c) == "")


def is_number(c: str) -> Column:
    return F.col(num_col(c)).isNotNull()


def label_ok(c: str) -> Column:
    v = F.col(num_col(c))
    return v.isNotNull() & whole_in_range(v, MIN_LABEL, MAX_LABEL)


def labelled_condition() -> Column:
    """True when the eleven features are numbers and the grade a whole
    number in 0..99."""
    cond = label_ok(TARGET)
    for c in MEASUREMENTS:
        cond = cond & is_number(c)
    return cond


def scorable_condition() -> Column:
    """True when the eleven features are numbers (the grade may be absent)."""
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & is_number(c)
    return cond


def feature_values() -> Column:
    return F.array(*[F.col(num_col(c)) for c in FEATURES])


def labelled_rows(bound: DataFrame) -> DataFrame:
    """``(file_name, line_no, label, features)`` of accepted, valid records."""
    return bound.where(F.col("accepted") & labelled_condition()).select(
        "file_name",
        "line_no",
        F.col(num_col(TARGET)).alias("label"),
        feature_values().alias("features"),
    )


def record_problems() -> Column:
    """Array of ``(reason, column)`` for a record that cannot become a
    labelled row; empty for a valid record."""

    def problem(reason: str, column: str | None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column"))

    per_column = []
    for c in REQUIRED_COLUMNS:
        empty = is_empty(F.col(c))
        per_column.append(F.when(empty, problem("empty_value", c)))
        per_column.append(F.when(~empty & ~is_number(c), problem("not_numeric", c)))
    per_column.append(F.when(is_number(TARGET) & ~label_ok(TARGET), problem("bad_label", TARGET)))
    shape = [
        F.when(F.col("n_fields") < F.col("n_header"), problem("short_row", None)),
        F.when(F.col("n_fields") > F.col("n_header"), problem("long_row", None)),
    ]
    value_problems = F.array_compact(F.array(*per_column))
    return F.when(
        F.size(value_problems) > 0, F.concat(F.array_compact(F.array(*shape)), value_problems)
    ).otherwise(F.array().cast("array<struct<reason:string,column:string>>"))


def typed_values() -> list[Column]:
    """Measurements and grade as typed columns: ints for the whole-number
    columns (null when not whole), doubles for the others; empty or
    non-numeric fields are null."""
    out = []
    for c in (*MEASUREMENTS, TARGET):
        v = F.col(num_col(c))
        if c in INT_MEASUREMENTS or c == TARGET:
            out.append(F.when(whole_in_range(v, -(2**31), 2**31 - 1), v.cast("int")).alias(c))
        else:
            out.append(v.alias(c))
    return out


def inferred_type(value: Column) -> Column:
    """Rank of the narrowest type holding a non-empty field value:
    0 int, 1 bigint, 2 double, 3 string."""
    whole = value.rlike(WHOLE_PATTERN)
    return (
        F.when(whole & value.try_cast("int").isNotNull(), 0)
        .when(whole & value.try_cast("long").isNotNull(), 1)
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


TYPE_NAMES = ("int", "bigint", "double", "string")
