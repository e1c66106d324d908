"""Jobs and reports over received lab files (the ``intake_lines`` table).

Each public function takes ``(spark, data_dir)`` (jobs that write also take
an output folder, defaulting to a fresh folder below the session's shared
checkpoint directory) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sommelier.functions.text import sanitize
from sommelier.schema import MEASUREMENTS, SAMPLE_REF, TARGET
from sommelier.session import job_dir
from sommelier.sources import intake
from sommelier.sources.files import write_line_files
from sommelier.sources.tables import read_table, stored


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_lines")


def header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each received file's header columns by position, with repaired names."""
    hdr = intake.headers(_lines(spark, data_dir))
    return hdr.select(
        "file_name", F.posexplode("columns").alias("position", "repaired")
    ).select("file_name", (F.col("position") + 1).cast("int").alias("position"), "repaired")


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's repaired header checked against the eleven features and
    the grade: missing, clashing, extra and reordered columns."""
    checks = intake.header_checks(intake.headers(_lines(spark, data_dir)))
    return checks.drop("columns")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every header column of every file, inferred from its
    non-empty values as a header-and-inference CSV read would."""
    lines = _lines(spark, data_dir)
    hdr = intake.headers(lines)
    recs = intake.records(lines).select("file_name", intake.split_fields("text").alias("fields"))
    width = hdr.select("file_name", F.size("columns").alias("n_header"))
    values = (
        recs.join(width, "file_name")
        .select("file_name", "n_header", F.posexplode("fields").alias("pos", "raw"))
        .where(F.col("pos") < F.col("n_header"))
        .select("file_name", "pos", intake.unquote("raw").alias("value"))
        .where(F.col("value") != "")
    )
    types = values.groupBy("file_name", "pos").agg(
        F.max(intake.inferred_type(F.col("value"))).alias("t")
    )
    cols = hdr.select("file_name", F.posexplode("columns").alias("pos", "column_name"))
    names = F.array(*[F.lit(t) for t in intake.TYPE_NAMES])
    return cols.join(types, ["file_name", "pos"], "left").select(
        "file_name",
        "column_name",
        F.element_at(names, (F.coalesce(F.col("t"), F.lit(3)) + 1).cast("int")).alias("inferred_type"),
    )


def prepare_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled rows of every received file: header repaired, columns bound
    by name, eleven features in vector order and the grade as label.

    Files are parsed once.  The records of accepted files that cannot become
    labelled rows are written to ``quarantine`` beside the ``labelled`` rows,
    one row per reason; the written labelled rows are returned.
    """
    out = job_dir(spark, "prepare_dataset", out_dir)
    bound = stored(intake.bound_records(_lines(spark, data_dir)).where("accepted").drop("fields"), "parsed-records")
    intake.labelled_rows(bound).write.mode("overwrite").parquet(f"{out}/labelled")
    _problems(bound).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/labelled")


def prepare_files(lines: DataFrame) -> DataFrame:
    """The labelled rows of a line table, without writing anything."""
    return intake.labelled_rows(intake.bound_records(lines))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted files that cannot become labelled rows, one row
    per record, reason and column."""
    return _problems(intake.bound_records(_lines(spark, data_dir)).where("accepted"))


def _problems(bound: DataFrame) -> DataFrame:
    problems = bound.select("file_name", "line_no", F.explode(intake.record_problems()).alias("p"))
    return problems.select("file_name", "line_no", F.col("p.reason").alias("reason"), F.col("p.column").alias("column"))


def file_intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: physical lines, records, labelled rows,
    quarantined records, acceptance and line-ending style."""
    lines = _lines(spark, data_dir)
    physical = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.bool_and(F.when(F.col("line") != "", F.col("line").endswith("\r"))), F.lit(True)
        ).alias("crlf"),
    )
    bound = intake.bound_records(lines)
    per_file = bound.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("accepted") & intake.labelled_condition(), F.lit(1))).alias("labelled"),
    )
    accepted = intake.header_checks(intake.headers(lines)).select("file_name", "accepted")
    j = physical.join(accepted, "file_name", "left").join(per_file, "file_name", "left")
    records = F.coalesce(F.col("records"), F.lit(0).cast("long"))
    labelled = F.coalesce(F.col("labelled"), F.lit(0).cast("long"))
    ok = F.coalesce(F.col("accepted"), F.lit(False))
    return j.select(
        "file_name",
        "lines",
        records.alias("records"),
        labelled.alias("labelled"),
        F.when(ok, records - labelled).otherwise(F.lit(0).cast("long")).alias("quarantined"),
        ok.alias("accepted"),
        "crlf",
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` labelled rows by file name, then line number.

    ``orderBy(...).limit(n)`` plans as a top-n per partition, not a sort of
    all rows.
    """
    return prepare_files(_lines(spark, data_dir)).orderBy("file_name", "line_no").limit(n)


def _all_null() -> F.Column:
    cond = F.lit(True)
    for c in (*MEASUREMENTS, TARGET):
        cond = cond & F.col(c).isNull()
    return cond


def intake_typed(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split received files into typed rows, quarantined records and
    rejected files.

    Typed rows keep partial records; a record whose measurements and grade
    are all null is quarantined.  Files lacking a required column or with
    two columns of one repaired name are rejected with the reason.  The
    first two share one parse; callers writing both should store
    :func:`typed_records` instead (see :func:`write_intake_tables`).
    """
    typed = typed_records(lines)
    return typed.where(~_all_null()), _quarantine(typed), rejected_files(lines)


def typed_records(lines: DataFrame) -> DataFrame:
    """Every record of accepted files with typed measurements and grade."""
    bound = intake.bound_records(lines).where(F.col("accepted"))
    return bound.select(
        "file_name",
        "line_no",
        F.col(SAMPLE_REF).alias("sample_ref"),
        *intake.typed_values(),
    )


def _quarantine(typed: DataFrame) -> DataFrame:
    return typed.where(_all_null()).select("file_name", "line_no", F.lit("no_values").alias("reason"))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files lacking a required column or with clashing names, with why."""
    checks = intake.header_checks(intake.headers(lines))
    return checks.where(~F.col("accepted")).select(
        "file_name",
        F.concat_ws(
            "; ",
            F.when(F.size("missing") > 0, F.concat(F.lit("missing: "), F.array_join("missing", ", "))),
            F.when(F.size("clashing") > 0, F.concat(F.lit("clashing: "), F.array_join("clashing", ", "))),
        ).alias("reason"),
    )


def write_intake_tables(lines: DataFrame, typed_dir: str, quarantine_dir: str, rejected_dir: str) -> None:
    """Parse received files once and write the typed rows, the quarantined
    records and the rejected files, each replacing earlier output."""
    typed = stored(typed_records(lines), "typed-records")
    typed.where(~_all_null()).write.mode("overwrite").parquet(typed_dir)
    _quarantine(typed).write.mode("overwrite").parquet(quarantine_dir)
    rejected_files(lines).write.mode("overwrite").parquet(rejected_dir)


def intake_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all received files into one typed table and write it, with the
    quarantined records and the rejected files beside it.

    Returns the written typed table.
    """
    out = job_dir(spark, "intake_load", out_dir)
    write_intake_tables(_lines(spark, data_dir), f"{out}/typed", f"{out}/quarantine", f"{out}/rejected_files")
    return spark.read.parquet(f"{out}/typed")


def sanitized_name(file_name: F.Column) -> F.Column:
    """``inbox/a/b.csv`` becomes ``inbox/a/Sanitized_b.csv``."""
    return F.regexp_replace(file_name, r"^(.*/)?([^/]*)$", "$1Sanitized_$2")


def sanitize_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every received file as text (quotes deleted, spaces to '_') and
    write each as ``Sanitized_<name>`` beside its input name.

    The files are written below ``out_dir``, replacing earlier ones.  Returns
    their lines: ``file_name`` (the path below ``out_dir``), ``line_no, line``.
    """
    cleaned = _lines(spark, data_dir).select(
        sanitized_name(F.col("file_name")).alias("file_name"),
        "line_no",
        sanitize("line").alias("line"),
    )
    write_line_files(cleaned, job_dir(spark, "sanitize_files", out_dir))
    return cleaned


# DuckDB restatement of record assembly, used by the tests to check the
# intake reports: lines that open and close a quoted field mark continuation
# lines, and a running count of record starts numbers the records.
def _required_list() -> str:
    from sommelier.schema import REQUIRED_COLUMNS

    return "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"


_INNER = '(?:[^"]|"")*'
_WHOLE_FIELDS = f'(?:(?:"{_INNER}"|[^";][^;]*|);)*'
_DECIMAL_RE = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"

INTAKE_RECORDS_SQL = f"""
l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM intake_lines),
h AS (SELECT file_name,
        list_transform(string_split(text, ';'),
          lambda x: replace(replace(regexp_replace(x, '^' || chr(65279), ''), '"', ''), ' ', '_')) AS columns
      FROM l WHERE line_no = 1),
hv AS (SELECT file_name, columns,
         list_filter({_required_list()}, lambda x: NOT list_contains(columns, x)) AS missing,
         list_sort(list_distinct(list_filter(columns,
           lambda x: len(list_filter(columns, lambda y: y = x)) > 1))) AS clashing
       FROM h),
hc AS (SELECT *, len(missing) = 0 AND len(clashing) = 0 AS accepted FROM hv),
b AS (SELECT file_name, line_no, text, regexp_matches(text, '^{_WHOLE_FIELDS}"{_INNER}$') AS opens,
        regexp_matches(text, '^{_INNER}"(;|$)') AS closes,
        regexp_matches(text, '^{_INNER}";{_WHOLE_FIELDS}"{_INNER}$') AS reopens FROM l WHERE line_no > 1),
marks AS (SELECT *, row_number() OVER w AS rank, opens AND coalesce(lead(closes) OVER w, false) AS may_open FROM b
      WHERE opens OR (closes AND NOT reopens) WINDOW w AS (PARTITION BY file_name ORDER BY line_no)),
turns AS (SELECT file_name, line_no, (rank + coalesce(last_value(
        CASE WHEN NOT closes OR reopens OR NOT may_open THEN (rank + may_open::INT) % 2 END IGNORE NULLS)
        OVER (PARTITION BY file_name ORDER BY line_no), 0)) % 2 AS open FROM marks),
p AS (SELECT b.*, coalesce(last_value(open IGNORE NULLS) OVER (PARTITION BY b.file_name ORDER BY b.line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS inside
      FROM b LEFT JOIN turns ON b.file_name = turns.file_name AND b.line_no = turns.line_no),
s AS (SELECT *, sum(CASE WHEN inside = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS UNBOUNDED PRECEDING) AS rec FROM p),
r AS (SELECT file_name, min(line_no) AS line_no, string_agg(text, chr(10) ORDER BY line_no) AS text,
        count(*) AS n FROM s GROUP BY file_name, rec),
recs AS (SELECT file_name, line_no, text FROM r WHERE NOT (n = 1 AND text = '')),
fr AS (SELECT recs.file_name, recs.line_no, hc.columns, hc.accepted,
         list_transform(regexp_extract_all(';' || text, ';("(?:[^"]|"")*"|[^;]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
       FROM recs JOIN hc USING (file_name))"""


def _value(c: str) -> str:
    return f"fields[list_position(columns, '{c}')]"


def _num(c: str) -> str:
    return f"regexp_full_match(trim({_value(c)}), {_DECIMAL_RE})"


def _dbl(c: str) -> str:
    return f"CASE WHEN {_num(c)} THEN CAST(trim({_value(c)}) AS DOUBLE) END"


def _labelled_sql_condition() -> str:
    from sommelier.schema import MEASUREMENTS, TARGET

    q = _dbl(TARGET)
    conds = [_num(c) for c in MEASUREMENTS]
    conds.append(f"({q}) = floor({q}) AND ({q}) BETWEEN 0 AND 99")
    return " AND ".join(f"coalesce({c}, false)" for c in conds)


def _prepare_sql() -> str:
    from sommelier.schema import FEATURES, TARGET

    feats = ", ".join(_dbl(c) for c in FEATURES)
    return f"""WITH {INTAKE_RECORDS_SQL}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {_dbl(TARGET)} AS label, [{feats}] AS features
FROM fr WHERE accepted AND {_labelled_sql_condition()}"""


PREPARE_DATASET_SQL = _prepare_sql()

PREVIEW_ROWS_SQL = PREPARE_DATASET_SQL + "\nORDER BY file_name, line_no LIMIT 20"

HEADER_REPAIR_SQL = f"""WITH {INTAKE_RECORDS_SQL}
SELECT file_name, CAST(generate_subscripts(columns, 1) AS INTEGER) AS position, unnest(columns) AS repaired
FROM h"""

HEADER_VALIDATION_SQL = f"""WITH {INTAKE_RECORDS_SQL}
SELECT file_name, missing, clashing,
  list_filter(columns, lambda x: NOT list_contains({_required_list()}, x)) AS extra,
  list_filter(columns, lambda x, i: list_contains({_required_list()}, x) AND list_position(columns, x) = i)
    <> list_filter({_required_list()}, lambda x: list_contains(columns, x)) AS reordered,
  accepted
FROM hc"""


def _malformed_sql() -> str:
    from sommelier.schema import REQUIRED_COLUMNS, TARGET

    parts = [
        "SELECT file_name, line_no, 'short_row' AS reason, NULL AS \"column\", 0 AS k "
        "FROM fr WHERE len(fields) < len(columns)",
        "SELECT file_name, line_no, 'long_row', NULL, 0 FROM fr WHERE len(fields) > len(columns)",
    ]
    for c in REQUIRED_COLUMNS:
        v = _value(c)
        parts.append(
            f"SELECT file_name, line_no, 'empty_value', '{c}', 1 FROM fr "
            f"WHERE {v} IS NULL OR trim({v}) = ''"
        )
        parts.append(
            f"SELECT file_name, line_no, 'not_numeric', '{c}', 1 FROM fr "
            f"WHERE trim({v}) <> '' AND NOT {_num(c)}"
        )
    q = _dbl(TARGET)
    parts.append(
        f"SELECT file_name, line_no, 'bad_label', '{TARGET}', 1 FROM fr "
        f"WHERE {_num(TARGET)} AND NOT (({q}) = floor({q}) AND ({q}) BETWEEN 0 AND 99)"
    )
    union = "\n  UNION ALL ".join(parts)
    return f"""WITH {INTAKE_RECORDS_SQL},
fa AS (SELECT * FROM fr WHERE accepted),
pr AS (SELECT * FROM ({union.replace(' FROM fr', ' FROM fa')}))
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, reason, "column" FROM pr
WHERE (file_name, line_no) IN (SELECT file_name, line_no FROM pr WHERE k = 1)"""


MALFORMED_RECORDS_SQL = _malformed_sql()

FILE_INTAKE_SUMMARY_SQL = f"""WITH {INTAKE_RECORDS_SQL},
ph AS (SELECT file_name, count(*) AS lines,
         coalesce(bool_and(ends_with(line, chr(13))) FILTER (WHERE line <> ''), true) AS crlf
       FROM intake_lines GROUP BY file_name),
rc AS (SELECT file_name, count(*) AS records,
         count(*) FILTER (WHERE accepted AND {_labelled_sql_condition()}) AS labelled
       FROM fr GROUP BY file_name)
SELECT ph.file_name, lines, coalesce(records, 0) AS records, coalesce(labelled, 0) AS labelled,
  CASE WHEN coalesce(hc.accepted, false) THEN coalesce(records, 0) - coalesce(labelled, 0) ELSE 0 END
    AS quarantined,
  coalesce(hc.accepted, false) AS accepted, crlf
FROM ph LEFT JOIN hc USING (file_name) LEFT JOIN rc USING (file_name)"""


def _typed_sql() -> str:
    from sommelier.schema import INT_MEASUREMENTS, MEASUREMENTS, TARGET

    cols = []
    for c in (*MEASUREMENTS, TARGET):
        d = _dbl(c)
        if c in INT_MEASUREMENTS or c == TARGET:
            cols.append(
                f"CASE WHEN ({d}) = floor({d}) AND ({d}) BETWEEN -2147483648 AND 2147483647 "
                f"THEN CAST({d} AS INTEGER) END AS {c}"
            )
        else:
            cols.append(f"{d} AS {c}")
    nulls = " AND ".join(f"{c} IS NULL" for c in (*MEASUREMENTS, TARGET))
    return f"""WITH {INTAKE_RECORDS_SQL},
t AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {_value('sample_ref')} AS sample_ref,
        {', '.join(cols)}
      FROM fr WHERE accepted)
SELECT * FROM t WHERE NOT ({nulls})"""


INTAKE_LOAD_SQL = _typed_sql()

SANITIZE_FILES_JOB_SQL = """
SELECT regexp_replace(file_name, '^(.*/)?([^/]*)$', '\\1Sanitized_\\2') AS file_name, line_no,
       replace(replace(line, '"', ''), ' ', '_') AS line
FROM intake_lines"""

CSV_INFER_SCHEMA_SQL = f"""WITH {INTAKE_RECORDS_SQL},
hp AS (SELECT file_name, generate_subscripts(columns, 1) AS pos, unnest(columns) AS column_name FROM h),
v AS (SELECT fr.file_name, hp.pos, fr.fields[hp.pos] AS value
      FROM fr JOIN hp ON fr.file_name = hp.file_name),
t AS (SELECT file_name, pos, max(CASE
        WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL THEN 0
        WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 1
        WHEN regexp_full_match(value, {_DECIMAL_RE}) THEN 2 ELSE 3 END) AS k
      FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY ALL)
SELECT hp.file_name, column_name, ['int', 'bigint', 'double', 'string'][coalesce(k, 3) + 1] AS inferred_type
FROM hp LEFT JOIN t USING (file_name, pos)"""
