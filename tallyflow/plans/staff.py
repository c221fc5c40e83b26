"""Staff-record jobs: ingest, reject report, rankings, aggregates and exports.

The records come from raw tab-separated lines through the lenient or the
strict reader of :mod:`tallyflow.sources.staff`. Exports go to folders given by
the caller; the ``run_*`` functions use a fresh scratch folder under the
session's checkpoint root and read their output back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions import (
    field, field_or_empty, once_if, parse_int, parse_long, salt, split_fields, text_before)
from tallyflow.operators.extensions import (
    mergeable_average, register_char_length, register_partial_mean)
from tallyflow.operators.graphs import tree_positions
from tallyflow.operators.relational import (
    rows_per_key, run_sql, take, top_n_per_group, with_global_position)
from tallyflow.plans.tables import load
from tallyflow.session import scratch_dir
from tallyflow.sinks.files import (
    read_delimited_files, read_split, split_by_key, write_delimited, write_partitioned, write_run)
from tallyflow.sources.staff import (
    LENIENT_SCHEMA, STRICT_SCHEMA, parse_staff_lenient, parse_staff_strict, staff_rejects)

LENIENT_COLUMNS = [f.name for f in LENIENT_SCHEMA.fields]
# Tie-break after the main order: every remaining lenient column, ascending.
_TIE_BREAK = ["empno", "name", "position", "leader", "birth", "sal2"]


def _lenient(spark: SparkSession, folder: str) -> DataFrame:
    return parse_staff_lenient(load(spark, folder, "staff_lines"))


def _strict(spark: SparkSession, folder: str) -> DataFrame:
    return parse_staff_strict(load(spark, folder, "staff_lines"))


# ---------------------------------------------------------------- rankings and aggregates

def top_paid_per_department(staff: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-paid records per department, numbered in ``rank``."""
    order = [F.desc("sal")] + [F.asc(c) for c in _TIE_BREAK]
    return top_n_per_group(staff, "deptno", order, n)


def staff_sorted(staff: DataFrame) -> DataFrame:
    """All records by department ascending, salary descending, with ``row_pos``."""
    order = [F.asc("deptno"), F.desc("sal")] + [F.asc(c) for c in _TIE_BREAK]
    return with_global_position(staff, order, "row_pos").select("row_pos", *LENIENT_COLUMNS)


def average_salary_by_department(staff: DataFrame) -> DataFrame:
    """Headcount and mean salary per department from partial sums that merge."""
    return mergeable_average(staff, "sal", ["deptno"], out="avg_sal") \
        .select("deptno", F.col("count").alias("staff"), "avg_sal")


def department_rosters(staff: DataFrame) -> DataFrame:
    """Per department, every record as a struct, sorted by all its fields."""
    return rows_per_key(staff, ["deptno"], ["empno", "name", "position", "sal", "sal2"],
                        "members")


def staff_pay_projection(staff: DataFrame) -> DataFrame:
    """Id, name and salary, with total pay and salary plus one."""
    return staff.select("empno", "name", "sal",
                        (F.col("sal") + F.col("sal2")).alias("total_pay"),
                        (F.col("sal") + F.lit(1.0)).alias("sal_plus_one"))


def high_paid_staff(spark: SparkSession, staff: DataFrame, threshold: float = 2000,
                    view: str = "staff") -> DataFrame:
    """Records with salary above ``threshold``, through SQL with a bound parameter."""
    return run_sql(spark, f"SELECT * FROM {view} WHERE sal > :threshold", {view: staff},
                   {"threshold": threshold})


def staff_name_length(spark: SparkSession, staff: DataFrame, view: str = "staff",
                      function: str = "char_length_of") -> DataFrame:
    """Each record's name and its length in characters, via a registered SQL function."""
    register_char_length(spark, function)
    return run_sql(spark, f"SELECT empno, name, {function}(name) AS name_length FROM {view}",
                   {view: staff})


def whole_salaries(lines: DataFrame) -> DataFrame:
    """Job title and whole-number salary (null when not an integer) of each line."""
    f = split_fields(F.col("line"), "\t")
    return lines.select(field_or_empty(f, 3).alias("position"),
                        parse_long(field(f, 6)).alias("salary"),
                        salt(16, "line").alias("bucket"))


def average_salary_sql(spark: SparkSession, lines: DataFrame, view: str = "staff_salaries",
                       function: str = "mean_of_partials") -> DataFrame:
    """Mean whole-number salary per job title through a registered SQL mean.

    The SQL takes native partial sums per title and salt bucket, and the
    registered function merges them, so a large title is never held whole.
    """
    register_partial_mean(spark, function)
    text = f"""
        SELECT position, {function}(total, cnt) AS avg_salary FROM (
          SELECT position, bucket, sum(CAST(salary AS DOUBLE)) AS total, count(salary) AS cnt
          FROM {view} GROUP BY position, bucket)
        GROUP BY position"""
    return run_sql(spark, text, {view: whole_salaries(lines)})


def staff_reporting_lines(staff: DataFrame) -> DataFrame:
    """Each person's manager, level below the top and number of people who report to them,
    directly or through others.

    People are the distinct ``empno`` values except 0. A manager is another
    person; anybody else in ``leader`` leaves the person at the top, with level
    0. If records share an ``empno``, the largest leader number counts. People
    whose managers run in a circle keep their manager, but level and reports
    are null.
    """
    people = staff.where("empno != 0").groupBy("empno").agg(
        F.max(parse_int("leader")).alias("leader"))
    others = people.select(F.col("empno").alias("manager"))
    placed = people.join(others, (F.col("leader") == F.col("manager"))
                         & (F.col("leader") != F.col("empno")), "left")
    return tree_positions(placed, "empno", "manager").withColumnRenamed("below", "reports")


# ---------------------------------------------------------------- exports

def export_top_paid(staff: DataFrame, path: str, n: int = 3) -> None:
    """Overwrite ``path`` with the top-paid records as JSON, one folder per department."""
    write_partitioned(top_paid_per_department(staff, n), path, "deptno", "json", mode="overwrite")


def read_top_paid(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([f for f in LENIENT_SCHEMA.fields if f.name != "deptno"]
                          + [T.StructField("rank", T.IntegerType())])
    df = spark.read.schema(schema).json(path)
    return df.select(*[c for c in LENIENT_COLUMNS if c != "deptno"],
                     F.col("deptno").cast("int").alias("deptno"), "rank") \
        .select(*LENIENT_COLUMNS, "rank")


def hire_year_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with at least 5 fields and a non-empty hire year (text before ``-``)."""
    split = lines.select("line", split_fields(F.col("line"), "\t").alias("__f"))
    row = F.struct(text_before(field("__f", 5), "-").alias("year"), F.col("line"))
    keep = (F.size("__f") >= 5) & (text_before(field("__f", 5), "-") != "")
    return split.select(once_if(row, lambda _: keep).alias("r")).select("r.year", "r.line")


def export_delimited_staff(staff: DataFrame, path: str, files: int = 4,
                           compression: str = "gzip") -> None:
    write_delimited(staff.select(*LENIENT_COLUMNS), path, ",", compression, files)


def run_export_sequence(strict: DataFrame, path: str) -> None:
    """Write runs a (all rows), b (department 10) and a again (year 2010, doubled sal)."""
    rows = strict.where(F.col("emp_no") != -1)
    write_run(rows, path, "year", "a")
    write_run(rows.where(F.col("dept_no") == 10), path, "year", "b")
    redo = rows.where(F.col("year") == 2010).withColumn("sal", (F.col("sal") * 2).cast("float"))
    write_run(redo, path, "year", "a")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([f for f in STRICT_SCHEMA.fields if f.name != "year"])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    cols = [F.col("year").cast("int").alias("year") if f.name == "year" else F.col(f.name)
            for f in STRICT_SCHEMA.fields]
    return df.select(F.col("run").cast("string").alias("run"), *cols)


# ---------------------------------------------------------------- runs over a data folder

def run_staff_ingest_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return _lenient(spark, folder)


def run_staff_ingest_strict(spark: SparkSession, folder: str) -> DataFrame:
    return _strict(spark, folder)


def run_staff_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected lines with their reason to a quarantine folder and read them back."""
    out = scratch_dir(spark, "staff-quarantine")
    staff_rejects(load(spark, folder, "staff_lines")).write.json(out)
    return spark.read.schema("line string, reason string").json(out)


def run_top_paid_per_department(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "top-paid")
    export_top_paid(_lenient(spark, folder), out)
    return read_top_paid(spark, out)


def run_split_staff_by_hire_year(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "staff-by-year")
    lines = hire_year_lines(load(spark, folder, "staff_lines")).withColumnRenamed("year", "y")
    split_by_key(lines, out, "y")
    return read_split(spark, out, "y").select(F.col("y").alias("year"), "line")


def run_staff_export_delimited(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "staff-csv")
    export_delimited_staff(_lenient(spark, folder), out)
    return read_delimited_files(spark, out, LENIENT_SCHEMA)


def run_staff_run_export(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "staff-runs")
    run_export_sequence(_strict(spark, folder), out)
    return read_runs(spark, out)


def run_staff_sample(spark: SparkSession, folder: str) -> DataFrame:
    return take(_lenient(spark, folder), 10)


def run_average_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return average_salary_by_department(_lenient(spark, folder))


def run_average_salary_sql(spark: SparkSession, folder: str) -> DataFrame:
    return average_salary_sql(spark, load(spark, folder, "staff_lines"))


def run_staff_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return staff_sorted(_lenient(spark, folder))


def run_high_paid_staff(spark: SparkSession, folder: str) -> DataFrame:
    return high_paid_staff(spark, _lenient(spark, folder))


def run_staff_name_length(spark: SparkSession, folder: str) -> DataFrame:
    return staff_name_length(spark, _lenient(spark, folder))


def run_department_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return department_rosters(_lenient(spark, folder))


def run_staff_pay_projection(spark: SparkSession, folder: str) -> DataFrame:
    return staff_pay_projection(_lenient(spark, folder))


def run_staff_reporting_lines(spark: SparkSession, folder: str) -> DataFrame:
    return staff_reporting_lines(_lenient(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+"
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'"

_LENIENT = rf"""
l AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM staff_lines),
f AS (SELECT line, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                   ELSE string_split(s, chr(9)) END AS f FROM l),
r AS (SELECT line, len(f) AS n, coalesce(f[1], '') AS f1, coalesce(f[2], '') AS f2,
        coalesce(f[3], '') AS f3, coalesce(f[4], '') AS f4, coalesce(f[5], '') AS f5,
        regexp_replace(coalesce(f[1], ''), {_TRIM}) AS t1,
        regexp_replace(coalesce(f[6], ''), {_TRIM}) AS t6,
        regexp_replace(coalesce(f[7], ''), {_TRIM}) AS t7,
        regexp_replace(coalesce(f[8], ''), {_TRIM}) AS t8 FROM f),
lenient AS (SELECT
  coalesce(CASE WHEN regexp_full_match(t1, '{_INT}') THEN TRY_CAST(t1 AS INTEGER) END, 0) AS empno,
  f2 AS name, f3 AS position, f4 AS leader, f5 AS birth, split_part(f5, '-', 1) AS year,
  coalesce(CASE WHEN regexp_full_match(t6, '{_DEC}') THEN TRY_CAST(t6 AS DOUBLE) END, 0.0) AS sal,
  coalesce(CASE WHEN regexp_full_match(t7, '{_DEC}') THEN TRY_CAST(t7 AS DOUBLE) END, 0.0)
    AS sal2,
  coalesce(CASE WHEN regexp_full_match(t8, '{_INT}') THEN TRY_CAST(t8 AS INTEGER) END, 0)
    AS deptno
  FROM r)"""

STAFF_LENIENT_SQL = f"WITH {_LENIENT} SELECT * FROM lenient"

_STRICT = rf"""
p AS (SELECT line, string_split(line, chr(9)) AS a FROM staff_lines),
g AS (SELECT line, CASE WHEN len(a) > 8
        THEN list_append(a[1:7], array_to_string(a[8:], chr(9))) ELSE a END AS f FROM p),
h AS (SELECT line, len(f) AS n, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5,
        f[6] AS f6, f[7] AS f7, f[8] AS f8, string_split(f[5], '-') AS d FROM g),
v AS (SELECT *,
  CASE WHEN regexp_full_match(f1, '{_INT}') THEN TRY_CAST(f1 AS INTEGER) END AS emp,
  CASE WHEN regexp_full_match(f4, '{_INT}') THEN TRY_CAST(f4 AS INTEGER) END AS mg,
  CASE WHEN regexp_full_match(f8, '{_INT}') THEN TRY_CAST(f8 AS INTEGER) END AS dep,
  CASE WHEN regexp_full_match(d[1], '{_INT}') THEN TRY_CAST(d[1] AS INTEGER) END AS y,
  CASE WHEN regexp_full_match(d[2], '{_INT}') THEN TRY_CAST(d[2] AS INTEGER) END AS m,
  CASE WHEN regexp_full_match(d[3], '{_INT}') THEN TRY_CAST(d[3] AS INTEGER) END AS dd,
  CASE WHEN regexp_full_match(regexp_replace(f6, {_TRIM}), '{_DEC}')
       THEN TRY_CAST(regexp_replace(f6, {_TRIM}) AS DOUBLE) END AS s,
  CASE WHEN regexp_full_match(regexp_replace(f7, {_TRIM}), '{_DEC}')
       THEN TRY_CAST(regexp_replace(f7, {_TRIM}) AS DOUBLE) END AS c
  FROM h),
w AS (SELECT *, coalesce(n >= 8 AND emp IS NOT NULL AND mg IS NOT NULL AND dep IS NOT NULL
      AND y IS NOT NULL AND m IS NOT NULL AND dd IS NOT NULL AND s IS NOT NULL
      AND c IS NOT NULL, false) AS ok FROM v),
strict AS (SELECT
  CASE WHEN ok THEN emp ELSE -1 END AS emp_no, CASE WHEN ok THEN y ELSE 0 END AS year,
  CASE WHEN ok THEN m ELSE 0 END AS month, CASE WHEN ok THEN dd ELSE 0 END AS day,
  CASE WHEN ok THEN f2 ELSE '' END AS ename, CASE WHEN ok THEN f3 ELSE '' END AS job,
  CASE WHEN ok THEN mg ELSE 0 END AS mgr, CASE WHEN ok THEN f5 ELSE '' END AS hire_date,
  CAST(CASE WHEN ok THEN s ELSE 0.0 END AS FLOAT) AS sal,
  CAST(CASE WHEN ok THEN c ELSE 0.0 END AS FLOAT) AS comm,
  CASE WHEN ok THEN dep ELSE 0 END AS dept_no,
  line, n, emp, mg, dep, y, m, dd, s, c, ok FROM w)"""

STAFF_STRICT_SQL = f"""WITH {_STRICT}
SELECT emp_no, year, month, day, ename, job, mgr, hire_date, sal, comm, dept_no FROM strict"""

STAFF_REJECTS_SQL = f"""WITH {_STRICT}
SELECT line, CASE WHEN coalesce(n < 8, true) THEN 'fields' WHEN emp IS NULL THEN 'empno'
  WHEN y IS NULL OR m IS NULL OR dd IS NULL THEN 'hiredate' WHEN mg IS NULL THEN 'mgr'
  WHEN s IS NULL THEN 'sal' WHEN c IS NULL THEN 'comm' ELSE 'deptno' END AS reason
FROM strict WHERE NOT ok"""

TOP_PAID_PER_DEPARTMENT_SQL = f"""WITH {_LENIENT},
k AS (SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY sal DESC, empno, name, position,
      leader, birth, sal2) AS rank FROM lenient)
SELECT empno, name, position, leader, birth, year, sal, sal2, deptno, CAST(rank AS INTEGER)
  AS rank FROM k WHERE rank <= 3"""

STAFF_SORTED_SQL = f"""WITH {_LENIENT}
SELECT row_number() OVER (ORDER BY deptno, sal DESC, empno, name, position, leader, birth, sal2)
  AS row_pos, * FROM lenient"""

AVERAGE_SALARY_BY_DEPARTMENT_SQL = f"""WITH {_LENIENT}
SELECT deptno, count(*) AS staff, sum(sal) / count(*) AS avg_sal FROM lenient GROUP BY deptno"""

AVERAGE_SALARY_SQL = rf"""
WITH l AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM staff_lines),
f AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                   ELSE string_split(s, chr(9)) END AS f FROM l),
r AS (SELECT coalesce(f[3], '') AS position, regexp_replace(f[6], {_TRIM}) AS t FROM f)
SELECT position, avg(CASE WHEN regexp_full_match(t, '{_INT}') THEN TRY_CAST(t AS BIGINT) END)
  AS avg_salary FROM r GROUP BY position"""

HIGH_PAID_STAFF_SQL = f"WITH {_LENIENT} SELECT * FROM lenient WHERE sal > 2000"

STAFF_NAME_LENGTH_SQL = f"WITH {_LENIENT} SELECT empno, name, length(name) AS name_length FROM lenient"

DEPARTMENT_ROSTERS_SQL = f"""WITH {_LENIENT}
SELECT deptno, list({{'empno': empno, 'name': name, 'position': position, 'sal': sal,
  'sal2': sal2}} ORDER BY empno, name, position, sal, sal2) AS members FROM lenient GROUP BY deptno"""

STAFF_PAY_PROJECTION_SQL = f"""WITH {_LENIENT}
SELECT empno, name, sal, sal + sal2 AS total_pay, sal + 1 AS sal_plus_one FROM lenient"""

HIRE_YEAR_LINES_SQL = r"""
WITH l AS (SELECT line, regexp_replace(line, '\t+$', '') AS s FROM staff_lines),
f AS (SELECT line, CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                   ELSE string_split(s, chr(9)) END AS f FROM l)
SELECT split_part(f[5], '-', 1) AS year, line FROM f
WHERE len(f) >= 5 AND split_part(f[5], '-', 1) <> ''"""

STAFF_RUN_EXPORT_SQL = f"""WITH {_STRICT},
k AS (SELECT * FROM strict WHERE emp_no <> -1)
SELECT 'a' AS run, emp_no, year, month, day, ename, job, mgr, hire_date, sal, comm, dept_no
  FROM k WHERE year <> 2010
UNION ALL
SELECT 'a', emp_no, year, month, day, ename, job, mgr, hire_date, CAST(sal * 2 AS FLOAT), comm,
  dept_no FROM k WHERE year = 2010
UNION ALL
SELECT 'b', emp_no, year, month, day, ename, job, mgr, hire_date, sal, comm, dept_no
  FROM k WHERE dept_no = 10"""

# Levels are walked down from the top, so people in circles are never reached.
STAFF_REPORTING_LINES_SQL = f"""WITH RECURSIVE {_LENIENT},
people AS (SELECT empno, max(CASE WHEN regexp_full_match(regexp_replace(leader, {_TRIM}), '{_INT}')
        THEN TRY_CAST(regexp_replace(leader, {_TRIM}) AS INTEGER) END) AS leader
      FROM lenient WHERE empno <> 0 GROUP BY empno),
placed AS (SELECT a.empno, b.empno AS manager FROM people a
      LEFT JOIN people b ON a.leader = b.empno AND a.empno <> b.empno),
down AS (SELECT empno, 0 AS level FROM placed WHERE manager IS NULL
         UNION ALL SELECT placed.empno, level + 1 FROM placed JOIN down ON placed.manager = down.empno),
above AS (SELECT placed.empno, placed.manager AS boss FROM placed JOIN down ON placed.empno = down.empno
          WHERE placed.manager IS NOT NULL
          UNION ALL SELECT above.empno, placed.manager FROM above JOIN placed ON above.boss = placed.empno
          WHERE placed.manager IS NOT NULL),
teams AS (SELECT boss, count(*) AS reports FROM above GROUP BY boss)
SELECT placed.empno, placed.manager, down.level,
  CASE WHEN down.level IS NOT NULL THEN coalesce(teams.reports, 0) END AS reports
FROM placed LEFT JOIN down ON placed.empno = down.empno LEFT JOIN teams ON placed.empno = teams.boss"""
