"""Jobs over employee records (``staff``) and their grades (``staff_grades``).

Employee ids are exact strings: '0123' and '123' are different employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.text import text_line
from recordflow.operators.aggregates import latest_per_key
from recordflow.operators.filters import project_concat
from recordflow.operators.joins import MAX_BROADCAST_BYTES, as_of_join, broadcast_join, merge_by_key, skew_join
from recordflow.operators.keyed_table import KeyedTable
from recordflow.operators.ordering import with_neighbour
from recordflow.operators.unions import union_inputs
from recordflow.plans.common import materialise, output_dir
from recordflow.sources.sinks import write_text
from recordflow.sources.tables import read_table

STAFF_SCHEMA = "emp_id string, name string, role string, updated_at timestamp_ntz"
GRADES_SCHEMA = "emp_id string, grade string, graded_at timestamp_ntz"


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff", STAFF_SCHEMA)


def grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_grades", GRADES_SCHEMA)


STAFF_GRADE_BROADCAST_SQL = """
SELECT s.emp_id, concat_ws(',', coalesce(s.name, ''), coalesce(s.role, ''),
                           coalesce(g.grade, '')) AS details
FROM staff s JOIN staff_grades g ON s.emp_id = g.emp_id
"""


def staff_grade_broadcast_job(spark: SparkSession, data_dir: str,
                              output: str | None = None,
                              max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Staff joined with the small grades file, shipped whole to every task: (emp_id,
    'name,role,grade'), written sorted by emp_id. Fails if the grades have more than
    ``max_bytes`` bytes; :func:`staff_grade_skewed_join` is for those."""
    joined = broadcast_join(staff(spark, data_dir), grades(spark, data_dir), "emp_id",
                            max_bytes=max_bytes)
    rows = joined.select("emp_id", text_line("name", "role", "grade", sep=",").alias("details"))
    write_text(rows, output_dir(spark, "staff_grade_broadcast", output), ["emp_id", "details"],
               sort_by=["emp_id"])
    return rows


STAFF_GRADE_SKEWED_SQL = STAFF_GRADE_BROADCAST_SQL.replace("staff_grades", "grade_history")


def staff_grade_skewed_join(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Staff joined with every grade ever given, with neither table shipped whole and the
    rows of much-graded employees spread over tasks: (emp_id, 'name,role,grade'), written
    sorted by emp_id."""
    history = read_table(spark, data_dir, "grade_history", GRADES_SCHEMA)
    joined = skew_join(history.select("emp_id", "grade"), staff(spark, data_dir), "emp_id")
    rows = joined.select("emp_id", text_line("name", "role", "grade", sep=",").alias("details"))
    write_text(rows, output_dir(spark, "staff_grade_skewed", output), ["emp_id", "details"],
               sort_by=["emp_id"])
    return rows


_LATEST_STAFF = """
SELECT emp_id, name, role, updated_at FROM staff WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC,
        role DESC NULLS LAST, name DESC NULLS LAST) = 1
"""
_LATEST_GRADE = """
SELECT emp_id, grade, graded_at FROM staff_grades WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY graded_at DESC,
        grade DESC NULLS LAST) = 1
"""


def latest_staff(rows: DataFrame) -> DataFrame:
    """Latest version per employee: greatest updated_at, then role, then name."""
    return latest_per_key(rows.filter(F.col("emp_id").isNotNull()), ["emp_id"],
                          ["updated_at", "role", "name"]).select("emp_id", "name", "role", "updated_at")


def latest_grade(rows: DataFrame) -> DataFrame:
    """Latest grade per employee: greatest graded_at, then grade."""
    return latest_per_key(rows.filter(F.col("emp_id").isNotNull()), ["emp_id"],
                          ["graded_at", "grade"]).select("emp_id", "grade", "graded_at")


LAST_GRADE_PER_EMPLOYEE_SQL = _LATEST_GRADE


def last_grade_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent grade of each employee id (ties: the greatest grade)."""
    return latest_grade(grades(spark, data_dir))


STAFF_MERGE_SQL = f"""
SELECT emp_id, s.name, s.role, g.grade
FROM ({_LATEST_STAFF}) s FULL JOIN ({_LATEST_GRADE}) g USING (emp_id)
"""


def staff_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee id found on either side: latest staff record and grade."""
    return (merge_by_key(latest_staff(staff(spark, data_dir)),
                         latest_grade(grades(spark, data_dir)), "emp_id", "full")
            .select("emp_id", "name", "role", "grade"))


STAFF_UNION_SQL = """
SELECT emp_id, coalesce(name, '') || ' ' || coalesce(role, '') AS value FROM staff
UNION ALL
SELECT emp_id, coalesce(grade, '') AS value FROM staff_grades
"""


def staff_union_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Staff and grades, each read with its own schema, as (emp_id, value) pairs with
    every row kept, written as 'emp_id<TAB>value' lines sorted by emp_id."""
    people = project_concat(staff(spark, data_dir), "emp_id", ["name", "role"], sep=" ")
    marks = project_concat(grades(spark, data_dir), "emp_id", ["grade"], sep=" ")
    rows = union_inputs(people, marks)
    write_text(rows, output_dir(spark, "staff_union", output), ["emp_id", "value"],
               sort_by=["emp_id"])
    return rows


CURRENT_STAFF_SQL = _LATEST_STAFF + " ORDER BY emp_id"


def current_staff_job(spark: SparkSession, data_dir: str, table: str | None = None,
                      version: int | None = None, output: str | None = None) -> DataFrame:
    """Latest version per employee, upserted into a stored staff table (newer
    updated_at wins) and written as lines sorted by emp_id; returns the table in
    emp_id order. Each run is a merge of its own; naming a ``version`` replaces an earlier
    merge of that version."""
    store = KeyedTable(spark, output_dir(spark, "current_staff", table), keys=["emp_id"],
                       values=["name", "role", "updated_at"],
                       order=["updated_at", "role", "name"],
                       schema=StructType.fromDDL(STAFF_SCHEMA))
    store.merge(staff(spark, data_dir).filter(F.col("emp_id").isNotNull()),
                store.next_version() if version is None else version)
    current = store.read().select("emp_id", "name", "role", "updated_at")
    write_text(current, output_dir(spark, "current_staff_lines", output),
               ["emp_id", "name", "role", "updated_at"], sort_by=["emp_id"])
    return current.orderBy("emp_id")


STAFF_HISTORY_SQL = """
WITH versions AS (SELECT * FROM staff WHERE emp_id IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY emp_id, updated_at ORDER BY role DESC NULLS LAST, name DESC NULLS LAST) = 1),
marked AS (SELECT *, lag(emp_id) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name
                     OR lag(role) OVER w IS DISTINCT FROM role AS starts
           FROM versions WINDOW w AS (PARTITION BY emp_id ORDER BY updated_at))
SELECT emp_id, name, role, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY emp_id ORDER BY updated_at) AS valid_to
FROM marked WHERE starts
"""


def periods(versions: DataFrame) -> DataFrame:
    """(emp_id, name, role, valid_from, valid_to): the times in which neither name nor role
    changed, from one row per employee and updated_at. The last period has no valid_to."""
    before = with_neighbour(versions, "emp_id", "updated_at", ["name", "role"], "before")
    same = (F.col("before").isNotNull() & F.col("before.name").eqNullSafe(F.col("name"))
            & F.col("before.role").eqNullSafe(F.col("role")))
    starts = materialise(before.where(~same).select("emp_id", "name", "role", F.col("updated_at").alias("valid_from")))
    return (with_neighbour(starts, "emp_id", "valid_from", ["valid_from"], "next", following=True)
            .select("emp_id", "name", "role", "valid_from", F.col("next.valid_from").alias("valid_to")))


def staff_history_job(spark: SparkSession, data_dir: str, table: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Merge staff records into the stored history and return every employee's periods, which
    are also written to ``output``.

    The table keeps one row per employee and updated_at, also those that change nothing: a
    record that arrives late can make them the start of a period. Of rows with the same
    time the one with the greatest role, then name, counts, so merging rows again, or in
    another order, changes nothing."""
    store = KeyedTable(spark, output_dir(spark, "staff_history", table), keys=["emp_id", "updated_at"],
                       values=["role", "name"], order=["role", "name"],
                       schema=StructType.fromDDL(STAFF_SCHEMA))
    store.merge(staff(spark, data_dir).filter(F.col("emp_id").isNotNull()), store.next_version())
    out = output_dir(spark, "staff_periods", output)
    periods(store.read()).write.parquet(out)
    return spark.read.parquet(out)


GRADE_ROLE_AS_OF_SQL = """
SELECT g.emp_id, graded_at, grade, s.role, s.updated_at AS role_since
FROM grade_history g ASOF LEFT JOIN (
  SELECT emp_id, updated_at, role FROM staff QUALIFY row_number() OVER (
    PARTITION BY emp_id, updated_at ORDER BY role DESC NULLS LAST, name DESC NULLS LAST) = 1) s
ON g.emp_id = s.emp_id AND g.graded_at >= s.updated_at
"""


def grade_role_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grade ever given with the role its employee held then, and since when; both null if
    the employee is unknown or was recorded only later."""
    history = read_table(spark, data_dir, "grade_history", GRADES_SCHEMA)
    versions = staff(spark, data_dir).select("emp_id", F.col("updated_at").alias("role_since"), "role", "name")
    return (as_of_join(history, versions, "emp_id", "graded_at", "role_since")
            .select("emp_id", "graded_at", "grade", "role", "role_since"))
