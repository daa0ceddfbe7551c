"""Staff register jobs over ``employees`` and ``salaries``.

Salary rows outnumber employees several times over, so jobs that join the two first
reduce salaries to one row per employee (a partial aggregate on each task) and join
that to the register.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import clean, profile
from tidewater.session import read_table, shared_dir, work_path
from tidewater.sources.files import read_csv_typed, write_csv

#: Declared schemas of the two tables.
EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("birthday", T.DateType()),
    T.StructField("first_name", T.StringType()), T.StructField("family_name", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("work_day", T.DateType())])
SALARY_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("salary", T.IntegerType()),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])
#: End date that marks the current salary period.
CURRENT_END = dt.date(9999, 1, 1)


def _employees(spark, table_dir):
    return read_table(spark, table_dir, "employees")


def _salaries(spark, table_dir):
    return read_table(spark, table_dir, "salaries")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


HR_TABLES_LOAD_SQL = ("SELECT 'employee' AS \"table\", count(*) AS rows FROM employees "
                      "UNION ALL SELECT 'salary', count(*) FROM salaries")


def load_text_table(spark: SparkSession, table: str, schema: T.StructType, source: str,
                    location: str, overwrite: bool = True) -> None:
    """Create ``table`` over delimited files if absent, then load ``source`` files into it.

    The source files stay where they are; the rows are read under the declared schema
    and inserted, replacing the contents (``overwrite``) or adding to them. Values may hold
    line breaks: the table reads each of its files whole, and loading writes one file per split of the source.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING csv "
              f"OPTIONS (quote '\"', escape '\"', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
              f"multiLine 'true') "
              f"LOCATION '{location}'")
    read_csv_typed(spark, source, schema).write.insertInto(table, overwrite=overwrite)


def hr_tables_load(spark: SparkSession, table_dir: str, database: str = "hr",
                   overwrite: bool = True) -> DataFrame:
    """Export both tables as headerless quoted CSV, create the declared tables and load them.

    Loading overwrites by default, so running the job again leaves the same contents.
    Returns the row count of each loaded table.
    """
    base = shared_dir(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}/{database}.db'")
    counts = []
    for table, name, schema in (("employee", "employees", EMPLOYEE_SCHEMA),
                                ("salary", "salaries", SALARY_SCHEMA)):
        source = work_path(spark, f"{name}_csv")
        write_csv(read_table(spark, table_dir, name).select(*schema.names), source, header=False, quote_all=True)
        load_text_table(spark, f"{database}.{table}", schema, source,
                        f"{base}/{database}.db/{table}", overwrite)
        counts.append(spark.table(f"{database}.{table}").agg(F.count("*").alias("rows"))
                      .select(F.lit(table).alias("table"), "rows"))
    return counts[0].unionByName(counts[1])


OLDEST_EMPLOYEES_SQL = """
    SELECT employee_id, birthday, first_name, family_name,
           CAST(row_number() OVER (ORDER BY birthday, employee_id) AS INTEGER) AS rank
    FROM employees ORDER BY birthday, employee_id LIMIT 10"""


def oldest_employees(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` oldest employees, ties by id."""
    emp = _employees(spark, table_dir).select("employee_id", "birthday", "first_name", "family_name")
    return profile.ranked_top_k(emp, [F.col("birthday").asc(), F.col("employee_id").asc()], k)


EMPLOYEES_HIRED_IN_YEAR_SQL = """
    SELECT 1990 AS year, count(*) AS employees FROM employees
    WHERE work_day >= DATE '1990-01-01' AND work_day < DATE '1991-01-01'"""


def employees_hired_in_year(spark: SparkSession, table_dir: str, year: int = 1990) -> DataFrame:
    """Employees whose hire date lies in the whole calendar year."""
    emp = clean.filter_date_range(_employees(spark, table_dir), "work_day",
                                  dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    return emp.agg(F.count("*").alias("employees")).select(F.lit(year).alias("year"), "employees")


def salary_totals_per_employee(salaries: DataFrame) -> DataFrame:
    """One row per employee: salary rows with a value, and their sum."""
    return salaries.groupBy("employee_id").agg(
        F.count("salary").alias("records"), F.sum("salary").alias("total"))


TOP_MEAN_SALARY_EMPLOYEES_SQL = """
    SELECT employee_id, first_name, family_name, avg_salary,
           CAST(row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, employee_id) AS INTEGER) AS rank
    FROM (SELECT e.employee_id, e.first_name, e.family_name, avg(s.salary) AS avg_salary
          FROM salaries s JOIN employees e USING (employee_id) GROUP BY 1, 2, 3)
    ORDER BY avg_salary DESC NULLS LAST, employee_id LIMIT 10"""


def top_mean_salary_employees(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` employees with the highest mean salary, namesakes kept apart by id."""
    per = salary_totals_per_employee(_salaries(spark, table_dir)).select(
        "employee_id", (F.col("total") / F.col("records")).alias("avg_salary"))
    named = per.join(_employees(spark, table_dir).select("employee_id", "first_name", "family_name"),
                     "employee_id", "inner")
    return profile.ranked_top_k(
        named.select("employee_id", "first_name", "family_name", "avg_salary"),
        [F.col("avg_salary").desc_nulls_last(), F.col("employee_id").asc()], k)


MEAN_SALARY_BY_GENDER_SQL = """
    SELECT gender, count(salary) AS records, count(DISTINCT CASE WHEN salary IS NOT NULL THEN employee_id END)
           AS employees, avg(salary) AS avg_salary
    FROM salaries s JOIN employees e USING (employee_id) GROUP BY gender"""


def mean_salary_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean salary per gender, each salary record weighted once."""
    per = salary_totals_per_employee(_salaries(spark, table_dir))
    joined = per.join(_employees(spark, table_dir).select("employee_id", "gender"), "employee_id", "inner")
    return joined.groupBy("gender").agg(
        F.sum("records").alias("records"), F.count_if(F.col("records") > 0).alias("employees"),
        (F.sum("total") / F.sum("records")).alias("avg_salary"))


CURRENT_SALARY_BY_HIRE_YEAR_SQL = """
    SELECT CAST(year(e.work_day) AS INTEGER) AS hire_year, count(*) AS employees,
           avg(c.salary) AS avg_current_salary, max(c.salary) AS max_current_salary
    FROM (SELECT employee_id, salary FROM salaries WHERE end_date = DATE '9999-01-01' AND salary IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, salary DESC) = 1) c
    JOIN employees e USING (employee_id) WHERE e.work_day IS NOT NULL GROUP BY 1"""


def current_salary_by_hire_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and highest current salary of employees per hire year."""
    current = (_salaries(spark, table_dir)
               .filter((F.col("end_date") == F.lit(CURRENT_END)) & F.col("salary").isNotNull())
               .groupBy("employee_id")
               .agg(F.max(F.struct("start_date", "salary")).alias("latest"))
               .select("employee_id", F.col("latest.salary").alias("salary")))
    emp = _employees(spark, table_dir).filter(F.col("work_day").isNotNull()).select(
        "employee_id", F.year("work_day").alias("hire_year"))
    return current.join(emp, "employee_id", "inner").groupBy("hire_year").agg(
        F.count("*").alias("employees"), F.avg("salary").alias("avg_current_salary"),
        F.max("salary").alias("max_current_salary"))


SALARY_HISTORY_SQL = """
    SELECT employee_id, count(*) AS periods,
           coalesce(list_sort(list(salary) FILTER (WHERE salary IS NOT NULL)), []) AS salaries,
           max(salary) AS max_salary
    FROM salaries GROUP BY employee_id"""


def salary_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per employee: salary periods, all salaries sorted ascending, and the true maximum."""
    return _salaries(spark, table_dir).groupBy("employee_id").agg(
        F.count("*").alias("periods"), F.array_sort(F.collect_list("salary")).alias("salaries"),
        F.max("salary").alias("max_salary"))


SALARY_EXPORT_WITH_TOTALS_SQL = """
    SELECT count(*) AS rows, sum(salary)::BIGINT AS total_salary, max(salary) AS max_salary,
           count(*) FILTER (WHERE salary IS NULL) AS null_salaries FROM salaries"""


def salary_export_with_totals(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all salary rows as CSV with a header; totals are observed during the same write."""
    out = out_dir or work_path(spark, "salaries_csv")
    totals = Observation("salary_totals")
    observed = _salaries(spark, table_dir).observe(
        totals, F.count(F.lit(1)).alias("rows"), F.sum("salary").cast("bigint").alias("total_salary"),
        F.max("salary").alias("max_salary"), F.count_if(F.col("salary").isNull()).alias("null_salaries"))
    write_csv(observed, out, header=True)
    t = totals.get
    return spark.createDataFrame(
        [(t["rows"], t["total_salary"], t["max_salary"], t["null_salaries"])],
        "rows bigint, total_salary bigint, max_salary int, null_salaries bigint")


SALARY_VALIDATION_SQL = """
    SELECT status, count(*) AS rows FROM (
        SELECT CASE WHEN e.employee_id IS NULL THEN 'orphan'
                    WHEN s.salary IS NULL THEN 'null_salary'
                    WHEN s.end_date < s.start_date THEN 'bad_period'
                    WHEN row_number() OVER (PARTITION BY s.employee_id, s.salary, s.start_date, s.end_date) > 1
                    THEN 'duplicate' ELSE 'ok' END AS status
        FROM salaries s LEFT JOIN employees e USING (employee_id)) GROUP BY status"""


def validate_salaries(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """Every distinct salary row with its status and the number of rows it stands for.

    Statuses, first that applies: orphan, null_salary, bad_period, duplicate, ok.
    Identical rows are collapsed into one row with a count before the orphan join, so
    a row repeated millions of times is one row through the shuffle and the join. An
    ok row yields one 'ok' row (copies 1) and, when repeated, one 'duplicate' row with
    the remaining copies; any other status keeps all copies in one row.
    """
    cols = salaries.columns
    distinct_rows = salaries.groupBy(*cols).agg(F.count("*").alias("copies"))
    known = employees.select("employee_id").distinct().withColumn("known", F.lit(True))
    checked = distinct_rows.join(known, "employee_id", "left")
    base = (F.when(F.col("known").isNull(), "orphan")
            .when(F.col("salary").isNull(), "null_salary")
            .when(F.col("end_date") < F.col("start_date"), "bad_period")
            .otherwise("ok"))
    n = F.col("copies")

    def entry(status, copies):
        return F.struct(status.alias("status"), copies.cast("bigint").alias("copies"))
    entries = F.when(base != "ok", F.array(entry(base, n))).when(n > 1, F.array(
        entry(F.lit("ok"), F.lit(1)), entry(F.lit("duplicate"), n - 1))).otherwise(F.array(entry(F.lit("ok"), F.lit(1))))
    return checked.select(*cols, F.inline(entries))


def repeat_rows(df: DataFrame, copies: str, portion: int = 100_000) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column.

    Rows repeated very often are first cut into portions, which are dealt to all tasks.
    """
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(copies) - 1, F.lit(portion).cast("bigint")))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    portions = df.withColumn("start", start).repartition(tasks, "start", *df.columns)
    times = F.least(F.lit(portion), F.col(copies) - F.col("start")).cast("int")
    return portions.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))).drop("copy", "start", copies)


def salary_validation(spark: SparkSession, table_dir: str, clean_dir: str | None = None,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Split salary rows into a clean table (status ok) and a quarantine table.

    The clean table holds each valid row once, the quarantine table every rejected row
    with its status. Returns the rows per status, read back from the two tables.
    """
    clean_out = clean_dir or work_path(spark, "salaries_clean")
    quarantine_out = quarantine_dir or work_path(spark, "salaries_quarantine")
    checked = validate_salaries(_salaries(spark, table_dir), _employees(spark, table_dir))
    checked.filter(F.col("status") == "ok").drop("status", "copies").write.mode("errorifexists").parquet(clean_out)
    repeat_rows(checked.filter(F.col("status") != "ok"), "copies").write.mode("errorifexists").parquet(quarantine_out)
    ok = spark.read.parquet(clean_out).agg(F.count("*").alias("rows")).select(F.lit("ok").alias("status"), "rows")
    bad = spark.read.parquet(quarantine_out).groupBy("status").agg(F.count("*").alias("rows"))
    return ok.filter(F.col("rows") > 0).unionByName(bad)


SALARY_RAISE_HISTORY_SQL = """
    SELECT employee_id, start_date, end_date, salary,
           lag(salary) OVER w AS previous_salary, salary - lag(salary) OVER w AS raise,
           CAST(start_date - lag(end_date) OVER w AS INTEGER) AS gap_days
    FROM (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL)
    WINDOW w AS (PARTITION BY employee_id ORDER BY start_date, end_date, salary)"""


def salary_raise_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Consecutive salary periods of each employee with the raise and the days between them.

    Exact repeated rows count once and rows without a salary are skipped. Periods are
    ordered by start date (then end date and salary); the first period of an employee
    has no previous salary, raise or gap. Periods are ordered within the month they start in,
    and each month takes over the last period before it, so no employee is one task's work.
    """
    start = F.col("start_date")
    month = F.coalesce(F.year(start) * 12 + F.month(start), F.lit(-1 << 31)).alias("_month")
    periods = (_salaries(spark, table_dir).filter(F.col("salary").isNotNull()).dropDuplicates()
               .select("employee_id", "start_date", "end_date", "salary", month))
    period = F.struct("start_date", "end_date", "salary")
    months = Window.partitionBy("employee_id").orderBy("_month")
    before = (periods.groupBy("employee_id", "_month").agg(F.max(period).alias("last"))
              .select(F.col("employee_id").alias("_employee"), F.col("_month").alias("_start"), F.lag("last").over(months).alias("_before")))
    within = Window.partitionBy("employee_id", "_month").orderBy("start_date", "end_date", "salary")
    same = F.col("employee_id").eqNullSafe(F.col("_employee")) & (F.col("_month") == F.col("_start"))
    previous = F.coalesce("_last", "_before")
    return (periods.withColumn("_last", F.lag(period).over(within)).join(before, same)
            .select("employee_id", "start_date", "end_date", "salary", previous["salary"].alias("previous_salary"),
                    (F.col("salary") - previous["salary"]).alias("raise"),
                    F.datediff("start_date", previous["end_date"]).alias("gap_days")))


MONTHLY_PAYROLL_SQL = """
    WITH days AS (SELECT unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH))::DATE AS month, lo
                  FROM (SELECT min(start_date) AS lo, max(start_date) AS hi FROM salaries)),
         paid AS (SELECT d.month, s.employee_id, s.salary
                  FROM days d JOIN salaries s ON d.month BETWEEN s.start_date AND s.end_date
                  WHERE d.month >= d.lo AND s.salary IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY d.month, s.employee_id
                                             ORDER BY s.start_date DESC, s.salary DESC) = 1)
    SELECT month, gender, count(*) AS employees, sum(salary)::BIGINT AS payroll, avg(salary) AS mean_salary
    FROM paid JOIN employees USING (employee_id) GROUP BY 1, 2"""


def paid_periods(salaries: DataFrame, until: dt.date | None) -> DataFrame:
    """(employee_id, first, last, salary): the months up to ``until`` on whose first day each employee gets a salary.

    The rows of an employee never overlap: where several periods cover a day, the latest start wins, then the
    highest salary. Periods over the same months are combined first, so an employee has few, however many rows there are.
    Each then ends where the next one starts. Only employees with a period that goes on after a
    later one has ended are settled month by month.
    """
    first = F.add_months(F.trunc(F.date_sub("start_date", 1), "month"), 1)
    last = F.trunc(F.least(F.col("end_date"), F.lit(until).cast("date")), "month")
    periods = (salaries.where("salary IS NOT NULL")
               .select("employee_id", first.alias("first"), last.alias("last"), F.struct("start_date", "salary").alias("latest"))
               .where("first <= last").groupBy("employee_id", "first", "last").agg(F.max("latest").alias("latest")))
    employee = Window.partitionBy("employee_id")
    following = F.lead(F.struct("first", "last")).over(employee.orderBy("latest", "last"))
    periods = periods.withColumn("next", following).withColumn(
        "nested", F.max(F.coalesce(F.col("last") > F.col("next.last"), F.lit(False))).over(employee))
    in_turn = (periods.where("NOT nested").withColumn("last", F.least("last", F.add_months("next.first", -1)))
               .where("first <= last").select("employee_id", "first", "last", "latest.salary"))
    by_month = (periods.where("nested").select("employee_id", "latest", _months("first", "last").alias("month"))
                .groupBy("employee_id", "month").agg(F.max("latest").alias("latest"))
                .select("employee_id", F.col("month").alias("first"), F.col("month").alias("last"), "latest.salary"))
    return in_turn.unionByName(by_month)


def _months(first: str, last: str) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def monthly_payroll(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paid employees, payroll and mean salary per gender on the first day of every month.

    Months run from the earliest to the latest start of a salary period. Salaries paid over the same
    months are added up before they are laid out by month, so that work does not grow with the register.
    """
    salaries = _salaries(spark, table_dir)
    latest_start = salaries.agg(F.max("start_date")).first()[0]
    paid = (paid_periods(salaries, latest_start).join(_employees(spark, table_dir).select("employee_id", "gender"), "employee_id")
            .groupBy("gender", "first", "last").agg(F.count("*").alias("employees"), F.sum("salary").alias("payroll")))
    return (paid.select("gender", "employees", "payroll", _months("first", "last").alias("month"))
            .groupBy("month", "gender").agg(
                F.sum("employees").alias("employees"), F.sum("payroll").alias("payroll"),
                (F.sum("payroll") / F.sum("employees")).alias("mean_salary")))
