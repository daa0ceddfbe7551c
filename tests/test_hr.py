import datetime as dt
import random
import uuid

import pytest

from helpers import assert_same_rows, duck_rows
from tidewater.plans import hr

CASES = [
    (hr.hr_tables_load, hr.HR_TABLES_LOAD_SQL),
    (hr.oldest_employees, hr.OLDEST_EMPLOYEES_SQL),
    (hr.employees_hired_in_year, hr.EMPLOYEES_HIRED_IN_YEAR_SQL),
    (hr.top_mean_salary_employees, hr.TOP_MEAN_SALARY_EMPLOYEES_SQL),
    (hr.mean_salary_by_gender, hr.MEAN_SALARY_BY_GENDER_SQL),
    (hr.current_salary_by_hire_year, hr.CURRENT_SALARY_BY_HIRE_YEAR_SQL),
    (hr.salary_history, hr.SALARY_HISTORY_SQL),
    (hr.salary_export_with_totals, hr.SALARY_EXPORT_WITH_TOTALS_SQL),
    (hr.salary_validation, hr.SALARY_VALIDATION_SQL),
    (hr.monthly_payroll, hr.MONTHLY_PAYROLL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hr_jobs_match_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, table_dir), table_dir, sql)


def test_load_twice_does_not_double(spark, small_dir):
    first = {r["table"]: r["rows"] for r in hr.hr_tables_load(spark, small_dir, database="hr_twice").collect()}
    second = {r["table"]: r["rows"] for r in hr.hr_tables_load(spark, small_dir, database="hr_twice").collect()}
    assert first == second
    assert spark.table("hr_twice.salary").schema == hr.SALARY_SCHEMA


def test_append_mode_adds(spark, small_dir):
    hr.hr_tables_load(spark, small_dir, database="hr_append")
    again = {r["table"]: r["rows"] for r in hr.hr_tables_load(spark, small_dir, database="hr_append",
                                                               overwrite=False).collect()}
    n = duck_rows(small_dir, "SELECT count(*) FROM employees")[0][0]
    assert again["employee"] == 2 * n


def test_export_reads_back(spark, small_dir, tmp_out):
    import os
    out = os.path.join(tmp_out, "salaries")
    hr.salary_export_with_totals(spark, small_dir, out_dir=out)
    back = spark.read.schema(hr.SALARY_SCHEMA).option("header", True).csv(out)
    src = spark.read.parquet(os.path.join(small_dir, "salaries.parquet"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_validation_statuses(spark):
    emp = spark.createDataFrame([(1,), (2,)], "employee_id bigint")
    d = dt.date
    sal = spark.createDataFrame([
        (1, 100, d(2000, 1, 1), d(2001, 1, 1)), (1, 100, d(2000, 1, 1), d(2001, 1, 1)),
        (1, 100, d(2000, 1, 1), d(2001, 1, 1)), (3, 5, d(2000, 1, 1), d(2001, 1, 1)),
        (3, 5, d(2000, 1, 1), d(2001, 1, 1)), (2, None, d(2000, 1, 1), d(2001, 1, 1)),
        (2, 7, d(2002, 1, 1), d(2001, 1, 1))],
        "employee_id bigint, salary int, start_date date, end_date date")
    got = {}
    for r in hr.validate_salaries(sal, emp).collect():
        got[r["status"]] = got.get(r["status"], 0) + r["copies"]
    assert got == {"ok": 1, "duplicate": 2, "orphan": 2, "null_salary": 1, "bad_period": 1}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_salary_raise_history(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(hr.salary_raise_history(spark, d), d, hr.SALARY_RAISE_HISTORY_SQL)


def test_raise_history_of_long_careers(spark, tmp_out):
    days = [dt.date(1999, 12, 1) + dt.timedelta(days=17 * i % 900) for i in range(300)]
    rows = [(i % 7 and 1, i % 50, day, day + dt.timedelta(days=i % 40)) for i, day in enumerate(days)] + [(2, 5, days[0], days[0])] * 2
    spark.createDataFrame(rows, "employee_id bigint, salary int, start_date date, end_date date").write.parquet(f"{tmp_out}/salaries.parquet")
    got = hr.salary_raise_history(spark, tmp_out).collect()
    want, last = set(), {}
    for employee, salary, start, end in sorted(set(rows), key=lambda row: (row[0], row[2], row[3], row[1])):
        before = last.get(employee)
        want.add((employee, start, end, salary, *((before[0], salary - before[0], (start - before[1]).days) if before else [None] * 3)))
        last[employee] = salary, end
    assert {tuple(row) for row in got} == want and len(got) == len(want)


def test_repeated_rows_are_whole(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 25), ("c", 10)], "name string, copies bigint")
    got = hr.repeat_rows(rows, "copies", portion=10)
    assert got.columns == ["name"]
    assert {r["name"]: r["count"] for r in got.groupBy("name").count().collect()} == {"a": 1, "b": 25, "c": 10}


@pytest.mark.parametrize("longest", [400, 3000])
def test_paid_periods_equal_a_look_at_every_month(spark, longest):
    pick = random.Random(longest)
    rows = []
    for employee in range(40):
        for _ in range(pick.randrange(1, 7)):
            start = dt.date(2000, 1, 1) + dt.timedelta(days=pick.randrange(2500))
            end = pick.choice([start + dt.timedelta(days=pick.randrange(-20, longest)), hr.CURRENT_END, None])
            rows += [(employee, pick.choice([None, 10, 20, 30]), pick.choice([start, start.replace(day=1)]), end)] * pick.choice([1, 1, 2])
    until = max(row[2] for row in rows)
    want = {}
    for month in (dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(12 * 8)):
        for employee, salary, start, end in rows:
            if salary is not None and start <= month <= min(end or until, until):
                want[employee, month] = max(want.get((employee, month), (start, 0)), (start, salary))
    got = []
    for row in hr.paid_periods(spark.createDataFrame(rows, hr.SALARY_SCHEMA), until).collect():
        months = range(row["first"].year * 12 + row["first"].month - 1, row["last"].year * 12 + row["last"].month)
        got += [((row["employee_id"], dt.date(i // 12, i % 12 + 1, 1)), row["salary"]) for i in months]
    assert sorted(got) == sorted((key, salary) for key, (_, salary) in want.items())


def test_consecutive_periods_are_not_laid_out_by_month(spark):
    rows = [(i, 100 + year, dt.date(year, 5, 1), dt.date(year + 1, 5, 1)) for i in range(3) for year in range(1990, 2000)]
    salaries = spark.createDataFrame(rows + rows, hr.SALARY_SCHEMA)
    assert hr.paid_periods(salaries, dt.date(2005, 1, 1)).count() == len(rows)


def test_payroll_of_repeated_and_unknown_employees(spark, tmp_out):
    employees = [(1, None, "a", "b", "F", None), (2, None, "c", "d", None, None), (2, None, "c", "d", None, None)]
    salaries = [(1, 10, dt.date(2000, 1, 1), None), (2, 20, dt.date(2000, 1, 5), dt.date(2000, 2, 1)), (3, 5, dt.date(2000, 2, 2), None),
                (None, 7, dt.date(2000, 1, 1), None), (1, 40, None, None)]
    spark.createDataFrame(employees, hr.EMPLOYEE_SCHEMA).write.parquet(f"{tmp_out}/employees.parquet")
    spark.createDataFrame(salaries, hr.SALARY_SCHEMA).write.parquet(f"{tmp_out}/salaries.parquet")
    assert sorted(map(tuple, hr.monthly_payroll(spark, tmp_out).collect()), key=str) == [
        (dt.date(2000, 1, 1), "F", 1, 10, 10.0), (dt.date(2000, 2, 1), "F", 1, 10, 10.0), (dt.date(2000, 2, 1), None, 2, 40, 20.0)]
