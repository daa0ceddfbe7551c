import os

import pytest

from helpers import assert_same_rows, duck_rows
from tidewater.operators import clean
from tidewater.plans import cars

CASES = [
    (cars.car_number_summary, cars.CAR_NUMBER_SUMMARY_SQL),
    (cars.car_null_counts, cars.CAR_NULL_COUNTS_SQL),
    (cars.car_column_profile, cars.CAR_COLUMN_PROFILE_SQL),
    (cars.car_encoding_plan, cars.CAR_ENCODING_PLAN_SQL),
    (cars.manufacturer_share, cars.MANUFACTURER_SHARE_SQL),
    (cars.max_price_by_manufacturer, cars.MAX_PRICE_BY_MANUFACTURER_SQL),
    (cars.car_impute_numbers, cars.CAR_IMPUTE_NUMBERS_SQL),
    (cars.listings_by_region_fuel, cars.LISTINGS_BY_REGION_FUEL_SQL),
    (cars.car_category_encoding, cars.CAR_CATEGORY_ENCODING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_car_jobs_match_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, table_dir), table_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cheapest_automatics_prices(spark, request, which):
    table_dir = request.getfixturevalue(which)
    got = sorted(r["price_usd"] for r in cars.cheapest_automatics(spark, table_dir).collect())
    want = [r[0] for r in duck_rows(table_dir, f"""
        SELECT price_usd FROM {cars._CLEAN_SQL} WHERE transmission = 'automatic' ORDER BY price_usd LIMIT 5""")]
    assert got == sorted(want)


def test_lenient_casts(spark):
    df = spark.createDataFrame([(" 1.6 ", "TRUE"), ("123.0", " false "), ("n/a", "yes"), (None, None),
                                ("-2.9", "False"), ("NaN", "")], "n string, b string")
    got = [(r[0], r[1]) for r in df.select(clean.parse_int("n"), clean.parse_bool("b")).collect()]
    assert got == [(1, True), (123, False), (None, None), (None, None), (-2, False), (None, None)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_complete_columns_keep_all_rows(spark, request, which):
    d = request.getfixturevalue(which)
    complete = {r["column"] for r in cars.car_column_profile(spark, d).where("complete").collect()}
    names = [c for c in cars.COLUMNS if c in complete]
    pairs = ", ".join(f"{{'column': '{c}', 'value': {c}}}" for c in names)
    assert_same_rows(cars.car_complete_columns(spark, d), d, f"SELECT [{pairs}] AS listing FROM car_listings")


def test_listings_without_a_complete_column_keep_their_rows(spark, tmp_out):
    rows = [tuple(None if i == j else "x" for i in range(len(cars.COLUMNS))) for j in range(len(cars.COLUMNS))]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cars.COLUMNS)).write.parquet(f"{tmp_out}/car_listings.parquet")
    assert [row["listing"] for row in cars.car_complete_columns(spark, tmp_out).collect()] == [[]] * len(rows)
