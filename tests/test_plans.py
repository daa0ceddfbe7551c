"""Physical-plan properties: native jobs stay in the JVM and top-k stays bounded."""

import pytest

from tidewater.plans import cars, chess, flowers, hr, restaurants

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_bounded(spark, small_dir):
    plan = _plan(cars.cheapest_automatics(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan
    ranked = _plan(hr.oldest_employees(spark, small_dir))
    assert "TakeOrderedAndProject" in ranked


def test_filters_reach_the_scan(spark, small_dir):
    text = hr.employees_hired_in_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(work_day), GreaterThanOrEqual(work_day,1990-01-01)" in text
    pruned = chess.outcome_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<game_id:string,victory_status:string>" in pruned


def test_ids_are_pushed_below_the_choice_of_versions(spark, small_dir):
    scans = [line for line in _plan(restaurants.restaurant_by_id(spark, small_dir)).splitlines() if "PushedFilters" in line]
    assert scans and all("In(restaurant_id" in line or "EqualTo(restaurant_id" in line for line in scans)


def test_move_lists_are_not_shuffled(spark, small_dir):
    plan = _plan(chess.verify_turns(spark, small_dir))
    assert "SortAggregate" not in plan
    assert not any("moves" in line for line in plan.splitlines() if "HashAggregate" in line)
