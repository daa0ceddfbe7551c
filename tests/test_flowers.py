import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest

from helpers import assert_same_rows, duck_rows
from tidewater.operators import stats
from tidewater.plans import flowers

CASES = [
    (flowers.flower_class_labels, flowers.FLOWER_CLASS_LABELS_SQL),
    (flowers.flower_missing_mask, flowers.FLOWER_MISSING_MASK_SQL),
    (flowers.flower_zscores, flowers.FLOWER_ZSCORES_SQL),
    (flowers.flower_areas, flowers.FLOWER_AREAS_SQL),
    (flowers.flower_class_means, flowers.FLOWER_CLASS_MEANS_SQL),
    (flowers.flower_describe, flowers.FLOWER_DESCRIBE_SQL),
    (flowers.flower_quartiles, flowers.FLOWER_QUARTILES_SQL),
    (flowers.above_mean_flags, flowers.ABOVE_MEAN_FLAGS_SQL),
    (flowers.count_above_mean, flowers.COUNT_ABOVE_MEAN_SQL),
    (flowers.flower_correlation, flowers.FLOWER_CORRELATION_SQL),
    (flowers.flower_polynomial_features, flowers.FLOWER_POLYNOMIAL_FEATURES_SQL),
    (flowers.flower_standard_scale, flowers.FLOWER_STANDARD_SCALE_SQL),
    (flowers.flower_libsvm_round_trip, flowers.FLOWER_LIBSVM_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_flower_jobs_match_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, table_dir), table_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_chi_square_statistic_and_p_value(spark, request, which):
    table_dir = request.getfixturevalue(which)
    got = flowers.flower_chi_square(spark, table_dir)
    assert_same_rows(got.select("column", "statistic", "dof"), table_dir, flowers.FLOWER_CHI_SQUARE_STATISTIC_SQL)
    # MLlib's test on the same complete column gives the same tail probability.
    rows = {r["column"]: r for r in got.collect()}
    df = spark.read.parquet(f"{table_dir}/flowers.parquet")
    for c in flowers.MEASUREMENTS:
        one = stats.complete_rows(df, [c])
        vec = VectorAssembler(inputCols=[c], outputCol="f").transform(one)
        ml = ChiSquareTest.test(vec, "f", "target", flatten=True).first()
        assert ml["degreesOfFreedom"] == rows[c]["dof"]
        assert math.isclose(ml["statistic"], rows[c]["statistic"], rel_tol=1e-9)
        assert math.isclose(ml["pValue"], rows[c]["p_value"], rel_tol=1e-6, abs_tol=1e-12)


def test_upper_tail_known_values():
    assert math.isclose(stats.chi_square_upper_tail(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.chi_square_upper_tail(2.0, 2), math.exp(-1.0), rel_tol=1e-12)
    assert math.isclose(stats.chi_square_upper_tail(30.0, 10), 0.000857, rel_tol=2e-3)


def test_thirty_four_monomials():
    assert len(stats.monomial_exponents(4, 3)) == 34


def test_zscore_law(spark, mid_dir):
    z = flowers.flower_zscores(spark, mid_dir)
    for c in flowers.MEASUREMENTS:
        row = z.selectExpr(f"avg(z_{c}) AS m", f"stddev_samp(z_{c}) AS s").first()
        assert abs(row["m"]) < 1e-9 and abs(row["s"] - 1) < 1e-9


def test_above_mean_law(spark, small_dir):
    flags = flowers.above_mean_flags(spark, small_dir)
    counts = {r["column"]: r["above"] for r in flowers.count_above_mean(spark, small_dir).collect()}
    for c in flowers.MEASUREMENTS:
        assert flags.filter(f"above_{c}").count() == counts[c]


def test_exact_quantiles_small_accuracy_still_exact(spark):
    from hypothesis import given, settings, strategies as st
    from tidewater.operators import profile

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=300))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
        got = profile.exact_quantiles(df, "x", (0.0, 0.1, 0.5, 0.9, 1.0), accuracy=20).first()
        s = sorted(values)
        for p, name in ((0.0, "q0"), (0.1, "q10"), (0.5, "q50"), (0.9, "q90"), (1.0, "q100")):
            pos = p * (len(s) - 1)
            k = int(pos)
            want = s[k] + (s[min(k + 1, len(s) - 1)] - s[k]) * (pos - k)
            assert math.isclose(got[name], want, rel_tol=1e-9, abs_tol=1e-6)
    check()
