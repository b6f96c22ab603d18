import math

import pytest
from stationwatch.operators.drift import drift_detected, drift_report, drift_statistics


def samples(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def stats(spark, a, b, **kw):
    rows = drift_statistics(samples(spark, a), samples(spark, b), ["x"], **kw).collect()
    return rows[0]


@pytest.mark.parametrize(
    "a, b, ks, w, p",
    [
        ([1, 2, 3, 4], [3, 4, 5, 6], 0.5, 2.0, 0.699374),
        ([1, 2, 3, 4], [5, 6, 7, 8], 1.0, 4.0, 0.036631),
        ([1, 1, 2, 2], [1, 2, 2, 2], 0.25, 0.25, 0.999633),
    ],
)
def test_small_cases(spark, a, b, ks, w, p):
    r = stats(spark, a, b)
    assert r.ks_statistic == pytest.approx(ks)
    assert r.wasserstein_distance == pytest.approx(w)
    assert r.ks_p_value == pytest.approx(p, abs=1e-6)
    assert (r.n_baseline, r.n_current) == (len(a), len(b))


def test_symmetric_and_zero_on_equal(spark):
    a, b = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0], [2.0, 7.0, 1.0, 8.0, 2.0, 8.0]
    ab, ba = stats(spark, a, b), stats(spark, b, a)
    assert ab.ks_statistic == pytest.approx(ba.ks_statistic)
    assert ab.wasserstein_distance == pytest.approx(ba.wasserstein_distance)
    same = stats(spark, a, a)
    assert same.ks_statistic == 0 and same.wasserstein_distance == 0 and same.ks_p_value == 1.0


def test_shift_gives_wasserstein_delta(spark):
    a = [0.5 * i for i in range(50)]
    r = stats(spark, a, [v + 3.25 for v in a])
    assert r.wasserstein_distance == pytest.approx(3.25)


def test_non_finite_values_are_left_out(spark):
    # Made-up readings with gaps: null, NaN and infinities must not count.
    a = [1.0, 2.0, float("nan"), 3.0, 4.0, float("inf")]
    base = spark.createDataFrame([(v,) for v in a] + [(None,)], "x double")
    cur = samples(spark, [3, 4, 5, 6, float("-inf")])
    r = drift_statistics(base, cur, ["x"]).collect()[0]
    assert (r.n_baseline, r.n_current) == (4, 4)
    assert r.ks_statistic == pytest.approx(0.5)


def test_empty_sample_gives_nulls_and_no_drift(spark):
    base = samples(spark, [1, 2, 3])
    cur = spark.createDataFrame([], "x double")
    r = drift_report(base, cur, ["x"]).collect()[0]
    assert r.ks_statistic is None and r.ks_p_value is None and r.wasserstein_distance is None
    assert r.drifted is False
    assert drift_detected(drift_report(base, cur, ["x"])).first().drift_detected is False


def test_result_does_not_depend_on_the_range_split(spark):
    import random

    rng = random.Random(7)
    a = [round(rng.gauss(0, 1), 2) for _ in range(3000)]
    b = [round(rng.gauss(0.2, 1.1), 2) for _ in range(2500)]
    one = stats(spark, a, b, num_partitions=1)
    many = stats(spark, a, b, num_partitions=37)
    assert one.ks_statistic == pytest.approx(many.ks_statistic, abs=1e-12)
    assert one.wasserstein_distance == pytest.approx(many.wasserstein_distance, rel=1e-9)


def test_brute_force_on_random_samples(spark):
    import bisect
    import random

    rng = random.Random(3)
    a = [rng.randint(0, 40) / 4 for _ in range(400)]
    b = [rng.randint(5, 50) / 4 for _ in range(300)]
    pooled = sorted(set(a + b))
    sa, sb = sorted(a), sorted(b)
    gaps = [abs(bisect.bisect_right(sa, v) / len(a) - bisect.bisect_right(sb, v) / len(b)) for v in pooled]
    d = max(gaps)
    w = sum(g * (pooled[i + 1] - pooled[i]) for i, g in enumerate(gaps[:-1]))
    lam = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
    p = min(max(2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101)), 0), 1)
    r = stats(spark, a, b, num_partitions=13)
    assert r.ks_statistic == pytest.approx(d)
    assert r.wasserstein_distance == pytest.approx(w)
    assert r.ks_p_value == pytest.approx(p, abs=1e-9)


def test_report_flags_shifted_feature(spark):
    import random

    rng = random.Random(11)
    rows_a = [(rng.gauss(50, 3), rng.gauss(25, 2)) for _ in range(500)]
    rows_b = [(rng.gauss(50, 3), rng.gauss(27, 2)) for _ in range(500)]
    a = spark.createDataFrame(rows_a, "h double, t double")
    b = spark.createDataFrame(rows_b, "h double, t double")
    report = {r.feature: r for r in drift_report(a, b, ["h", "t"]).collect()}
    assert report["t"].drifted and not report["h"].drifted
    flag = drift_detected(drift_report(a, b, ["h", "t"])).first()
    assert flag.drift_detected and flag.n_drifted == 1


def test_one_scan_input_equals_two_samples(spark):
    from pyspark.sql import functions as F

    from stationwatch.operators.drift import split_samples

    values = [1.0, 2.0, 3.0, 4.0, 3.0, 4.0, 5.0, 6.0, 7.0, 2.5, None, float("nan")]
    rows = [(i % 3 == 0, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows + [(None, 100.0)], "early boolean, x double")
    base = df.where(F.col("early")).select("x")
    cur = df.where(~F.col("early")).select("x")
    two = drift_statistics(base, cur, ["x"]).first()
    marked = split_samples(df, F.col("early"), ~F.col("early"))
    one = drift_statistics(marked, None, ["x"]).first()
    assert (one.ks_statistic, one.wasserstein_distance, one.n_baseline, one.n_current) == (
        two.ks_statistic, two.wasserstein_distance, two.n_baseline, two.n_current
    )
