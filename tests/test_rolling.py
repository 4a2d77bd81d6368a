"""Tests for the physical plan and generated code of rolling features."""

from airshed.operators.features import with_all_features
from airshed.operators.series import Series
from tests.builders import frame, series

JIT_HUGE_METHOD_LIMIT = 8000


def test_features_avoid_sliding_window_frames_and_stay_within_jit_method_limit(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    features_df = with_all_features(
        Series.of(frame(spark, series(aqi=[80, None, 90])))
    ).rows()
    plan = features_df._jdf.queryExecution().executedPlan()
    assert "var_pop" not in plan.toString()
    stages = getattr(
        spark._jvm, "org.apache.spark.sql.execution.debug.package"
    ).codegenStringSeq(plan)
    max_method_size = max(
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    )
    assert 0 < max_method_size <= JIT_HUGE_METHOD_LIMIT
