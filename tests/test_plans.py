"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consumer_features_plan(spark, sf001):
    from basketlens.plans.features import consumer_features, feature_table

    for df in (consumer_features(spark, sf001), feature_table(spark, sf001)):
        plan = _plan(df)
        assert "IsNotNull(consumer_id)" in plan
        assert "SortAggregate" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert plan.count("sellout_date") and plan.count("order_lines.parquet") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    from basketlens.plans.reports import daily_net_value

    plan = _plan(daily_net_value(spark, sf001))
    assert "ReadSchema: struct<sellout_date:string,net_value_dkk:double>" in plan
