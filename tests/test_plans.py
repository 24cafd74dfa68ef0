"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from innkeep.plans import catalog, members, producer, revenue, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_parsed_once_and_scans_pruned(spark, medium_dir):
    plan = _plan(revenue.sales_hourly(spark, medium_dir))
    assert plan.count("from_json(") == 1
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan


def test_filters_on_decoded_fields_stay_above_the_parse(spark, medium_dir):
    plan = _plan(trends.revenue_by_daypart(spark, medium_dir))
    assert plan.count("from_json(") == 1
    assert "isnotnull(timestamp" in plan


def test_aggregations_are_two_phase(spark, medium_dir):
    plan = _plan(revenue.sales_daily(spark, medium_dir))
    assert "partial_sum" in plan


def test_top_k_is_partial_before_the_shuffle(spark, medium_dir):
    plan = _plan(catalog.top_members_per_room(spark, medium_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = _plan(members.member_spend_top100(spark, medium_dir))
    assert "TakeOrderedAndProject" in plan


def test_catalogue_is_broadcast(spark, medium_dir):
    plan = _plan(catalog.capacity_violations(spark, medium_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_delivery_jobs_shuffle_digests_only(spark, medium_dir):
    plan = _plan(producer.delivery_report(spark, medium_dir))
    assert "sha2(value" in plan and "hashpartitioning(value" not in plan


def test_hot_member_is_split_across_tasks(spark, medium_dir, tmp_path):
    for table in ("booking_messages", "members"):
        spark.read.parquet(f"{medium_dir}/{table}.parquet").repartition(8).write.parquet(f"{tmp_path}/{table}.parquet")
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {key: spark.conf.get(key) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        matched = members.member_match(spark, str(tmp_path))
        matched.collect()
        assert "skew=true" in _plan(matched)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
