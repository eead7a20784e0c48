"""Shapes of the physical plans: pushdown, pruning, no Python in the core, no cartesian products."""

import pytest

from xrefspark.plans import checks, reconciliation


def executed(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    reconciliation.id_profile,
    reconciliation.discrepancies,
    reconciliation.exclude_flagged,
    reconciliation.match_ids,
    reconciliation.unmatched_ids,
    checks.stale_target_links,
    checks.namespace_summary,
]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_python_udf_and_no_cartesian_product(spark, data_root, job):
    plan = physical(job(spark, str(data_root / "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scope_filter_and_columns_reach_the_scan(spark, data_root):
    plan = physical(reconciliation.scope_xref(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(namespace_key), IsNotNull(object_type_key), EqualTo(namespace_key," in plan
    assert "ReadSchema: struct<accession_key:bigint,acc_id:string,namespace_key:int,object_key:bigint,object_type_key:int>" in plan


def test_profile_has_no_single_partition_step(spark, data_root):
    plan = executed(reconciliation.id_profile(spark, str(data_root / "sf0.001")))
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_keys_are_numbered_without_a_global_window(spark, data_root):
    keyed = reconciliation.assign_keys(spark, str(data_root / "sf0.001"))
    plan = physical(keyed)
    # The only window left runs over the per-partition sizes, built on a checkpoint.
    assert "row_number" not in plan
    assert keyed.count() == keyed.select("accession_key").distinct().count()


def test_matching_reads_and_shuffles_each_side_once(spark, data_root):
    plan = physical(reconciliation.match_ids(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan parquet") == 2
    assert plan.count("Exchange") <= 2


def test_a_hot_id_is_matched_by_several_tasks(spark):
    from xrefspark.operators.rules import match_ids

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = spark.range(20_000).selectExpr("id AS line_no", "if(id % 2 = 0, 'Hot', 'x' || id) AS ext_id")
        links = spark.range(3).selectExpr("id AS accession_key", "if(id < 9, 'hot', 'y') AS acc_id", "id AS object_key")
        pairs = match_ids(lines.repartition(16), links)
        assert len(pairs.collect()) == 30_000
        assert "SortMergeJoin(skew=true)" in physical(pairs)
    finally:
        for key in settings:
            spark.conf.unset(key)
