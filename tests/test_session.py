"""Workspace and checkpoint settings come from the session."""

from promptframe import session as S


def test_workspace_follows_settings(spark, scratch):
    base = S.workspace(spark)
    assert base.endswith("promptframe")
    spark.conf.set(S.WORKSPACE_CONF, scratch)
    try:
        assert S.workspace(spark) == scratch
        assert S.table_location(spark, "t_processed") == scratch + "/t_processed"
    finally:
        spark.conf.unset(S.WORKSPACE_CONF)


def test_scopes_keep_jobs_and_sources_apart(spark):
    a = S.table_location(spark, "reviews_processed", scope="job_a|/data/x")
    b = S.table_location(spark, "reviews_processed", scope="job_b|/data/x")
    c = S.table_location(spark, "reviews_processed", scope="job_a|/data/y")
    assert len({a, b, c}) == 3
    assert a == S.table_location(spark, "reviews_processed", scope="job_a|/data/x")
    assert all("reviews_processed" in p for p in (a, b, c))


def test_existing_checkpoint_folder_is_kept(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert before is not None
    assert S.ensure_checkpoint_dir(spark) == before


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = S.materialize(df.where("id % 2 = 0"))
    assert cut.count() == 50
    assert "Filter" not in cut._jdf.queryExecution().optimizedPlan().toString()
