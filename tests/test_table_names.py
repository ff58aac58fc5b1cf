"""Jobs read the table they are given, and their stage tables can be looked up by name."""

import pytest

from promptframe.plans import judgements as J
from promptframe.plans import passengers as P
from promptframe.plans import replies as RL
from promptframe.plans import reviews as R
from promptframe.session import stage_folder
from promptframe.sources.tables import read_table


@pytest.fixture
def folder(spark, scratch):
    """A folder with two tables of reviews, made up for the test."""
    for name, ids in (("reviews", range(5)), ("other", range(10, 13))):
        rows = [(i, "4", f"Text {i}.") for i in ids]
        spark.createDataFrame(rows, R.REVIEW_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [R.review_reply_job, R.review_reply_selfhosted_job, R.review_reply_batched])
def test_reply_jobs_read_the_named_table(spark, folder, job):
    assert {r.review_id for r in job(spark, folder, table="other").collect()} == {10, 11, 12}
    stored = read_table(spark, stage_folder(spark, job.__name__, folder), "other_processed")
    assert stored.count() == 3
    job(spark, folder, table="other", output=folder + "/results")
    assert read_table(spark, folder + "/results", "other_processed").count() == 3


def test_names_and_retries_read_the_named_table(spark, folder):
    assert R.review_names(spark, folder, table="other").count() == 3
    assert {r.status for r in RL.review_reply_retry(spark, folder, table="other").collect()} == {"ok"}


@pytest.mark.parametrize("job", [P.quality_check_rules_job, J.quality_check_model_job])
def test_quality_jobs_read_and_write_the_catalog(spark, sf0001, job):
    name = "crew_" + job.__name__
    read_table(spark, sf0001, "passengers").limit(3).write.saveAsTable(name)
    assert job(spark, None, name).count() == 3
    assert "quality" in spark.table(name + "_processed").columns
