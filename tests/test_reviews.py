import hashlib

import pytest
from pyspark.sql import functions as F

from promptframe.plans import reviews as R
from tests.oracle import assert_same

SQL_CASES = [
    (R.review_names, R.REVIEW_NAMES_SQL),
    (R.review_prompts, R.REVIEW_PROMPTS_SQL),
    (R.review_prompts_capped, R.REVIEW_PROMPTS_CAPPED_SQL),
    (R.review_prompt_cost, R.REVIEW_PROMPT_COST_SQL),
    (R.review_export_csv, R.REVIEW_EXPORT_CSV_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_review_query_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert_same(fn(spark, path), sql, path, ["reviews"])


def _edge_reviews(spark):
    # Made-up reviews for the test, covering labels and texts that need care.
    rows = [
        (1, "2", "bad"), (2, "3", "good"), (3, " 2 ", "meh"), (4, None, "x"), (5, "x", "y"), (6, "2.5", "z"),
        (7, "４", "full width"), (8, "+1", "signed"), (9, "02", "zero padded"), (10, "4", None),
        (11, "99999999999", "overflow"), (12, "0", "{} {0} %s % \"q\""), (13, "4", "a\nb  c,   d"),
        (14, "1", "e" * 1100), (15, "-1", "neg"),
    ]
    return spark.createDataFrame(rows, "review_id long, label string, text string")


def test_rating_and_route_edges(spark):
    named = R.add_names(_edge_reviews(spark))
    got = {r.review_id: (r.rating, r.route) for r in R.review_prompts_from(named).collect()}
    assert got[1] == (2, "apology") and got[2] == (3, "thanks") and got[3] == (2, "apology")
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)
    assert got[7] == (None, None) and got[11] == (None, None)
    assert got[8] == (1, "apology") and got[9] == (2, "apology") and got[15] == (-1, "apology")


def test_prompt_text_is_verbatim(spark):
    named = R.add_names(_edge_reviews(spark))
    rows = {r.review_id: r for r in R.review_prompts_from(named).collect()}
    r = rows[12]
    assert r.prompt == (R.APOLOGY_INSTRUCTION + " " + '{} {0} %s % "q"' + " " + R.NAME_LEAD_IN + " " + r.name)
    assert rows[10].prompt is None and rows[4].prompt is None


def test_capped_prompt_rules(spark):
    named = R.add_names(_edge_reviews(spark))
    capped = {r.review_id: r for r in R.capped_prompts_from(R.review_prompts_from(named)).collect()}
    r13 = capped[13]
    # 'a\nb  c,   d': line feed deleted, pairs of spaces halved once, then the comma becomes a space.
    assert "\n" not in r13.capped_prompt
    assert "ab c   d " in r13.capped_prompt
    assert capped[14].truncated is True and capped[14].name_lost is True
    assert len(capped[14].capped_prompt) == 1000
    assert capped[1].truncated is False and capped[1].name_lost is False
    assert capped[4].capped_prompt is None and capped[4].truncated is None


def test_names_are_stable_and_partitioning_free(spark, sf001):
    a = R.review_names(spark, sf001).select("review_id", "name")
    base = R.reviews_table(spark, sf001, R.REVIEW_COLUMNS)
    b = R.add_names(base.repartition(7).orderBy(F.rand(3))).select("review_id", "name")
    assert sorted(a.collect()) == sorted(b.collect())
    other = R.add_names(base, seed=1).select("review_id", "name")
    assert sorted(a.collect()) != sorted(other.collect())
    assert all(" " in r.name and r.name.strip() == r.name for r in a.collect())


def test_reply_job_with_digest_backend(spark, sf001):
    out = R.review_reply_job(spark, sf001)
    assert out.columns == R.REPLY_COLUMNS
    prompts = {r.review_id: r.prompt for r in R.review_prompts(spark, sf001).collect()}
    rows = out.collect()
    assert len(rows) == len(prompts)
    for r in rows:
        p = prompts[r.review_id]
        if p is None:
            assert r.response is None and r.error in ("invalid_label", "no_text")
        else:
            assert r.error is None and r.response == hashlib.md5(p.encode()).hexdigest()


def test_selfhosted_reply_sends_capped_prompt(spark, sf001):
    out = R.review_reply_selfhosted_job(spark, sf001)
    capped = {r.review_id: r.capped_prompt for r in R.review_prompts_capped(spark, sf001).collect()}
    for r in out.collect():
        p = capped[r.review_id]
        assert (r.response == hashlib.md5(p.encode()).hexdigest()) if p is not None else r.response is None


def test_export_round_trip_keeps_odd_values(spark, scratch):
    # Made-up rows with NULL, empty text, quotes, line breaks and outer spaces.
    rows = [(1, None, "a"), (2, "", "b"), (3, " 2 ", ' x,y \n z "q" \t'), (4, "3", None), (5, "4", ""),
            (6, "x", "\r\nline\r"), (7, "\\", 'back\\slash \\"q'), (8, "", "   ")]
    df = spark.createDataFrame(rows, "review_id long, label string, text string")
    back = R.export_reviews(df, scratch + "/csv")
    assert sorted(back.collect()) == sorted(df.collect())
    limited = R.export_reviews(df, scratch + "/csv2", limit=3)
    assert sorted(r.review_id for r in limited.collect()) == [1, 2, 3]


def test_capped_prompt_can_keep_the_name(spark):
    from pyspark.sql import functions as F

    from promptframe.functions.prompts import cap, capped_review_prompt, clean_prompt, review_prompt

    # Made-up reviews: one short, one far over the cap.
    df = spark.createDataFrame([("thanks", "short text", "Alba Foxley"), ("apology", "word, " * 400, "Noor Wexley")],
                               "route string, text string, name string")
    rows = df.select("name", capped_review_prompt(F.col("route"), F.col("text"), F.col("name")).alias("kept"),
                     cap(clean_prompt(review_prompt(F.col("route"), F.col("text"), F.col("name")))).alias("plain")
                     ).collect()
    short, long_ = rows
    assert short.kept == short.plain
    assert len(long_.kept) <= 1000 and long_.kept.endswith("customer name: Noor Wexley")
    assert not long_.plain.endswith("Noor Wexley")


def test_stage_tables_in_the_catalog(spark, sf0001):
    from promptframe.sources.tables import read_table, save_table, stage_name

    named = R.add_names(R.reviews_table(spark, sf0001, R.REVIEW_COLUMNS))
    name = stage_name("reviews_catalog_test", "completed")
    # Overwriting replaces the files, so each result is read before the next write.
    assert save_table(named, name).count() == named.count()
    assert save_table(named, name).count() == named.count()
    assert read_table(spark, "", name, ["review_id", "name"], fmt="table").count() == named.count()
