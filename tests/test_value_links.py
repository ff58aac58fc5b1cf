"""Values that questions mention, against a search through every question."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from promptframe.plans import value_links as V


def _words(text):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
    return tuple(w.lower() for w in kept.split(" ") if w)


def _links(questions, tables):
    values = defaultdict(list)
    for table, cells in tables.items():
        for (column, value), n in Counter(cells).items():
            if own := _words(value):
                values[table, own].append((column, value, n))
    want = set()
    for question_id, table, question in questions:
        asked = _words(question or "")
        sizes = {len(own) for _, own in values}
        parts = {asked[i:i + n] for n in sizes for i in range(len(asked) - n + 1)}
        found = [(-len(p), -n, c.encode(), v.encode()) for p in parts for c, v, n in values.get(((table or "").strip().lower(), p), ())]
        want |= {(question_id, c.decode(), v.decode(), -n, rank) for rank, (_, n, c, v) in enumerate(sorted(found), 1)}
    return want


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_question_value_links(spark, request, folder):
    source = request.getfixturevalue(folder)
    tables = {}
    for table in ("trips", "reviews", "passengers"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        names = [c for c, kind in df.dtypes if kind == "string"]
        tables[table] = [(c, v) for r in df.select(*names).collect() for c, v in zip(names, r) if v is not None]
    questions = [(r.question_id, r.table_name, r.question) for r in V.questions_table(spark, source).collect()]
    assert {tuple(r) for r in V.question_value_links(spark, source).collect()} == _links(questions, tables)


def test_long_values_and_word_borders(spark):
    # Made-up reviews and questions.
    long = "One two three four five six seven eight nine ten"
    cells = [("text", v) for v in (long, long[:-4] + " TEN", long + " eleven", "Female", "female", "two-three", "…", "Éa 4")]
    questions = [(1, "reviews ", f"Why {long.upper()}?"), (2, "reviews", "females"), (3, "REVIEWS", "FEMALE riders, éA/4"),
                 (4, "trips", "female"), (5, None, "female"), (6, "reviews", None), (7, "reviews", "")]
    asked = spark.createDataFrame(questions, "question_id long, table_name string, question string")
    values = V.column_values("reviews", spark.createDataFrame([(v,) for _, v in cells], "text string"))
    got = {tuple(r) for r in V.link_values(asked, values).collect()}
    assert got == _links(questions, {"reviews": cells}) and len(got) == 6


def test_values_are_not_sent_whole_to_all_tasks(spark, sf0001):
    plan = V.question_value_links(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
