import re

import pytest

from promptframe.operators.merge import last_merge, latest_versions, merge_versions
from promptframe.plans import passengers as P
from promptframe.sources.records import PASSENGER_FIELDS, PASSENGER_TYPES
from tests.oracle import assert_same


# --- staging lines: a plain-Python statement of the same rules --------------

def _split(body):
    fields, i, n = [], 0, len(body)
    while True:
        if i < n and body[i] == '"':
            m = re.match(r'"((?:[^"]|"")*)"(?=,|$)', body[i:])
            if m:
                fields.append(m.group(1).replace('""', '"'))
                i += m.end()
                if i >= n:
                    return fields
                i += 1
                continue
        j = body.find(",", i)
        if j < 0:
            fields.append(body[i:])
            return fields
        fields.append(body[i:j])
        i = j + 1


def _parse(line):
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return "skipped", None
    raw = _split(body)
    if len(raw) != 14:
        return "field_count", None
    out = {}
    for name, text in zip(PASSENGER_FIELDS, raw):
        kind = type(PASSENGER_TYPES[name]).__name__
        if kind == "StringType":
            out[name] = text if text != "" else None
            continue
        t = text.strip()
        if t == "":
            out[name] = None
        elif kind == "DoubleType":
            if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
                return "bad_number", None
            out[name] = float(t)
        else:
            if not re.fullmatch(r"[+-]?[0-9]+", t) or not (-2**63 <= int(t) < 2**63):
                return "bad_number", None
            out[name] = int(t)
    return "loaded", out


ODD_LINES = [
    # Made-up staging lines for the test.
    "1.5,A,3,C1,0,2.5,Town  X,Name  Y,0,1,0,0,123,1",
    "1.5,A,3,C1,0,2.5,Town  X,Name  Y,0,1,0,0,123,1\r",
    "\r", "", " ,A,3,C1,0,2.5,Town X,\"Smith, John\",0,1,0,0,123,1",
    "1.5,A,3,C1,0,2.5,Town X,Smith, John,0,1,0,0,123,1",
    "x,A,3,C1,0,2.5,Town X,N,0,1,0,0,123,1", "1e3, A ,+3,C1,0, -2.5 ,T,N,0,1,0,0,123,1",
    "1.5,A,3.0,C1,0,2.5,T,N,0,1,0,0,123,1", "1.5,A,99999999999999999999,C1,0,2.5,T,N,0,1,0,0,123,1",
    ",,,,,,,,,,,,,", "\"q\"\"x\",A,3,C1,0,2.5,T,N,0,1,0,0,123,1", "1.5,\"a\"\"b\",3,C1,0,2.5,T,\"\",0,1,0,0,123,1",
    "1.5,A,3,C1,0,2.5,T,N,0,1,0,0,123", "1.5,A,3,C1,0,2.5,T,N,0,1,0,0,123,1,",
    "NaN,A,3,C1,0,2.5,T,N,0,1,0,0,123,1", "1.,A,3,C1,0,2.5,T,N,0,1,0,0,123,1",
]


def _check_against_python(spark, lines_df):
    parsed = P.parse_passenger_lines(lines_df)
    got = {(r.file_name, r.line_no): r for r in parsed.lines.collect()}
    for r in lines_df.collect():
        status, values = _parse(r.line)
        g = got[(r.file_name, r.line_no)]
        assert g.status == status, (r.line, g.status, status)
        if values:
            for k, v in values.items():
                assert getattr(g, k) == v, (r.line, k, getattr(g, k), v)


def test_staging_parse_matches_plain_python(spark, sf001, odd):
    for folder in (sf001, odd):
        _check_against_python(spark, P.passenger_lines_table(spark, folder))
    made = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(ODD_LINES)],
                                 "file_name string, line_no long, line string")
    _check_against_python(spark, made)


def test_load_report_adds_up(spark, sf001):
    rep = P.passenger_load_report(spark, sf001).collect()
    total = P.passenger_lines_table(spark, sf001).count()
    assert sum(r.lines for r in rep) == total
    for r in rep:
        assert r.loaded + r.skipped + r.field_count + r.bad_number == r.lines


def test_csv_load_writes_loaded_rows(spark, sf001):
    loaded = P.passenger_csv_load(spark, sf001)
    rep = P.passenger_load_report(spark, sf001).collect()
    assert loaded.count() == sum(r.loaded for r in rep)


# --- versioned merge --------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(P.passenger_upsert(spark, path), P.PASSENGER_UPSERT_SQL, path, ["passengers"])
    assert_same(P.passenger_latest_quality(spark, path), P.PASSENGER_LATEST_QUALITY_SQL, path, ["passengers"])


def _canon(rows):
    """Rows as sortable tuples with NaN made comparable."""
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    rows = P.passengers_table(spark, sf001)
    once = latest_versions(rows.dropDuplicates(), "passenger_id", "loaded_at").current
    want = _canon(once.collect())
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    merge_versions(b, "passenger_id", "loaded_at", scratch)
    assert _canon(merge_versions(a, "passenger_id", "loaded_at", scratch).current.collect()) == want
    assert _canon(merge_versions(rows, "passenger_id", "loaded_at", scratch).current.collect()) == want


def test_merge_that_stopped_half_way_loses_nothing(spark, scratch):
    # Made-up versions; the second merge gets as far as its first table.
    first, second = (spark.createDataFrame(r, "id int, v string, t int") for r in ([(1, "a", 1)], [(2, "b", 1)]))
    merge_versions(first, "id", "t", scratch)
    second.limit(0).write.parquet(scratch + "/merge-000002/current")
    assert last_merge(spark, scratch) == 1
    assert sorted(merge_versions(second, "id", "t", scratch).current.collect()) == [(1, "a", 1), (2, "b", 1)]


def test_merge_sets_aside_tied_versions(spark):
    # Made-up versions: id 1 has two different rows at its latest load time.
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (1, "c", 1), (2, "x", 1), (2, "x", 1), (2, "y", 3), (3, None, 2), (3, None, 2)],
        "id int, v string, t int")
    res = latest_versions(df, "id", "t")
    assert sorted(res.current.collect()) == [(2, "y", 3), (3, None, 2)]
    assert sorted(res.conflicts.collect()) == [(1, "a", 5), (1, "b", 5)]
