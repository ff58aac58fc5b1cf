"""Which passenger fields determine others, and the rows that break this."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators.quality import PASSENGER_RULES, is_missing
from promptframe.plans.passengers import passengers_table
from promptframe.session import materialize, run_folder
from promptframe.sources.tables import write_table

FIELDS = [rule.field for rule in PASSENGER_RULES]
Wanted = Mapping[tuple[str, ...], Sequence[str]]  # the fields to test for each determinant

# A task compares about so many rows at once. Values that more rows have are common: those rows are counted, not gathered.
ROWS_PER_BUCKET = 20_000

GROUPS = "determinant string, key array<string>, field string, rows bigint, agreeing bigint, expected string, id bigint, listed boolean"
BREAKING = "id bigint, determinant string, field string, expected string"
GROUP_TYPES = pa.schema([("determinant", pa.string()), ("key", pa.list_(pa.string())), ("field", pa.string()),
                         ("rows", pa.int64()), ("agreeing", pa.int64()), ("expected", pa.string()),
                         ("id", pa.int64()), ("listed", pa.bool_())])
BREAKING_TYPES = pa.schema([("id", pa.int64()), ("determinant", pa.string()), ("field", pa.string()), ("expected", pa.string())])


def _name(determinant: Sequence[str]) -> str:
    return ",".join(determinant)


# --- rows gathered by a value that is not common -----------------------------

def in_buckets(rows: DataFrame, buckets: int, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``function`` over rows gathered by value, once for each field (``lead``) whose value is not common.

    All rows with that value of ``lead`` are in the same bucket.
    """
    leads = [F.when(F.col(f).isNotNull() & F.col(f"common_{f}").isNull(),
                    F.struct(F.lit(f).alias("lead"), F.pmod(F.hash(f), F.lit(buckets)).alias("bucket"))) for f in FIELDS]
    common = [F.col(f"common_{f}").isNotNull().alias(f"common_{f}") for f in FIELDS]
    return rows.select("id", *FIELDS, *common, F.inline(F.array(*leads))).where("lead IS NOT NULL").groupBy(
        "lead", "bucket").applyInArrow(function, schema)


def _coded(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Values as numbers in the order of their texts, -1 where missing, and the texts."""
    encoded = pa.concat_arrays(column.chunks).dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    rank = np.full(len(order) + 1, -1)
    rank[order] = np.arange(len(order))
    return rank[encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False)], encoded.dictionary.take(pa.array(order))


def _majority(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each key once, with its rows, those that have its commonest value, and that value (of equals the least)."""
    width = value.max() + 1
    pairs, counts = np.unique(key * width + value, return_counts=True)
    keys, values = np.divmod(pairs, width)
    order = np.lexsort((values, -counts, keys))
    keys, values, counts = keys[order], values[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first), counts[first], values[first]


class _Bucket:
    """The rows of one bucket, with their values as numbers."""

    def __init__(self, table: pa.Table):
        self.lead = table["lead"][0].as_py()
        self.codes, self.texts = {}, {}
        for f in FIELDS:
            self.codes[f], self.texts[f] = _coded(table[f])
        self.common = {f: table[f"common_{f}"].to_numpy() for f in FIELDS}
        self.ids = table["id"].to_numpy()

    def keys(self, determinant: Sequence[str], common: Sequence[str]) -> tuple[np.ndarray, ...]:
        """The rows with all of ``determinant``, and common values in the fields ``common``; each one's key; a row for each key."""
        there = np.logical_and.reduce([self.codes[d] >= 0 for d in determinant] + [self.common[d] for d in common])
        rows, key = np.flatnonzero(there), 0
        for d in determinant:
            key = key * len(self.texts[d]) + self.codes[d][rows]
        _, example, key = np.unique(key, return_index=True, return_inverse=True)
        return rows, key, rows[example]

    def whole_groups(self, wanted: Wanted) -> Iterator[tuple]:
        """For determinants whose first value that is not common is the lead's, so that this bucket has all rows of a group."""
        for determinant, fields in wanted.items():
            if self.lead in determinant:
                rows, key, _ = self.keys(determinant, determinant[:determinant.index(self.lead)])
                shared = np.bincount(key)[key] > 1 if len(key) else np.zeros(0, bool)
                rows, key = rows[shared], key[shared]
                for f in fields:
                    there = self.codes[f][rows] >= 0
                    if there.any():
                        yield determinant, f, rows[there], key[there], *_majority(key[there], self.codes[f][rows[there]])


    def breaking(self, f: str, rows: np.ndarray, key: np.ndarray, keys: np.ndarray, value: np.ndarray) -> Iterator[tuple[int, str]]:
        """The ids of rows that have another value of ``f`` than most of their group, and that value."""
        expected = value[np.searchsorted(keys, key)]
        breaks = self.codes[f][rows] != expected
        return zip(self.ids[rows[breaks]].tolist(), self.texts[f].take(pa.array(expected[breaks])).to_pylist())


def bucket_counts(wanted: Wanted, list_percent: int) -> Callable[[pa.Table], pa.Table]:
    """Sums over the whole groups of a bucket, without a key, and its share of the groups whose values are all common.

    Where at most ``list_percent`` of the rows in whole groups break a dependency, they are listed too, each with its ``id``.
    """

    def count(table: pa.Table) -> pa.Table:
        bucket, out = _Bucket(table), []
        for determinant, f, rows, key, keys, total, agreeing, value in bucket.whole_groups(wanted):
            shared = total > 1
            in_groups, agree = int(total[shared].sum()), int(agreeing[shared].sum())
            listed = 100 * (in_groups - agree) <= list_percent * in_groups
            out.append((_name(determinant), None, f, in_groups, agree, None, None, listed))
            if listed and agree < in_groups:
                out += [(_name(determinant), None, f, None, None, text, i, None) for i, text in bucket.breaking(f, rows, key, keys, value)]
        for determinant, fields in wanted.items():
            if bucket.lead in fields:
                rows, key, examples = bucket.keys(determinant, determinant)
                if len(rows):
                    texts = [bucket.texts[d].take(pa.array(bucket.codes[d][examples])).to_pylist() for d in determinant]
                    _, total, agreeing, value = _majority(key, bucket.codes[bucket.lead][rows])
                    expected = bucket.texts[bucket.lead].take(pa.array(value)).to_pylist()
                    out += [(_name(determinant), list(k), bucket.lead, *r, None, None)
                            for k, *r in zip(zip(*texts), total.tolist(), agreeing.tolist(), expected)]
        return _table(out, GROUP_TYPES)

    return count


def bucket_breaking(wanted: Wanted) -> Callable[[pa.Table], pa.Table]:
    """The rows of a bucket's whole groups that have another value than most of their group."""

    def find(table: pa.Table) -> pa.Table:
        bucket, out = _Bucket(table), []
        for determinant, f, rows, key, keys, _, _, value in bucket.whole_groups(wanted):
            out += [(i, _name(determinant), f, text) for i, text in bucket.breaking(f, rows, key, keys, value)]
        return _table(out, BREAKING_TYPES)

    return find


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


# --- rows whose values are common ---------------------------------------------

def unfold(rows: DataFrame, wanted: Wanted, values: str = "") -> DataFrame:
    """Each row once for every wanted determinant whose values are all common, and field that it has.

    ``values`` comes before the names of the columns that hold the fields' values.
    """
    every = [F.struct(F.lit(_name(d)).alias("determinant"), F.when(_all_there(d), F.array(*[f"common_{f}" for f in d])).alias("key"))
             for d in wanted]
    others = [F.struct(F.lit(f).alias("field"), F.col(values + f).alias("value")) for f in FIELDS]
    pairs = [f"{_name(d)}>{f}" for d, fields in wanted.items() for f in fields]
    keep = [c for c in rows.columns if c in ("id", "n")]
    return rows.select("*", F.inline(F.array(*every))).where("key IS NOT NULL").select(
        *keep, "determinant", "key", F.inline(F.array(*others))).where(
        F.col("value").isNotNull() & F.concat("determinant", F.lit(">"), "field").isin(pairs))


def _all_there(fields: Sequence[str]) -> Column:
    out = F.col(f"common_{fields[0]}").isNotNull()
    for f in fields[1:]:
        out = out & F.col(f"common_{f}").isNotNull()
    return out


def common_counts(rows: DataFrame, wanted: Wanted) -> DataFrame:
    """Rows by determinant and value where all of them are common. Rows alike in all common values are counted first."""
    alike = rows.groupBy(*[f"common_{f}" for f in FIELDS]).agg(F.count("*").alias("n"))
    counts = unfold(alike, wanted, "common_").groupBy("determinant", "key", "field", "value").agg(F.sum("n").alias("rows"))
    return counts.select("determinant", "key", "field", "rows", F.col("rows").alias("agreeing"), F.col("value").alias("expected"))


def mark_common(rows: DataFrame, most: int) -> DataFrame:
    """Add ``common_<field>`` for each field: its value if more than ``most`` rows have it, else NULL."""
    values = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS]
    counts = rows.select(F.inline(F.array(*values))).where("value IS NOT NULL").groupBy("field", "value").count()
    common: dict[str, list[str]] = {f: [] for f in FIELDS}
    for r in counts.where(F.col("count") > most).collect():  # at most one for each ``most`` rows and field
        common[r["field"]].append(r["value"])
    return rows.select("*", *[F.when(F.col(f).isin(common[f]), F.col(f)).alias(f"common_{f}") if common[f]
                              else F.lit(None).cast("string").alias(f"common_{f}") for f in FIELDS])


# --- passenger_dependencies ----------------------------------------------------

def passenger_dependencies_from(passengers: DataFrame, folder: str, max_error_percent: int = 5, min_rows_percent: int = 1,
                                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Fields and pairs of fields that determine another one in almost all rows.

    ``num_rows`` counts the distinct rows that share their determinant's values with another one, and
    ``breaking_rows`` those that must go for the field to agree.  These rows are written to ``breaking_rows`` in
    ``folder``, with the value ``expected`` of each.

    Rows are shuffled once for each field, not for each pair of fields and field that it may determine: rows that
    share a pair of values also share the first of them.  Where so many rows share it that they don't fit one task,
    the second one gathers them, and where both are that common, counts do.
    """
    distinct = passengers.distinct()
    texts = [F.when(~is_missing(rule, F.col(rule.field)), F.col(rule.field).cast("string")).alias(rule.field)
             for rule in PASSENGER_RULES]
    stored = materialize(distinct.select(F.monotonically_increasing_id().alias("id"), F.struct(*distinct.columns).alias("row"), *texts))
    total = stored.count()
    buckets = 1 + total // rows_per_bucket
    rows = mark_common(stored.drop("row"), rows_per_bucket)

    every = {d: [f for f in FIELDS if f not in d] for size in (1, 2) for d in combinations(FIELDS, size)}
    # A dependency that holds breaks about as often in each bucket, so the rows that break it are mostly listed with the counts.
    counted = materialize(in_buckets(rows, buckets, bucket_counts(every, 2 * max_error_percent), GROUPS).unionByName(
        common_counts(rows, every), allowMissingColumns=True))
    groups = counted.where("key IS NOT NULL").groupBy("determinant", "key", "field").agg(
        F.sum("rows").alias("rows"), F.min(F.struct((-F.col("agreeing")).alias("order"), "expected")).alias("first")).where(
        "rows > 1").select("determinant", "key", "field", "rows", (-F.col("first.order")).alias("agreeing"), "first.expected")
    sums = counted.where("key IS NULL AND id IS NULL").unionByName(groups, allowMissingColumns=True).groupBy("determinant", "field").agg(
        F.sum("rows").alias("num_rows"), F.sum(F.col("rows") - F.col("agreeing")).alias("breaking_rows"),
        F.coalesce(F.min("listed"), F.lit(True)).alias("listed"))

    holding = {(tuple(r["determinant"].split(",")), r["field"]): r for r in sums.collect()  # one row for each dependency at most
               if r["num_rows"] and 100 * r["num_rows"] >= min_rows_percent * total
               and 100 * r["breaking_rows"] <= max_error_percent * r["num_rows"]}
    found = {(d, f): r for (d, f), r in holding.items() if len(d) == 1 or not any(((one,), f) in holding for one in d)}

    if found:
        wanted = {d: [f for other, f in found if other == d] for d, _ in found}
        # Their keys are pairs of common values, so they are few enough to send to all tasks.
        disagreeing = F.broadcast(groups.where("rows > agreeing").select("determinant", "key", "field", "expected"))
        breaking = unfold(rows, wanted).join(disagreeing, ["determinant", "key", "field"]).where("value <> expected").select(
            "id", "determinant", "field", "expected")
        listed = [f"{_name(d)}>{f}" for (d, f), r in found.items() if r["listed"]]
        is_listed = F.col("id").isNotNull() & F.concat("determinant", F.lit(">"), "field").isin(listed)
        breaking = breaking.unionByName(counted.where(is_listed).select("id", "determinant", "field", "expected"))
        unlisted = {d: left for d in wanted if (left := [f for f in wanted[d] if not found[d, f]["listed"]])}
        if unlisted:
            breaking = breaking.unionByName(in_buckets(rows, buckets, bucket_breaking(unlisted), BREAKING))
        write_table(breaking.join(stored.select("id", "row"), "id").select("determinant", "field", "expected", "row.*"),
                    posixpath.join(folder, "breaking_rows"))
    return passengers.sparkSession.createDataFrame(
        [(_name(d), f, r["num_rows"], r["breaking_rows"], r["breaking_rows"] / r["num_rows"]) for (d, f), r in found.items()],
        "determinant string, field string, num_rows bigint, breaking_rows bigint, error double")


def passenger_dependencies(spark: SparkSession, source: str) -> DataFrame:
    return passenger_dependencies_from(passengers_table(spark, source), run_folder(spark, "passenger_dependencies"))
