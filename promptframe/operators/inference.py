"""The one operator that calls a model: ``generate``.

``generate`` appends a reply column (and an error column) to a DataFrame.  The
prompt is an ordinary column expression, evaluated by Spark before the Python
step, so prompt building stays in generated JVM code.  The model call runs in
``mapInArrow``:

* one backend client per task, built from a picklable factory;
* each Arrow batch is cut into slices of ``batch_size`` rows for each of ``concurrency``
  threads; a thread takes the slice's next prompt as soon as its last one is answered, so a
  slow request holds up no other, and replies are put back by position, so out-of-order completion never moves a
  reply to another row;
* every request is retried ``retries`` times with backoff before the row
  counts as failed; then ``on_error='raise'`` fails the task (and Spark's own
  task retry applies) while ``on_error='record'`` keeps the row with a NULL
  reply and the error kind;
* a NULL prompt gives a NULL reply with no call; identical prompts are sent
  once per slice, and a bounded cache of a task's recent replies keeps
  repeats in later slices from being sent again.

``mapInArrow`` is used rather than a pandas UDF because Spark may evaluate a
UDF more than once per row when the plan filters or sorts on its result, and
because Arrow passes 64-bit integers through untouched.  Callers that reuse a
reply column should first write it out (``write_table``) or ``materialize`` it.
"""

from __future__ import annotations

import hashlib
import random
import time
from collections import OrderedDict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.operators.backends import GenerationConfig, ModelError, REPLY_SETTINGS

PROMPT_COL = "__prompt"
ON_ERROR = ("raise", "record")


@dataclass(frozen=True)
class CallPolicy:
    batch_size: int = 32
    concurrency: int = 8
    retries: int = 2
    backoff_seconds: float = 0.5
    on_error: str = "raise"
    require_text: bool = False


@dataclass
class Outcome:
    reply: str | None
    error: str | None
    attempts: int
    failures: list[str] = field(default_factory=list)


def call_with_retry(client, prompt: str, config: GenerationConfig, policy: CallPolicy) -> Outcome:
    """One prompt, retried on retryable failures; returns reply or error kind."""
    attempt = 0
    failures: list[str] = []
    while True:
        attempt += 1
        try:
            reply = client.complete(prompt, config)
            if reply is None or (policy.require_text and not str(reply).strip()):
                raise ModelError("empty reply", retryable=True)
            return Outcome(str(reply), None, attempt, failures)
        except Exception as exc:
            # Read the outcome from the exception's attributes rather than its
            # class: backends may raise ModelError from another copy of this
            # package (for instance one shipped to the worker by value).
            last_kind = str(getattr(exc, "kind", "error"))
            retryable = bool(getattr(exc, "retryable", True))
            message = f"{type(exc).__name__}: {exc}"
            failures.append(last_kind)
        if not retryable or attempt > policy.retries:
            if policy.on_error == "raise":
                raise RuntimeError(f"model call failed after {attempt} attempt(s): {message}")
            return Outcome(None, last_kind, attempt, failures)
        if policy.backoff_seconds > 0:
            time.sleep(policy.backoff_seconds * (2 ** (attempt - 1)) * (0.5 + random.random()))


class ReplyCache:
    """The most recent successful replies of a task, keyed by their prompts' digests (bounded LRU).

    Prompts may hold whole table samples, so they are not kept.
    """

    def __init__(self, size: int):
        self.size = size
        self.items: OrderedDict[bytes, Outcome] = OrderedDict()

    @staticmethod
    def key(prompt: str) -> bytes:
        return hashlib.sha256(prompt.encode("utf-8", "surrogatepass")).digest()

    def get(self, prompt: str) -> Outcome | None:
        key = self.key(prompt)
        out = self.items.get(key)
        if out is not None:
            self.items.move_to_end(key)
        return out

    def put(self, prompt: str, out: Outcome) -> None:
        if self.size <= 0 or out.reply is None:
            return
        key = self.key(prompt)
        self.items[key] = out
        self.items.move_to_end(key)
        while len(self.items) > self.size:
            self.items.popitem(last=False)


def complete_all(client, prompts: list, config: GenerationConfig, policy: CallPolicy,
                 pool: ThreadPoolExecutor | None, cache: ReplyCache | None = None) -> list[Outcome]:
    """Replies for ``prompts`` in input order, with all threads of ``pool`` busy until the last prompt is taken.

    Identical prompts are sent once; a prompt answered earlier in the task
    (still in ``cache``) is not sent again.
    """
    results: list[Outcome | None] = [None] * len(prompts)
    seen: dict[str, list[int]] = {}
    for i, p in enumerate(prompts):
        if p is None:
            results[i] = Outcome(None, None, 0)
        elif cache is not None and (hit := cache.get(p)) is not None:
            results[i] = Outcome(hit.reply, None, 0)
        else:
            seen.setdefault(p, []).append(i)
    calls = (pool.map if pool is not None and len(seen) > 1 else map)(
        lambda p: call_with_retry(client, p, config, policy), list(seen))
    for p, out in zip(seen, calls):
        if cache is not None:
            cache.put(p, out)
        for i in seen[p]:
            results[i] = out
    return results


def arrow_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Re-cut a task's Arrow batches into slices of at most ``size`` rows (zero-copy)."""
    for rb in batches:
        for offset in range(0, rb.num_rows, size):
            yield rb.slice(offset, size)


def call_tasks(table: DataFrame) -> int | None:
    """Tasks to spread a small stored table over, so that all cores wait for replies; None if it fills them already.

    ``table`` must be read without a shuffle, as counting its partitions would run one.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return cores if table.rdd.getNumPartitions() < cores else None


def generate(
    df: DataFrame,
    prompt: Column | str,
    backend,
    config: GenerationConfig = REPLY_SETTINGS,
    output: str = "response",
    error: str | None = "error",
    attempts: str | None = None,
    failures: str | None = None,
    batch_size: int = 32,
    concurrency: int = 8,
    retries: int = 2,
    backoff_seconds: float = 0.5,
    on_error: str = "raise",
    num_partitions: int | None = None,
    require_text: bool = False,
    cache_size: int = 4096,
) -> DataFrame:
    """Append the model's reply to ``prompt`` for every row of ``df``.

    Returns all input columns, then ``output`` (string), then ``error``
    (string, NULL on success or when no call was made) and optionally
    ``attempts`` (int, requests made for the row) and ``failures`` (array of
    strings, the error kind of each failed request in order).  ``require_text`` treats a
    blank reply as a failed request.  ``num_partitions`` spreads the rows over
    that many tasks, which bounds the load on the endpoint at running tasks
    times ``concurrency``; ``None`` keeps the input's partitioning.  Calls are
    bound by latency, so a small table in one file needs a number here (see ``call_tasks``).  The last ``cache_size``
    successful replies of a task are reused for identical prompts; a reused
    reply reports 0 attempts.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if batch_size < 1 or concurrency < 1 or retries < 0:
        raise ValueError("batch_size and concurrency must be positive, retries non-negative")
    # A text column that is there already is not sent a second time.
    ready = isinstance(prompt, str) and prompt in df.columns and isinstance(df.schema[prompt].dataType, T.StringType)
    prompt_name = prompt if ready else PROMPT_COL
    prompt_col = F.col(prompt) if isinstance(prompt, str) else prompt
    staged = df if ready else df.withColumn(PROMPT_COL, prompt_col.cast("string"))
    if num_partitions:
        staged = staged.repartition(num_partitions)
    fields = [f for f in df.schema.fields]
    out_fields = fields + [T.StructField(output, T.StringType(), True)]
    if error:
        out_fields.append(T.StructField(error, T.StringType(), True))
    if attempts:
        out_fields.append(T.StructField(attempts, T.IntegerType(), True))
    if failures:
        out_fields.append(T.StructField(failures, T.ArrayType(T.StringType()), True))
    out_schema = T.StructType(out_fields)
    policy = CallPolicy(batch_size, concurrency, retries, backoff_seconds, on_error, require_text)
    keep = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = backend()
        cache = ReplyCache(cache_size)
        pool = ThreadPoolExecutor(max_workers=policy.concurrency) if policy.concurrency > 1 else None
        try:
            for rb in arrow_slices(batches, max(policy.batch_size * policy.concurrency, policy.batch_size)):
                prompts = rb.column(rb.schema.get_field_index(prompt_name)).to_pylist()
                outcomes = complete_all(client, prompts, config, policy, pool, cache)
                arrays = [rb.column(rb.schema.get_field_index(name)) for name in keep]
                names = list(keep)
                arrays.append(pa.array([o.reply for o in outcomes], type=pa.string()))
                names.append(output)
                if error:
                    arrays.append(pa.array([o.error for o in outcomes], type=pa.string()))
                    names.append(error)
                if attempts:
                    arrays.append(pa.array([o.attempts for o in outcomes], type=pa.int32()))
                    names.append(attempts)
                if failures:
                    arrays.append(pa.array([o.failures for o in outcomes], type=pa.list_(pa.string())))
                    names.append(failures)
                yield pa.RecordBatch.from_arrays(arrays, names=names)
        finally:
            if pool is not None:
                pool.shutdown(wait=True, cancel_futures=True)

    return staged.mapInArrow(run, out_schema)
