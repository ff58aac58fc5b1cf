"""promptframe: text-generation models applied to Spark tables.

The library is a set of plain functions over ``pyspark.sql.DataFrame`` and
``Column``:

* ``sources``   reading and writing tables, quoted CSV staging, dataset loaders;
* ``functions`` column expressions: prompts, text cleaning, made-up names;
* ``operators`` reusable DataFrame operators: top-k, the batched model call,
  rule-based quality checks, versioned merges, SQL draft checks;
* ``plans``     the named reports and jobs built from those operators;
* ``streaming`` Structured Streaming versions of the jobs.

Prompts are built as native column expressions so they stay inside whole-stage
code generation; only the model call itself runs in Python, through
``operators.inference.generate``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions and classes to Python workers by value.

    Model calls run Python code on executors; pickling the
    package by value means workers need not have it installed or on their
    path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
