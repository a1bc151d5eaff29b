"""Helpers for building column expressions."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark import SparkContext
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    ``body`` may refer to its argument many times; without the binding each
    reference would copy (and evaluate) the whole ``value`` expression.
    """
    return F.transform(F.array(value), body)[0]


def with_facts(df: DataFrame, keep: list[str], facts: Column) -> DataFrame:
    """Select ``keep`` plus the fields of the struct ``facts`` as columns.

    The fields are produced by a generator (``inline`` of a one-element
    array), which the optimizer treats as a barrier: a later filter on a fact
    is evaluated on the generated rows instead of being pushed below them,
    where it would repeat the (expensive) expression that computes the fact.
    """
    return df.select(*keep, F.inline(F.array(facts)))


def present(value: Column) -> Column:
    """Generator for ``select``: one row holding ``value`` when it is not null,
    no row otherwise.  The value is computed once, unlike a ``select`` followed
    by ``where(value IS NOT NULL)``, which the optimizer rewrites to compute it
    twice."""
    return F.explode(F.filter(F.array(value), lambda v: v.isNotNull()))


def col(c: Column | str) -> Column:
    """A column given as a Column or by name."""
    return F.col(c) if isinstance(c, str) else c


_PLAIN = (str, int, float, bool, type(None))


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Reuse the expression ``build`` returns when every argument is plain.

    Builders of large expressions (text, elements, links of an HTML column)
    cost many JVM calls each time they run.  When their inputs are named by
    strings (column names, separators), the result does not depend on the
    DataFrame it is used in, so it is built once per Spark context and shared
    by every plan.  Calls with Column arguments are built afresh.
    """
    cache: dict = {}

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        values = list(args) + list(kwargs.values())
        if not all(isinstance(v, _PLAIN) for v in values):
            return build(*args, **kwargs)
        key = (SparkContext._active_spark_context.applicationId, args, tuple(sorted(kwargs.items())))
        if key not in cache:
            cache[key] = build(*args, **kwargs)
        return cache[key]

    return wrapper
