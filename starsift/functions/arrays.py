"""Helpers for building expressions over array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable
from string import Template

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)

from starsift.functions import ColumnOrName


def let(**bindings: Column | str) -> Column:
    """Build a let expression that evaluates each binding once per row and returns the last one.

    A binding is a Column or a SQL string in which ``$name`` references an earlier binding. Without
    this, an expression used inside a lambda is re-evaluated for every array element, making the
    cost quadratic in review length. SQL expressions can only bind a value as a lambda argument,
    so each binding becomes the initial value of an ``aggregate`` over an empty array.
    """
    columns = {
        name: expr for name, expr in bindings.items() if isinstance(expr, Column)
    }
    *preceding, (_, body) = [
        (name, expr) for name, expr in bindings.items() if name not in columns
    ]
    noop_merge = "(value, element) -> value"
    for name, expr in reversed(preceding):
        body = f"aggregate(array(), {expr}, {noop_merge}, _{name} -> {body})"
    body = Template(body).substitute(
        {
            name: f"_columns.{name}" if name in columns else f"_{name}"
            for name in bindings
        }
    )
    initial_value = struct(*[column.alias(name) for name, column in columns.items()])
    finish = F.expr(f"_columns -> {body}")
    return call_function(
        "aggregate", array(), initial_value, F.expr(noop_merge), finish
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size in one call; Catalyst constant-folds it at plan time."""
    return from_json(lit(json.dumps(value)), data_type)


def first_matching_case(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*[when(condition, name) for name, condition in cases])


def tally(values: ColumnOrName) -> Column:
    """Count each distinct non-null array element, returning sorted ``(value, count)`` structs."""
    return let(
        items=sort_array(array_compact(values)),
        ends="array_compact(transform($items, (x, i) -> if(x = get($items, i + 1), NULL, i)))",
        runs="""transform($ends, (i, run) -> named_struct(
            'value', $items[i], 'count', i - if(run = 0, -1, $ends[run - 1])
        ))""",
    )


def bucket_lookup(maps: str, num_buckets: int, key: str) -> str:
    """Build SQL that looks up ``key`` in an array of hash-bucketed ``maps`` (null if missing).

    Spark map lookups are linear scans, so the dictionary is split into many small maps, with each
    key stored in the map at index ``pmod(hash(key), num_buckets)``.
    """
    return f"{maps}[pmod(hash({key}), {num_buckets})][{key}]"
