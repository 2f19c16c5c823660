"""Small helpers for composing column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    Spark's subexpression elimination does not apply to lambda functions, so a column used inside
    `filter` or `transform` would otherwise be recomputed for every array element.
    """
    return F.transform(F.array(value), func)[0]


def collection_literal(
    value: list | tuple | dict, data_type: str = "array<string>"
) -> Column:
    """Build an array or map literal, sending it to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(100.0 * part, total)
