"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas and conditional branches.
    """
    return transform(array(value), lambda bound: body(bound))[0]
