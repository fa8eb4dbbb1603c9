"""Helpers that avoid repeated evaluation and compilation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated once per row.

    The optimizer inlines a column's expression into every downstream filter that references it.
    It cannot inline the output of a generator.
    """
    return F.explode(F.array(expr))


def batch_constant(constant: Column) -> Column:
    """Wrap a constant that changes between micro-batches to avoid recompilation.

    Spark inlines literals into generated code, so each batch would recompile that code and run it
    without JIT warm-up. Arguments of higher-order functions are excluded from code generation.
    """
    return F.transform(F.array(constant), lambda value: value)[0]
