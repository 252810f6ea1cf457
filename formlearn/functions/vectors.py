"""Expressions over numeric arrays: shape checks, one-hot encoding and class score decoding."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    concat,
    exp,
    expr,
    from_json,
    get,
    lit,
    transform,
    zip_with,
)

from formlearn.functions.answers import quoted


def is_finite_vector(vector_col: str, size: int) -> Column:
    """Check that the array is non-null, has `size` elements and contains no null, NaN or infinity.

    Avoids lambdas, which would exclude the filter from whole-stage code generation.
    """
    name = quoted(vector_col)
    # Searching for NaN returns null rather than false when the array contains a null.
    return expr(
        f"""coalesce(size({name}) = {size} AND NOT array_contains({name}, double('NaN'))
                     AND array_min({name}) > double('-inf') AND array_max({name}) < double('inf'),
                     false)"""
    )


def constant_array(values: Sequence) -> Column:
    """Build an array literal. Strings are sent as one JSON value to keep large arrays fast."""
    if values and all(isinstance(value, str) for value in values):
        return from_json(lit(json.dumps(list(values))), "array<string>")
    return lit(list(values))


def softmax(scores: Column) -> Column:
    """Convert scores to probabilities proportional to their exponentials."""
    exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
    total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
    return zip_with(exp_scores, array_repeat(total, F.size(scores)), lambda x, t: x / t)


def top_class(scores: Column | str, classes: Sequence) -> Column:
    """Return the highest-scoring class (the first on ties), or null if the scores are null."""
    argmax = array_position(scores, array_max(scores)).cast("int") - 1
    return get(constant_array(classes), argmax)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a zero-based `index` as an array of `size` doubles."""
    zero = lit(0.0)
    return concat(
        array_repeat(zero, index), lit([1.0]), array_repeat(zero, size - 1 - index)
    )
