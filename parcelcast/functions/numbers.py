"""Numeric helpers that safely handle nulls, NaN, infinity and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log1p, try_divide, when


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Return null for null input."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def divide_or_zero(numerator: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(numerator, divisor), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def to_sql_double_literal(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
