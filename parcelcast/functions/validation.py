"""Request validation against the ranges and choices allowed by the request form."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif, when

from parcelcast.schema import ATTRIBUTES, CODED_CATEGORIES, FORM_CHOICES, FORM_RANGES


def is_within_form_limits(attribute: str) -> Column:
    """Check that the form allows the attribute's value. Return null for null input."""
    if attribute in FORM_CHOICES:
        return col(attribute).isin(*FORM_CHOICES[attribute])
    return col(attribute).between(*FORM_RANGES[attribute])


def invalid_form_fields() -> Column:
    """Return the comma-separated names of null or invalid attributes, or an empty string if all are valid."""
    return concat_ws(
        ",",
        *(
            when(is_within_form_limits(name), None).otherwise(name)
            for name in ATTRIBUTES
        ),
    )


def rejection_reasons() -> Column:
    """Return the comma-separated reasons a request cannot be scored, or null if there are none.

    Requires the category code columns. Each reason is either ``invalid:NAME`` for a value the form does not
    allow, or ``unknown:NAME`` for an allowed category value that has no code.
    """

    def build_reason(name: str) -> Column:
        unknown_reason = (
            when(isnull(f"{name}_code"), f"unknown:{name}")
            if name in CODED_CATEGORIES
            else None
        )
        return when(is_within_form_limits(name), unknown_reason).otherwise(
            f"invalid:{name}"
        )

    return nullif(concat_ws(",", *map(build_reason, ATTRIBUTES)), lit(""))
