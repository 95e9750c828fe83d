"""Integer parsing and truncating division."""

from pyspark.sql import Column, functions as F

# An integer field: an optional sign and ASCII digits only, nothing around it.
# \A and \z anchor at the very ends; '$' would also match before a final
# carriage return or line feed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_integer(field: Column, type_name: str) -> Column:
    """Parse ``field`` as an integer of ``type_name`` ('int' or 'bigint').

    Null unless the whole field is an optional sign followed by ASCII digits
    and the value fits the type.  Spark's own cast would accept padded text.
    """
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(type_name))


def tdiv(dividend: Column, divisor: Column) -> Column:
    """Integer division truncating toward zero (``-3 div 2 = -1``), as bigint."""
    return F.call_function("div", dividend, divisor)
