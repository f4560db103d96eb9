"""Multi-value predicates that can be pushed down to the file scan and the metastore."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid a stack overflow with thousands of them."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_in_values(field: StructField, values: Collection[str | None]) -> Column:
    """Build an IN predicate from strings cast to the field's type. A ``None`` value matches nulls."""
    column = F.col(field.name)
    literals = [
        F.lit(value).cast(field.dataType) for value in values if value is not None
    ]
    predicate = column.isin(literals) if literals else F.lit(False)
    return predicate | column.isNull() if None in values else predicate
