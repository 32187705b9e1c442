"""Column expressions on embeddings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, forall, lit

from cityhum.functions.numbers import finite_or_null


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-empty and non-zero, with no null or non-finite components."""
    is_valid = forall(vector, lambda x: finite_or_null(x).isNotNull()) & exists(
        vector, lambda x: x != 0
    )
    return coalesce(is_valid, lit(False))
