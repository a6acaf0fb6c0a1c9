"""Feature vectors for Spark ML."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType

_SPARSE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values.

    Spark has no built-in function for this, so a JSON round trip is used to avoid a Python UDF.
    """
    fields = {
        "type": lit(_SPARSE),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
