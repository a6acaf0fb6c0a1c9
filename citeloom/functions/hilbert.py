"""The Hilbert curve, a locality-preserving space-filling curve over a square grid."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def hilbert_index_to_cell(index: Column, bits: int) -> Column:
    """Convert a Hilbert index to `x` and `y` coordinates on a grid with side length 2**bits."""

    @arrow_udf("x bigint, y bigint")
    def decode_indices(batch: pa.Array) -> pa.Array:
        indices = batch.to_numpy()
        x = y = np.zeros_like(indices)
        for level in range(bits):
            # At each level, the first and last of the four quadrants are reflected.
            side = 2**level
            quadrant = (indices >> 2 * level) & 3
            x, y = (
                np.choose(quadrant, [y, x, side + x, 2 * side - 1 - y]),
                np.choose(quadrant, [x, side + y, side + y, side - 1 - x]),
            )
        return pa.StructArray.from_arrays([x, y], ["x", "y"])

    return decode_indices(index)
