"""Column expressions for nearest-center search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DoubleType, IntegerType, LongType

from strayscan.kernels.batches import to_coordinate_array
from strayscan.kernels.nearest import CenterIndex, squared_distances_to_assigned
from strayscan.model import Centers


def nearest_center(centers: Centers, coord_cols: Sequence[Column]) -> Column:
    """Return the id of the center nearest to a finite, scaled point. Ties go to the lowest id.

    This is the only scoring step that runs outside the JVM. In SQL it would be an interpreted lambda
    or a method too large to compile, and both are slower than an indexed search on Arrow batches.
    """
    index = CenterIndex(centers.positions)
    ids = centers.ids

    @arrow_udf(IntegerType() if ids.dtype == np.int32 else LongType())
    def nearest_center_id(*axes: pa.Array) -> pa.Array:
        return pa.array(ids[index.nearest(to_coordinate_array(axes))])

    # The id is never null. Marking it non-nullable stops joins from rerunning the UDF as a null check.
    return coalesce(nearest_center_id(*coord_cols), lit(-1))


def nearest_center_distance(
    centers_by_model: Mapping[str, Centers],
    model_name: Column,
    coord_cols: Sequence[str],
) -> Column:
    """Return the scaled distance to the nearest center of each row's model, or null if it has none."""
    indexes = {
        name: CenterIndex(centers.positions)
        for name, centers in centers_by_model.items()
    }

    @arrow_udf(DoubleType())
    def distance_to_nearest(*columns: pa.Array) -> pa.Array:
        model_names = columns[0].dictionary_encode()
        points = to_coordinate_array(columns[1:])
        codes = model_names.indices.fill_null(-1).to_numpy()
        sq_dists = np.full(len(codes), np.nan)
        for code, name in enumerate(model_names.dictionary.to_pylist()):
            if name in indexes:
                index = indexes[name]
                model_points = points[:, codes == code]
                sq_dists[codes == code] = squared_distances_to_assigned(
                    model_points, index.centers, index.nearest(model_points)
                )
        return pa.array(np.sqrt(sq_dists), mask=np.isnan(sq_dists))

    return distance_to_nearest(model_name, *coord_cols)
