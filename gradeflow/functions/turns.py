"""Find each array element's nearest earlier-arriving neighbours (all nearest smaller values)."""

import sys
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_earlier(arrival_order: Column) -> Column:
    """Return the indices of the nearest earlier arrivals ``before`` and ``after`` each element.

    An index is null if there is no such element. Nulls sort first, and ties go to the leftmost.
    """

    @arrow_udf("array<struct<before: int, after: int>>")
    def find_neighbour_indices(arrays: pa.Array) -> pa.Array:
        values = [
            float("-inf") if rank is None else rank
            for rank in arrays.flatten().to_pylist()
        ]
        offsets = (arrays.offsets.to_numpy() - arrays.offsets[0].as_py()).tolist()
        before = [None] * len(values)
        after = [None] * len(values)
        for start, end in pairwise(offsets):
            stack = []
            for index in range(start, end):
                while stack and values[stack[-1]] > values[index]:
                    after[stack.pop()] = index - start
                before[index] = stack[-1] - start if stack else None
                stack.append(index)
        sides = [pa.array(side, pa.int32()) for side in (before, after)]
        neighbours = pa.StructArray.from_arrays(sides, ["before", "after"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), neighbours)

    return find_neighbour_indices(arrival_order)
