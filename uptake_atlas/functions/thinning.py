"""Visvalingam line simplification. Each point removal depends on the previous one, so ranking uses an Arrow UDF."""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

_UNITS_PER_DEGREE = 1_000_000


@F.arrow_udf(
    ArrayType(StructType().add("index", IntegerType()).add("area", DoubleType()))
)
def removal_order(lines: pa.Array) -> pa.Array:
    """Return the index and effective area of each line's interior points, least significant first.

    Areas are compared exactly on coordinates quantised to microdegrees, and ties go to the lowest index.
    The returned areas are non-decreasing, so any threshold selects a prefix of the removal order.
    """
    quantised_points = np.rint(
        lines.flatten().flatten().to_numpy() * _UNITS_PER_DEGREE
    ).reshape(-1, 2)
    end_offsets = np.cumsum(lines.value_lengths().to_numpy()).tolist()
    removals = [
        _rank_point_removals(quantised_points[start:end])
        for start, end in pairwise([0, *end_offsets])
    ]
    return pa.array(
        removals, pa.list_(pa.struct([("index", pa.int32()), ("area", pa.float64())]))
    )


def retained_indexes(line: Column, removed_indexes: Column) -> Column:
    """Return a line's point indexes in order, excluding ``removed_indexes``."""
    return F.array_except(F.sequence(F.lit(0), F.size(line) - 1), removed_indexes)


def drop_points(line: Column, removed_indexes: Column) -> Column:
    """Drop the points at ``removed_indexes`` from a line."""
    return F.transform(
        retained_indexes(line, removed_indexes), lambda index: line[index]
    )


def _rank_point_removals(line: np.ndarray) -> list[tuple[int, float]]:
    points = [(int(x), int(y)) for x, y in line.tolist()]
    prev_index = list(range(-1, len(points) - 1))
    next_index = list(range(1, len(points) + 1))

    def double_area(index: int) -> int:
        (ax, ay), (bx, by), (cx, cy) = (
            points[prev_index[index]],
            points[index],
            points[next_index[index]],
        )
        return abs((bx - ax) * (cy - ay) - (cx - ax) * (by - ay))

    remaining_areas = {index: double_area(index) for index in range(1, len(points) - 1)}
    heap = sorted((area, index) for index, area in remaining_areas.items())
    removals, max_area = [], 0
    while heap:
        area, index = heapq.heappop(heap)
        if remaining_areas.get(index) != area:
            continue
        del remaining_areas[index]
        max_area = max(max_area, area)
        removals.append((index, max_area / 2))
        left, right = prev_index[index], next_index[index]
        next_index[left], prev_index[right] = right, left
        for neighbour in {left, right} & remaining_areas.keys():
            remaining_areas[neighbour] = double_area(neighbour)
            heapq.heappush(heap, (remaining_areas[neighbour], neighbour))
    return removals
