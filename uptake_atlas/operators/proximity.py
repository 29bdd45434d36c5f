"""Spatial joins by great-circle distance.

Both operators join ``origins`` to ``targets``, each with ``latitude`` and ``longitude`` columns. Results
contain the origin's columns, the target's other columns and ``distance_km``. Points are indexed in an
Earth-centred grid of cubes, where Euclidean distance is a lower bound on great-circle distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake_atlas.functions.sphere import distance_km, to_cartesian_km
from uptake_atlas.operators.frames import spread
from uptake_atlas.workspace import materialise

NEARBY_KM = 2.0

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ("latitude", "longitude")
# Rounding tolerance between the Euclidean bounds and the exact distance: one millimetre.
_TOLERANCE_KM = 1e-6
# The search for distant targets uses a hierarchical grid, from cubes wider than the Earth down to 16 metres.
_MAX_CUBE_SIDE_KM = 16_384
_CUBES_PER_SIDE = 4
_GRID_LEVELS = 11
# Brute-force threshold per origin: the number of cubes, or of targets in one cube, that is cheap to scan.
_MAX_LEAF_TARGETS = 64


def join_within_radius(
    origins: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Return every origin-target pair at most ``radius_km`` apart. Each origin probes eight cubes."""
    search_radius_km = radius_km + _TOLERANCE_KM
    probes = _prepare_origins(origins)
    for axis in _AXES:
        cube_range = f"sequence(floor({axis} / {2 * search_radius_km} - 0.5), floor({axis} / {2 * search_radius_km} + 0.5))"
        probes = probes.selectExpr("*", f"explode({cube_range}) AS cube_{axis}")
    probes = probes.withColumn("cube", F.xxhash64("cube_x", "cube_y", "cube_z"))
    indexed_targets = _prepare_targets(targets).withColumn(
        "cube", _target_cube_id(2 * search_radius_km)
    )
    # Avoid a broadcast join: the probe side is eight times Spark's estimate, and both sides grow with the map.
    pairs = probes.join(indexed_targets.hint("merge"), "cube").filter(
        _vector_norm("{axis} - target_{axis}") <= search_radius_km
    )
    return _with_distance(pairs, origins, targets).filter(
        F.col("distance_km") <= radius_km
    )


def join_nearest(
    origins: DataFrame, targets: DataFrame, nearby_km: float = NEARBY_KM
) -> DataFrame:
    """Join each distinct origin to its nearest target at any distance. Return no rows if there are no targets.

    Ties are broken by the sort order of the target's other columns. ``nearby_km`` affects only performance:
    most origins are matched by one join at that radius, and the rest by an exact coarse-to-fine grid
    search. Both inputs are read several times.
    """
    nearby_matches = materialise(
        _select_nearest_pairs(join_within_radius(origins, targets, nearby_km), origins)
    )
    unmatched_origins = materialise(
        origins.subtract(nearby_matches.select(*origins.columns))
    )
    if unmatched_origins.isEmpty() or targets.isEmpty():
        return nearby_matches
    return nearby_matches.unionByName(
        _select_nearest_pairs(
            _find_distant_candidates(unmatched_origins, targets), origins
        )
    )


def _find_distant_candidates(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate pairs that are guaranteed to include each origin's nearest targets.

    This is a branch-and-bound search. At each grid level, an origin keeps only the cubes that could hold a
    target as near as one already seen, so most targets in a distant cluster are never compared with it.
    """
    target_points = _prepare_targets(targets)
    cube_index = materialise(_build_cube_index(target_points))
    level_stats = (
        cube_index.groupBy("level")
        .agg(F.count("*").alias("cubes"), F.max("targets").alias("fullest"))
        .collect()
    )
    start_level = max(
        row.level for row in level_stats if row.cubes <= _MAX_LEAF_TARGETS
    )
    leaf_level = min(
        (
            row.level
            for row in level_stats
            if row.level >= start_level and row.fullest <= _MAX_LEAF_TARGETS
        ),
        default=_GRID_LEVELS - 1,
    )

    start_cubes = (
        cube_index.filter(F.col("level") == start_level)
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    candidates = _prune_cubes(
        _prepare_origins(spread(origins, *origins.columns)).select(
            "*", F.inline(start_cubes)
        ),
        origins,
    )
    for level in range(start_level + 1, leaf_level + 1):
        child_cubes = cube_index.filter(F.col("level") == level)
        candidates = _prune_cubes(
            candidates.withColumnRenamed("cube", "parent").join(child_cubes, "parent"),
            origins,
        )
    return _with_distance(
        candidates.join(
            target_points.withColumn("cube", _cube_id_at_level(F.lit(leaf_level))),
            "cube",
        ),
        origins,
        targets,
    )


def _build_cube_index(target_points: DataFrame) -> DataFrame:
    """Return the parent, target count, bounding box and one sample target of each non-empty cube at each level."""
    level = F.col("level")
    agg_templates = (
        "min({0}) AS min_{1}",
        "max({0}) AS max_{1}",
        "min_by({0}, draw) AS member_{1}",
    )
    agg_exprs = (
        F.expr(template.format(f"target_{axis}", axis))
        for template in agg_templates
        for axis in _AXES
    )
    return (
        target_points.selectExpr("*", "xxhash64(target_x, target_y, target_z) AS draw")
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_GRID_LEVELS - 1))))
        .groupBy(
            level,
            _cube_id_at_level(level - 1).alias("parent"),
            _cube_id_at_level(level).alias("cube"),
        )
        .agg(F.count("*").alias("targets"), *agg_exprs)
    )


def _prune_cubes(candidates: DataFrame, origins: DataFrame) -> DataFrame:
    """Keep the cubes whose bounding box is no further from the origin than its nearest sample target."""
    upper_bound = F.min(_vector_norm("{axis} - member_{axis}")).over(
        Window.partitionBy(*origins.columns)
    )
    box_distance = _vector_norm("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
    within_bound = candidates.withColumn("best_seen", upper_bound).filter(
        box_distance <= F.col("best_seen") + _TOLERANCE_KM
    )
    return within_bound.select(*origins.columns, *_AXES, "cube")


def _select_nearest_pairs(pairs: DataFrame, origins: DataFrame) -> DataFrame:
    target_columns = [
        name for name in pairs.columns if name not in (*origins.columns, "distance_km")
    ]
    nearest = pairs.groupBy(*origins.columns).agg(
        F.min(F.struct("distance_km", *target_columns)).alias("best")
    )
    return nearest.select(*origins.columns, "best.*").select(*pairs.columns)


def _with_distance(
    pairs: DataFrame, origins: DataFrame, targets: DataFrame
) -> DataFrame:
    target_columns = [
        name for name in targets.columns if name not in _COORDINATE_COLUMNS
    ]
    distance = distance_km(
        *map(F.col, (*_COORDINATE_COLUMNS, "target_latitude", "target_longitude"))
    )
    return pairs.select(
        *origins.columns, *target_columns, distance.alias("distance_km")
    )


def _prepare_origins(points: DataFrame) -> DataFrame:
    return points.withColumns(
        dict(zip(_AXES, to_cartesian_km(*map(F.col, _COORDINATE_COLUMNS))))
    )


def _prepare_targets(points: DataFrame) -> DataFrame:
    return _prepare_origins(points).withColumnsRenamed(
        {name: f"target_{name}" for name in (*_AXES, *_COORDINATE_COLUMNS)}
    )


def _cube_id_at_level(level: Column) -> Column:
    return _target_cube_id(_MAX_CUBE_SIDE_KM / F.pow(F.lit(_CUBES_PER_SIDE), level))


def _target_cube_id(side_km: Column | float) -> Column:
    return F.xxhash64(*(F.floor(F.col(f"target_{axis}") / side_km) for axis in _AXES))


def _vector_norm(component: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its component along an ``{axis}``."""
    return F.sqrt(
        F.expr(
            " + ".join(
                f"({component}) * ({component})".format(axis=axis) for axis in _AXES
            )
        )
    )
