"""Thinning a whole layer of shapes so that neighbours still meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import point_count, consecutive_pairs
from uptake_atlas.functions.thinning import retained_indexes, removal_order, drop_points
from uptake_atlas.operators.containment import join_containing_shapes
from uptake_atlas.operators.frames import with_column_no_pushdown
from uptake_atlas.operators.outlines import explode_rings
from uptake_atlas.workspace import materialise

_RING_KEY = ["feature_id", "polygon_no", "ring_no"]
_POINT_KEY = ["layer", "x", "y"]
_SHORTCUT_KEY = ["arc_id", "start", "end"]
# Significance is ranked in this many steps per doubling of area, each split at random to part ties.
_STEPS_PER_DOUBLING = 16
_TIE_BREAK_BUCKETS = 32


def thin_shared_borders(shapes: DataFrame) -> DataFrame:
    """``(feature_id, polygons)`` with each layer thinned to about its ``share`` of points, neighbours still meeting.

    ``shapes`` have a unique ``feature_id``, ``layer``, ``share`` and ``polygons``, and are read twice.
    Rings are cut into arcs where borders meet or part. Each distinct arc is thinned once for all who
    use it, least significant points of the whole layer first. A short cut is undone if it would sweep
    over another point of the layer, so borders that did not cross still do not.
    """
    uses = materialise(_split_into_arcs(materialise(_open_rings(shapes))))
    arcs = materialise(_rank_arc_points(uses))
    proposed = materialise(_with_removed_points(arcs, shapes))
    removed = F.array_except("removed", F.coalesce("restored", F.array()))
    checked = proposed.join(_find_points_to_restore(proposed), "arc_id", "left")
    thinned = checked.select(
        "arc_id", drop_points(F.col("points"), removed).alias("points")
    )
    return _assemble_polygons(uses.drop("points").join(thinned, "arc_id"))


def _open_rings(shapes: DataFrame) -> DataFrame:
    """One row per ring, without its closing point or points repeated in succession."""
    ring = F.col("ring")
    distinct = F.filter(ring, lambda point, index: point != F.get(ring, index + 1))
    opened = F.when(F.size(distinct) >= 3, distinct).otherwise(
        F.slice(ring, 1, F.size(ring) - 1)
    )
    # Adding zero turns -0.0 into 0.0, so that equal points also hash alike.
    normalised = F.transform(
        opened, lambda point: F.array(point[0] + 0.0, point[1] + 0.0)
    )
    return explode_rings(shapes.select("layer", "feature_id", "polygons")).withColumn(
        "ring", normalised
    )


def _find_junction_positions(rings: DataFrame) -> DataFrame:
    """For each ring that has any, the positions of points that rings pass through between differing neighbours."""
    ring, size = F.col("ring"), F.size("ring")
    corners = F.arrays_zip(
        F.sequence(F.lit(0), size - 1).alias("position"),
        F.concat(F.slice(ring, -1, 1), F.slice(ring, 1, size - 1)).alias("before"),
        ring.alias("point"),
        F.concat(F.slice(ring, 2, size - 1), F.slice(ring, 1, 1)).alias("after"),
    )
    visits = rings.select("layer", *_RING_KEY, F.inline(corners)).selectExpr(
        "*", "point[0] AS x", "point[1] AS y"
    )
    route = F.xxhash64("before").bitwiseXOR(F.xxhash64("after"))
    junctions = (
        visits.groupBy(*_POINT_KEY)
        .agg((F.min(route) != F.max(route)).alias("forks"))
        .filter("forks")
    )
    at_junctions = visits.join(junctions, _POINT_KEY, "left_semi")
    return at_junctions.groupBy(*_RING_KEY).agg(
        F.sort_array(F.collect_list("position")).alias("junctions")
    )


def _split_into_arcs(rings: DataFrame) -> DataFrame:
    """One row per arc of each ring. ``points`` run in the direction that is the same for every user of the arc."""
    ring, cuts = F.col("ring"), F.col("cuts")
    # A ring without junctions is cut at its lowest point, which an island and the hole around it agree on.
    lowest = F.array((F.array_position(ring, F.array_min(ring)) - 1).cast("int"))
    with_junctions = rings.join(_find_junction_positions(rings), _RING_KEY, "left")
    cut = with_column_no_pushdown(
        with_junctions, "cuts", F.coalesce("junctions", lowest)
    )

    def arc(start: Column, number: Column) -> Column:
        to_next_cut = F.slice(ring, start + 1, F.get(cuts, number + 1) - start + 1)
        around_the_end = F.concat(
            F.slice(ring, start + 1, F.size(ring)), F.slice(ring, 1, cuts[0] + 1)
        )
        return F.coalesce(to_next_cut, around_the_end)

    numbered = F.posexplode(F.transform(cuts, arc)).alias("arc_no", "arc")
    return (
        cut.select("layer", *_RING_KEY, F.size(cuts).alias("ring_arcs"), numbered)
        .withColumn("points", F.least("arc", F.reverse("arc")))
        .withColumn("backwards", F.col("points") != F.col("arc"))
        .withColumn("arc_id", F.unhex(F.md5(F.to_json(F.struct("layer", "points")))))
        .drop("arc")
    )


def _rank_arc_points(uses: DataFrame) -> DataFrame:
    """One row per distinct arc, with its ``removable`` points as structs of ``index`` and rising ``rank``."""
    # A ring needs three corners, and two arcs between the same junctions must not fall on one line.
    same_ends = Window.partitionBy(
        F.xxhash64("layer", F.col("points")[0], F.element_at("points", -1))
    )
    must_keep = F.greatest(
        3 - F.col("ring_arcs"), (F.count("*").over(same_ends) > 1).cast("int")
    )
    removable = F.slice(
        "order", 1, F.greatest(F.size("order") - F.col("must_keep"), F.lit(0))
    )

    def ranked(removal: Column) -> Column:
        step = F.floor(F.log2(1 + removal.area) * _STEPS_PER_DOUBLING)
        return F.struct(
            removal["index"].alias("index"),
            (step * _TIE_BREAK_BUCKETS + F.col("split")).alias("rank"),
        )

    return (
        uses.groupBy("arc_id", "layer", "points")
        .agg(F.count("*").alias("uses"), F.min("ring_arcs").alias("ring_arcs"))
        .withColumn("must_keep", must_keep)
        .withColumns(
            {
                "order": removal_order("points"),
                "split": F.pmod(F.xxhash64("arc_id"), F.lit(_TIE_BREAK_BUCKETS)),
            }
        )
        .select(
            "arc_id",
            "layer",
            "points",
            "uses",
            F.transform(removable, ranked).alias("removable"),
        )
    )


def _with_removed_points(arcs: DataFrame, shapes: DataFrame) -> DataFrame:
    """The arcs with the indexes ``removed`` by the rank limit that brings their layer nearest to its target."""
    closing_points = F.size(F.flatten("polygons"))
    target = F.sum(point_count("polygons") * F.col("share") - closing_points).alias(
        "target"
    )
    present = F.sum(F.col("uses") * (F.size("points") - 1)).alias("present")
    layers = (
        shapes.groupBy("layer")
        .agg(target)
        .join(arcs.groupBy("layer").agg(present), "layer")
    )

    halfway_through_rank = (
        F.sum("points").over(Window.partitionBy("layer").orderBy("rank"))
        - F.col("points") / 2
    )
    limits = (
        arcs.select("layer", "uses", F.inline("removable"))
        .groupBy("layer", "rank")
        .agg(F.sum("uses").alias("points"))
        .withColumn("gone", halfway_through_rank)
        .join(layers, "layer")
        .filter("present - gone >= target")
        .groupBy("layer")
        .agg(F.max("rank").alias("last_rank"))
    )
    removed = F.filter("removable", lambda point: point["rank"] <= F.col("last_rank"))[
        "index"
    ]
    # Once written, the few limits are seen to be small, so the arcs are not shuffled by layer.
    limited = arcs.join(materialise(limits), "layer", "left")
    return limited.select("arc_id", "layer", "points", removed.alias("removed"))


def _find_points_to_restore(arcs: DataFrame) -> DataFrame:
    """``(arc_id, restored)``: the indexes under short cuts that would pass another point of their layer."""
    points = F.col("points")
    start = F.col("start")
    end = F.col("end")

    def with_outline(step: Column) -> Column:
        skipped = F.slice(points, step.start + 1, step.end - step.start + 1)
        return step.withField("outline", F.array_append(skipped, points[step.start]))

    steps = consecutive_pairs(retained_indexes(points, F.col("removed")))
    short_cuts = F.transform(
        F.filter(steps, lambda step: step.end - step.start > 1), with_outline
    )
    swept = arcs.select("arc_id", "layer", F.inline(short_cuts))
    corners = arcs.select("layer", F.explode(points).alias("point")).selectExpr(
        "layer AS point_layer", "point[0] AS longitude", "point[1] AS latitude"
    )
    swept_shapes = swept.select(
        *_SHORTCUT_KEY, "layer", F.array(F.array("outline")).alias("polygons")
    )
    return (
        join_containing_shapes(corners.distinct(), swept_shapes)
        .filter("layer = point_layer")
        .join(swept, _SHORTCUT_KEY)
        .filter(~F.array_contains("outline", F.array("longitude", "latitude")))
        .select(*_SHORTCUT_KEY)
        .distinct()
        .groupBy("arc_id")
        .agg(F.flatten(F.collect_list(F.sequence(start, end))).alias("restored"))
    )


def _assemble_polygons(uses: DataFrame) -> DataFrame:
    """Put each feature's rings and polygons back together from their arcs; none is larger than it came in."""

    def in_order(number: str, part: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(number, part.alias("part")))).part

    forwards = F.when(F.col("backwards"), F.reverse("points")).otherwise(
        F.col("points")
    )
    opened = F.flatten(in_order("arc_no", F.slice(forwards, 1, F.size("points") - 1)))
    rings = uses.repartition("feature_id").groupBy(*_RING_KEY).agg(opened.alias("ring"))
    closed = F.array_append("ring", F.col("ring")[0])
    polygons = rings.groupBy("feature_id", "polygon_no").agg(
        in_order("ring_no", closed).alias("rings")
    )
    return polygons.groupBy("feature_id").agg(
        in_order("polygon_no", F.col("rings")).alias("polygons")
    )
