"""Cluster similar documents from blocking keys without materialising every candidate pair.

Documents with identical content are deduplicated into one *node*. Nodes that share a key must be compared, but near
duplicates share most of their keys, so comparing per key would repeat the work many times. Instead, each node is a
*resident* of one *block* (the ``home`` column), derived from its most frequent key. It is also replicated as a
*visitor* to the higher-ranked blocks whose residents it shares a key with. Every candidate pair is then compared in
exactly one block. Large blocks are split into *sub-blocks* (the ``part`` column), and each pair of sub-blocks forms a
*tile*. A task only holds one tile at a time.

The number of tiles is quadratic in the block size, so a linear pass first searches each large block for a *core* of
members that need not be compared with each other. A large group of near duplicates then costs little more than its
outliers. Visitors are not compared with each other either, and the remaining tiles can be processed in sequential
*waves*, each of which releases its disk space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptake_atlas.llm.arrays import find_run_starts
from uptake_atlas.llm.corpus import Columns, select_keyed_texts
from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.operators.graphs import connected_components
from uptake_atlas.operators.joins import bloom_prefilter, skew_join
from uptake_atlas.workspace import materialise

PART_ROWS = 128

_NUM_PROBES = 5
_OUTPUT_ROWS = 4096
_CORE_FIELDS = {"home": "long", "node": "long", "resident": "boolean", "copies": "long"}

Tile = dict[str, np.ndarray]


@dataclass(frozen=True)
class PartLimit:
    """Limits for a sub-block: about ``rows`` nodes, or fewer if their total size reaches ``size``.

    If ``wave`` is set, tiles are loaded and compared in waves of about that total size.
    """

    size: int
    rows: int = PART_ROWS
    wave: int | None = None

    def parts(self, condition: Column | None = None) -> Column:
        """Return an aggregate for the number of sub-blocks needed, optionally only for rows matching ``condition``."""
        load = F.least(
            F.greatest("size", F.lit(self.size // self.rows)), F.lit(self.size)
        )
        return F.ceil(
            F.sum(load if condition is None else F.when(condition, load).otherwise(0))
            / self.size
        )


def deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with a ``node`` id, ``copies`` count, minimum ``row_key`` and the other columns."""
    content_aggs = [
        F.first(name).alias(name)
        for name in sketches.columns
        if name not in ("digest", "row_key")
    ]
    nodes = sketches.groupBy("digest").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("copies"), *content_aggs
    )
    return materialise(nodes.withColumn("node", F.monotonically_increasing_id()))


def assign_blocks(
    entries: DataFrame, min_match_size: Callable[[Column], Column]
) -> DataFrame:
    """Assign distinct ``(key, node, size)`` entries to blocks, returning ``(home, node, size, resident)``.

    ``min_match_size`` maps a size to the smallest size that can match it.
    """
    key_counts = materialise(
        entries.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    shared_entries = materialise(
        bloom_prefilter(entries, key_counts, "key").join(key_counts, "key")
    )
    block_rank = F.struct(
        "crowd", F.xxhash64("key", F.ceil(F.log2("size"))).alias("address")
    )
    primary_blocks = materialise(
        shared_entries.groupBy("node", "size").agg(F.max(block_rank).alias("home"))
    )

    assigned_entries = shared_entries.select("key", "node").join(primary_blocks, "node")
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    blocks_by_key = assigned_entries.groupBy("key", F.col("home").alias("host")).agg(
        *size_bounds
    )
    size = F.col("size")
    passes_size_filter = (size >= min_match_size(F.col("smallest"))) & (
        F.col("largest") >= min_match_size(size)
    )
    secondary_blocks = skew_join(assigned_entries, blocks_by_key, "key").where(
        (F.col("host") > F.col("home")) & passes_size_filter
    )
    visitors = secondary_blocks.selectExpr(
        "node", "size", "host AS home", "false AS resident"
    ).distinct()
    block_members = primary_blocks.withColumn("resident", F.lit(True)).unionByName(
        visitors
    )
    return materialise(block_members.withColumn("home", F.xxhash64("home")))


def find_block_cores(
    block_members: DataFrame,
    limit: PartLimit,
    fetch: Callable[[DataFrame], DataFrame],
    in_core: Callable[[Tile], np.ndarray],
) -> DataFrame:
    """Return ``(home, node, resident, copies)`` for the members of large blocks that satisfy ``in_core``.

    Every sub-block of a block is evaluated against the same sample of residents, numbered from 1 in ``probe``.
    ``fetch`` adds the columns needed for the evaluation.
    """
    min_resident = F.expr("min(if(resident, node, NULL))").alias("founder")
    tile_id = F.xxhash64("home", "part")
    large_blocks = (
        block_members.groupBy("home")
        .agg(limit.parts().alias("parts"), min_resident)
        .where("parts > 2")
    )
    partitioned = skew_join(block_members, large_blocks, "home").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )
    # Sample the probes from one sub-block known to contain a resident, so no window partition holds a whole block.
    sample_rank = F.row_number().over(
        Window.partitionBy(tile_id).orderBy(F.xxhash64("node", "home"))
    )
    probe_candidates = partitioned.where(
        "resident AND part = pmod(xxhash64(founder), parts)"
    )
    probes = probe_candidates.withColumn("probe", sample_rank).where(
        F.col("probe") <= _NUM_PROBES
    )
    replicated_probes = probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    members = materialise(
        partitioned.withColumn("probe", F.lit(0))
        .unionByName(replicated_probes)
        .withColumn("tile", tile_id)
    )
    if members.isEmpty():
        return members.withColumn("copies", F.lit(0)).select(*_CORE_FIELDS).limit(0)

    def select_core_rows(tile: Tile) -> Columns:
        mask = in_core(tile) & (tile["probe"] == 0)
        return {name: tile[name][mask] for name in _CORE_FIELDS}

    return map_tiles_in_waves(
        members,
        limit,
        fetch,
        select_core_rows,
        ", ".join(map(" ".join, _CORE_FIELDS.items())),
    )


def connected_to_probe(compare: Callable[[Tile], Columns], tile: Tile) -> np.ndarray:
    """Return a mask of the rows that ``compare``, run over all pairs, connects to the first probe.

    Use this as the core predicate when only cluster membership matters.
    """
    leaders = np.arange(len(tile["node"]))
    links = compare(
        {
            **tile,
            "node": leaders,
            "resident": np.ones(len(leaders), bool),
            "side": np.zeros_like(leaders),
        }
    )
    leaders[links["node"]] = links["leader"]
    return leaders == leaders[tile["probe"] == 1]


def build_core_links(cores: DataFrame) -> DataFrame:
    """Return ``(node, leader, links)`` per core member; ``links`` counts its matching rows if all core pairs match."""
    row_counts = F.sum("copies").alias("guests"), F.expr(
        "sum(if(resident, copies, 0))"
    ).alias("residents")
    totals = skew_join(
        cores,
        cores.groupBy("home").agg(F.min("node").alias("leader"), *row_counts),
        "home",
    )
    return totals.selectExpr(
        "node", "leader", "if(resident, guests - copies, residents) AS links"
    )


def assign_sub_blocks(
    block_members: DataFrame, cores: DataFrame, limit: PartLimit
) -> DataFrame:
    """Assign each member with comparisons left a sub-block (``part``) and the sub-blocks to compare with (``others``).

    Non-core (rim) sub-blocks are compared with all sub-blocks. Core members need not be compared with each other, and
    neither do visitors, which get their own sub-blocks if the non-core members do not fit into one.
    """
    flagged = block_members.join(
        cores.selectExpr("home", "node", "true AS core"), ["node", "home"], "left"
    ).fillna(False)
    is_core = F.col("core")
    is_resident = F.col("resident")
    is_split = limit.parts(~is_core) > 1
    block_stats = flagged.groupBy("home").agg(
        F.when(is_split, limit.parts(~is_core & is_resident))
        .otherwise(limit.parts(~is_core))
        .alias("rim_parts"),
        limit.parts(is_core).alias("core_parts"),
        F.when(is_split, limit.parts(~is_core & ~is_resident))
        .otherwise(0)
        .alias("visitor_parts"),
        F.count("*").alias("guests"),
    )
    pending_members = skew_join(
        flagged,
        block_stats.where("guests > 1 AND rim_parts + visitor_parts > 0"),
        "home",
    )
    rim_parts = F.col("rim_parts")
    core_parts = F.col("core_parts")
    visitor_parts = F.col("visitor_parts")

    def part_range(start: Column, count: Column) -> Column:
        return F.when(count > 0, F.sequence(start, start + count - 1)).otherwise(
            F.array()
        )

    def assign_part(start: Column, count: Column, other_parts: Column) -> Column:
        return F.struct(
            (start + F.pmod(F.xxhash64("node"), count)).alias("part"),
            other_parts.alias("others"),
        )

    zero = F.lit(0)
    assignment = (
        F.when(
            is_core,
            assign_part(
                rim_parts,
                core_parts,
                F.concat(
                    part_range(zero, rim_parts),
                    part_range(rim_parts + core_parts, visitor_parts),
                ),
            ),
        )
        .when(
            ~is_resident & (visitor_parts > 0),
            assign_part(
                rim_parts + core_parts,
                visitor_parts,
                part_range(zero, rim_parts + core_parts),
            ),
        )
        .otherwise(
            assign_part(
                zero,
                rim_parts,
                part_range(zero, rim_parts + core_parts + visitor_parts),
            )
        )
    )
    return pending_members.withColumn("seat", assignment).select(
        "home", "node", "resident", "seat.*"
    )


def replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each member, including any extra columns, to one ``tile`` per sub-block it is compared with."""
    part, other_part = F.col("part"), F.col("other")
    tile = F.xxhash64("home", F.least(part, other_part), F.greatest(part, other_part))
    side = F.signum(part - other_part).cast("byte")
    replicated = assignments.withColumn("other", F.explode("others"))
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "home", "part", "others", "other"
    )


def tile_pair_mask(
    tile: Tile, member_rows: np.ndarray, resident_rows: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``(member_rows, resident_rows)`` index pairs that this tile, and no other, must compare."""
    is_canonical_pair = tile["resident"][resident_rows] & (
        ~tile["resident"][member_rows] | (member_rows < resident_rows)
    )
    return is_canonical_pair & (
        tile["side"][member_rows] == -tile["side"][resident_rows]
    )


def with_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, *columns: str
) -> DataFrame:
    """Add each node's ``text``, ``copies`` and extra ``columns`` to a materialised table with a ``node`` column."""
    required_nodes = materialise(
        nodes.select("node", "row_key", "copies", *columns).join(
            members, "node", "left_semi"
        )
    )
    texts = bloom_prefilter(
        select_keyed_texts(docs), required_nodes, "row_key"
    ).dropDuplicates(["row_key"])
    # Every step on the texts is keyed by row_key, so they are shuffled only once.
    keyed_members = members.join(required_nodes.select("node", "row_key"), "node")
    return keyed_members.join(
        texts.join(required_nodes.drop("node"), "row_key"), "row_key"
    ).drop("row_key")


def map_tiles(
    members: DataFrame, compare: Callable[[Tile], Columns], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile and return its rows. Most tiles are tiny, so many share one Arrow batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = defaultdict(list)
        for _, tile_slices in groupby(
            _iter_tile_slices(batches), lambda tile_slice: tile_slice["tile"][0]
        ):
            tile = next(tile_slices)
            for tile_slice in tile_slices:
                tile = {
                    name: np.concatenate((tile[name], tile_slice[name]))
                    for name in tile
                }
            for name, values in compare(tile).items():
                buffer[name].extend(values)
            if len(buffer["node"]) >= _OUTPUT_ROWS:
                yield pa.record_batch(
                    [buffer.pop(name) for name in arrow_schema.names],
                    schema=arrow_schema,
                )
        yield pa.record_batch(
            [buffer[name] for name in arrow_schema.names], schema=arrow_schema
        )

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(process_partition, schema)
    )


def map_tiles_in_waves(
    members: DataFrame,
    limit: PartLimit,
    fetch: Callable[[DataFrame], DataFrame],
    compare: Callable[[Tile], Columns],
    schema: str,
) -> DataFrame:
    """Run :func:`map_tiles` over materialised ``members``, holding the data ``fetch`` adds for one wave at a time."""
    n_waves = (
        -(-(members.agg(F.sum("size")).first()[0] or 1) // limit.wave)
        if limit.wave
        else 1
    )
    waves = (
        members.where(F.pmod("tile", F.lit(n_waves)) == wave) for wave in range(n_waves)
    )
    return union_by_name(
        materialise(map_tiles(fetch(wave_members), compare, schema))
        for wave_members in waves
    )


def find_component_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(node, head)`` for each node in the ``(node, leader)`` links.

    ``head`` is the minimum ``row_key`` in the node's connected component.
    """
    components = connected_components(links.selectExpr("node AS a", "leader AS b"))
    members = materialise(components.join(nodes.select("node", "row_key"), "node"))
    roots = members.groupBy("component").agg(F.min("row_key").alias("head"))
    return skew_join(members, roots, "component").select("node", "head")


def _iter_tile_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        for start, end in pairwise([*find_run_starts(columns["tile"]), len(batch)]):
            yield {name: values[start:end] for name, values in columns.items()}
