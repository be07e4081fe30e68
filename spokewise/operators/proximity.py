"""Exact radius and nearest-neighbour joins on the sphere that stay efficient in dense areas.

Probes are query points with a radius, and sites are the positions being searched. Sites are indexed
in a 3D grid, and each probe is joined only to the cells that its radius overlaps. Based on the
bounding box of its sites, a cell is pruned if out of range, counted if fully within range, or
compared site by site if small enough. Any remaining dense cell is subdivided and its child cells
are evaluated in the same way. This avoids joining a probe to every site in a dense cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import any_of, first_matching_label, sum_columns
from spokewise.functions.geo import (
    AXES,
    EARTH_RADIUS_METERS,
    chord_length,
    to_cartesian,
    distance_meters,
)
from spokewise.operators.skew import (
    BATCH_COLUMNS,
    join_in_batches,
    join_lookup,
    repartition_across_cores,
)
from spokewise.sources.scratch import checkpoint_reliably

MAX_SITES_PER_CELL = 512
UNBOUNDED_RADIUS = 4 * EARTH_RADIUS_METERS

_SUBDIVISIONS_PER_AXIS = 8
_MAX_CUBES_PER_PROBE = 8
_MAX_BROADCAST_CELLS = 100_000
# The top-level grid uses a few cube sizes, from 256 m to larger than the Earth.
_CUBE_EDGE_LENGTHS = tuple(256 * 4**step for step in range(10))
_SITE_POSITION_COLUMNS = ("site_lat", "site_lon")
_BOUNDING_BOX_COLUMNS = ("low_x", "low_y", "low_z", "extent")


@dataclass(frozen=True)
class JoinCriteria:
    """Join conditions that a probe and a site must satisfy in addition to distance.

    Attributes:
        on: equi-join keys present on both sides.
        condition: a predicate on probe columns and the site's `layers` and `rising` columns. It is
            also applied to whole cells for early pruning.
        layers: site columns that partition the cells, so each cell has one value per column.
        on_layers: additional join keys, mapping a probe column to an expression over `layers`.
            An exploding expression indexes a cell under several values without copying its sites.
        rising: site columns aggregated to their maximum per cell. The condition must be monotonic
            in them: it must never become false as they increase.
        min_cell_meters: minimum width of the top-level cells; larger cells suit sparse layers.
    """

    on: Sequence[str] = ()
    condition: Column | bool = True
    layers: Sequence[str] = ()
    on_layers: Mapping[str, Column] = field(default_factory=dict, kw_only=True)
    rising: Sequence[str] = ()
    min_cell_meters: float = 0

    @property
    def tested(self) -> list[str]:
        """The site columns referenced by the condition."""
        return [*self.layers, *self.rising]


_DISTANCE_ONLY_CRITERIA = JoinCriteria()


def join_sites_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    criteria: JoinCriteria = _DISTANCE_ONLY_CRITERIA,
    *,
    nearest: int | None = None,
    count_rest: bool = False,
    batch_by: str | None = None,
) -> DataFrame:
    """Join each probe to the sites strictly less than its `radius` in metres away.

    Args:
        probes: distinct rows without nulls that have `lat`, `lon`, `radius` and any other columns.
        sites: rows with `site_lat`, `site_lon`, a `weight` and any other columns.
            Rows that differ only in weight may be merged.
        criteria: additional join conditions.
        nearest: how many of a probe's nearest sites must be returned; None returns all of them.
            Ties and some farther sites may also be returned.
        count_rest: also return rows with a null distance that hold the weight of the other sites.
        batch_by: a probe column within which the pairs will be ranked. If set, the join uses
            `join_in_batches` and the result includes its batch columns.

    Returns:
        The probe and site columns, and the `distance` in metres.
    """
    detail_columns = [
        c
        for c in sites.columns
        if c not in (*_SITE_POSITION_COLUMNS, "weight", *criteria.on)
    ]
    spatial_join = _HierarchicalSpatialJoin(
        probes.columns, detail_columns, criteria, nearest, count_rest, batch_by
    )
    level = spatial_join.enter(probes, sites)
    classified = level_pairs = spatial_join.decide(level)
    leaf_members = []
    while not (dense_pairs := level_pairs.filter("action = 'split'")).isEmpty():
        leaf_members.append(_drop_split_cells(level.members, dense_pairs))
        level = spatial_join.split(dense_pairs, level.members)
        level_pairs = spatial_join.decide(level)
        classified = classified.unionByName(level_pairs)
    return spatial_join.finish(
        classified, reduce(DataFrame.unionByName, leaf_members, level.members)
    )


class _GridLevel(NamedTuple):
    """One grid level: `visits` (probe rows) join `cells` on `parent`; `members` maps sites to cells."""

    visits: DataFrame
    cells: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class _HierarchicalSpatialJoin:
    """The steps of a spatial join over a hierarchical grid.

    In each probe row, `reach` is the squared chord length of the radius, and `bound` is an upper
    bound on the squared distance to the nearest sites. To keep joined rows narrow, cells are keyed
    by 64-bit hashes, `probe` is a numeric id, and Cartesian coordinates are recomputed as needed.
    """

    probe_columns: Sequence[str]
    site_details: Sequence[str]
    pairing: JoinCriteria
    nearest: int | None
    count_rest: bool
    batch_by: str | None

    @property
    def _visit(self) -> list[str]:
        return [*self.probe_columns, "probe", *AXES, "reach", "bound"]

    def enter(self, probes: DataFrame, sites: DataFrame) -> _GridLevel:
        """Build the top level, assigning each probe to at most 8 cubes sized to fit its circle.

        Sites are assigned to the smallest cubes in use. Only the resulting cells, not their sites,
        are replicated for each larger cube size. Probes are repartitioned before being exploded,
        while each is still a single row.
        """
        allowed_edges = [
            edge for edge in _CUBE_EDGE_LENGTHS if edge >= self.pairing.min_cell_meters
        ]
        padded_radius = chord_length("radius") + 1
        edge = F.col("edge")
        visits = checkpoint_reliably(
            _with_cartesian_coordinates(
                repartition_across_cores(
                    probes.filter("radius > 0"), *self.probe_columns
                )
            )
            .withColumns(
                {"probe": F.monotonically_increasing_id(), "bound": F.col("reach")}
            )
            .withColumn(
                "edge",
                F.filter(F.lit(allowed_edges), lambda size: size >= 2 * padded_radius)[
                    0
                ],
            )
        )
        used_edges = [
            row.edge for row in visits.select("edge").distinct().collect()
        ] or allowed_edges
        for axis in AXES:
            first, last = (
                F.floor((F.col(axis) + sign * padded_radius) / edge) for sign in (-1, 1)
            )
            visits = visits.withColumn(
                f"cube_{axis}", F.explode(F.sequence(first, last))
            )

        def hash_cube(size: Column, index: Callable[[str], Column]) -> Column:
            return F.xxhash64(*self.pairing.on, size, *map(index, AXES))

        def hash_parent(index: Callable[[str], Column]) -> Column:
            return F.xxhash64(hash_cube(edge, index), *self.pairing.on_layers)

        smallest_cube = hash_cube(
            F.lit(min(used_edges)),
            lambda a: F.floor(F.col(f"site_{a}") / min(used_edges)),
        )
        cell_key = F.xxhash64(smallest_cube, *self.pairing.layers).alias("cell")
        members = checkpoint_reliably(
            sites.withColumns(_site_cartesian_columns()).select(
                *sites.columns, cell_key
            )
        )
        cells = (
            self._cells(members, *self.pairing.on, is_merged=False)
            .withColumns({**self.pairing.on_layers})
            .withColumn("edge", F.explode(F.lit(used_edges)))
            .withColumn(
                "parent", hash_parent(lambda a: F.floor(F.col(f"low_{a}") / edge))
            )
        )
        return _GridLevel(
            visits.select(
                *self._visit, hash_parent(lambda a: F.col(f"cube_{a}")).alias("parent")
            ),
            cells.drop("edge", *self.pairing.on, *self.pairing.on_layers),
            members.drop(*self.pairing.on),
        )

    def decide(self, level: _GridLevel) -> DataFrame:
        """Assign each probe-cell pair an `action`: 'count', 'measure' or 'split'."""
        visits = level.visits
        cells = checkpoint_reliably(level.cells)
        join_cells = partial(self._meet, cells)
        # With only a few cells, the shuffle to tighten the bound costs more than the pruning saves.
        if self.nearest and cells.count() > _MAX_CUBES_PER_PROBE:
            visits = self._tightened(visits, join_cells)
        needs_sites = self._may_be_listed()
        if self.count_rest:
            needs_sites = needs_sites | _is_within_squared_limit(
                "reach", "greatest_gap"
            )
        action = first_matching_label(
            {"count": ~needs_sites, "split": F.col("is_crowded")}, "measure"
        )
        output_columns = [
            *self._visit,
            "cell",
            "weight",
            *self.pairing.tested,
            *_BOUNDING_BOX_COLUMNS,
        ]
        if self.batch_by:
            output_columns.append("site_count")
        min_squared_distance = F.col("least_gap").alias("cell_gap")
        return checkpoint_reliably(
            join_cells(visits).select(
                *output_columns, min_squared_distance, action.alias("action")
            )
        )

    def split(self, dense_pairs: DataFrame, members: DataFrame) -> _GridLevel:
        """Subdivide the bounding boxes of dense cells, skipping the empty space around them.

        A cell whose sites all share one position is split by its `rising` columns instead.
        """
        bounding_boxes = checkpoint_reliably(
            dense_pairs.select("cell", *_BOUNDING_BOX_COLUMNS).distinct()
        )
        offsets = (F.col(f"site_{axis}") - F.col(f"low_{axis}") for axis in AXES)
        child_indices = (
            F.floor(F.try_divide(offset, "extent") * _SUBDIVISIONS_PER_AXIS)
            for offset in offsets
        )
        fallback_keys = (
            F.when(F.col("extent") == 0, F.col(column))
            for column in self.pairing.rising
        )
        members = checkpoint_reliably(
            join_lookup(
                members, bounding_boxes, ["cell"], spread_by=_SITE_POSITION_COLUMNS
            )
            .withColumns(_site_cartesian_columns())
            .groupBy(
                F.col("cell").alias("parent"),
                F.xxhash64("cell", *child_indices, *fallback_keys).alias("cell"),
                *_SITE_POSITION_COLUMNS,
                *self.site_details,
            )
            .agg(F.sum("weight").alias("weight"))
        )
        cells = self._cells(members, "parent", is_merged=True)
        visits = self._going_on(dense_pairs)
        # A dense cell's probes may be skewed into one partition, unless tightening the bound shuffles them.
        if not self.nearest:
            visits = repartition_across_cores(visits, "probe")
        return _GridLevel(visits, cells, members.drop("parent"))

    def finish(self, classified: DataFrame, members: DataFrame) -> DataFrame:
        """Compute distances to the sites in 'measure' cells, treating each site as its own cell."""
        corners = to_cartesian(*_SITE_POSITION_COLUMNS, prefix="low_") | to_cartesian(
            *_SITE_POSITION_COLUMNS, prefix="high_"
        )
        cell_columns = {
            **corners,
            "cell": F.hash(*_SITE_POSITION_COLUMNS),
            "site_count": F.lit(1),
        }
        # Layer values are constant within a cell, so take them from the probe side of the join.
        sites = members.drop(*self.pairing.layers).withColumnRenamed("cell", "parent")
        join_sites = partial(self._meet, sites, **cell_columns)
        to_measure = classified.filter("action = 'measure'")
        common_columns = [*self.probe_columns, "weight"]
        detail_columns = [*self.site_details, *_SITE_POSITION_COLUMNS]
        if self.batch_by:
            visits = self._going_on(to_measure, *self.pairing.layers, "site_count")
            pairs = join_in_batches(
                visits, sites, "parent", self.batch_by, "site_count", cell_columns
            )
            pairs = self._with_gaps(pairs)
            detail_columns = [*detail_columns, *BATCH_COLUMNS]
        else:
            visits = self._going_on(to_measure, *self.pairing.layers, "cell_gap")
            if self.nearest and not self.count_rest:
                visits = self._tightened(visits, join_sites).filter(
                    _is_within_squared_limit("cell_gap", "bound")
                )
            pairs = join_sites(visits)
        distance = distance_meters("lat", "lon", *_SITE_POSITION_COLUMNS)
        # The filter needs the expensive great-circle formula only for pairs on the radius boundary.
        is_within_radius = ~_is_within_squared_limit("reach", "least_gap") | (
            distance < F.col("radius")
        )
        output_distance = F.when(self._may_be_listed(), distance).alias("distance")
        measured = pairs.filter(is_within_radius).select(
            *common_columns, *detail_columns, output_distance
        )
        if not self.count_rest:
            return measured
        counted = classified.filter("action = 'count'").select(
            *common_columns, *self.pairing.tested
        )
        return measured.unionByName(counted, allowMissingColumns=True)

    def _meet(
        self, cells: DataFrame, visits: DataFrame, **derived: Column
    ) -> DataFrame:
        """Join probes to cells, distributing by probe because the `parent` key may be skewed."""
        pairs = join_lookup(
            visits, cells, ["parent"], ["probe"], fans_out=True, derived=derived
        )
        return self._with_gaps(pairs)

    def _cells(
        self, members: DataFrame, *group_keys: str, is_merged: bool
    ) -> DataFrame:
        """Aggregate the site count, total weight and bounding box of each cell."""
        extent = F.greatest(
            *(F.col(f"high_{axis}") - F.col(f"low_{axis}") for axis in AXES)
        )
        # The first split also merges duplicate sites. Later splits need values that differ.
        has_distinct_values = (
            F.min(column) < F.max(column) for column in self.pairing.rising
        )
        can_split = (extent > 0) | F.col("is_divisible")
        return (
            members.withColumns(_site_cartesian_columns())
            .groupBy("cell", *group_keys)
            .agg(
                F.count("*").alias("site_count"),
                F.sum("weight").alias("weight"),
                *(F.max(column).alias(column) for column in self.pairing.tested),
                any_of([F.lit(not is_merged), *has_distinct_values]).alias(
                    "is_divisible"
                ),
                *(F.min(f"site_{axis}").alias(f"low_{axis}") for axis in AXES),
                *(F.max(f"site_{axis}").alias(f"high_{axis}") for axis in AXES),
            )
            .withColumn("extent", extent)
            .withColumn(
                "is_crowded", (F.col("site_count") > MAX_SITES_PER_CELL) & can_split
            )
        )

    def _may_be_listed(self) -> Column:
        return (
            _is_within_squared_limit("least_gap", "bound")
            if self.nearest != 0
            else F.lit(False)
        )

    def _going_on(self, classified: DataFrame, *extra_columns: str) -> DataFrame:
        return classified.select(
            *self._visit, *extra_columns, F.col("cell").alias("parent")
        )

    def _with_gaps(self, pairs: DataFrame) -> DataFrame:
        """Add the min and max squared distances to each bounding box and prune non-matching cells."""
        axis_offsets = [
            (F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")) for a in AXES
        ]
        squared_distances = {
            "least_gap": sum_columns(
                F.pow(F.greatest(*offsets, F.lit(0.0)), 2) for offsets in axis_offsets
            ),
            "greatest_gap": sum_columns(
                F.pow(F.least(*offsets), 2) for offsets in axis_offsets
            ),
        }
        is_in_range = _is_within_squared_limit(
            "least_gap", "reach" if self.count_rest else "bound"
        )
        return pairs.withColumns(squared_distances).filter(
            F.lit(self.pairing.condition) & is_in_range
        )

    def _tightened(
        self, visits: DataFrame, join_cells: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Tighten each probe's bound to a squared distance that still covers its `nearest` sites.

        Cells are hashed into `nearest` buckets. A valid bound covers either the closest cell in
        every bucket or a single cell with enough sites. Neither requires a sort.
        """
        bucket = F.pmod("cell", F.lit(self.nearest))
        has_enough_sites = F.col("site_count") >= self.nearest
        bucket_bounds = [
            F.min(
                F.least(
                    "bound",
                    F.when(
                        has_enough_sites | (bucket == bucket_id), F.col("greatest_gap")
                    ),
                )
            )
            for bucket_id in range(self.nearest)
        ]
        bound = F.array_max(F.array(*bucket_bounds))
        bounds = checkpoint_reliably(
            join_cells(visits).groupBy("probe").agg(bound.alias("bound"))
        )
        # A single shuffle serves this join and also distributes the probes for the next one.
        narrow_visits = repartition_across_cores(
            visits.drop(*AXES, "reach", "bound"), "probe"
        )
        return checkpoint_reliably(
            _with_cartesian_coordinates(narrow_visits.join(bounds, "probe"))
        )


def _drop_split_cells(members: DataFrame, dense_pairs: DataFrame) -> DataFrame:
    """Drop members of split cells before the final join, which reads them from the child cells.

    Only the highest-weight cells are dropped, to keep the broadcast small. The rest match no probe.
    """
    cells_by_weight = (
        dense_pairs.select("cell", "weight").distinct().orderBy(F.desc("weight"))
    )
    cells_to_drop = checkpoint_reliably(
        cells_by_weight.limit(_MAX_BROADCAST_CELLS).select("cell")
    )
    return members.join(F.broadcast(cells_to_drop), "cell", "left_anti")


def _with_cartesian_coordinates(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {**to_cartesian("lat", "lon"), "reach": F.pow(chord_length("radius"), 2)}
    )


def _site_cartesian_columns() -> dict[str, Column]:
    return to_cartesian(*_SITE_POSITION_COLUMNS, prefix="site_")


def _is_within_squared_limit(square: str, limit: str) -> Column:
    """Compare squared distances with a tolerance for rounding in the great-circle formula."""
    return F.col(square) <= F.col(limit) * (1 + 1e-14) + 0.1
