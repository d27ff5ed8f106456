"""Fit a centre line for each route and direction, and snap readings to it.

A point's progress is its cumulative distance as a fraction of the trip's total. Trips at equal
progress are at the same place on the road regardless of traffic, so their median position gives a
vertex of the line. Medians are robust to detours and GPS outliers.

A route may pass the same location twice, on a loop or an out-and-back spur, so a reading's course
and progress are used to choose between nearby segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    collect_list,
    cos,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    log1p,
    min_by,
    percentile_approx,
    rint,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from fleetloom.analytics.points import (
    POSITION,
    hour_bucket,
    join_points_to_trips,
    with_previous,
)
from fleetloom.analytics.routes import LINE_KEY
from fleetloom.functions.clock import seconds_between
from fleetloom.functions.geo import (
    bearing,
    great_circle_m,
    has_gps_fix,
    grid_cell,
    to_planar_offsets,
    project_planar_offsets,
    project_on_segment,
)
from fleetloom.operators.barriers import shared
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.sequence import group_total, with_window_measures, sum_before
from fleetloom.settings import MPH_PER_METRE_PER_SECOND, SPEED_LIMIT_MPH

VERTEX_SPACING_M = 15.0

# Fit only on trips within this fraction of the typical length, to exclude partial trips.
_LENGTH_TOLERANCE = 0.2
# Interpolation cuts across bends. With this many trips, the median of their nearest actual fixes is
# dense enough and stays on the road. Long steps are still interpolated.
_MIN_TRIPS_FOR_FIXES = 5
_LONG_STEP_M = 80.0
# GPS jitter makes the course unreliable over shorter steps.
_MIN_COURSE_STEP_M = 10.0

_SEARCH_CELLS_PER_DEGREE = 2_000
_SNAPS_PER_SEARCH_CELL = 5
_SEARCH_CELL_KEY = [*LINE_KEY, "cell_y", "cell_x"]
_SNAP_CELL_KEYS = [*LINE_KEY, "snap_y", "snap_x"]
_VERTEX_COLUMNS = [*POSITION, "along_m"]
_PLANAR_COLUMNS = ["dx", "dy", "px", "py"]

# A segment is a candidate if it is at most this much farther away than the nearest. Candidates are
# penalised, in metres, for running the opposite way and for deviating from the trip's progress.
_CANDIDATE_MARGIN_M = 20.0
_WRONG_WAY_PENALTY_M = 50.0
_PROGRESS_PENALTY_M = 10.0
_PROGRESS_SCALE_M = 100.0


def with_trip_progress(points: DataFrame) -> DataFrame:
    """Add cumulative distance ``driven_m``, total distance ``trip_m``, ``step_m`` and ``course``.

    ``points`` are track points with a position and a speed.
    """
    step_m = great_circle_m("previous_")
    mph = (
        step_m / seconds_between("previous_tstamp", "tstamp") * MPH_PER_METRE_PER_SECOND
    )
    # Exclude stationary jitter and jumps to GPS outliers from the distance.
    is_valid_step = (mph < SPEED_LIMIT_MPH) & ~F.col("speed").eqNullSafe(0)
    valid_step_m = when(is_valid_step, step_m).otherwise(0)
    steps = with_previous(shared(points), *POSITION).withColumn("step_m", valid_step_m)
    steps = shared(steps.drop("previous_tstamp"))

    measures = {
        "driven_m": sum_before(F.col("step_m")),
        "trip_m": group_total(F.col("step_m")),
    }
    return with_window_measures(
        steps, ["trip_id"], ["tstamp"], hour_bucket(), **measures
    ).withColumns(
        {
            "driven_m": F.col("driven_m") + F.col("step_m"),
            "course": when(F.col("step_m") >= _MIN_COURSE_STEP_M, bearing("previous_")),
        }
    )


def fit_centre_lines(
    points: DataFrame, spacing_m: float = VERTEX_SPACING_M
) -> DataFrame:
    """Return each line's ordered vertices, with ``along_m`` and the line's total ``length_m``.

    Takes the output of :func:`with_trip_progress`, with route and direction. Vertices are about
    ``spacing_m`` apart regardless of line length, and every trip contributes a position to each.
    """
    trips = points.groupBy("trip_id", *LINE_KEY).agg(F.max("trip_m").alias("length"))
    line_stats = trips.groupBy(*LINE_KEY).agg(
        percentile_approx("length", 0.6, 1_000).alias("usual_m"),
        (count("*") >= _MIN_TRIPS_FOR_FIXES).alias("busy"),
    )
    is_typical = F.abs(F.col("length") - F.col("usual_m")) <= _LENGTH_TOLERANCE * F.col(
        "usual_m"
    )
    num_stages = ceil(F.col("usual_m") / spacing_m).alias("stages")
    typical_trips = (
        lookup_join(trips, line_stats, LINE_KEY)
        .filter(is_typical)
        .select("trip_id", "busy", num_stages)
    )

    def to_stage(metres: Column) -> Column:
        return F.round(
            coalesce(try_divide(metres, "trip_m"), lit(0.0)) * F.col("stages"), 6
        )

    spans = join_points_to_trips(points, typical_trips).withColumns(
        {
            "start": to_stage(F.col("driven_m") - F.col("step_m")),
            "end": to_stage(F.col("driven_m")),
        }
    )
    first_stage = ceil("start")
    last_stage = floor("end")
    covers_stage = (first_stage <= last_stage) & (
        (F.col("step_m") > 0) | (F.col("trip_m") == 0)
    )
    fraction = try_divide(
        F.col("stage") - F.col("start"), F.col("end") - F.col("start")
    )
    fraction = when(
        F.col("busy") & (F.col("step_m") < _LONG_STEP_M), rint(fraction)
    ).otherwise(fraction)
    interpolated = {
        axis: coalesce(_interpolate("previous_", "", axis, fraction), axis)
        for axis in POSITION
    }
    vertices = (
        spans.withColumn(
            "stage", explode(when(covers_stage, sequence(first_stage, last_stage)))
        )
        .groupBy(*LINE_KEY, "stage")
        .agg(
            *(
                percentile_approx(coord, 0.5, 1_000).alias(axis)
                for axis, coord in interpolated.items()
            )
        )
    )

    line_window = Window.partitionBy(*LINE_KEY)
    stage_window = line_window.orderBy("stage")
    previous_position = {
        f"previous_{axis}": lag(axis).over(stage_window) for axis in POSITION
    }
    segment_m = coalesce(great_circle_m("previous_"), lit(0.0))
    return vertices.withColumns(previous_position).select(
        *LINE_KEY,
        row_number().over(stage_window).alias("vertex_no"),
        *POSITION,
        F.sum(segment_m).over(stage_window).alias("along_m"),
        F.sum(segment_m).over(line_window).alias("length_m"),
    )


def snap_to_lines(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Snap each reading to the centre line of its route and direction.

    Adds the preceding ``vertex_no``, ``along_m``, ``offset_m`` from the line, the line's
    ``length_m`` and the snapped position; all are null without a line or a usable position.
    Readings need ``driven_m``, ``trip_m`` and ``course`` from :func:`with_trip_progress`, which may
    be null. They are scanned several times but shuffled only once, to join their cell's segments.
    """
    can_snap = (
        has_gps_fix() & F.col("route_id").isNotNull() & F.col("direction").isNotNull()
    )
    snap_cell = grid_cell(_SEARCH_CELLS_PER_DEGREE * _SNAPS_PER_SEARCH_CELL).values()
    with_cells = readings.filter(can_snap).withColumns(
        dict(zip(("snap_y", "snap_x"), snap_cell))
    )
    candidates = _find_candidate_segments(
        with_cells.select(*_SNAP_CELL_KEYS).distinct(), _build_segments(lines)
    )

    # Chain the transforms: Spark does not eliminate common subexpressions inside array functions.
    scored = transform(
        transform(transform("rivals", _to_planar), _project_onto_segment),
        _score_candidate,
    )
    best_matches = lookup_join(with_cells, candidates, _SNAP_CELL_KEYS).withColumn(
        "place", array_min(scored)
    )
    snapped = best_matches.select(*readings.columns, "place.*").drop("cost")
    return snapped.unionByName(readings.filter(~can_snap), allowMissingColumns=True)


def _to_planar(segment: Column) -> Column:
    offsets_m = to_planar_offsets(segment.start, segment.end, segment.start.latitude)
    return struct(
        segment.alias("segment"),
        *(col.alias(name) for col, name in zip(offsets_m, _PLANAR_COLUMNS)),
    )


def _project_onto_segment(flat: Column) -> Column:
    fraction, offset = project_planar_offsets(*(flat[name] for name in _PLANAR_COLUMNS))
    return struct(
        flat.segment.alias("segment"), fraction.alias("share"), offset.alias("offset_m")
    )


def _score_candidate(candidate: Column) -> Column:
    """Return a reading's position on a segment as a struct, with ``cost`` first for ordering."""
    segment = candidate.segment
    start = candidate.segment.start
    end = candidate.segment.end
    snapped = {
        name: start[name] + candidate.share * (end[name] - start[name])
        for name in _VERTEX_COLUMNS
    }
    expected_m = try_divide("driven_m", "trip_m") * segment.length_m
    penalties = (
        _WRONG_WAY_PENALTY_M * (1 - cos(F.col("course") - bearing(start, end))) / 2,
        _PROGRESS_PENALTY_M
        * log1p(F.abs(snapped["along_m"] - expected_m) / _PROGRESS_SCALE_M),
    )
    return struct(
        (candidate.offset_m + sum(coalesce(p, lit(0.0)) for p in penalties)).alias(
            "cost"
        ),
        segment.vertex_no.alias("vertex_no"),
        snapped["along_m"].alias("along_m"),
        candidate.offset_m.alias("offset_m"),
        segment.length_m.alias("length_m"),
        *(snapped[axis].alias(f"line_{axis}") for axis in POSITION),
    )


def _interpolate(
    start_prefix: str, end_prefix: str, name: str, fraction: Column
) -> Column:
    return F.col(start_prefix + name) + fraction * (
        F.col(end_prefix + name) - F.col(start_prefix + name)
    )


def _build_segments(lines: DataFrame) -> DataFrame:
    """Pair each vertex with the next. Only a single-vertex line has a zero-length segment."""
    vertex_window = Window.partitionBy(*LINE_KEY).orderBy("vertex_no")
    segments = lines.select(
        *LINE_KEY,
        "vertex_no",
        "length_m",
        *(F.col(name).alias(f"start_{name}") for name in _VERTEX_COLUMNS),
        *(
            coalesce(lead(name).over(vertex_window), name).alias(f"end_{name}")
            for name in _VERTEX_COLUMNS
        ),
    )
    return segments.filter("end_along_m > start_along_m OR vertex_no = 1")


def _find_candidate_segments(snap_cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Collect the candidate segments for each ten-metre cell into the array ``rivals``.

    A coarser grid serves as a spatial index, so the search cost is independent of traffic and line
    length. Only coarse cells with no nearby segment are compared with the entire line.
    """

    def with_centre_distance(
        df: DataFrame, cell_keys: list[str], cells_per_degree: int
    ) -> DataFrame:
        centre = {
            axis: (F.col(key) + 0.5) / cells_per_degree
            for axis, key in zip(POSITION, cell_keys[-2:])
        }
        _, offset = project_on_segment("start_", "end_", F.col("start_latitude"))
        return df.withColumns(centre).withColumn("away_m", offset).drop(*POSITION)

    search_cell = {
        f"cell_{axis}": floor(F.col(f"snap_{axis}") / _SNAPS_PER_SEARCH_CELL)
        for axis in "yx"
    }
    snap_cells = snap_cells.withColumns(
        {name: cell.cast("int") for name, cell in search_cell.items()}
    )
    nearby = segments.withColumns(
        {axis: _interpolate("start_", "end_", axis, lit(0.5)) for axis in POSITION}
    )
    for name, cell in grid_cell(_SEARCH_CELLS_PER_DEGREE).items():
        nearby = nearby.withColumn(name, explode(sequence(cell - 1, cell + 1)))
    nearby = nearby.drop(*POSITION)
    unmatched_cells = (
        snap_cells.select(*_SEARCH_CELL_KEY)
        .distinct()
        .join(nearby, _SEARCH_CELL_KEY, "left_anti")
    )
    nearest = (
        with_centre_distance(
            unmatched_cells.join(segments, LINE_KEY),
            _SEARCH_CELL_KEY,
            _SEARCH_CELLS_PER_DEGREE,
        )
        .groupBy(*_SEARCH_CELL_KEY)
        .agg(
            min_by("vertex_no", F.col("away_m") + F.col("vertex_no") * 1e-9).alias(
                "vertex_no"
            )
        )
    )
    cell_segments = nearby.unionByName(nearest.join(segments, [*LINE_KEY, "vertex_no"]))

    snap_resolution = _SEARCH_CELLS_PER_DEGREE * _SNAPS_PER_SEARCH_CELL
    distances = with_centre_distance(
        snap_cells.join(cell_segments, _SEARCH_CELL_KEY),
        _SNAP_CELL_KEYS,
        snap_resolution,
    )
    min_distance = F.min("away_m").over(
        Window.partitionBy(*_SEARCH_CELL_KEY, "snap_y", "snap_x")
    )
    candidates = distances.withColumn("beyond_m", F.col("away_m") - min_distance)
    endpoints = (
        struct(
            *(F.col(f"{endpoint}_{name}").alias(name) for name in _VERTEX_COLUMNS)
        ).alias(endpoint)
        for endpoint in ("start", "end")
    )
    return (
        candidates.filter(F.col("beyond_m") <= _CANDIDATE_MARGIN_M)
        .groupBy(*_SEARCH_CELL_KEY, "snap_y", "snap_x")
        .agg(collect_list(struct("vertex_no", "length_m", *endpoints)).alias("rivals"))
        .select(*_SNAP_CELL_KEYS, "rivals")
    )
