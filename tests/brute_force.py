"""Pure-Python reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict


def great_circle_metres(a: tuple, b: tuple) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def bellman_ford(edges: list[tuple], source: object) -> dict:
    """Return shortest-path distances from ``source`` over (from, to, cost) edges."""
    distances, changed = {source: 0}, True
    while changed:
        changed = False
        for a, b, cost in edges:
            if a in distances and distances[a] + cost < distances.get(b, math.inf):
                distances[b], changed = distances[a] + cost, True
    return distances


def douglas_peucker_ids(points: list[tuple], tolerance: float) -> list[int]:
    """Return the IDs that Douglas-Peucker retains from time-ordered (id, trip, lat, lon) rows."""
    tracks, retained_ids = defaultdict(list), set()
    for point in points:
        tracks[point[1]].append(point)
    for track in tracks.values():
        lon_scale = math.cos(math.radians(track[0][2]))
        projected = [
            complex(111_195 * lon * lon_scale, 111_195 * lat)
            for _, _, lat, lon in track
        ]
        segments = [(0, len(track) - 1)]
        while segments:
            first, last = segments.pop()
            retained_ids |= {track[first][0], track[last][0]}
            distances = [
                _distance_to_segment(p, projected[first], projected[last])
                for p in projected[first + 1 : last]
            ]
            if distances and max(distances) > tolerance:
                split_index = first + 1 + distances.index(max(distances))
                segments += [(first, split_index), (split_index, last)]
    return sorted(retained_ids)


def _distance_to_segment(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - fraction * (end - start))
