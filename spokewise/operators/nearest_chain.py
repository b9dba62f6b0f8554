"""Greedy matching within one bounded region, using memory linear in the number of points.

Distances decrease along a nearest-neighbour chain, so it ends at a pair of mutual nearest neighbours.
No earlier pair can use either point, so a sequential greedy scan would also match them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from spokewise.functions.geo import AXES, EARTH_RADIUS_M

_EARTH_DIAMETER_M = 2 * EARTH_RADIUS_M


class _PointSet:
    """The points on one side of the matching, indexed in id order."""

    def __init__(self, points_pdf: pd.DataFrame):
        points_pdf = points_pdf.sort_values("id")
        self.ids = points_pdf["id"].tolist()
        self.axes = np.ascontiguousarray(points_pdf[list(AXES)].to_numpy(float).T)
        self.is_open = np.ones(len(points_pdf), bool)

    def nearest(self, point: np.ndarray) -> tuple[float, int | None]:
        """Return the nearest available point's distance in whole metres and its index (lowest on ties)."""
        squared_distances = sum(
            (axis - value) ** 2 for axis, value in zip(self.axes, point)
        )
        chords = np.where(self.is_open, np.sqrt(squared_distances), np.inf)
        # Arc length grows at least as fast as chord length, so farther points cannot tie after rounding.
        candidates = np.flatnonzero(chords < chords.min(initial=np.inf) + 2)
        if not len(candidates):
            return np.inf, None
        distances_m = np.floor(
            np.arcsin(np.minimum(chords[candidates] / _EARTH_DIAMETER_M, 1))
            * _EARTH_DIAMETER_M
            + 0.5
        )
        return distances_m.min(), candidates[distances_m.argmin()]


def _find_mutual_nearest_pairs(
    left: _PointSet, right: _PointSet, max_distance_m: int
) -> Iterator[tuple]:
    for start in range(len(left.ids)):
        chain = [start] if left.is_open[start] else []
        while chain:
            current_side, other_side = (
                (left, right) if len(chain) % 2 else (right, left)
            )
            distance_m, neighbour = other_side.nearest(current_side.axes[:, chain[-1]])
            if distance_m > max_distance_m:
                current_side.is_open[chain.pop()] = False
            elif len(chain) > 1 and neighbour == chain[-2]:
                endpoints = {current_side: chain.pop(), other_side: chain.pop()}
                left.is_open[endpoints[left]] = right.is_open[endpoints[right]] = False
                yield int(distance_m), left.ids[endpoints[left]], right.ids[
                    endpoints[right]
                ]
            else:
                chain.append(neighbour)


def match_by_nearest_chain(
    points_pdf: pd.DataFrame, max_distance_m: int
) -> pd.DataFrame:
    """Match points (`id`, `is_left`, x, y, z) and return `distance_m`, `left_id` and `right_id`."""
    left = _PointSet(points_pdf[points_pdf["is_left"]])
    right = _PointSet(points_pdf[~points_pdf["is_left"]])
    matches = _find_mutual_nearest_pairs(left, right, max_distance_m)
    return pd.DataFrame(matches, columns=["distance_m", "left_id", "right_id"])
