"""Greedy tour construction for a single district (a bounded group of neighbouring stops)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class TourLimits:
    """Constraints on a single tour.

    Attributes:
        capacity: Maximum number of bikes per truck.
        stops_per_kind: Separate limit on pickups and on drop-offs. Extra stops need another trip.
        reach_m: Maximum distance from the tour's most urgent stop, i.e. half the maximum leg length.
    """

    capacity: int = 60
    stops_per_kind: int = 3
    reach_m: int = 2_500


def _allocate_proportionally(requested: np.ndarray, total: int) -> np.ndarray:
    """Split `total` into integers proportional to `requested`, or return `requested` if it fits."""
    if requested.sum() <= total:
        return requested
    return np.diff(requested.cumsum() * total // requested.sum(), prepend=0)


class _District:
    """A district's stops, indexed from most to least urgent."""

    def __init__(self, stops: pd.DataFrame, limits: TourLimits):
        points = stops[["x", "y", "z"]].to_numpy()
        self._metres = np.linalg.norm(points[:, None] - points, axis=2)
        self._is_pickup = stops["is_pickup"].to_numpy()
        self._severity = stops["severity"].to_numpy()
        self._wanted = stops["wanted"].to_numpy()
        self._least = stops["least"].to_numpy()
        self._limits = limits

    def tours(self) -> Iterator[tuple[list[int], list[int]]]:
        """Yield the pickup and drop-off indices of each tour.

        Seed each tour with the most urgent unassigned stop. Add the nearest pickup while supply is
        below demand, and the nearest drop-off otherwise. If no such stop is feasible, add drop-offs
        supplied by the depot or, if the tour has no drop-offs, pickups to return to the depot.
        """
        limits = self._limits
        is_unassigned = np.ones(len(self._wanted), bool)
        while is_unassigned.any():
            stop = seed = int(is_unassigned.argmax())
            pickups, drop_offs = [], []
            while stop is not None:
                is_unassigned[stop] = False
                (pickups if self._is_pickup[stop] else drop_offs).append(stop)
                supply = self._wanted[pickups].sum()
                demand = self._wanted[drop_offs].sum()
                same_kind_count = np.where(
                    self._is_pickup, len(pickups), len(drop_offs)
                )
                is_feasible = (
                    is_unassigned
                    & (self._metres[seed] <= limits.reach_m)
                    & (same_kind_count < limits.stops_per_kind)
                    & (
                        np.where(self._is_pickup, supply, demand) + self._wanted
                        <= limits.capacity
                    )
                )
                balances_load = is_feasible & (self._is_pickup == (supply < demand))
                is_surplus_pickup = self._is_pickup & bool(drop_offs)
                candidates = np.flatnonzero(
                    balances_load
                    if balances_load.any()
                    else is_feasible & ~is_surplus_pickup
                )
                stop = min(candidates, key=self._metres[seed].__getitem__, default=None)
            yield pickups, drop_offs

    def in_driving_order(self, pickups: list[int], drop_offs: list[int]) -> list[int]:
        """Order drop-offs by severity, then distance, and prepend pickups by nearest neighbour."""
        first, *remaining = sorted(drop_offs or pickups)
        route = [first]
        while drop_offs and remaining:
            remaining.sort(
                key=lambda stop: (self._severity[stop], self._metres[route[-1], stop])
            )
            route.append(remaining.pop(0))
        remaining = [stop for stop in pickups if stop != first]
        while remaining:
            remaining.sort(key=self._metres[route[0]].__getitem__)
            route.insert(0, remaining.pop(0))
        return route

    def bikes(self, pickups: list[int], drop_offs: list[int]) -> dict[int, int]:
        """Return the bikes to move per stop. Pickups are sized to demand, with `least` as the minimum."""
        delivered = _allocate_proportionally(
            self._wanted[drop_offs], self._limits.capacity
        )
        min_pickup = _allocate_proportionally(
            self._least[pickups], self._limits.capacity
        )
        extra = _allocate_proportionally(
            self._wanted[pickups] - min_pickup,
            max(delivered.sum() - min_pickup.sum(), 0),
        )
        return dict(zip(pickups + drop_offs, [*(min_pickup + extra), *delivered]))


def build_tours(stops: pd.DataFrame, limits: TourLimits) -> pd.DataFrame:
    """Add `tour`, `stop_no` and `bikes` to a district's stops, which must be sorted most urgent first."""
    district = _District(stops, limits)
    assignments = {}
    for tour_id, tour_stops in enumerate(district.tours()):
        bikes_by_stop = district.bikes(*tour_stops)
        for stop_no, stop in enumerate(district.in_driving_order(*tour_stops), start=1):
            assignments[stops.index[stop]] = (tour_id, stop_no, bikes_by_stop[stop])
    plan_pdf = pd.DataFrame.from_dict(
        assignments, "index", columns=["tour", "stop_no", "bikes"]
    )
    return stops.join(plan_pdf)
