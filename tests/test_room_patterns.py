"""Unusual hours, lasting changes, routes and groups of rooms, on made-up visits
with planted answers and against plain Python."""

import math
import os
import random

import numpy as np
from roomflow.operators.room_groups import rooms_used_alike
from roomflow.operators.routes import frequent_room_routes
from roomflow.operators.unusual_hours import unusual_room_hours
from roomflow.operators.use_changes import change_positions, room_use_changes
from roomflow.plans import queries
from tests.helpers import M

PERIODS = "corr_id string, user_id string, room_id string, start_ms long, end_ms long"
MONDAY = 1_769_990_400_000  # 2026-02-02


def _routes_by_walking(rows, min_people):
    """Unfolds every session's path into all its runs of three or more rooms."""
    taken = {}
    for user in {r[1] for r in rows if r[1] is not None}:
        paths, ended, session = [], None, 0
        for _, _, room, start, end in sorted((r for r in rows if r[1] == user and r[3] <= r[4]), key=lambda r: (r[3], r[0])):
            if ended is None or start - ended >= 10 * M:
                session += 1
                paths.append((session, []))
            if room is None:
                paths.append((session, []))
            elif not paths[-1][1] or paths[-1][1][-1] != room:
                paths[-1][1].append(room)
            ended = end if ended is None else max(ended, end)
        for session, path in paths:
            for a in range(len(path)):
                for b in range(a + 3, len(path) + 1):
                    taken.setdefault(tuple(path[a:b]), set()).add((user, session))
    counts = {route: (len({u for u, _ in s}), len(s)) for route, s in taken.items()}
    return {route: c for route, c in counts.items() if c[0] >= min_people}


def test_rhythms_odd_days_and_shuffled_dates_are_no_change():
    pick = np.random.default_rng(8)
    rooms = [pick.poisson(np.resize([40, 40, 40, 40, 40, 5, 0], 56)) for _ in range(60)]
    odd = [np.where(np.arange(56) == pick.integers(56), 400, r) for r in rooms]
    for series in (rooms, odd, [pick.permutation(r) for r in rooms]):
        assert sum(bool(change_positions(r)) for r in series) <= 6
    assert change_positions(np.repeat([10, 50, 20], 28)) == [28, 56] and change_positions(np.zeros(30, dtype=int)) == []
