"""The blocked, parallel batch jobs against plain row-by-row simulations of
the event-driven rules, on random small inputs with a hot sensor, ties,
disorder, replayed copies and invalid rows. Inputs are made up for the test."""

import numpy as np
import pytest

from conftest import write_tables
from seqflow.operators.ordered import Blocking
from seqflow.plans import  lateness

SEEDS = [1, 2, 3]


def random_readings(seed, n=120):
    rng = np.random.default_rng(seed)
    rows, t, recv = [], 0, 1_000
    for i in range(n):
        seq = 10 * i + 5
        sid = ["hot", "hot", "hot", "a", "b", "B", "a_b"][int(rng.integers(0, 7))]
        t = int(t + rng.integers(-4000, 6000))
        recv += int(rng.integers(0, 300))
        temp = float(rng.choice([60.0, 61.0, 61.0, 62.0, 99.0, 101.0, 150.0]))
        if rng.random() < 0.05:
            temp = None
        rows.append((seq, sid, t, recv, temp))
        if rng.random() < 0.1:
            rows.append((seq, sid, t, recv, temp))  # replayed copy
    return rows


def valid(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] in seen or r[1] is None or r[2] is None or r[4] is None:
            continue
        seen.add(r[0])
        out.append(r)
    return out


def model_revisions(rows, size=10000, delay=5000, lateness_ms=5000):
    on, late, fired = {}, {}, []
    max_ts = None
    for seq, sid, ts, _, _ in valid(rows):
        wm = None if max_ts is None else max_ts - delay
        end = (ts // size + 1) * size
        key = (sid, end)
        if wm is None or wm < end - 1:
            on[key] = on.get(key, 0) + 1
        elif wm < end - 1 + lateness_ms:
            late[key] = late.get(key, 0) + 1
            fired.append((sid, end, on.get(key, 0) + late[key]))
        max_ts = ts if max_ts is None else max(max_ts, ts)
    fired += [(sid, end, c) for (sid, end), c in on.items()]
    first = {}
    for sid, end, c in fired:
        first[sid] = min(first.get(sid, (end, c)), (end, c))
    return sorted((sid, end, c, "first" if first[sid] == (end, c) else "update") for sid, end, c in fired)


def model_rising(rows, timer=500, event_time=False):
    vs = [(r[2] if event_time else r[3], r[0], r[1], r[4]) for r in valid(rows)]
    horizon = max(r[0] for r in vs)
    state, out = {}, []
    for clock, _, sid, temp in sorted(vs) if event_time else vs:
        prev, due = state.get(sid, (None, None))
        if due is not None and due <= clock:
            out.append((sid, due))
            due = None
        if prev is not None:
            if temp < prev and due is not None:
                due = None
            elif temp >= prev and due is None:
                due = clock + timer
        state[sid] = (temp, due)
    out += [(sid, due) for sid, (_, due) in state.items() if due is not None and due <= horizon]
    return sorted(out)


def model_fire(rows, smoke):
    events = [(r[0], "r", r) for r in valid(rows)] + \
             [(s[0], "s", s) for s in smoke if s[3] is not None]
    level, out = "LOW", []
    for seq, kind, row in sorted(events, key=lambda e: e[0]):
        if kind == "s":
            level = "HIGH" if row[3] > 0.8 else "LOW"
        elif level == "HIGH" and row[4] > 100.0:
            out.append((seq, row[2]))
    return out


@pytest.mark.parametrize("seed", SEEDS)
def test_revisions_match_row_by_row_model(spark, tmp_path, seed):
    rows = random_readings(seed)
    root = write_tables(spark, str(tmp_path), sensor_readings=rows)
    for blocking in (Blocking(), Blocking(rows_per_block=9)):
        got = sorted(tuple(r) for r in lateness.window_count_revisions(spark, root, blocking=blocking).collect())
        assert got == model_revisions(rows)
