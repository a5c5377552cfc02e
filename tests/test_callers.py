"""Jobs on callers against plain loops, on small made-up calls full of ties."""

import random
from collections import defaultdict

import pytest

from callstream.plans import callers

SCHEMA = ("seq long, station_id string, call_index int, call_out string, call_in string, "
          "call_time long, call_type string, duration long, arrival_ts timestamp")
MINUTE = 60_000


def table(spark, folder, rows):
    """Write calls (station, caller, callee, time, outcome, duration), some of them twice."""
    full = [(i, s, 1, a, b, t, kind, length, None) for i, (s, a, b, t, kind, length) in enumerate(rows)]
    (spark.createDataFrame(full + full[::3], SCHEMA).repartition(3)
     .write.parquet(f"{folder}/station_logs.parquet"))
    return str(folder)


def made_up(seed, count=900):
    """Calls made up for the test; one caller places a third of them."""
    pick = random.Random(seed)
    numbers = ["hot", "a", "b", "c", "d", "", None]
    return [(pick.choice(["s1", "s2", "s3", None]),
             "hot" if pick.random() < 0.33 else pick.choice(numbers), pick.choice(numbers),
             pick.choice([None, *[pick.randrange(-40, 160) * MINUTE] * 9]),
             pick.choice(["success", "success", "fail", None]),
             pick.choice([None, -5, 0, MINUTE, 3 * MINUTE, 9 * MINUTE])) for _ in range(count)]


def latest_rivals(rows):
    kept = [(t, i, s, a, t + length) for i, (s, a, _, t, kind, length) in enumerate(rows)
            if kind == "success" and None not in (s, a, t, length) and length > 0]
    for t, i, s, a, _ in kept:
        fits = [(end, j, other) for start, j, other, b, end in kept
                if b == a and other != s and (start, j) < (t, i) and end > t]
        if fits:
            end, j, other = max(fits)
            yield i, a, s, t, j, other, end


def chains(rows):
    lists = defaultdict(list)
    for i, (_, a, b, t, kind, _) in enumerate(rows):
        if None not in (a, b, t):
            lists[a, b].append((t, i, kind == "success"))
    for (a, b), calls in lists.items():
        chain = []
        for call in [*sorted(calls), None]:
            if chain and (call is None or chain[-1][2] or call[0] - chain[-1][0] > 5 * MINUTE):
                if not chain[0][2]:
                    yield (chain[0][1], a, b, chain[0][0], chain[-1][0],
                           sum(not reached for *_, reached in chain), chain[-1][2])
                chain = []
            chain.append(call)


def sessions(rows):
    lists = defaultdict(list)
    for _, a, b, t, _, length in rows:
        if None not in (a, t):
            lists[a].append((t, t + max(0, length or 0), b))
    for a, calls in lists.items():
        running = []
        for call in [*sorted(calls, key=lambda c: c[:2]), None]:
            if running and (call is None or call[0] > max(c[1] for c in running) + MINUTE):
                yield (a, running[0][0], max(c[1] for c in running), len(running),
                       len({c[2] for c in running} - {None}))
                running = []
            running.append(call)


@pytest.mark.parametrize("range_ms", [MINUTE, 7 * MINUTE, 1 << 40])
@pytest.mark.parametrize("job, loop", [(callers.calls_in_two_places, latest_rivals),
                                       (callers.redial_chains, chains),
                                       (callers.caller_sessions, sessions)])
def test_ranges_of_any_width_give_what_one_scan_gives(spark, tmp_path, job, loop, range_ms):
    rows = made_up(range_ms)
    found = job(spark, table(spark, tmp_path, rows), range_ms)
    want = sorted(loop(rows))
    assert len(want) > 15 and sorted(map(tuple, found.collect())) == want


def peeled(pairs):
    """The contacts of each number, and its core, found by taking away the least connected first."""
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, level = {n: len(others) for n, others in near.items()}, {}, 0
    while left:
        number = min(left, key=left.get)
        level = core[number] = max(level, left.pop(number))
        for other in near[number] & left.keys():
            left[other] -= 1
    return near, core


def test_circles_are_those_left_by_peeling(spark, tmp_path):
    # made-up numbers: a circle of six that all call each other, a hub, a chain and a pair
    pairs = [(f"c{i}", f"c{j}") for i in range(6) for j in range(i)]
    pairs += [("hub", f"x{i}") for i in range(60)] + [("hub", "c0"), ("hub", "c1")]
    pairs += [(f"n{i}", f"n{i + 1}") for i in range(30)] + [("p", "q"), ("q", "p"), ("p", "p")]
    rows = [("s", a, b, 0, "success", 1) for a, b in pairs] + [("s", "p", "r", 0, "fail", 1),
                                                              ("s", None, "r", 0, "success", 1)]
    near, core = peeled(pairs)
    found = callers.calling_circles(spark, table(spark, tmp_path, rows)).collect()
    assert {r.number: (r.contacts, r.core) for r in found} == {
        n: (len(near[n]), core[n]) for n in near}
    assert core["c0"] == 5 and core["hub"] == 2 and core["n3"] == 1


@pytest.mark.parametrize("few", [12, 1000])
def test_circles_are_the_same_when_only_touched_numbers_are_looked_at_again(spark, tmp_path, few):
    # made-up numbers: a circle of five, a hub, and a chain that falls from its end
    pairs = [(f"c{i}", f"c{j}") for i in range(5) for j in range(i)]
    pairs += [("c0", f"x{i}") for i in range(20)] + [(f"n{i}", f"n{i + 1}") for i in range(6)]
    near, core = peeled([*pairs, ("n0", "c1"), ("n0", "c2")])
    rows = [("s", a, b, 0, "success", 1) for a, b in [*pairs, ("n0", "c1"), ("n0", "c2")]]
    found = callers.calling_circles(spark, table(spark, tmp_path, rows), few).collect()
    assert len(found) == len(near) and set(core.values()) == {1, 2, 4}
    assert {r.number: (r.contacts, r.core) for r in found} == {n: (len(near[n]), core[n]) for n in near}


def test_common_routes_are_all_that_enough_callers_took(spark, tmp_path):
    pick = random.Random(5)
    rows = [(pick.choice("wwxyz"), f"caller{i % 12}", "x", pick.randrange(60), "fail", 0)
            for i in range(160)]
    # the same long way for two callers, and one that returns
    rows += [(f"far{k % 17}", who, "x", 1000 + k, "fail", 0) for who in ("m", "n") for k in range(20)]
    lists = defaultdict(list)
    for i, (s, a, _, t, _, _) in sorted(enumerate(rows), key=lambda r: (r[1][3], r[0])):
        if not lists[a] or lists[a][-1] != s:
            lists[a].append(s)
    for share in (1000, 5):
        took = defaultdict(set)
        for a, stops in lists.items():
            for i in range(len(stops)):
                for j in range(i + 3, len(stops) + 1):
                    took[tuple(stops[i:j])].add(a)
        want = {route: len(who) for route, who in took.items()
                if len(who) >= 2 and len(who) * share >= len(lists)}
        folder = tmp_path / str(share)
        found = callers.common_routes(spark, table(spark, folder, rows), 7, share).collect()
        assert {tuple(r.stations): r.callers for r in found} == want and len(found) == len(want)


def test_jobs_without_calls(spark, tmp_path):
    folder = table(spark, tmp_path, [])
    for job in (callers.calls_in_two_places, callers.redial_chains, callers.caller_sessions,
                callers.busiest_callers, callers.calling_circles, callers.common_routes):
        assert job(spark, folder).collect() == []
