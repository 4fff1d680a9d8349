"""First-fit decreasing over size classes equals packing servers one by one."""

import random

from collections import Counter, defaultdict

from pyspark.sql import Row

from fleetplan.operators.binpack import MOVE_COLUMNS, first_fit_decreasing, move_list, pack_servers
from fleetplan.operators.classify import CatalogEntry


def brute_force(servers, cap_c, cap_m):
    """Plain first-fit decreasing, one server at a time."""
    order = sorted(servers, key=lambda s: (-s[0], -s[1]))
    machines = []  # [remaining cores, remaining memory, open to others]
    for c, m in order:
        if c > cap_c or m > cap_m:
            machines.append([0.0, 0.0, False])
            continue
        for mach in machines:
            if mach[2] and mach[0] - c >= 0 and mach[1] - m >= 0:
                mach[0] -= c
                mach[1] -= m
                break
        else:
            machines.append([cap_c - c, cap_m - m, True])
    return len(machines)


def as_classes(servers):
    counts = {}
    for s in servers:
        counts[s] = counts.get(s, 0) + 1
    return [(c, m, n) for (c, m), n in counts.items()]


def test_random_groups_match_brute_force():
    rng = random.Random(7)
    core_sizes = [0, 1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 96, 128]
    mem_sizes = [0, 16, 32, 64, 128, 256, 512, 768, 1024, 1536, 2048, 4096]
    for _ in range(400):
        n = rng.randint(1, 60)
        servers = [(float(rng.choice(core_sizes)), float(rng.choice(mem_sizes))) for _ in range(n)]
        cap = rng.choice([(48.0, 768.0), (96.0, 1536.0), (112.0, 3072.0), (16.0, 64.0)])
        assert first_fit_decreasing(as_classes(servers), *cap) == brute_force(servers, *cap)


def test_edge_cases():
    assert first_fit_decreasing([], 48.0, 768.0) == 0
    # only zero-size servers still need one machine
    assert first_fit_decreasing([(0.0, 0.0, 5)], 48.0, 768.0) == 1
    # an oversized server never shares its machine
    assert first_fit_decreasing([(200.0, 10.0, 1), (0.0, 0.0, 3)], 112.0, 3072.0) == 2
    # memory binds before cores
    assert first_fit_decreasing([(1.0, 512.0, 3)], 48.0, 768.0) == 3
    # exact fills
    assert first_fit_decreasing([(16.0, 256.0, 6)], 48.0, 768.0) == 2


def test_spark_grouping(spark):
    # made-up servers for the test
    rows = [
        Row(data_center="Dc1", app_tier="App", target="DL360-10-low", present_state_cores=c, present_state_ram_gb=m)
        for c, m in [(24.0, 128.0), (24.0, 128.0), (30.0, 700.0), (None, None), (18.0, None)]
    ] + [
        Row(data_center="Dc2", app_tier="Db", target="Oversize", present_state_cores=c, present_state_ram_gb=m)
        for c, m in [(192.0, 32.0), (100.0, 100.0), (12.0, 2000.0)]
    ]
    df = spark.createDataFrame(rows, "data_center string, app_tier string, target string, present_state_cores double, present_state_ram_gb double")
    catalog = [CatalogEntry("DL360-10-low", 48.0, 768.0), CatalogEntry("Oversize", 112.0, 3072.0)]
    out = {(r.data_center, r.target): r for r in pack_servers(df, catalog).collect()}
    low = out[("Dc1", "DL360-10-low")]
    assert (low.servers, low.machines, low.lower_bound) == (5, 2, 2)
    big = out[("Dc2", "Oversize")]
    assert (big.servers, big.machines) == (3, 2)


def test_move_list_fits_and_needs_no_more_machines(spark):
    # made-up servers for the test: one size is very frequent, some rows repeat
    rng = random.Random(5)
    rows = []
    for k in range(3000):
        cores, memory = (8.0, 64.0) if k % 3 else (rng.choice([None, 0.0, 2.0, 16.0, 30.0, 60.0]), rng.choice([None, 32.0, 500.0, 900.0]))
        target = rng.choice(["", "low", "low", "big"])
        rows.append((f"h{k // 2 if k < 100 else k}", "a/b" if k % 5 else "a", "b" if k % 7 else None, rng.choice(["One", "Many", "Many"]), target, cores, memory))
    types = ["string"] * 5 + ["double"] * 2
    schema = ", ".join(f"{c} {t}" for c, t in zip(MOVE_COLUMNS, types, strict=True))
    servers = spark.createDataFrame(rows, schema).repartition(6)
    catalog = [CatalogEntry("low", 48.0, 768.0), CatalogEntry("big", 112.0, 3072.0)]
    capacity = {"low": (48.0, 768.0), "big": (112.0, 3072.0)}
    moves = move_list(servers, catalog).collect()
    assert Counter(tuple(r)[:-1] for r in moves) == Counter(rows)
    machines = defaultdict(list)
    for r in moves:
        assert (r.machine is None) == (r.target == "")
        if r.machine:
            machines[r.machine].append(r)
    used = Counter()
    for on in machines.values():
        assert len({(r.data_center, r.app_tier, r.consolidate, r.target) for r in on}) == 1
        cores, memory = (sum(r[c] or 0 for r in on) for c in ("present_state_cores", "present_state_ram_gb"))
        assert len(on) == 1 or on[0].consolidate == "Many" and cores <= capacity[on[0].target][0] and memory <= capacity[on[0].target][1]
        used[on[0].data_center, on[0].app_tier, on[0].target] += on[0].consolidate == "Many"
    packed = pack_servers(servers.filter("consolidate = 'Many' AND target != ''"), catalog).collect()
    assert {(r.data_center, r.app_tier, r.target): r.machines for r in packed} == dict(used)
