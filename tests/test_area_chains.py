"""Parent chains of made-up areas: very long ones, and loops with branches, against a plain walk."""

import random

from changeflow.operators.areas import hierarchy_paths
from changeflow.session import new_output_dir
from changeflow.sinks.files import write_table


def chains(spark, areas):
    out, saved = new_output_dir(spark, "area_chains"), []

    def save(df, name):
        saved.append(name)
        return write_table(df, f"{out}/{name}")

    found = hierarchy_paths(spark.createDataFrame(areas, "ID string, CODE string, PCODE string"), save)
    return {r["ID"]: (r["ancestors"], r["depth"], r["top_code"], r["status"]) for r in found.collect()}, len(saved)


def walked(areas):
    by_code, want = {}, {}
    for area in areas:
        by_code.setdefault(area[1], []).append(area)
    for key, own, up in areas:
        reached, status = [], None
        while status is None:
            parents = by_code.get(up, []) if up is not None else []
            if up is None or len(parents) != 1:
                status = "top" if up is None else "ambiguous" if parents else "orphan"
            elif parents[0][0] == key or up in reached:
                status = "loop"
            else:
                reached.append(up)
                up = parents[0][2]
        want[key] = (reached, len(reached), reached[-1] if reached else own, status)
    return want


def test_a_thousand_levels_take_few_rounds(spark):
    areas = [(str(i), f"c{i}", f"c{i - 1}" if i else None) for i in range(1000)]
    got, rounds = chains(spark, areas)
    assert rounds <= 11
    assert got == walked(areas)


def test_loops_branches_and_repeated_codes(spark):
    rng = random.Random(5)
    areas = [(str(i), rng.choice([f"c{i}", f"c{i}", f"c{i}", f"c{i // 7}", None]), rng.choice([f"c{rng.randrange(90)}", f"c{(i + 1) % 80}", f"c{i}", None])) for i in range(80)]
    ring = [(f"r{i}", f"r{i}", f"r{(i + 1) % 9}") for i in range(9)] + [("tail", None, "t1"), ("t1", "t1", "t2"), ("t2", "t2", "r4")]
    got, _ = chains(spark, areas + ring)
    assert got == walked(areas + ring)
    assert {status for *_, status in got.values()} == {"top", "orphan", "ambiguous", "loop"}
