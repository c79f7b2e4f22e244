"""Graph operators against brute-force Python on small hand-built inputs."""

import re

from bizlens.operators.graph import chain_depths, connected_components, subtree_sums
from bizlens.plans.tracker import subtree_rollup


def brute_components(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(label[a], label[b])
            for x in (a, b):
                if label[x] != m:
                    label[x] = m
                    changed = True
    return label


def test_components_match_brute_force(spark):
    nodes = [f"n{i:02d}" for i in range(20)]
    edges = [("n05", "n01"), ("n01", "n09"), ("n09", "n12"), ("n13", "n14"), ("n19", "n18"), ("n18", "n17"),
             ("n17", "n16"), ("n16", "n15"), ("n15", "n13"), ("n03", "n03")]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r.node: r.component for r in got} == brute_components(nodes, edges)


def brute_subtree(rows):
    parent = {r[0]: r[1] for r in rows}
    info = {r[0]: r for r in rows}
    out = {}
    for t in parent:
        below = set()
        for d in parent:
            seen, x = set(), parent.get(d)
            while x is not None and x in parent and x not in seen:
                if x == t:
                    below.add(d)
                    break
                seen.add(x)
                x = parent.get(x)
        below.discard(t)
        seen, x, depth = set(), t, 0
        while parent.get(x) is not None and parent[x] in parent:
            if x in seen:
                depth = None
                break
            seen.add(x)
            x = parent[x]
            depth += 1
        if depth is not None and x in seen:
            depth = None
        progress = [info[d][3] for d in below | {t} if info[d][3] is not None]
        out[t] = (len(below), depth, sum(1 for d in below if info[d][2]),
                  (sum(progress) / len(progress)) if progress else None)
    return out


def test_subtree_rollup_matches_brute_force(spark):
    # id, parent_id, completed, percent_progress; 99 is an unknown parent, 20-22 form a cycle, 30 points to itself
    rows = [
        (1, None, False, 10), (2, 1, True, 100), (3, 1, False, None), (4, 2, True, 50), (5, 4, False, 20),
        (6, 99, True, 70), (20, 22, False, 5), (21, 20, True, 15), (22, 21, False, None), (23, 22, True, 40),
        (30, 30, False, 0),
    ]
    df = spark.createDataFrame(rows, "id bigint, parent_id bigint, completed boolean, percent_progress int")
    got = {r.task_id: (r.descendants, r.depth, r.subtree_done, r.subtree_mean_progress)
           for r in subtree_rollup(df).collect()}
    assert got == brute_subtree(rows)


def test_deep_chain_takes_few_rounds(spark):
    # 1 <- 2 <- ... <- 300, each with the value 1
    chain = spark.range(1, 301).selectExpr("id AS node", "nullif(id - 1, 0) AS parent", "1L AS n")
    depths = {r.node: r.depth for r in chain_depths(chain.filter("parent IS NOT NULL")).collect()}
    assert depths == {node: node - 1 for node in range(2, 301)}
    assert {r.node: r.n for r in subtree_sums(chain, ["n"]).collect()} == {node: 301 - node for node in range(1, 301)}


def test_size_estimates_stay_small_over_many_rounds(spark, capsys):
    ring = spark.range(1000).selectExpr("id AS node", "(id + 1) % 1000 AS parent")
    depths = chain_depths(ring)
    assert {(r.depth, r.cycle) for r in depths.collect()} == {(None, 0)}
    depths.explain(mode="cost")
    digits = [int(power) for power in re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)]
    assert max(digits, default=0) < 40


def test_depths_without_links(spark):
    assert chain_depths(spark.createDataFrame([], "node bigint, parent bigint")).count() == 0
