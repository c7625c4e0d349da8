from catalink.operators.components import connected_components


def test_components_match_union_find(spark):
    # A chain, a triangle, a pair and singletons.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "z"), ("z", "x"), ("m", "n")]
    nodes = sorted({n for e in edges for n in e} | {"s", "t"})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_long_chain_and_random_graph_match_union_find(spark):
    import random

    rng = random.Random(7)
    # A chain whose smallest id sits at one end, the slowest case for plain label propagation.
    chain = [f"c{i:04d}" for i in range(120)]
    edges = list(zip(chain[::-1][:-1], chain[::-1][1:]))
    others = [f"r{i:04d}" for i in range(300)]
    edges += [(rng.choice(others), rng.choice(others)) for _ in range(220)]
    nodes = sorted(set(chain) | set(others))
    want = _union_find(nodes, edges)
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want
