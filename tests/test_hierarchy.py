"""Root and depth by pointer jumping, against a walk in plain Python."""

from loadwright.operators.hierarchy import resolve_roots


def walk(parents):
    out = {}
    for node in parents:
        seen, cur, depth = {node}, node, 0
        while parents.get(cur) is not None and parents[cur] in parents:
            cur = parents[cur]
            depth += 1
            if cur in seen:
                out[node] = (None, None, True)
                break
            seen.add(cur)
        else:
            out[node] = (cur, depth, False)
    return out


def test_matches_plain_walk(spark):
    # A long chain, a cycle, a path into the cycle, a missing parent and a root.
    parents = {i: i - 1 for i in range(2, 60)}
    parents[1] = None
    parents.update({100: 101, 101: 102, 102: 100, 103: 100, 200: 999, 300: None})
    df = spark.createDataFrame(list(parents.items()), "id int, parent_id int")
    got = {r["id"]: (r["root_id"], r["depth"], r["in_cycle"])
           for r in resolve_roots(df).collect()}
    assert got == walk(parents)
