import random

from ordermill.llm.components import connected_components, joined_components
from ordermill.session import work_dir


def test_components_grow_with_more_links(spark):
    def store(table):
        path = work_dir(spark, "components")
        table.write.parquet(path)
        return spark.read.parquet(path)

    def expected(links):
        of = {n: n for link in links for n in link if link[0] != link[1]}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                if a != b and of[a] != of[b]:
                    of[a] = of[b] = min(of[a], of[b])
                    changed = True
        return of

    rng = random.Random(5)
    # A long chain, a star, random links, a repeated link and a link of a node to itself.
    first = [(i, i + 1) for i in range(-9, 3)] + [(50, i) for i in range(51, 58)] + [(90, 91), (91, 90), (99, 99)]
    more = [(rng.randrange(-9, 120), rng.randrange(40, 120)) for _ in range(20)]
    groups = store(connected_components(spark.createDataFrame(first, "a long, b long"), store))
    assert {r.node: r.component for r in groups.collect()} == expected(first)
    joined = joined_components(groups, spark.createDataFrame(more, "a long, b long"), store).collect()
    assert len(joined) == len({r.node for r in joined})
    assert {r.node: r.component for r in joined} == expected(first + more)
    same = joined_components(groups, spark.createDataFrame([], "a long, b long"), store)
    assert {r.node: r.component for r in same.collect()} == expected(first)
