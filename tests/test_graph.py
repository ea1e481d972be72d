"""Connected components of long chains and of shared members."""

from snapgrid.operators.graph import bipartite_components


def test_a_long_chain_is_one_component(spark):
    links = [(f"f{(i * 37) % 251:03}", f"m{i}") for i in range(251)] + [(f"f{((i + 1) * 37) % 251:03}", f"m{i}") for i in range(250)]
    links += [("x1", "p"), ("x2", "p"), ("alone", None)]
    found = dict(map(tuple, bipartite_components(spark.createDataFrame(links, "f string, m string"), "f", "m").collect()))
    assert len(found) == 254
    assert {found[f"f{i:03}"] for i in range(251)} == {"f000"}
    assert (found["x1"], found["x2"], found["alone"]) == ("x1", "x1", "alone")
