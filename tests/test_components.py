"""Connected components of small graphs."""

from tessera.operators import components as module
from tessera.operators.components import components


def test_components_join_chains(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("a", "b")]
    found = {r.node: r.label for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert {found[f"{i:03}"] for i in range(41)} == {"000"} and found["b"] == "a"
    assert components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_a_large_group_with_common_neighbours_is_joined_once(spark, monkeypatch):
    followed, spread = [], module._spread
    monkeypatch.setattr(module, "_spread", lambda links: followed.append(links.count()) or spread(links))
    links = [(f"{centre}", f"{i:04}x") for i in range(500) for centre in ("0", "1", "2")] + [("7", "8"), ("8", "9")]
    found = {r.node: r.label for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert {found[n] for n in found if n not in "789"} == {"0"} and {found[n] for n in "789"} == {"7"} and len(found) == 506
    assert sum(followed) < 20
