from placelink.operators.components import connected_components


def test_long_chains_and_repeated_links(spark):
    """Chains need no more than a few rounds, whatever their length."""
    chain = [(i, i + 1) for i in range(600)] + [(1001, 1000), (1000, 1001), (1002, 1000), (7, 7), (None, 3), (2000, 2000)]
    edges = spark.createDataFrame(chain, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(601)} | {i: 1000 for i in (1000, 1001, 1002)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
