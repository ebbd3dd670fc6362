import random

from ridgeline.operators import connected


def test_chain_of_a_thousand_takes_few_rounds(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(connected, "checkpointed", lambda df, cut=connected.checkpointed: saved.append(1) or cut(df))
    names = [f"n{i:04}" for i in range(1000)]
    ring, rnd = names[:], random.Random(4)
    rnd.shuffle(ring)
    # An ordered chain, a shuffled one, and a node alone.
    links = [(i, i + 1) for i in range(999)] + [(i + 2000, i + 2001) for i in range(999)]
    nodes = list(enumerate(names)) + [(i + 2000, f"m{n}") for i, n in enumerate(ring)] + [(5000, "z")]
    found = connected.smallest_labels(spark.createDataFrame(nodes, "node long, label string"),
                                      spark.createDataFrame(links + [(b, a) for a, b in links], "node long, other long"))
    expected = {i: "n0000" if i < 1000 else "mn0000" if i < 5000 else "z" for i, _ in nodes}
    assert {r.node: r.label for r in found.collect()} == expected
    assert (len(saved) - 2) / 2 < 20
