"""Connected components of a large undirected graph, as joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import RunFolder


def connected_components(links: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; linked nodes share one root.

    Each pass hooks every node to its smallest neighbour, follows those pointers to their end,
    and contracts the graph. The number of links falls with every pass, and no node's
    neighbours are ever gathered in one place. An empty table of links gives an empty result.
    """
    edges = folder.write(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        f"{name}_links_0",
    )
    labels = None
    step = 0
    while labels is None or not edges.isEmpty():
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("b"))
        roots = _follow(
            folder.write(hooks.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), f"{name}_hooks_{step}"),
            folder,
            f"{name}_roots_{step}",
        )
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = folder.write(
                labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                f"{name}_labels_{step}",
            )
        ends = edges
        for end in ("a", "b"):
            to = roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
            ends = ends.join(to, end)
        edges = folder.write(
            ends.where("a_root <> b_root")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .distinct(),
            f"{name}_links_{step}",
        )
    return labels


def _follow(pointers: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """Replace each root by its root's root until nothing moves."""
    step = 0
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = pointers.join(onward, "root").where("next <> root")
        if moved.isEmpty():
            return pointers
        step += 1
        pointers = folder.write(
            pointers.join(onward, "root").select("node", F.col("next").alias("root")), f"{name}_{step}"
        )
