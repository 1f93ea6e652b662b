"""Parent links among objects that wait to be published: loops, and the order in which objects can be sent.

An object can only be sent once its parents are there, so objects whose parents
lead back to themselves block each other and all that descends from them.

Loops are the strongly connected parts of the graph of parent links. Every
object first learns the smallest path that it reaches, and then, among objects
with the same one, the smallest that reaches it. Where both are the same, the
object is in a loop with that path. Labels jump along earlier labels, so long
loops take few rounds. Links between different labels can't be part of a loop
and leave before the next pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsheet.session import stored


def _kept(rows: DataFrame) -> DataFrame:
    """The rows as a table of their real size. Sizes that Spark only estimates would multiply with every round."""
    return stored(rows, "loops")


def links_in_run(objects: DataFrame) -> DataFrame:
    """Distinct ``(path, parent)`` between objects of one run, from ``(run_id, path, collection, code, parents)``.

    An element of ``parents`` names the objects of the run with that path, or with that code in the child's collection.
    """
    named = objects.select("run_id", "path", "collection", F.explode("parents").alias("id")).where("id is not null")
    by_path = objects.select("run_id", F.col("path").alias("id"), F.col("path").alias("parent"))
    by_code = objects.select("run_id", "collection", F.col("code").alias("id"), F.col("path").alias("parent"))
    return named.join(by_path, ["run_id", "id"]).select("path", "parent").unionByName(
        named.join(by_code, ["run_id", "collection", "id"]).select("path", "parent")).distinct()


def _least_reached(links: DataFrame, start: str, end: str) -> DataFrame:
    """``(path, least)``: the smallest path among each object and all that it reaches from ``start`` to ``end``."""
    nodes = links.select(F.col(start).alias("path")).union(links.select(end)).distinct()
    labels = _kept(nodes.withColumn("least", F.col("path")))
    while True:
        ahead = labels.select(F.col("path").alias("next"), F.col("least").alias("further"))
        stepped = links.join(ahead, F.col(end) == F.col("next")).select(F.col(start).alias("path"), "further")
        jumped = labels.join(ahead, F.col("least") == F.col("next")).select("path", "further")
        found = stepped.union(jumped).groupBy("path").agg(F.min("further").alias("further"))
        labels = _kept(labels.join(found, "path", "left").select(
            "path", F.least("least", "further").alias("least"), (F.col("further") < F.col("least")).alias("changed")))
        changed = not labels.where("changed").isEmpty()
        labels = labels.drop("changed")
        if not changed:
            return labels


def _labelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` with the labels of both ends, as ``of_path`` and ``of_parent``."""
    return links.join(labels.select("path", F.col("least").alias("of_path")), "path").join(
        labels.select(F.col("path").alias("parent"), F.col("least").alias("of_parent")), "parent")


def loops(links: DataFrame) -> DataFrame:
    """``(path, loop_path)`` of every object in a loop; ``loop_path`` is the smallest path of all objects in it.

    ``links`` has ``(path, parent)``. An object that links to itself is a loop. Loops that share an object are one.
    """
    found = [links.select("path", F.col("parent").alias("loop_path")).limit(0)]
    left = _kept(links)
    while True:
        # What has no parent left, or no child, is in no loop.
        left = _kept(left.join(left.select(F.col("path").alias("parent")).distinct(), "parent", "left_semi")
                           .join(left.select(F.col("parent").alias("path")).distinct(), "path", "left_semi"))
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        inside = _kept(_labelled(left, _least_reached(left, "path", "parent")).where("of_path = of_parent").select(
            "path", "parent", F.col("of_path").alias("reached")))
        if inside.isEmpty():
            return reduce(DataFrame.unionByName, found)
        both = _kept(_labelled(inside, _least_reached(inside, "parent", "path")))
        closed = (F.col("of_path") == F.col("reached")) & (F.col("of_parent") == F.col("reached"))
        found.append(both.where(closed).select("path", F.col("reached").alias("loop_path")).distinct())
        left = both.where("of_path = of_parent").where(~closed).select("path", "parent")


def blocked_by_loops(links: DataFrame, in_loops: DataFrame) -> DataFrame:
    """``(path, loop_path)`` of all objects in loops and all that descend from them, with the smallest such loop."""
    known = news = _kept(in_loops)
    while not news.isEmpty():
        reached = links.join(news.select(F.col("path").alias("parent"), "loop_path"), "parent").groupBy("path").agg(
            F.min("loop_path").alias("loop_path"))
        old = known.select("path", F.col("loop_path").alias("old"))
        news = _kept(reached.join(old, "path", "left").where("old is null or loop_path < old").drop("old"))
        known = _kept(known.unionByName(news).groupBy("path").agg(F.min("loop_path").alias("loop_path")))
    return known


def publish_waves(objects: DataFrame) -> DataFrame:
    """``(run_id, path, wave, loop_path)``: when each object can be sent, or the loop that blocks it.

    Objects without a parent in their run are the first wave. Each further wave holds the objects whose last parent is
    in the wave before. The work of a round follows the links that still wait.
    """
    links = _kept(links_in_run(objects))
    blocked = blocked_by_loops(links, loops(links))
    waiting = _kept(links.join(blocked, "path", "left_anti"))
    wave, sent = 1, objects.select("path").join(links.select("path").distinct(), "path", "left_anti")
    waves = [sent.withColumn("wave", F.lit(wave).cast("bigint"))]
    while not waiting.isEmpty():
        wave += 1
        left = _kept(waiting.join(sent.withColumnRenamed("path", "parent"), "parent", "left_anti"))
        sent = _kept(waiting.select("path").distinct().join(left.select("path").distinct(), "path", "left_anti"))
        waves.append(sent.withColumn("wave", F.lit(wave).cast("bigint")))
        waiting = left
    return (objects.select("run_id", "path").join(reduce(DataFrame.unionByName, waves), "path", "left")
            .join(blocked, "path", "left").select("run_id", "path", "wave", "loop_path"))
