"""Density-based clustering (DBSCAN) in the plane as grid joins and connected components.

Grid cells are so small that all points of a cell are neighbours. A cell with enough points
therefore has core points only, in one cluster, and none of its pairs is ever formed. Pairs
are looked at only around thinly filled cells and between cells, so the work grows with the
number of points even where a third of them lie in one spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.components import connected_components
from orchard.session import materialise

#: Cells per eps in each direction; a little over the square root of two, so that a cell's diagonal is below eps.
CELLS = 1.4143
#: Each cell is represented by one core point for each of so many by so many squares.
SQUARES = 8


def cell_neighbours(cells: DataFrame) -> DataFrame:
    """``cells`` once for each cell ``(nx, ny)`` that may hold points within eps of them."""
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in range(-2, 3) for dy in range(-2, 3)])
    return (cells.withColumn("_step", F.explode(steps))
            .withColumns({"nx": F.col("cx") + F.col("_step.dx"), "ny": F.col("cy") + F.col("_step.dy")}).drop("_step"))


def within_reach(points: DataFrame, others: DataFrame, eps: float, name: str) -> DataFrame:
    """``points`` with column ``name`` of each of ``others`` within eps (inclusive), themselves included."""
    others = others.select(F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("x").alias("_x"), F.col("y").alias("_y"),
                           F.col(name).alias("other"))
    near = (F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2 <= eps * eps
    return cell_neighbours(points).join(others, ["nx", "ny"]).where(near)


def linked_cells(cores: DataFrame, eps: float) -> DataFrame:
    """Every core cell ``(cx, cy, cell)`` with the ``label`` of its cluster, the smallest core id in it.

    Cells are linked by representatives first. Only cells that are neighbours but still in
    different clusters are then compared point by point, and only with the points that are
    within eps of the other cell's points' bounding box.
    """
    side = eps / CELLS
    square = [F.floor(F.col(axis) / side * SQUARES).alias(f"_{axis}") for axis in "xy"]
    chosen = (cores.groupBy("cx", "cy", "cell", *square).agg(F.min_by(F.struct("x", "y"), "id").alias("at"))
              .select("cx", "cy", "cell", "at.x", "at.y"))
    links = within_reach(chosen, chosen, eps, "cell").where("cell < other").select("cell", "other").distinct()
    cells = cores.groupBy("cx", "cy", "cell").agg(*[f(axis).alias(f"{name}_{axis}") for axis in "xy"
                                                    for name, f in (("least", F.min), ("most", F.max))])
    roots = connected_components(links, "cell", "other").withColumnRenamed("node", "cell")
    cells = materialise(cells.join(roots, "cell", "left").withColumn("root", F.coalesce("root", "cell")))

    others = cells.select(F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("root").alias("other"),
                          *[F.col(f"{name}_{axis}").alias(f"_{name}_{axis}") for axis in "xy" for name in ("least", "most")])
    apart = cell_neighbours(cells.select("cx", "cy", "root")).join(others, ["nx", "ny"]).where(F.col("root") != F.col("other"))
    gaps = [F.greatest(F.col(f"_least_{axis}") - F.col(axis), F.col(axis) - F.col(f"_most_{axis}"), F.lit(0.0)) for axis in "xy"]
    # a little over eps, as gaps are rounded
    edge = materialise(cores.select("cx", "cy", "x", "y").join(apart, ["cx", "cy"])
                       .where(gaps[0] ** 2 + gaps[1] ** 2 <= eps * eps * (1 + 1e-9))
                       .select("cx", "cy", "nx", "ny", "root", "other", "x", "y"))
    back = edge.select(F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("nx").alias("cx"), F.col("ny").alias("cy"),
                       F.col("x").alias("_x"), F.col("y").alias("_y"))
    near = (F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2 <= eps * eps
    late = (edge.where("root < other").join(back, ["cx", "cy", "nx", "ny"]).where(near).select("root", "other").distinct())
    merged = connected_components(late, "root", "other").select(F.col("node").alias("root"), F.col("root").alias("label"))
    return cells.join(merged, "root", "left").select("cx", "cy", "cell", F.coalesce("label", "root").alias("label"))


def dbscan(points: DataFrame, eps: float, min_pts: int) -> DataFrame:
    """DBSCAN over (id, x, y): cluster (smallest core id of its core component) and is_core.

    A point is core with at least min_pts points within eps, itself included. Border points
    join the smallest-named cluster among their core neighbours; noise gets a null cluster.
    """
    side = eps / CELLS
    own = points.select("id", "x", "y", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))
    own = materialise(own.join(own.groupBy("cx", "cy").agg(F.count("*").alias("held")), ["cx", "cy"]))
    thin = own.where(F.col("held") < min_pts)
    counted = within_reach(thin, own, eps, "id").groupBy("id").agg((F.count("*") >= min_pts).alias("is_core"))
    own = materialise(own.join(counted, "id", "left").withColumn("is_core", F.coalesce("is_core", F.lit(True))))
    cores = own.where("is_core").select("id", "x", "y", "cx", "cy")
    cores = cores.join(cores.groupBy("cx", "cy").agg(F.min("id").alias("cell")), ["cx", "cy"])
    labels = materialise(linked_cells(cores, eps).select("cx", "cy", "label"))
    labelled = cores.join(labels, ["cx", "cy"])
    border = (within_reach(own.where("not is_core").select("id", "x", "y", "cx", "cy"), labelled, eps, "label")
              .groupBy("id").agg(F.min("other").alias("cluster")))
    return (labelled.select("id", F.col("label").alias("cluster"), F.lit(True).alias("is_core"))
            .unionByName(own.where("not is_core").select("id", "is_core").join(border, "id", "left")
                         .select("id", "cluster", "is_core")))
