"""Split candidate comparisons into bounded tiles to avoid materializing pairs as rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookups import lookup

TILE_KEYS = ("group", "tile")


def assign_join_sides(members: DataFrame) -> DataFrame:
    """Assign join sides to ``members (anchor, node, weight, family, probes)`` for ``assign_tiles``.

    Members of the same ``family`` need no comparison, so each anchor's largest family (``core``)
    is never compared with itself. Group ``2 * anchor`` compares non-core probe members with all
    members, and group ``2 * anchor + 1`` compares core probe members with non-core members.
    """
    largest_families = (
        members.groupBy("anchor", "family")
        .count()
        .groupBy("anchor")
        .agg(F.max(F.struct("count", "family"))["family"], F.count("*"))
        .toDF("anchor", "core", "families")
        .filter("families > 1")
    )
    sides_expr = """inline(array(
        struct(2 * anchor AS `group`, probes AND family != core AS on_left, true AS on_right),
        struct(2 * anchor + 1 AS `group`, probes AND family = core AS on_left,
               family != core AS on_right)))"""
    candidates = lookup(members, largest_families, "anchor", "inner")
    return candidates.selectExpr("node", "weight", sides_expr).filter(
        "on_left OR on_right"
    )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign ``members (group, node, weight, on_left, on_right)`` to tiles within their group.

    Each left-right pair in a group appears in exactly one ``tile``, and the total weight of each
    side of a tile is roughly bounded by ``capacity``. Groups missing either side are dropped.
    """

    def count_blocks(side: str):
        return F.ceil(F.sum(F.when(F.col(side), F.col("weight"))) / capacity)

    grids = members.groupBy("group").agg(
        count_blocks("on_left").alias("height"), count_blocks("on_right").alias("width")
    )
    with_coords = lookup(members, grids.dropna(), "group", "inner").withColumns(
        {
            "y": F.expr("pmod(xxhash64(node), height)"),
            "x": F.expr("pmod(xxhash64(node), width)"),
        }
    )
    tiles_expr = """explode(array_union(
        if(on_left, sequence(y * width, y * width + width - 1), array()),
        if(on_right, sequence(x, (height - 1) * width + x, width), array())))"""
    return with_coords.withColumn("tile", F.expr(tiles_expr)).selectExpr(
        "`group`",
        "tile",
        "node",
        "on_left AND tile div width = y AS on_left",
        "on_right AND tile % width = x AS on_right",
    )
