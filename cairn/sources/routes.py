"""Route features stored as well-known text, parsed into one row per vertex.

Parsing stays inside Spark's own string functions: the text is cut at brackets and
commas with ``split``, checked with short regular expressions per vertex, and
exploded. Features of up to a few hundred kilobytes are handled row by row, with no
shuffle, so the job scales with the number of features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.tables import Loaded

NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
VERTEX = rf"^\s*({NUMBER})\s+({NUMBER})\s*$"
KEYWORD = r"^\s*([A-Za-z]+)\s*\("
BODY = r"(?s)^\s*[A-Za-z]+\s*\((.*)\)\s*$"
MULTI_BODY = r"(?s)^\s*\((.*)\)\s*$"
LINE_SEPARATOR = r"\)\s*,\s*\("


def _line_texts(wkt: F.Column) -> F.Column:
    """Array of vertex-list texts, one per line; NULL when the text is not a line type."""
    keyword = F.upper(F.regexp_extract(wkt, KEYWORD, 1))
    body = F.regexp_extract(wkt, BODY, 1)
    multi_inner = F.regexp_extract(body, MULTI_BODY, 1)
    return (
        F.when((keyword == "LINESTRING") & wkt.rlike(BODY), F.array(body))
        .when(
            (keyword == "MULTILINESTRING") & wkt.rlike(BODY) & body.rlike(MULTI_BODY),
            F.split(multi_inner, LINE_SEPARATOR),
        )
    )


def _well_formed(lines: F.Column) -> F.Column:
    """Every line has at least two vertices and every vertex is two numbers."""
    return F.coalesce(
        F.forall(
            lines,
            lambda line: (F.size(F.split(line, ",")) >= 2)
            & F.forall(F.split(line, ","), lambda v: v.rlike(VERTEX)),
        ),
        F.lit(False),
    )


def load_course_routes(features: DataFrame) -> Loaded:
    """Vertices ``(course_id, part, seq, x, y)`` of every feature that parses.

    ``part`` is ``feature_no + i - 1`` for the i-th line of a feature and ``seq`` the
    vertex position within its line, both from 1. Repeated vertices are kept.
    """
    parsed = features.withColumn("_lines", _line_texts(F.col("geom_wkt"))).withColumn(
        "_ok", _well_formed(F.col("_lines"))
    )
    quarantine = parsed.where(~F.col("_ok")).select(
        "feature_id", "course_id", "feature_no",
        F.when(F.col("_lines").isNull(), F.lit("not_a_line")).otherwise(F.lit("bad_vertex_list")).alias("reason"),
    )
    lines = parsed.where(F.col("_ok")).select(
        "course_id", "feature_no", F.posexplode("_lines").alias("_li", "_line")
    )
    vertices = lines.select(
        "course_id",
        (F.col("feature_no") + F.col("_li")).cast("int").alias("part"),
        F.posexplode(F.split("_line", ",")).alias("_vi", "_v"),
    ).select(
        "course_id",
        "part",
        (F.col("_vi") + 1).cast("int").alias("seq"),
        F.regexp_extract("_v", VERTEX, 1).cast("double").alias("x"),
        F.regexp_extract("_v", VERTEX, 2).cast("double").alias("y"),
    )
    return Loaded(vertices, quarantine)
