"""A URL filter: fixed rules first, then a tree of path templates learnt for each host.

Numbers and long ids in a path become wildcards at once. The tree is then built from the root down.
Where a node has many rare children they become one wildcard, and labelled siblings that cannot be
told apart become one branch, so that they pool their evidence. A template is blocked when the
smoothed share of unwanted URLs among its labelled ones is high. Only built-in functions are used.

A null URL, or one without ``://``, has an empty host and path. A null label is no label, and a
template without labels is allowed. Of equally long rules the first wins. Repeated rows each count
and each get a verdict. Other columns are kept, unless a result column has the same name.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit, when

from hailmill.llm.frames import (
    SALT_BITMASK,
    aggregate,
    explode_salts,
    add_salt,
    unwrap_rows,
    with_group_aggregates,
    wrap_rows,
)
from hailmill.sources.scratch import materialise

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PATH_SHAPE_SQL = (
    "regexp_replace(regexp_replace(path, '[0-9a-fA-F-]{16,}', '{id}'), '[0-9]+', '{n}')"
)
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """How the tree generalises and when it blocks.

    A child with fewer than ``min_support`` URLs is rare, and ``min_fanout`` rare siblings make a
    wildcard. A branch stands out from its siblings from a z-score of ``significance``; those that
    stand out merge only within one of ``purity_bands`` bands. ``smoothing`` is added to both the
    unwanted and the wanted count. Below ``merged_levels``, segments stay in the template as they
    are, with only their numbers and ids as wildcards.
    """

    min_support: int = 5
    min_fanout: int = 8
    significance: float = 2.0
    purity_bands: int = 5
    smoothing: float = 1.0
    block_purity: float = 0.85
    merged_levels: int = 8


def _with_rules(pages: DataFrame, rules: Sequence[Rule], label: Column) -> DataFrame:
    """Wrapped pages with host, path, rule, shape and label. A rule's verdict overrules a label."""
    part = (
        f"coalesce(regexp_extract(CAST(url AS string), '{_HOST_AND_PATH}', {{}}), '')"
    )
    host = (
        f"translate({part.format(1)}, '{ascii_uppercase}', '{ascii_lowercase}') AS host"
    )
    fitting = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return (
        wrap_rows(
            pages,
            host,
            f"{part.format(2)} AS path",
            label.cast("boolean").alias("label"),
        )
        .withColumn("fit", coalesce(*fitting, lit(None).cast("array<string>")))
        .selectExpr(
            "row",
            "host",
            "path",
            "fit[0] AS rule",
            "fit[1] AS ruling",
            f"{_PATH_SHAPE_SQL} AS shape",
            "coalesce(fit[1] = 'block', label) AS label",
        )
    )


def _extend_templates(shapes: DataFrame, level: int, tree: TreeSettings) -> DataFrame:
    """Extend the template of each shape by the branch that its segment at ``level`` falls in."""
    branches = with_group_aggregates(
        shapes.selectExpr("*", f"segments[{level}] AS segment"),
        ["host", "template", "segment"],
        *(f"sum({count}) AS branch_{count}" for count in _COUNT_COLUMNS),
        "count(*) AS branch_shapes",
        spread_by="shape",
    ).selectExpr("*", f"branch_urls < {tree.min_support} AS rare")
    nodes = with_group_aggregates(
        materialise(branches),
        ["host", "template"],
        "round(sum(int(rare) / branch_shapes)) AS rare_children",
        "sum(labelled) AS node_labelled",
        "try_divide(sum(unwanted), sum(labelled)) AS node_rate",
        spread_by="shape",
    )
    # The two-proportion test of a branch against its siblings, squared to avoid any division by 0.
    alike = f"""pow(branch_unwanted - branch_labelled * node_rate, 2) <= 1e-9
        + {tree.significance**2} * node_rate * (1 - node_rate)
        * branch_labelled * (1 - branch_labelled / node_labelled)"""
    band = f"int({tree.purity_bands} * branch_unwanted / (branch_labelled + 1e-6))"
    branch = f"""CASE
        WHEN rare THEN if(rare_children >= {tree.min_fanout}, '*', segment)
        WHEN branch_labelled < {tree.min_support} OR branch_labelled = node_labelled THEN segment
        WHEN {alike} THEN '{{alike}}'
        ELSE concat('{{band ', {band}, '}}') END"""
    extended = nodes.withColumn("template", expr(f"concat(template, '/', {branch})"))
    return extended.select(shapes.columns)


def _build_templates(urls: DataFrame, tree: TreeSettings) -> DataFrame:
    """The template of each host and shape, and the purity of that template."""
    counted = aggregate(
        urls,
        ["host", "shape"],
        "count(*) AS urls",
        "count(label) AS labelled",
        "count_if(label) AS unwanted",
        SALT_BITMASK,
    )
    shapes = materialise(
        counted.withColumnRenamed("salts", "url_salts").selectExpr(
            "*", "split(shape, '/') AS segments", "'' AS template"
        )
    )
    # A path starts with a slash, so its first segment is empty and stands for the root.
    depth = min(
        shapes.selectExpr("max(size(segments)) - 1").first()[0] or 0, tree.merged_levels
    )
    leaves = shapes.filter("size(segments) = 1")
    for level in range(1, depth + 1):
        shapes = materialise(
            _extend_templates(shapes.filter(f"size(segments) > {level}"), level, tree)
        )
        ended = (
            shapes if level == depth else shapes.filter(f"size(segments) = {level + 1}")
        )
        leaves = leaves.unionByName(ended)
    whole = f"concat_ws('/', template, slice(segments, {depth + 2}, size(segments)))"
    smoothing = float(tree.smoothing)
    return with_group_aggregates(
        leaves.withColumn("template", expr(whole)),
        ["host", "template"],
        f"(sum(unwanted) + {smoothing}D) / (sum(labelled) + {2 * smoothing}D) AS purity",
        spread_by="shape",
    ).selectExpr("host", "shape", "template", "purity", "url_salts AS salts")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: str | None = None,
    tree: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host, path, rule, verdict, template, purity`` to rows that have a ``url``.

    The tree learns from the URLs that a rule decides, and from the boolean column named by
    ``unwanted`` if there is one. It judges the URLs that no rule fits.
    """
    label = col(unwanted) if unwanted else lit(None)
    urls = add_salt(_with_rules(pages, rules, label), "row.url")
    learnt = f"if(purity >= {tree.block_purity}, 'block', 'allow')"
    judged = urls.join(
        explode_salts(_build_templates(urls, tree)), ["host", "shape", "salt"]
    ).selectExpr("*", f"coalesce(ruling, {learnt}) AS verdict")
    return unwrap_rows(judged, "host", "path", "rule", "verdict", "template", "purity")
