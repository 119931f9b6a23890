"""Allow and block rules for web addresses, looked up by their rarest literal token.

A rule names a host and the beginning of a path, such as ``example.org/news/``. It fits the
host, its subdomains, and every path that begins so. Each rule is indexed under the one of its
literal tokens (host labels, whole path segments) that the fewest addresses have. An address's
own tokens fetch candidate rules, and only those run their regular expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = "://([^/?#]*)([^?#]*)"
#: Characters with a meaning in regular expressions.
SPECIAL = r"([\\\[\](){}.*+?^$|])"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path without query and fragment; empty where there's no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, ADDRESS, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def literal_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments; a segment carries a slash to tell it from a label."""
    labels = F.filter(F.split(host, r"\."), lambda t: t != "")
    segments = F.transform(F.filter(F.split(path, "/"), lambda t: t != ""), lambda t: F.concat(F.lit("/"), t))
    return F.array_distinct(F.concat(labels, segments))


def rule_table(spark, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """(``host/path``, verdict) pairs as a table that :func:`judge_urls` takes."""
    pairs = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")


def _compiled(rules: DataFrame) -> DataFrame:
    """Per rule its pattern over host and path, its literal tokens, and a rank that is larger for longer rules.

    Of two equally long rules that fit, a blocking one wins, then the first in code-point order.
    The cut-off last segment of a path is no token, as addresses may go on with it.
    """
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    escape = lambda c: F.regexp_replace(c, SPECIAL, r"\\$1")
    whole = F.regexp_replace(path, "[^/]*$", "")
    order = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("block"), F.col("rule").alias("rule"))
    ordered = rules.where("rule is not null").distinct().select(
        "rule", "verdict", literal_tokens(host, whole).alias("tokens"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), escape(host), F.when(path == "", "(?:/|$)").otherwise(escape(path))).alias("pattern"),
        order.alias("order"))
    ranked = ordered.agg(F.sort_array(F.collect_list("order")).alias("all"))
    rank = ranked.select(F.posexplode("all").alias("rank", "order"))
    return ordered.join(rank, "order").drop("order")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, the longest ``rule`` that fits (else null) and its ``verdict`` (else ``default``).

    Columns of ``pages`` with these names are replaced; give only the columns that the result needs,
    as they are shuffled. Null, empty and odd addresses get the default; repeated rows stay. ``rules``
    (see :func:`rule_table`) is a list that people keep: it is broadcast if it is as small as that.
    """
    pages = pages.withColumns(dict(zip(("host", "path"), host_and_path(F.col(url)))))
    keep = [c for c in pages.columns if c not in ("rule", "verdict")]
    compiled = _compiled(rules)
    tokens = literal_tokens(F.col("host"), F.col("path"))
    wanted = compiled.select(F.explode("tokens").alias("token"), "rank")
    counts = pages.select(F.explode(tokens).alias("token")).join(
        bounded_broadcast(wanted.select("token").distinct()), "token").groupBy("token").count()
    rarest = wanted.join(counts, "token", "left").groupBy("rank").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")).getField("token").alias("of"))
    index = rarest.join(compiled.select("rank", "pattern"), "rank")

    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    numbered = pages.select(F.monotonically_increasing_id().alias("row_id"), row, F.concat("host", "path").alias("address"), tokens.alias("tokens"))
    rows = numbered.select("row_id", "row", "address", F.explode_outer("tokens").alias("token"))
    fits = F.when(F.regexp("address", F.col("pattern")), F.col("rank"))
    best = rows.join(bounded_broadcast(index), F.col("token") == F.col("of"), "left").groupBy("row_id", "row").agg(F.max(fits).alias("best"))
    named = compiled.select("rank", "rule", "verdict")
    return best.join(bounded_broadcast(named), F.col("best") == F.col("rank"), "left").select(
        "row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
