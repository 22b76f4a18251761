"""Block and allow rules for urls, by a range join over reversed host names.

A rule names a host and the start of a path. Written with the host's labels
reversed, ``example.net`` + ``/en/`` becomes ``net.example//en/``, and the urls
that it fits are one interval of such keys. Intervals of rules nest or are
apart, so a sweep in key order needs the last rule that began and the stack of
rules around it: the first of the stack that still holds the url wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column; both empty without ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _key(host: Column, path: Column, labels: Column) -> Column:
    """The last ``labels`` labels of the host, reversed, a slash, and the path."""
    return F.concat(F.array_join(F.slice(F.reverse(F.split(host, r"\.")), F.lit(1), labels), "."), F.lit("/"), path)


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules around it, the innermost (itself) first."""
    host = F.translate("host", UPPER, LOWER)
    keyed = (rules.where("host is not null and path is not null")
             .groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", _key(F.col("host"), F.col("path"), F.size(F.split("host", r"\.")))))
    rule = F.struct(F.length("key").alias("size"), "key", F.concat("host", "path").alias("rule"), "verdict")
    starts = keyed.select("key", F.explode(F.expr(
        "transform(sequence(length(host) + 1, length(key)), n -> substring(key, 1, n))")).alias("around"))
    outer = keyed.select(F.col("key").alias("around"), rule.alias("outer"))
    return starts.join(outer, "around").groupBy("key").agg(F.sort_array(F.collect_list("outer"), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the winning ``rule`` and its ``verdict`` for every page.

    ``pages`` has page_id and url; ``rules`` has host, path and verdict. A rule fits
    its host and all subdomains, where the url's path starts with the rule's. The
    longest rule wins; of equal rules, the greater verdict (block before allow).
    Urls that no rule fits, null and unreadable ones included, have a null rule
    and the ``default`` verdict. Repeated rows stay repeated.

    Urls are dealt evenly into slices, whatever their host, and every slice gets
    all rules; each slice is swept in key order, which Spark sorts on disk if need be.
    """
    spark = pages.sparkSession
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host, path = url_parts("url")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .groupBy("page_id", "host", "path").agg(F.count("*").alias("copies"))
            .withColumn("slice", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices)).cast("int")))
    labels = F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(deepest)))
    asked = (urls.withColumn("labels", F.explode(labels))
             .select("slice", _key(F.col("host"), F.col("path"), F.col("labels")).alias("key"),
                     F.struct("page_id", "host", "path", "copies").alias("page")))
    begun = _stacks(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sweep = Window.partitionBy("slice").orderBy("key", F.col("page").isNotNull())
    swept = (asked.unionByName(begun, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("page is not null")
             .withColumn("best", F.expr("get(filter(stack, r -> startswith(key, r.key)), 0)")))
    best = F.max(F.when(F.col("best").isNotNull(),
                        F.struct(F.length("best.rule"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))))
    return (swept.groupBy("slice", "page").agg(best.alias("best"))
            .select("page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("page_id", "host", "path", "rule", "verdict"))
