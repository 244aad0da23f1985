"""URL verdicts from a list of host and path rules, and from mined token rules where the list is silent.

URLs that already have a verdict are transactions of their tokens and that
verdict. FP-growth finds token combinations that go with one verdict. Those
with enough support and confidence are kept, unless a part of the combination
is as sure by itself. Each kept rule is filed under its rarest token; a URL
looks up its tokens there and checks the few rules it finds.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.tables import documents, staged

#: Verdict by host and path; hosts stand for their subdomains, and the longest fitting rule wins.
LISTED = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}
SUPPORT, CONFIDENCE = 0.01, 0.8
#: For URLs that no rule covers.
OTHERWISE = "allow"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, listed: dict[str, str]) -> Column:
    """The longest fitting rule of the list, or null."""
    fits = []
    for rule in sorted(listed, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: scheme, host suffixes, path parts with digits folded, their first digit, and query keys."""
    suffixes = F.array(*[F.concat(F.lit("host="), F.substring_index(host, ".", -n)) for n in (1, 2, 3)])
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    shape = F.transform(parts, lambda p, i: F.concat(F.lit("path"), i, F.lit("="), F.regexp_replace(p, "[0-9]+", "9")))
    digit = F.transform(F.filter(parts, lambda p: p.rlike("^[0-9]")), lambda p: F.concat(F.lit("digit="), F.substr(p, F.lit(1), F.lit(1))))
    query = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda k: F.concat(F.lit("query="), k))
    return F.array_sort(F.array_distinct(F.concat(
        F.array(F.concat(F.lit("scheme="), F.substring_index(url, "://", 1))), suffixes, shape, digit, query)))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``tokens``, ``verdict``, ``confidence`` and ``support`` of the rules that hold in ``labelled`` (``tokens``, ``verdict``)."""
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = staged(found.filter(F.startswith(F.col("consequent")[0], F.lit("verdict="))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
        "confidence", "support"), "rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    less_one = rules.withColumn("part", F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))))
    implied = less_one.join(shorter, "part").filter("same = verdict AND sure >= confidence").select("tokens", "verdict")
    return rules.join(implied, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, listed: dict[str, str] | None = None, otherwise: str = OTHERWISE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (of the list, else null), ``verdict``, and
    ``mined`` (tokens of the mined rule that decided, else null) for every row.

    Of several mined rules the surest decides, then the one with most support,
    then the first by its tokens. Null URLs and those without ``://`` have an empty
    host and path and get the verdict ``otherwise``."""
    listed = LISTED if listed is None else listed
    url = F.col("url")
    parsed = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "rule", listed_rule(F.col("host"), F.col("path"), listed))
    verdicts = F.create_map(*[F.lit(x) for item in listed.items() for x in item]) if listed else F.lit(None).cast("map<string,string>")
    tokens = F.when(F.col("host") != "", url_tokens(url, F.col("host"), F.col("path")))
    judged = staged(parsed.withColumns({"listed": verdicts[F.col("rule")], "tokens": tokens}).drop("url"), "urls")

    rules = staged(mine_rules(judged.filter("listed IS NOT NULL").select("tokens", F.col("listed").alias("verdict"))), "mined")
    open_sets = judged.filter("listed IS NULL AND tokens IS NOT NULL").groupBy("tokens").count()
    used = open_sets.select(F.explode("tokens").alias("token"), "count").groupBy("token").agg(F.sum("count").alias("urls"))
    index = rules.withColumnRenamed("tokens", "needs").select("*", F.explode("needs").alias("token")).join(used, "token").groupBy(
        "needs", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("urls", "token")).alias("token"))
    best = F.struct((-F.col("confidence")).alias("c"), (-F.col("support")).alias("s"), "needs", "verdict")
    matched = open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token").filter(
        F.size(F.array_except("needs", "tokens")) == 0).groupBy("tokens").agg(F.min(best).alias("best"))
    columns = ["page_id", "host", "path", "rule"]
    # URLs that need no mined rule stay out of the join: many have equal tokens, or none.
    decided = judged.filter("listed IS NOT NULL OR tokens IS NULL").select(
        *columns, F.coalesce("listed", F.lit(otherwise)).alias("verdict"), F.lit(None).cast("array<string>").alias("mined"))
    return decided.unionByName(judged.filter("listed IS NULL AND tokens IS NOT NULL").join(matched, "tokens", "left").select(
        *columns, F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"), F.col("best.needs").alias("mined")))


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(documents(spark, sf_dir, "pages"))
