"""Secrets in texts: sure ones by their form, weak ones by what stands near them.

An assigned password, an access key id or a long hex string is a secret by
itself. A login name, a random-looking token or a service address is not, but
together they give access. So these weak candidates are joined with the parts
that complete them: same document, same paragraph, and at most ``REACH``
characters apart. Only completed ones are reported.

Everything is expressed with DataFrame functions. Splitting a text at a pattern
gives the gaps between matches, and running sums of gap and match lengths give
positions in code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import documents, staged

_VALUE = "[A-Za-z0-9+/_.=-]+"
#: Kinds found by form alone, in the order in which equal starts are listed.
SURE = {
    "assign": rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
ASSIGNED_CHARS = 6
#: Kinds that need company.
WEAK = {
    "login": rf"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?{_VALUE}""",
    "mixed": r"\b[A-Za-z0-9+/_-]{20,}",
    "endpoint": r"""\b(?:[a-z][a-z0-9+]{1,9}://|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9.:@-]+""",
}
#: A mixed token holds all of these, anywhere.
MIXED_OF = ["[0-9]", "[a-z]", "[A-Z]"]
IDENTIFIERS, SECRETS = ["access", "login"], ["assign", "hex", "mixed"]
REACH = 200
_PARAGRAPH = r"\n[\x20\t\r]*\n"
_KINDS = [*SURE, *WEAK]


def _found(order: int, pattern: str) -> Column:
    """Matches of one kind as (kind, number, gap before, paragraphs begun in the gap, length, passes)."""
    gaps = F.split("text", pattern, -1)
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    passes = {
        "assign": lambda m: F.length(F.regexp_extract(m, pattern, 1)) >= ASSIGNED_CHARS,
        "mixed": lambda m: reduce(Column.__and__, [m.rlike(part) for part in MIXED_OF]),
    }.get(_KINDS[order], lambda m: F.lit(True))
    listed = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), matches.alias("match")), lambda x, i: F.struct(
        F.lit(order).alias("kind"), i.alias("number"), F.length(x["gap"]).alias("gap"),
        (F.size(F.split(x["gap"], _PARAGRAPH, -1)) - 1).alias("paragraphs"),
        F.length(x["match"]).alias("length"), passes(x["match"]).alias("passes")))
    return F.when(F.col("text").rlike(pattern), listed)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``kind``, ``start`` and ``end`` (code points, end
    exclusive) of every secret, and for weak kinds ``partner_start``, where the
    nearest part that completes it begins.

    Rows that repeat an id and a text are one document. Null and empty texts have
    no secrets."""
    kinds = F.filter(F.array(*[_found(k, p) for k, p in enumerate((SURE | WEAK).values())]), lambda x: x.isNotNull())
    rows = docs.select("doc_id", text_key().alias("text_key"), F.inline(F.flatten(kinds)))
    one = ["doc_id", "text_key", "kind", "number"]
    so_far = Window.partitionBy(*one[:3]).orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    parts = staged(
        rows.repartition("doc_id").dropDuplicates(one).select(
            *one[:3], (end - F.col("length")).alias("start"), end.alias("end"),
            F.sum("paragraphs").over(so_far).alias("paragraph"), "passes").filter("passes").drop("passes"),
        "parts")

    # Both sides of the interval join are cut to cells of REACH characters. A part is filed under every cell it touches; a weak
    # part looks into its own and the next ones.
    n_sure = len(SURE)
    weak = parts.filter(F.col("kind") >= n_sure).withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("start") / REACH) - 1, F.floor(F.col("end") / REACH) + 1)))
    near = parts.select(
        F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), F.col("kind").alias("by"), "paragraph",
        F.col("start").alias("by_start"), F.col("end").alias("by_end"),
        F.explode(F.sequence(F.floor(F.col("start") / REACH), F.floor(F.col("end") / REACH))).alias("cell"))
    role = lambda kind, names: F.col(kind).isin([_KINDS.index(n) for n in names])
    apart = F.greatest(F.col("by_start") - F.col("end"), F.col("start") - F.col("by_end"))
    joined = weak.join(
        near, (F.col("doc_id").eqNullSafe(F.col("of"))) & (F.col("text_key") == F.col("of_key")) & (weak["cell"] == near["cell"])
        & (weak["paragraph"] == near["paragraph"]) & apart.between(0, REACH))
    completed = joined.groupBy("doc_id", "text_key", "kind", "start", "end").agg(
        F.max(role("by", IDENTIFIERS)).alias("identifier"), F.max(role("by", SECRETS)).alias("secret"),
        F.min_by("by_start", apart).alias("partner_start"),
    ).filter(F.when(role("kind", ["login"]), F.col("secret")).when(role("kind", ["mixed"]), F.col("identifier"))
             .otherwise(F.col("secret") & F.col("identifier")))
    sure = parts.filter(F.col("kind") < n_sure).select("doc_id", "text_key", "kind", "start", "end", F.lit(None).cast("long").alias("partner_start"))
    return sure.unionByName(completed.select(*sure.columns))


def text_key() -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64("text")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts and a digest of its sure secrets, and all spans by start."""
    spans = secret_spans(docs).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    keyed = docs.select("doc_id", text_key().alias("text_key"))
    rows = keyed.join(spans, keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed["text_key"] == spans["text_key"]), "left").select(
        keyed["doc_id"], F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("found"))
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    return rows.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(SURE)],
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] < len(SURE))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask."""
    found = secret_spans(docs).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    # Folds over the spans: where the copied text ends, and the text so far. A span inside an earlier one adds nothing.
    masked = F.expr("""aggregate(found, struct(0L AS at, '' AS done), (acc, s) -> struct(
        greatest(acc.at, s.end) AS at,
        if(s.start < acc.at, acc.done, concat(acc.done, substring(row.text, int(acc.at) + 1, int(s.start - acc.at)), mask)) AS done),
        acc -> concat(acc.done, substring(row.text, int(acc.at) + 1)))""")
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(masked)
    return joined.withColumn("mask", F.lit(mask)).select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(documents(spark, sf_dir))
