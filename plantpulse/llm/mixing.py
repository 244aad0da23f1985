"""A token mix of overlapping sources by minimum-cost flow.

Documents with the same set of sources form a pattern. Words flow from patterns
to the quotas of their sources; a pattern can send its words once at no cost,
and again at a cost that rises with every repetition, so repeats are used last
and spread evenly. The graph has one node per pattern and source, whatever the
number of documents. Each pattern's flow is then filled with whole repetitions
of all its documents and one more of some, drawn by a seeded hash.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import documents, staged

WORD = r"[^\x20\x09-\x0D]+"
REPEATS = 3
BINS = 4096
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> dict[str | None, float]:
    """Words wanted of each source: shares of all words by weight, at most
    ``repeats`` times what the source has; the excess goes to the others by weight."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets, open_sources, left = {}, set(ordered), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route(capacity: dict[tuple, int], quotas: dict[str | None, int], repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take of each pattern (a tuple of sources) so that quotas are met
    at the least cost; the ``n``-th repetition of a word costs ``n`` squared.

    Shortest paths with potentials find where the next words cost least."""
    nodes = ["from", "to", *[("pattern", p) for p in capacity], *[("source", s) for s in quotas]]
    number = {n: i for i, n in enumerate(nodes)}
    edges: list[list[int]] = []  # [end, room, cost]; each is followed by its reverse
    leaving: list[list[int]] = [[] for _ in nodes]

    def connect(a, b, room: int, cost: int) -> None:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[number[start]].append(len(edges))
            edges.append([number[end], free, price])

    total = sum(quotas.values())
    for pattern, words in capacity.items():
        for n in range(repeats):
            connect("from", ("pattern", pattern), words, n * n)
        for source in dict.fromkeys(pattern):
            connect(("pattern", pattern), ("source", source), total, 0)
    for source, words in quotas.items():
        connect(("source", source), "to", words, 0)

    potential = [0] * len(nodes)
    while True:
        distance, by, heap = {0: 0}, {}, [(0, 0)]
        while heap:
            d, node = heappop(heap)
            if d > distance[node]:
                continue
            for e in leaving[node]:
                end, room, cost = edges[e]
                new = d + cost + potential[node] - potential[end]
                if room > 0 and new < distance.get(end, new + 1):
                    distance[end], by[end] = new, e
                    heappush(heap, (new, end))
        if 1 not in distance:
            break
        furthest = max(distance.values())
        potential = [p + distance.get(i, furthest) for i, p in enumerate(potential)]
        path, node = [], 1
        while node:
            path.append(by[node])
            node = edges[by[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    sent = lambda p: sum(edges[e][1] for e in leaving[number["pattern", p]] if edges[e][0] == 0)
    return {p: sent(p) for p in capacity}


def mix_sources(docs: DataFrame, sources: Column | None = None, seed: int = 1, repeats: int = REPEATS) -> DataFrame:
    """``doc_id``, ``size`` (words), ``sources``, ``source_size``, ``target`` (both
    of the document's first source) and ``taken`` (words, repetitions counted) for every row.

    ``sources`` is an array column, by default the one value of ``source``. The
    document where a pattern's flow ends is taken in part, so quotas are met
    exactly. Null texts have no words. Repeated rows count as documents of their
    own. The driver receives one row per source and per pattern."""
    sources = F.array("source") if sources is None else sources
    words = staged(docs.select("doc_id", sources.alias("sources"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    patterns = {tuple(r["sources"]): r["size"] for r in words.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for s in dict.fromkeys(pattern):
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes, repeats=repeats)
    routed = route(patterns, {s: round(t) for s, t in targets.items()}, repeats)

    plan = docs.sparkSession.createDataFrame(
        [(list(p), sizes[p[0]], targets[p[0]], *divmod(routed[p], max(size, 1))) for p, size in patterns.items() if p],
        "plan_sources array<string>, source_size long, target double, whole long, more long")
    planned = words.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("bin", F.pmod("draw", F.lit(BINS))).join(
        plan, words["sources"].eqNullSafe(plan["plan_sources"]), "left")
    before = lambda *order: Window.partitionBy(*order[:-1]).orderBy(*order[-1]).rowsBetween(Window.unboundedPreceding, -1)
    bins = planned.groupBy("plan_sources", "bin").agg(F.sum("size").alias("filled")).select(
        F.col("plan_sources").alias("bin_sources"), F.col("bin").alias("in_bin"),
        F.coalesce(F.sum("filled").over(before("plan_sources", ["bin"])), F.lit(0)).alias("earlier"))
    in_bin = F.coalesce(F.sum("size").over(before("plan_sources", "bin", ["draw", "doc_id", "size"])), F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("more") - F.col("earlier") - F.col("within")))
    return planned.withColumn("within", in_bin).join(
        bins, planned["plan_sources"].eqNullSafe(bins["bin_sources"]) & (planned["bin"] == bins["in_bin"])).select(
        "doc_id", "size", "sources", "source_size", "target",
        F.coalesce(F.col("whole") * F.col("size") + extra, F.lit(0)).cast("long").alias("taken"))


def mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sources(documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")
