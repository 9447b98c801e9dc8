"""Groups of near-duplicate documents by the Jaccard similarity of their word n-grams, without missing a link.

1. Candidates. Two sets that are similar enough share many of their smallest
   hashes. Only that small part of each set is shuffled, by hash range; a
   document none of whose partners can exist is settled here.
2. Blocks. The candidates' n-grams are ordered from rare to common. A link
   needs a shared n-gram among the first few of both sets, so documents that
   are connected through those n-grams form a block, and no link leaves it.
3. Prefix trees. Each task stores the ordered sets of a block in a tree and
   walks it once for all of them: see ``linked_pairs``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantwatch.llm.tables import shuffle_width
from tenantwatch.llm.words import shingle_set
from tenantwatch.plans.lots import connected_components
from tenantwatch.session import MEASURED_BROADCASTS, materialize, settings

TREE_ROWS = 2000  # sets in one tree; larger blocks are split
ANCHORS = 16  # sets of a split block that every part of it also holds
SEVERAL = -1  # stands for documents that are already known to share an n-gram

# Spark then drops most texts of other documents with a small Bloom filter before it shuffles any text.
EARLY_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1MB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
}


def least_overlap(n, percent: int):
    """Shared n-grams that a set of ``n`` needs with any linked set."""
    return -(-percent * n // 100)


def linked_pairs(sizes: np.ndarray, owners: np.ndarray, grams: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among sets 0..len(sizes)-1 that connect every group of linked sets; others of a group are left out.

    ``owners`` and ``grams`` list the members of all sets. The sets, ordered
    from common to rare n-grams, form a prefix tree. It is walked once; each
    node has its overlap with every set, so shared beginnings are counted
    once. A subtree is skipped when no set can still reach the needed overlap
    with what remains of its sets, or only sets already connected with it can.
    """
    count = len(sizes)
    _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    gram = rank[gram]
    shared = np.sort(times)[::-1][gram] > 1  # an n-gram of one set only adds to its size
    gram, owner = gram[shared], owners[shared]
    by_gram = np.lexsort((owner, gram))
    holders, first = owner[by_gram], np.searchsorted(gram[by_gram], np.arange(len(times) + 1))
    by_owner = np.lexsort((gram, owner))
    ends = np.cumsum(np.bincount(owner, minlength=count))
    paths = np.split(gram[by_owner], ends[:-1])
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    common = [0] * count
    for k in range(1, count):
        a, b = paths[order[k - 1]], paths[order[k]]
        short = min(len(a), len(b))
        differs = np.flatnonzero(a[:short] != b[:short])
        common[k] = int(differs[0]) if len(differs) else short
    need = least_overlap(sizes, percent)
    lengths = np.array([len(p) for p in paths])
    order_array, common_array = np.array(order), np.array(common)
    label, links = np.arange(count), []
    nodes = [(0, count, 0, np.zeros(count, np.int64))]
    while nodes:
        low, high, depth, overlap = nodes.pop()
        members = order_array[low:high]
        leaf = high - low == 1
        below = int(lengths[members[0]]) if leaf else int(common_array[low + 1 : high].min())
        run = paths[members[0]][depth:below]
        if len(run):
            spans = [holders[first[g] : first[g + 1]] for g in run]
            overlap = overlap + np.bincount(np.concatenate(spans), minlength=count)
        reach = overlap + int(lengths[members].max()) - below
        able = np.flatnonzero((reach >= need) & (reach >= need[members].min()))
        labels = np.union1d(label[able], label[members])
        if len(labels) < 2:
            continue
        if leaf:
            own = members[0]
            for other in able[(100 + percent) * overlap[able] >= percent * (sizes[able] + sizes[own])]:
                if label[other] != label[own]:
                    links.append((int(own), int(other)))
                    label[label == label[other]] = label[own]
            continue
        # Sets that end here come first: their path is a beginning of the others'.
        starts = [low, *(low + 1 + np.flatnonzero(common_array[low + 1 : high] == below)), high]
        nodes += [(int(a), int(b), below, overlap) for a, b in zip(starts, starts[1:])]
    return links


def ngram_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id unique, text).

    A document's set holds its distinct windows of ``words`` words; fewer words
    are one window, none an empty set, which links with nothing. Two documents
    link when their shared windows are at least ``percent`` of all their
    windows. component_id is the smallest doc_id reachable over links.
    """
    with settings(docs.sparkSession, MEASURED_BROADCASTS):
        sizes = materialize(_sized(docs, words, percent), "set-sizes")
        chosen = sizes.where("candidate >= 1").select("doc_id")  # Spark builds no Bloom filter from a bare boolean
        with settings(docs.sparkSession, EARLY_FILTER):
            sets = materialize(_sets(_texts_of(docs, chosen), words), "sets")
        classes = sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        sets_once = materialize(
            sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id").select("doc_id", "n", "grams"), "distinct-sets"
        )
        links = _links(sets_once, percent)
        joined = _components(links).withColumnRenamed("doc_id", "class_id")
        members = sets.select("doc_id", "digest").join(classes, "digest").join(joined, "class_id", "left")
        members = materialize(members.select("doc_id", F.coalesce("component", "class_id").alias("_component")), "members")
    return sizes.join(members.hint("merge"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_component", "doc_id").alias("component_id")
    )


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")


def _components(links: DataFrame) -> DataFrame:
    """doc_id and smallest connected doc_id of every document that ``links`` (a, b) names."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("hub")).union(links.select("b", "b")).distinct()
    both = materialize(both, "links")
    nodes = both.select("node").distinct()
    return connected_components(nodes, both).select(F.col("node").alias("doc_id"), "component")


def _sized(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n (size of the set) and candidate: 0 only if the document has no link, else 1.

    If sets x and y link, and m(x) is the number of n-grams that x may lack in y
    plus one, their 2 m - 1 smallest hashes have min(m(x), m(y)) in common.
    Each task counts n-grams that recur among its own documents at once and
    sends one row for them, so a passage in very many documents is no hot key.
    """
    width = 4 * shuffle_width(docs.sparkSession)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            n = np.array([len(s) for s in sets], np.int64)
            ids = batch["doc_id"].to_numpy(np.int64)
            part = [s[: 2 * (len(s) - least_overlap(len(s), percent)) + 1] for s in sets]
            place = np.repeat(np.arange(len(ids)), [len(p) for p in part])
            grams, at, times = np.unique(np.concatenate([*part, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
            own = np.bincount(place, weights=times[at] > 1, minlength=len(ids)).astype(np.int64)
            owner = np.full(len(grams), SEVERAL, np.int64)
            alone = times[at] == 1
            owner[at[alone]] = ids[place[alone]]
            bucket = (grams % np.uint64(width)).astype(np.int64)
            order = np.lexsort((owner, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(width + 1))
            rows = [
                (b, grams[order[i:j]].tobytes(), owner[order[i:j]].tobytes(), None, None)
                for b, (i, j) in enumerate(zip(cuts, cuts[1:]))
                if i < j
            ]
            rows.append((int(ids[0]) % width, b"", ids.tobytes(), n.tobytes(), own.tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "grams", "owners", "n", "seen"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sent, told = rows[rows["n"].isna()], rows[rows["n"].notna()]
        owners = np.frombuffer(b"".join(sent["owners"]), np.int64)
        _, at, times = np.unique(np.frombuffer(b"".join(sent["grams"]), np.uint64), return_inverse=True, return_counts=True)
        ids, seen = np.unique(owners[(times[at] > 1) & (owners != SEVERAL)], return_counts=True)
        known = [np.frombuffer(b"".join(told[c]), np.int64) for c in ("owners", "n", "seen")]
        return pd.DataFrame(
            {
                "doc_id": np.concatenate([ids, known[0]]),
                "n": np.concatenate([np.zeros(len(ids), np.int64), known[1]]),
                "seen": np.concatenate([seen, known[2]]),
            }
        )

    sent = docs.select("doc_id", "text").mapInPandas(send, "bucket int, grams binary, owners binary, n binary, seen binary")
    seen = sent.groupBy("bucket").applyInPandas(count, "doc_id long, n long, seen long")
    smallest = _least(F.col("n"), percent)
    return seen.groupBy("doc_id").agg(F.max("n").alias("n"), F.sum("seen").alias("seen")).select(
        "doc_id", "n", ((F.col("n") > 0) & (F.col("seen") >= smallest - _least(smallest, percent) + 1)).cast("int").alias("candidate")
    )


def _least(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / 100.0 - 1e-9)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole set of each document, and a digest by which equal sets meet."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                sets = [shingle_set(t, words).view(np.int64) for t in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n": [len(s) for s in sets], "grams": sets})

    sets = docs.mapInPandas(build, "doc_id long, n long, grams array<long>")
    return sets.withColumn("digest", F.struct(F.xxhash64("grams"), F.hash("grams"), "n"))


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id and block of every set that may have a link; linked sets have the same block."""
    grams = sets.select("doc_id", F.explode("grams").alias("gram")).repartition("gram")  # one shuffle for the count and the join
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("times"), F.min("doc_id").alias("hub")).where("times > 1")
    rare_first = grams.join(shared, "gram").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("times", "gram", "hub"))).alias("found"))
    # N-grams of one set only come first in the order and can't be shared.
    room = F.col("n") - _least(F.col("n"), percent) + 1 - (F.col("n") - F.size("found"))
    hubs = rare_first.join(sets.select("doc_id", "n"), "doc_id").where(room > 0)
    hubs = hubs.select("doc_id", F.explode(F.array_distinct(F.slice("found", F.lit(1), room.cast("int"))["hub"])).alias("hub"))
    return _components(hubs.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("component", "block")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets.

    A block of over ``TREE_ROWS`` sets is split into parts, and a few anchors go
    to every part. That connects most sets of a true group. What is not
    connected with the block's largest group then meets all parts, so each
    pair of sets is either connected already or compared in some tree.
    """
    blocks = materialize(_blocks(sets, percent), "blocks")
    counts = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / TREE_ROWS).cast("int")
    spread = F.xxhash64("doc_id")
    blocks = materialize(blocks.join(counts, "block").withColumns({"parts": parts, "part": F.pmod(spread, parts).cast("int")}), "sized-blocks")
    large = blocks.where("parts > 1")
    nth = F.row_number().over(Window.partitionBy("block", "part").orderBy(spread))
    anchors = large.withColumn("nth", nth).where((F.col("part") == 0) & (F.col("nth") <= ANCHORS))
    anchors = anchors.withColumn("part", F.explode(F.sequence(F.lit(1), F.col("parts") - 1)))
    held = ["doc_id", "block", "part"]
    inside = materialize(_walk(sets, blocks.select(*held).union(anchors.select(*held)), percent), "inner-links")
    if large.isEmpty():
        return inside
    joined = large.join(_components(inside), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    groups = joined.groupBy("block", "group").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("block").agg(F.max_by("group", F.struct("n", "group")).alias("main"))
    loose = materialize(joined.join(main, "block").where("group != main").select("doc_id", "block", "parts"), "loose-sets")
    turns = loose.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).cast("int").alias("turns"))
    if loose.isEmpty():
        return inside
    turn = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    all_parts = large.join(turns, "block").withColumn("turn", turn).select("doc_id", "block", F.struct("turn", "part").alias("part"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    visits = loose.join(turns, "block").withColumn("part", every)
    visits = visits.select("doc_id", "block", F.struct(F.pmod(spread, F.col("turns")).cast("int").alias("turn"), "part").alias("part"))
    return inside.union(_walk(sets, all_parts.union(visits).distinct(), percent))


def _walk(sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links found by one tree per (block, part) of ``places``; small blocks share a task."""

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tree in rows.groupby("tree", sort=False):
            ids, n, grams = tree["doc_id"].to_numpy(), tree["n"].to_numpy(np.int64), tree["grams"].tolist()
            owners = np.repeat(np.arange(len(ids)), n)
            found += [(ids[a], ids[b]) for a, b in linked_pairs(n, owners, np.concatenate(grams), percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    tree = F.xxhash64("block", "part")
    rows = sets.join(places, "doc_id").select("doc_id", "n", "grams", tree.alias("tree"))
    tasks = F.pmod("tree", F.lit(8 * shuffle_width(sets.sparkSession)))
    return rows.groupBy(tasks.alias("task")).applyInPandas(walk, "a long, b long")
