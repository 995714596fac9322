"""Near-duplicate documents by a set similarity join over chosen paths.

Documents are sets of word shingles. In several independent trees, documents
branch by minwise tokens (the smallest shingle under a random order), so
similar sets tend to stay together. Nodes are compared exhaustively on those
tokens, which gives clusters of documents that may be alike, and the full
sets of each cluster decide. In a node too large for one task, the members
are compared with one pivot; those far enough from it branch again. A cluster
too large for one task is compared in blocks, so none of its links is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.shingles import mix, shingle_hashes
from panelcraft.llm.storage import key_column, run_folder, stored

TREES = 8
BRANCHES = 2  # next nodes of each document in a large node; one would lose similar pairs with depth
TOKENS = 32  # minwise tokens per document, shared by the trees' levels
SMALL_NODE = 4096  # members compared exhaustively
CLUSTER_DOCUMENTS, CLUSTER_SHINGLES = 16_384, 8_000_000  # whose full sets one task compares
BUNDLE = 128  # members confirmed against one copy of their pivot
LIKELY = 0.5  # share of equal tokens from which a pair is confirmed on full sets


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: set size, a 128-bit identity of the set, and its tokens."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [np.unique(s) for s in shingle_hashes(part.column("text"), shingle_words)]
                sizes = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                filled = np.flatnonzero(sizes)
                tokens = np.zeros((len(sets), TOKENS), np.int32)
                identity = np.zeros((len(sets), 2), np.uint64)
                if len(filled):
                    first = (np.cumsum(sizes) - sizes)[filled]
                    for i in range(TOKENS):
                        least = np.minimum.reduceat(mix(flat, i + 1), first)
                        tokens[filled, i] = least.astype(np.uint32).view(np.int32)
                    for i in range(2):
                        identity[filled, i] = np.add.reduceat(mix(flat, 100 + i), first)
                identity = identity.view(np.int64)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(identity[:, 0].copy()),
                     pa.array(identity[:, 1].copy()), pa.ListArray.from_arrays(
                         np.arange(0, TOKENS * len(sets) + 1, TOKENS, np.int32), tokens.reshape(-1))],
                    ["doc_id", "n_shingles", "id_a", "id_b", "tokens"])

    return key_column(docs, "doc_id", "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, id_a long, id_b long, tokens array<int>")


def confirm(docs: DataFrame, pairs: DataFrame, shingle_words: int, folder: str, name: str) -> DataFrame:
    """(a, b, shared, together): intersection and union sizes of full sets.

    Members travel to their pivot ``a`` in bundles, so a pivot's text is sent
    once per ``BUNDLE`` members and only one pivot is in memory at a time.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / BUNDLE).alias("bundles")).where("bundles > 1")
    bundle = F.pmod(F.xxhash64("b"), F.coalesce("bundles", F.lit(1)))
    keyed = stored(pairs.join(many, "a", "left").select("a", "b", bundle.alias("bundle")), folder, f"{name}-keys")
    rows = keyed.select("a", "bundle", F.col("b").alias("doc_id"), F.lit(1).alias("role")).unionByName(
        keyed.select("a", "bundle", F.col("a").alias("doc_id"), F.lit(0).alias("role")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(0, np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found = batch.slice(at, 500), []
                sets = shingle_hashes(part.column("text"), shingle_words)
                for a, b, role, own in zip(*(part.column(c).to_pylist() for c in ("a", "doc_id", "role")),
                                           map(np.unique, sets), strict=True):
                    if role:
                        shared = len(np.intersect1d(pivot, own, assume_unique=True))
                        found.append((a, b, shared, len(pivot) + len(own) - shared))
                    else:
                        pivot = own
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                          ["a", "b", "shared", "together"])

    return stored(key_column(docs, "doc_id", "text").join(rows, "doc_id").select("a", "bundle", "role", "doc_id", "text")
                  .repartition("a", "bundle").sortWithinPartitions("a", "bundle", "role")
                  .mapInArrow(compare, "a long, b long, shared long, together long"), folder, name)


def joined(size: int, like, first: int = 0) -> list[tuple[int, int]]:
    """Links (i, j) that join all of ``size`` members that are alike, directly or by others.

    ``like(i)`` tells which members are like member i. A member that is in
    the component of the ``first`` one when its turn comes needs no comparison:
    its links to members outside are found when those have their turn.
    """
    root, links = np.arange(size), []
    for i in (first, *range(first), *range(first + 1, size)):
        if i != first and root[i] == root[first]:
            continue
        for j in np.flatnonzero(like(i)):
            if root[j] != root[i]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[pa.RecordBatch]]:
    """The slices of each run of equal keys."""
    held, now = [], None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if begin == end:
                continue
            if held and keys[begin] != now:
                yield held
                held = []
            now = keys[begin]
            held.append(batch.slice(begin, end - begin))
    if held:
        yield held


def _edges(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def node_links(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) that join the members of each (node, doc_id) group whose tokens often agree."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in runs(batches, "node"):
            ids = np.concatenate([p.column("doc_id").to_numpy() for p in parts])
            tokens = np.concatenate([p.column("tokens").flatten().to_numpy() for p in parts]).reshape(-1, TOKENS)
            yield _edges(ids, joined(len(ids), lambda i, t=tokens: (t == t[i]).sum(1) >= LIKELY * TOKENS))

    return (nodes.select("node", "doc_id").join(sets.select("doc_id", "tokens"), "doc_id")
            .repartition("node").sortWithinPartitions("node").select("node", "doc_id", "tokens")
            .mapInArrow(compare, "a long, b long").distinct())


def full_links(docs: DataFrame, groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """(a, b) that join the members of each (node, doc_id) group by their full sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in runs(batches, "node"):
            ids = np.concatenate([p.column("doc_id").to_numpy() for p in parts])
            sets = [np.unique(s) for p in parts for s in shingle_hashes(p.column("text"), shingle_words)]
            sizes = np.array([len(s) for s in sets])
            known, flat = np.unique(np.concatenate(sets), return_inverse=True)
            starts, mark = np.cumsum(sizes) - sizes, np.zeros(len(known), bool)

            def like(i, flat=flat, starts=starts, sizes=sizes, mark=mark):
                own = flat[starts[i]: starts[i] + sizes[i]]
                mark[own] = True
                shared = np.add.reduceat(mark[flat], starts, dtype=np.int64)
                mark[own] = False
                return shared * 100 >= percent * (sizes + sizes[i] - shared)

            # The set of the most common shingles is like the most others.
            common = np.add.reduceat(np.bincount(flat)[flat], starts) / sizes
            yield _edges(ids, joined(len(ids), like, int(common.argmax())))

    return (key_column(docs, "doc_id", "text").join(groups.select("node", "doc_id"), "doc_id")
            .select("node", "doc_id", "text").repartition("node").sortWithinPartitions("node")
            .mapInArrow(compare, "a long, b long"))


def first_nodes(sets: DataFrame) -> DataFrame:
    """(doc_id, places, node): where each document goes at the root of each tree.

    ``places`` are those of the tokens that lead to the node.
    """
    return sets.select("doc_id", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).select(
        "doc_id", F.array("tree").alias("places"), F.xxhash64("tree", "token").alias("node"))


def branch(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The next nodes of (doc_id, places, node), each by a token not read on the way to it.

    Of two sets that are 80 % alike, 1.6 of the ``BRANCHES`` stay together on
    average. As that is more than one, some path keeps them together at any depth.
    """
    unread = F.array_except(F.sequence(F.lit(0), F.lit(TOKENS - 1)), "places")
    mixed = F.array_sort(F.transform(unread, lambda p: F.struct(F.xxhash64("places", p).alias("order"), p.alias("place"))))
    return (nodes.withColumn("next", F.explode(F.slice(mixed, 1, BRANCHES)))
            .join(sets.select("doc_id", "tokens"), "doc_id")
            .select("doc_id", F.array_append("places", F.col("next.place")).alias("places"),
                    F.xxhash64("node", "next.place", F.get("tokens", F.col("next.place"))).alias("node")))


def likely_links(sets: DataFrame, folder: str) -> DataFrame:
    """(a, b) that join all documents that may be alike, judged by their tokens."""
    found, nodes, level = [], first_nodes(sets), 0
    while True:
        sizes = nodes.groupBy("node").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
        members = stored(nodes.join(sizes, "node"), folder, f"nodes-{level}")
        found.append(stored(node_links(members.where(F.col("n") <= SMALL_NODE), sets), folder, f"near-{level}"))
        large = members.where(F.col("n") > SMALL_NODE)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        # Against one pivot. Members much like it can only link to others like it.
        side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("tokens").alias(f"{name}_tokens"))
        equal = F.size(F.filter(F.zip_with("a_tokens", "doc_id_tokens", lambda p, q: p == q), lambda same: same))
        judged = stored(large.where("doc_id <> a").join(side("doc_id"), "doc_id").join(side("a"), "a")
                        .select("doc_id", "places", "node", "a", equal.alias("equal")), folder, f"pivots-{level}")
        found.append(judged.where(F.col("equal") >= LIKELY * TOKENS).select("a", F.col("doc_id").alias("b")).distinct())
        # Where all are linked, nothing is left to find; so it is after LIKELY * TOKENS levels at the latest.
        unlinked = judged.where(F.col("equal") < LIKELY * TOKENS).select("node").distinct()
        level += 1
        nodes = branch(judged.where(F.col("equal") < (LIKELY + 0.2) * TOKENS).join(unlinked, "node", "left_semi"), sets)


def central(members: DataFrame) -> DataFrame:
    """(node, a): the member of each node that has the most of the node's most common tokens."""
    counts = (members.select("node", F.posexplode("tokens").alias("place", "token"))
              .groupBy("node", "place", "token").agg(F.count("*").alias("n")))
    common = (counts.groupBy("node", "place").agg(F.max(F.struct("n", "token")).alias("most"))
              .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "most.token"))).alias("common")))
    equal = F.size(F.filter(F.zip_with("common", "tokens", lambda c, t: c.token == t), lambda same: same))
    return members.join(common, "node").groupBy("node").agg(
        F.max_by("doc_id", F.struct(equal, -F.col("doc_id"))).alias("a"))


def split_links(docs: DataFrame, members: DataFrame, percent: int, shingle_words: int, folder: str,
                most_documents: int, most_shingles: int) -> DataFrame:
    """(a, b) that join the members of each node that is too large for one task.

    ``members`` has node, doc_id, n_shingles and tokens. All are compared with
    one pivot, which links the copies of one original at once. Then every
    unlinked member is compared with all that it can link to, in pairs of
    blocks that fit a task. Distances obey the triangle inequality: an unlinked
    member at distance r from the pivot can only link to members at r - near
    or more, so closer ones need no more comparisons.
    """
    near = 1 - percent / 100
    pivots = stored(central(members), folder, "centres")
    pairs = stored(members.join(pivots, "node").where("doc_id <> a").select("a", F.col("doc_id").alias("b")), folder, "pairs")
    compared = confirm(docs, pairs, shingle_words, folder, "compared").distinct()
    judged = stored(compared.withColumnRenamed("b", "doc_id").join(members.select("doc_id", "n_shingles"), "doc_id").select(
        "a", "doc_id", "n_shingles", (1 - F.col("shared") / F.col("together")).alias("apart"),
        (F.col("shared") * 100 >= F.col("together") * percent).alias("linked")), folder, "judged")
    reach = judged.where("not linked").groupBy("a").agg((F.min("apart") - near - 1e-9).alias("reach"))
    rest = stored(judged.join(reach, "a").where("not linked or apart >= reach"), folder, "rest")

    def blocks(which: str):  # two of them fit a task
        return F.ceil(2 * F.greatest(F.expr(f"count_if({which})") / most_documents,
                                     F.expr(f"sum(if({which}, n_shingles, 0))") / most_shingles))

    # The blocks of unlinked members come first; each meets all others, while linked ones only meet these.
    parts = rest.groupBy("a").agg(blocks("not linked").alias("first"), blocks("linked").alias("others"))
    place = F.xxhash64("doc_id")
    block = F.when(F.col("linked"), F.col("first") + F.pmod(place, F.col("others"))).otherwise(F.pmod(place, F.col("first")))
    last = F.when(F.col("linked"), F.col("first") - 1).otherwise(F.col("first") + F.col("others") - 1)
    met = (rest.join(parts, "a").select("a", "doc_id", "first", "others", block.alias("block"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
           .where("block <> other or first + others = 1")
           .select("a", "doc_id", F.xxhash64("a", F.least("block", "other"), F.greatest("block", "other")).alias("node")))
    met = stored(met, folder, "blocks")
    groups = met.select("node", "doc_id").unionByName(met.select("node", F.col("a").alias("doc_id")).distinct())
    return judged.where("linked").select("a", F.col("doc_id").alias("b")).unionByName(
        stored(full_links(docs, groups, percent, shingle_words), folder, "split"))


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """(doc_id, component_id): the smallest id that each linked document reaches.

    Every round hangs the neighbours of a document on the smallest of them,
    first the larger neighbours and then the smaller, until nothing changes.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        larger = larger.where("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(smaller.where("u <> v").unionByName(least.withColumnRenamed("least", "v")).distinct(),
                       folder, f"{name}-{turn}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        before, turn = now, turn + 1


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, folder: str | None = None,
                    cluster_documents: int = CLUSTER_DOCUMENTS,
                    cluster_shingles: int = CLUSTER_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets are ``percent`` alike or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (whether that is the document itself). Texts without
    words and rows without an id are linked with nothing. Rows that repeat an
    id with the same text get the same answer.
    """
    folder = folder or run_folder(docs.sparkSession, "near-duplicates")
    sketches = stored(sketch(docs, shingle_words), folder, "sketches")
    alone = "n_shingles = 0 or doc_id is null"
    whole = sketches.where(f"not ({alone})")
    same = stored(whole.groupBy("id_a", "id_b").agg(F.min("doc_id").alias("first")), folder, "same")
    sets = stored(whole.join(same.select(F.col("first").alias("doc_id")), "doc_id")
                  .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "tokens"), folder, "sets")
    clusters = components(likely_links(sets, folder), folder, "cluster").withColumnRenamed("component_id", "node")
    members = stored(clusters.unionByName(clusters.select(F.col("node").alias("doc_id"), "node").distinct())
                     .join(sets.select("doc_id", "n_shingles"), "doc_id"), folder, "clusters")
    sizes = members.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    large = stored(sizes.where((F.col("n") > 2) & ((F.col("n") > cluster_documents) | (F.col("shingles") > cluster_shingles)))
                   .select("node"), folder, "large")
    links = stored(full_links(docs, members.join(large, "node", "left_anti"), percent, shingle_words), folder, "links")
    if not large.isEmpty():
        inside = stored(sets.join(members.join(large, "node").select("node", "doc_id"), "doc_id"), folder, "inside")
        links = links.unionByName(split_links(docs, inside, percent, shingle_words, folder,
                                              cluster_documents, cluster_shingles))
    groups = components(links, folder, "group")
    classes = same.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "id_a", "id_b", F.coalesce("component_id", "first").alias("component_id"))
    linked = whole.join(classes, ["id_a", "id_b"]).select("doc_id", "n_shingles", "component_id")
    single = sketches.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(single).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % alike."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 85)
