"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents with the same shingles form one class. In each of several independent trees, a class
follows the path of its own minimal tokens; a crowded node branches by one more token until its
groups are small. Small nodes are compared exhaustively by sketches, and the links found are
confirmed on the full shingle sets, the strongest first; the others matter only where these
leave their classes apart. Components of confirmed links are the duplicate groups.

Classes whose paths stay crowded could miss each other in all these trees, as documents made from
one template do. They go through further trees, with larger nodes compared on full sets, until
a pair at the limit is expected to have met with a stated chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.components import components
from pricefold.llm.rows import shared_ids
from pricefold.llm.textblocks import TextBlock, mix
from pricefold.session import new_table_path
from pricefold.sources.arrow import byte_slices
from pricefold.sources.store import write_new

SIMILAR_PERCENT = 85
SHINGLE_WORDS = 3
TREES = 8
# Tokens a path has chosen at each level.
DEPTHS = (1, 2, 3, 5, 8, 12, 16)
TOKENS = TREES * DEPTHS[-1]
NODE_SIZE = 64
# Sketches of sets at the limit differ by chance; links this much below it are still looked at.
SKETCH_MARGIN = 0.15
FORESTS = 2
# Least chance that two classes just similar enough meet in some tree.
RECALL = 0.99
# Further trees for crowded classes at first; each round doubles them.
CROWD_TREES = 4
# Classes outside a node's largest group that are still compared without branching.
CROWD_SIZE = 1024

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, TOKENS, dtype=np.uint32)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A to Z taken as lower case.

    A text with fewer words than a shingle has one shingle, all its words; one without words has none.
    """
    block = TextBlock(column, lower=True)
    starts, ends, first = block.words
    words = mix(block.hashes(starts, ends))
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(grams)]
    grams = mix(grams)
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(grams[a : b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            short = np.uint64(b - a)
            for word in words[a:b]:
                short = mix(np.array([short]) * np.uint64(0xD6E8FEB86659FD93) + word)[0]
            out.append(np.array([short] if b > a else [], np.uint64))
    return out


def set_id(hashes: np.ndarray) -> int:
    """One 64-bit id for equal sets."""
    return int(mix(np.array([mix(hashes ^ np.uint64(len(hashes))).sum(dtype=np.uint64)]))[0].astype(np.int64)) if len(hashes) else 0


def minimal_tokens(hashes: np.ndarray) -> np.ndarray:
    """The smallest token of the set under each of many orders."""
    out = np.full(TOKENS, 2**32 - 1, np.uint32)
    tokens = (hashes >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(tokens), 512):
        np.minimum(out, (tokens[a : a + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=out)
    return out


def signatures(docs: DataFrame, size: int) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            sets = shingle_sets(part.column("text"), size)
            columns = [pa.array([set_id(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64())]
            columns.append(pa.array([minimal_tokens(x).tobytes() if len(x) else None for x in sets], pa.binary()))
            yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", "set_id", "n", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(signed, "doc_id long, set_id long, n long, tokens binary")


def sure_levels(limit: float, trees: int) -> int:
    """Levels at which so many trees bring a pair at the limit together with the chance ``RECALL``.

    Trees draw from the same tokens, so the chance is taken over how many of these the pair shares.
    """
    shares = [math.comb(TOKENS, k) * limit**k * (1 - limit) ** (TOKENS - k) for k in range(TOKENS + 1)]
    missed = [sum(p * (1 - math.comb(k, d) / math.comb(TOKENS, d)) ** trees for k, p in enumerate(shares)) for d in DEPTHS]
    return sum(x <= 1 - RECALL for x in missed)


def tree_tokens(tree: int) -> np.ndarray:
    """Which tokens a tree's paths choose: the first trees share none, later ones draw anew from all."""
    if tree < TREES:
        return np.arange(tree * DEPTHS[-1], (tree + 1) * DEPTHS[-1])
    return np.random.default_rng(tree).permutation(TOKENS)[: DEPTHS[-1]]


def paths(classes: DataFrame, level: int, trees: range = range(TREES)) -> DataFrame:
    """Each class's node in every tree at one level, the node above it, and a one-byte-a-token sketch."""
    chosen = np.stack([tree_tokens(t) for t in trees])
    carried = [x for x in classes.columns if x != "tokens"]

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            drawn = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            tokens = drawn[:, chosen]
            node = np.broadcast_to(np.array(trees, np.uint64) + np.uint64(1), tokens.shape[:2])
            above = node
            for depth in range(DEPTHS[level]):
                if level and depth == DEPTHS[level - 1]:
                    above = node
                node = mix(node * np.uint64(0x9E3779B97F4A7C15) + tokens[:, :, depth])
            bytes_ = ((drawn * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            sketch = pa.array([x.tobytes() for x in bytes_], pa.binary())
            which = pa.array(np.repeat(np.arange(len(tokens)), len(trees)))
            columns = [pa.array(x.reshape(-1).astype(np.int64)) for x in (above, node)]
            columns += [batch.column(x).take(which) for x in carried] + [sketch.take(which)]
            yield pa.record_batch(columns, names=["above", "node", *carried, "sketch"])

    return classes.mapInArrow(walked, f"above long, node long, {', '.join(f'{x} long' for x in carried)}, sketch binary")


def small_nodes(classes: DataFrame, limit: float) -> tuple[DataFrame, DataFrame | None]:
    """All classes in nodes of bounded size, one node a tree, and the ids of those that branched too often.

    What is still crowded at the last level shares all its tokens; it is dealt into small groups
    by chance, differently in every tree. That connects near copies; other pairs of classes
    that branched so often may not have met, and ``crowd_cells`` brings them together.
    """
    spark, parts, crowded, often, sure = classes.sparkSession, [], None, None, sure_levels(limit, TREES)
    for level in range(len(DEPTHS)):
        rows = paths(classes, level)
        if crowded is not None:
            rows = rows.join(crowded.select(F.col("node").alias("above")), "above", "left_semi")
            rows = write_new(rows, new_table_path(spark, "branched_nodes"))
            often = rows.select("set_id").distinct() if level == sure else often
        counts = rows.groupBy("node").agg(F.count("*").alias("held")).filter(F.col("held") > NODE_SIZE)
        crowded = write_new(counts, new_table_path(spark, "crowded_nodes"))
        done = crowded.isEmpty()
        if done:
            parts.append(rows)
            break
        if level < len(DEPTHS) - 1:
            parts.append(rows.join(crowded, "node", "left_anti"))
        else:
            group = F.pmod(F.xxhash64("set_id", "node"), F.ceil(F.col("held") / NODE_SIZE))
            node = F.when(F.col("held").isNull(), F.col("node")).otherwise(F.xxhash64("node", group))
            parts.append(rows.join(crowded, "node", "left").withColumn("node", node))
    columns = ["node", "set_id", "first_doc", "n", "sketch"]
    out = parts[0].select(columns)
    for part in parts[1:]:
        out = out.union(part.select(columns))
    return out, often


def cells(rows: DataFrame) -> DataFrame:
    """Rows of nodes to compare, dealt to cells of bounded size where all pairs of different groups meet.

    The node's largest group is dealt over parts, and so are the classes outside it; each part of
    these meets every other part and every part of the group.
    """
    part = lambda n: F.ceil(F.col(n) / (CROWD_SIZE // 2))
    rows = rows.withColumn("outside", F.col("root") != F.col("largest")).withColumn("outer", part("others")).withColumn("inner", part("most"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("set_id"), F.when(F.col("outside"), F.col("outer")).otherwise(F.col("inner"))))
    each = lambda n, f: F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), f)
    inner = each("inner", lambda q: F.xxhash64("node", "part", q, F.lit(0)))
    outer = each("outer", lambda p: F.xxhash64("node", F.least("part", p), F.greatest("part", p), F.lit(1)))
    home = each("outer", lambda p: F.xxhash64("node", p, "part", F.lit(0)))
    many = F.when(F.col("outside"), F.concat(inner, outer)).otherwise(home)
    found = F.when(F.col("others") + F.col("most") <= CROWD_SIZE, F.array("node")).otherwise(many)
    return rows.select("set_id", F.col("first_doc").alias("doc_id"), F.explode(found).alias("node"))


def crowd_cells(crowd: DataFrame, limit: float) -> DataFrame:
    """Cells in which crowded classes of different groups meet: ``set_id``, ``doc_id`` and ``node``.

    ``crowd`` has ``set_id``, ``first_doc``, ``root`` and ``tokens``. A node branches while many of its
    classes lie outside its largest group; at the last level it is compared whole. Classes
    that branch too often for the trees so far go on to the next round.
    """
    spark, parts, first, more = crowd.sparkSession, [], TREES, CROWD_TREES
    branched: list[list[DataFrame]] = [[] for _ in DEPTHS]
    open_ = crowd
    while True:
        crowded = None
        for level in range(len(DEPTHS)):
            rows = paths(open_, level, range(first, first + more)).drop("sketch")
            if crowded is not None:
                rows = rows.join(crowded.select(F.col("node").alias("above")), "above", "left_semi")
            rows = write_new(rows, new_table_path(spark, "crowd_nodes"))
            if crowded is not None:
                branched[level].append(rows.select("set_id"))
            groups = rows.groupBy("node", "root").agg(F.count("*").alias("held"))
            nodes = groups.groupBy("node").agg(F.sum("held").alias("held"), F.max(F.struct("held", "root")).alias("top"))
            nodes = nodes.select("node", F.col("top.root").alias("largest"), F.col("top.held").alias("most"), (F.col("held") - F.col("top.held")).alias("others"))
            nodes = write_new(nodes.filter("others > 0"), new_table_path(spark, "crowd_sizes"))
            crowded = nodes.filter(F.col("others") > (CROWD_SIZE if level < len(DEPTHS) - 1 else 2**62))
            parts.append(cells(rows.join(nodes.join(crowded, "node", "left_anti"), "node")))
            if crowded.isEmpty():
                break
        first, more = first + more, 2 * more
        sure = sure_levels(limit, first - TREES)
        if not any(branched[sure:]):
            break
        often = branched[sure][0]
        for other in branched[sure][1:]:
            often = often.union(other)
        open_ = write_new(crowd.join(often.distinct(), "set_id", "left_semi"), new_table_path(spark, "crowded_classes"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def top(above: list[int] | dict[int, int], x: int) -> int:
    """The member that stands for x's group; ``above`` leads there."""
    while above[x] != x:
        x = above[x] = above[above[x]]
    return x


def strongest_links(alike: np.ndarray, least: float) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs that keep alike members connected, the most alike first, and the alike pairs left over.

    Each forest uses new pairs. Few pairs are all taken.
    """
    a, b = np.nonzero(np.triu(alike >= least, 1))
    order = np.argsort(-alike[a, b], kind="stable")
    left = list(zip(a[order].tolist(), b[order].tolist()))
    if len(left) <= 2 * len(alike):
        return left, []
    out: list[tuple[int, int]] = []
    for _ in range(FORESTS):
        above, rest = list(range(len(alike))), []
        for i, j in left:
            x, y = top(above, i), top(above, j)
            if x == y:
                rest.append((i, j))
            else:
                above[x] = y
                out.append((i, j))
        left = rest
    return out, left


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches of rows sorted by ``key``, cut so that no group spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[0].column(key)[0] != batch.column(key)[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def node_borders(node: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every node with more than one class."""
    borders = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]])).tolist()
    return [(a, b) for a, b in zip(borders, borders[1:]) if b - a > 1]


def candidate_links(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs of classes in a common node whose sketches agree well enough.

    A node with many such pairs gives its strongest ones as rows. The others follow as one row
    a class, with ``b`` null and a bit in ``others`` for each class of the node, in order of id.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "node"):
            node, ids, docs, n = (batch.column(x).to_numpy() for x in ("node", "set_id", "first_doc", "n"))
            rows: list[tuple] = []
            for a, b in node_borders(node):
                sketch = np.frombuffer(b"".join(batch.column("sketch").slice(a, b - a).to_pylist()), np.uint8).reshape(b - a, -1)
                alike = (sketch[:, None] == sketch[None]).mean(axis=2)
                size = n[a:b].astype(float)
                alike[np.minimum(size[:, None], size) < (least + SKETCH_MARGIN) * np.maximum(size[:, None], size)] = 0
                links, left = strongest_links(alike, least)
                rows += [(node[a], ids[a + i], ids[a + j], docs[a + i], docs[a + j], None) for i, j in links]
                if left:
                    open_ = np.zeros(alike.shape, bool)
                    open_[tuple(np.array(left).T)] = True
                    rows += [(node[a], ids[a + i], None, docs[a + i], None, bits.tobytes()) for i, bits in enumerate(np.packbits(open_, axis=1))]
            if rows:
                kinds = [*[pa.int64()] * 5, pa.binary()]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["node", "a", "b", "a_doc", "b_doc", "others"])

    rows = nodes.repartition("node").sortWithinPartitions("node", "set_id")
    return rows.mapInArrow(compared, "node long, a long, b long, a_doc long, b_doc long, others binary")


def strong_members(links: DataFrame) -> DataFrame:
    """The strongest pairs, each once, as classes of a node with the classes to compare them with."""
    pairs = links.filter("b is not null").groupBy("a", "b")
    pairs = pairs.agg(F.min("node").alias("node"), F.first("a_doc").alias("a_doc"), F.first("b_doc").alias("b_doc"))
    end = lambda side, others: F.struct(F.col(side).alias("set_id"), F.col(f"{side}_doc").alias("doc_id"), others.alias("others"))
    both = F.array(end("a", F.array("b")), end("b", F.array().cast("array<long>")))
    return pairs.select("node", F.inline(both))


def members_apart(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Left-over pairs whose classes are still in different groups, in the form of ``strong_members``."""

    def still_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "node"):
            node, ids, docs, root = (batch.column(x).to_numpy() for x in ("node", "set_id", "doc_id", "root"))
            rows: list[tuple] = []
            for a, b in node_borders(node):
                bits = np.frombuffer(b"".join(batch.column("others").slice(a, b - a).to_pylist()), np.uint8).reshape(b - a, -1)
                apart = np.unpackbits(bits, axis=1, count=b - a).astype(bool) & (root[a:b, None] != root[a:b])
                rows += [(node[a], ids[a + i], docs[a + i], ids[a:b][apart[i]]) for i in np.flatnonzero(apart.any(axis=0) | apart.any(axis=1))]
            if rows:
                kinds = [*[pa.int64()] * 3, pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["node", "set_id", "doc_id", "others"])

    rows = links.filter("b is null").select("node", F.col("a").alias("set_id"), F.col("a_doc").alias("doc_id"), "others")
    rows = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    rows = rows.select("node", "set_id", "doc_id", "others", "root").repartition("node").sortWithinPartitions("node", "set_id")
    return rows.mapInArrow(still_apart, "node long, set_id long, doc_id long, others array<long>")


def class_texts(docs: DataFrame, links: DataFrame, crowd: DataFrame | None) -> DataFrame:
    """The texts of the classes that later steps compare on full sets, written once.

    Only here do all texts move; the ids they meet are hashed, so texts are not sorted.
    """
    named = links.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id")).filter("doc_id is not null")
    if crowd is not None:
        named = named.union(crowd.select("first_doc"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string"))
    texts = texts.join(named.distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    return write_new(texts, new_table_path(docs.sparkSession, "class_texts"))


def class_sets(members: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of classes, once for each node that needs them."""
    wanted = members.groupBy("doc_id", "set_id").agg(F.collect_set("node").alias("nodes"))
    texts = docs.join(wanted.hint("merge"), "doc_id")  # grows with the corpus, so never broadcast

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            rows = []
            for own, wanted_id, nodes in zip(shingle_sets(part.column("text"), size), part.column("set_id").to_pylist(), part.column("nodes").to_pylist()):
                if set_id(own) == wanted_id:
                    rows += [(node, wanted_id, own.tobytes()) for node in nodes]
            if rows:
                node, ids, sets = zip(*rows)
                yield pa.record_batch([pa.array(node), pa.array(ids), pa.array(sets, pa.binary())], names=["node", "set_id", "hashes"])

    return texts.select("text", "set_id", "nodes").mapInArrow(filled, "node long, set_id long, hashes binary")


def confirmed(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links whose full shingle sets are similar enough; sets travel once to each node that needs them.

    Pairs that confirmed links of their node connect already are not compared again.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sets, above = None, {}, {}
        for batch in batches:
            kept = []
            for node, a, hashes, others in zip(*(batch.column(x).to_pylist() for x in ("node", "set_id", "hashes", "others"))):
                if node != at:
                    at, sets, above = node, {}, {}
                if hashes is not None:
                    sets[a], above[a] = np.frombuffer(hashes, np.uint64), a
                    continue
                for b in others:
                    if top(above, a) == top(above, b):
                        continue
                    both = np.concatenate([sets[a], sets[b]])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= percent * (len(both) - shared):
                        above[top(above, a)] = top(above, b)
                        kept.append((a, b))
            if kept:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*kept)], names=["a", "b"])

    rows = class_sets(members, docs, size).withColumn("others", F.lit(None).cast("array<long>"))
    rows = rows.union(members.filter("size(others) > 0").select("node", "set_id", F.lit(None).cast("binary"), "others"))
    return rows.repartition("node").sortWithinPartitions("node", F.col("hashes").isNull()).mapInArrow(checked, "a long, b long")


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    column = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    often = np.bincount(column) > 1
    owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out.astype(np.int64)


def groups_within(alike: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first member of every group that alike pairs connect, and the others."""
    left = alike.sum(axis=0) > 1
    while left.any():
        first = int(left.argmax())
        group = new = np.arange(len(alike)) == first
        while new.any():
            new = alike[new].any(axis=0) & ~group
            group = group | new
        left &= ~group
        yield first, np.flatnonzero(group)[1:]


def crowd_links(cells: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Classes that similar pairs within a cell connect, each with the first of its group there."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "node"):
            ids, found = batch.column("set_id").to_numpy(), []
            for a, b in node_borders(batch.column("node").to_numpy()):
                sets = [np.frombuffer(x, np.uint64) for x in batch.column("hashes").slice(a, b - a).to_pylist()]
                n, shared = np.array([len(x) for x in sets]), shared_shingles(sets)
                for first, others in groups_within(100 * shared >= percent * (n[:, None] + n - shared)):
                    found += [(ids[a + first], x) for x in ids[a:b][others]]
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    rows = class_sets(cells, docs, size).repartition("node").sortWithinPartitions("node", "set_id")
    return rows.mapInArrow(compared, "a long, b long")


def joined_groups(roots: DataFrame, late: DataFrame) -> DataFrame:
    """The groups of ``roots`` after further links, which join whole components by their roots."""
    for side in ("a", "b"):
        late = late.join(roots.toDF(side, "root"), side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    joined = components(late)
    moved = roots.join(joined.toDF("root", "new"), "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    return moved.union(joined.select("node", "root"))


def linked_classes(links: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of all candidate links that hold: first the strongest, then what they left apart.

    Links found in the second step are few.
    """
    spark = docs.sparkSession
    roots = components(confirmed(strong_members(links), docs, size, percent))
    apart = write_new(members_apart(links, roots), new_table_path(spark, "links_apart"))
    if apart.isEmpty():
        return roots
    late = write_new(confirmed(apart, docs, size, percent), new_table_path(spark, "late_links"))
    return roots if late.isEmpty() else joined_groups(roots, late)


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row: its number of distinct shingles and the smallest document id of its duplicate group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text or one without words
    has no shingles and stands alone. Rows that repeat a text are in one group, whatever their
    ids; a null id counts as the smallest. An empty table gives no rows.
    """
    if shared_ids(docs) is None:
        return groups_by_id(docs, size, percent)
    # Texts are fetched by id, so rows that share one are numbered first.
    rows = docs.select(F.col("doc_id").cast("long").alias("named"), "text", F.monotonically_increasing_id().alias("doc_id"))
    rows = write_new(rows, new_table_path(docs.sparkSession, "numbered_rows"))
    found = groups_by_id(rows, size, percent).join(rows.select("doc_id", "named"), "doc_id")
    least = found.groupBy("component_id").agg(F.min("named").alias("least"), F.bool_or(F.col("named").isNull()).alias("unnamed"))
    return found.join(least, "component_id").select(
        F.col("named").alias("doc_id"), "n_shingles", F.when(~F.col("unnamed"), F.col("least")).alias("component_id")
    )


def groups_by_id(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Near duplicates of documents with ids of their own."""
    spark = docs.sparkSession
    signed = write_new(signatures(docs, size), new_table_path(spark, "signatures"))
    own = F.coalesce("doc_id", F.lit(-(2**63)))
    full = signed.filter("n > 0")
    classes = full.groupBy("set_id").agg(F.min(own).alias("first_doc"), F.first("n").alias("n"), F.first("tokens").alias("tokens"))
    classes = write_new(classes, new_table_path(spark, "shingle_classes"))
    nodes, often = small_nodes(classes, percent / 100)
    links = write_new(candidate_links(nodes, percent / 100 - SKETCH_MARGIN), new_table_path(spark, "candidate_links"))
    crowd = None if often is None else classes.join(often, "set_id", "left_semi").select("set_id", "first_doc", "tokens")
    texts = class_texts(docs, links, crowd)
    roots = linked_classes(links, texts, size, percent)
    if crowd is not None:
        crowd = crowd.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        crowd = write_new(crowd.select("set_id", "first_doc", F.coalesce("root", "set_id").alias("root"), "tokens"), new_table_path(spark, "crowded_classes"))
        late = crowd_links(crowd_cells(crowd, percent / 100), texts, size, percent)
        roots = joined_groups(roots, write_new(late, new_table_path(spark, "crowd_links")))
    rooted = classes.select("set_id", "first_doc").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "set_id"))
    group = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(group, "root").select("set_id", "component_id")
    alone = signed.filter("n = 0").select("doc_id", "n", own.alias("component_id"))
    found = full.select("doc_id", "set_id", "n").join(named, "set_id").select("doc_id", "n", "component_id").union(alone)
    component = F.when(F.col("component_id") > -(2**63), F.col("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    rows = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
