"""Exact Jaccard join of texts on word shingles, through token-combination prefixes.

Tokens are hashed shingles in one fixed order: rare ones first, then frequent ones by count. Two
sets that are similar enough must agree on most of each other's leading tokens, so it is enough to
index a prefix:

* a rare token is a signature by itself;
* frequent tokens are dealt into groups, and a signature is a pair of tokens from one group. A set
  may lose one shared token per group without sharing a pair, so the prefix is extended until the
  groups make up for that.

Texts that share a signature are compared by size and by a parity bitmap, which bounds their
overlap from above, and what is left is verified on the full shingle sets. No link is lost.

That finds the groups with few comparisons. Links never leave a group, so they are counted inside
each one, where every two distinct sets are compared in full, as products of matrices.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.components import components
from aqpanel.llm.storage import stored, use_small_batches
from aqpanel.llm.words import TextReader, mix, shingle_sets

# A token is frequent from this count on, or from the 2^-20th part of all tokens if that is more:
# there are never more than 2^20 of those, whatever the corpus, so their list can be broadcast.
FREQUENT_COUNT = 64
FREQUENT_SHARE = 20
# Tokens counted together before those seen once are let go.
COUNT_BLOCK = 1 << 21
# Counts handed back to Spark at a time.
COUNT_ROWS = 1 << 16
BITMAP_BITS = 512
# Texts with one signature in common are compared in blocks of so many.
BUCKET_BLOCK = 1024
# In buckets of up to so many texts every promising pair is passed on at once.
SMALL_BUCKET = 32
# Sets with at least this part of all documents are matched without moving the documents.
COMMON = 1000
# To count links, a group is cut into blocks of about so many texts, and of so many tokens, at most.
LINK_TEXTS = 512
LINK_TOKENS = 1 << 20
# Tokens that one matrix product covers.
LINK_COLUMNS = 2048


def repeated(tokens: np.ndarray):
    """Batches of (token, n) for the tokens that occur more than once. Sorts `tokens` in place."""
    tokens.sort()
    same = np.zeros(len(tokens) + 1, dtype=bool)
    same[1:-1] = tokens[1:] == tokens[:-1]
    # same[i]: token i equals the one before it. Runs of equal tokens begin before the first such i.
    edges = np.flatnonzero(same[1:] != same[:-1])
    firsts, lasts = edges[::2], edges[1::2]
    for k in range(0, len(firsts), COUNT_ROWS):
        a, b = firsts[k:k + COUNT_ROWS], lasts[k:k + COUNT_ROWS]
        yield pa.RecordBatch.from_arrays([pa.array(tokens[a].view(np.int64)), pa.array(b - a + 1)], names=["token", "n"])


def frequent_tokens(docs: DataFrame, size: int) -> DataFrame:
    """(token, n) of the shingles found in many of the corpus's texts, with their counts.

    Counts leave out tokens seen once in a block of 2^21, which changes the order of tokens a
    little but no result.
    """
    block = COUNT_BLOCK

    def count(batches):
        reader, held, waiting, total = TextReader(lower=True), np.zeros(block, np.uint64), 0, 0
        for batch in batches:
            for s in shingle_sets(reader, batch.column(0), size):
                while len(s):
                    taken = s[:block - waiting]
                    held[waiting:waiting + len(taken)] = taken
                    waiting, total, s = waiting + len(taken), total + len(taken), s[len(taken):]
                    if waiting == block:
                        yield from repeated(held)
                        waiting = 0
        yield from repeated(held[:waiting])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], names=["token", "n"])

    counts = stored(
        docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
        .where(f"token is null or n >= {FREQUENT_COUNT}"), "frequent_tokens")
    total = (counts.where("token is null").agg(F.sum("n")).first()[0] or 0) >> FREQUENT_SHARE
    return counts.where(F.col("token").isNotNull() & (F.col("n") > total))


class Signatures:
    """The prefix signatures of one shingle set after another."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, percent: int):
        self.tokens, self.counts, self.percent = tokens, counts, percent
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[tokens >> np.uint64(44)] = True
        self.step = -math.log(percent / 100 - 0.01)

    def frequent(self, s: np.ndarray) -> np.ndarray:
        """The count of each token that is frequent, else 0."""
        out = np.zeros(len(s), dtype=np.int64)
        maybe = np.flatnonzero(self.seen[s >> np.uint64(44)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.tokens, s[maybe]), len(self.tokens) - 1)
            out[maybe] = np.where(self.tokens[at] == s[maybe], self.counts[at], 0)
        return out

    def of(self, s: np.ndarray) -> np.ndarray:
        n = len(s)
        need = n - (self.percent * n + 99) // 100 + 1
        if n * 100 < (n + 1) * self.percent:
            return s[:0]  # too few tokens to be similar to any set but an equal one
        counts = self.frequent(s)
        rare = s[counts == 0]
        if len(rare) >= need:
            return rare[:need]
        often = s[counts > 0][np.argsort(counts[counts > 0], kind="stable")]
        # Similar sets are in the same or in neighbouring size classes, so each set is indexed
        # under its own class and the next, with as many groups as the smallest such set allows.
        own = int(math.log(n) / self.step)
        out = [rare]
        for tag in (own, own + 1):
            smallest = math.exp((tag - 1) * self.step)
            groups = max(1, int((1 - self.percent / 100) * smallest))
            group = mix(often + np.uint64(tag)) % np.uint64(groups)
            gain = np.ones(len(often), dtype=np.int64)
            gain[np.unique(group, return_index=True)[1]] = 0
            stop = int(np.searchsorted(len(rare) + np.cumsum(gain), need)) + 1
            order = np.argsort(group[:stop], kind="stable")
            g, t = group[:stop][order], often[:stop][order]
            for d in range(1, len(g)):
                same = g[d:] == g[:-d]
                if not same.any():
                    break
                low, high = np.minimum(t[d:], t[:-d])[same], np.maximum(t[d:], t[:-d])[same]
                out.append(mix(low * np.uint64(3) + mix(high + np.uint64(tag))))
        return np.unique(np.concatenate(out))


INDEX = "doc_id long, n_shingles long, set_key binary, bitmap binary, parity binary, signatures array<long>"


def parity(s: np.ndarray, bits: int) -> np.ndarray:
    """Per hash value modulo `bits`, whether an odd number of tokens has it, as packed bits.

    Shared tokens cancel out, so two sets differ in at least as many tokens as their bitmaps in bits.
    """
    return np.packbits((np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool))


def may_be_similar(n_both, apart, percent: int):
    """Whether sets with `n_both` tokens together that differ in at least `apart` can be similar."""
    return 100 * (n_both - apart) >= percent * (n_both + apart)


def shingle_index(docs: DataFrame, frequent, size: int, percent: int) -> DataFrame:
    """Per text: the size and a digest of its shingle set, its parity bitmap and signatures."""
    bits = BITMAP_BITS

    def index(batches):
        reader = TextReader(lower=True)
        signatures = Signatures(*frequent.value, percent)
        for batch in batches:
            n, key, bitmap, fine, found = [], [], [], [], []
            for s in shingle_sets(reader, batch.column("text"), size):
                n.append(len(s))
                key.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                bitmap.append(parity(s, bits).tobytes())
                # Unrelated sets differ in about half the bits: half as many bits as tokens tell them apart.
                fine.append(parity(s, max(bits, 1 << (len(s) // 2).bit_length())).tobytes())
                found.append(signatures.of(s).view(np.int64))
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(key, pa.binary()),
                pa.array(bitmap, pa.binary()), pa.array(fine, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))),
            ], names=["doc_id", "n_shingles", "set_key", "bitmap", "parity", "signatures"])

    return docs.select("doc_id", "text").mapInArrow(index, INDEX)


def whole_buckets(batches):
    """Tables of rows sorted by bucket, none of which ends inside a bucket."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        buckets = table["bucket"].to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        rest = table.slice(cut)
        if cut:
            yield table.slice(0, cut)
    if rest is not None and len(rest):
        yield rest


def _promising(members: DataFrame, percent: int, every: int) -> DataFrame:
    """Pairs (a, b), a < b, that share a bucket and may be similar by size and bitmap.

    members: bucket, block, id, n_shingles, bitmap, group and bucket_size. Pairs inside a group
    are left out. In buckets of more than `every` texts, each text names only its smallest
    partner, so the pairs stay as many as the texts; the rest are for a later pass.
    """

    def compare(batches):
        for table in whole_buckets(batches):
            yield from pairs(table)

    def pairs(table):
        bucket, block, ids, n, group, total = (table[c].to_numpy() for c in ("bucket", "block", "id", "n_shingles", "group", "bucket_size"))
        bitmap = np.frombuffer(b"".join(table["bitmap"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)
        i, found = np.arange(len(table) - 1), []
        d = 1
        while len(i):
            # Rows of a bucket are sorted by size: once one is too large, so are all after it.
            i = i[i + d < len(table)]
            j = i + d
            near = (bucket[i] == bucket[j]) & (100 * n[i] >= percent * n[j])
            i, j = i[near], j[near]
            new = (group[i] != group[j]) & ((block[i] < 0) | (block[i] != block[j]))
            x, y = i[new], j[new]
            apart = np.bitwise_count(bitmap[x] ^ bitmap[y]).sum(axis=1, dtype=np.int64)
            ok = may_be_similar(n[x] + n[y], apart, percent)
            if ok.any():
                found.append(np.stack([x[ok], y[ok]]))
            d += 1
        if not found:
            return
        x, y = np.concatenate(found, axis=1)
        low, high = np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])
        large = total[x] > every
        order = np.lexsort((low, high, bucket[x]))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (high[order][1:] != high[order][:-1]) | (bucket[x][order][1:] != bucket[x][order][:-1])
        keep = order[first | ~large[order]]
        yield from pa.Table.from_pydict({"a": low[keep], "b": high[keep]}).to_batches(max_chunksize=100_000)

    return (members.repartition("bucket").sortWithinPartitions("bucket", "n_shingles")
            .mapInArrow(compare, "a long, b long").distinct())


def _close(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by bitmaps that grow with the texts."""

    def compare(batches):
        for batch in batches:
            keep = []
            for n, x, y in zip(batch.column("n").to_pylist(), batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
                # A longer bitmap folds onto the length of a shorter one.
                y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
                keep.append(bool(may_be_similar(n, int(np.bitwise_count(x ^ y).sum()), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda key, bits, n: index.select(F.col("doc_id").alias(key), F.col("parity").alias(bits), F.col("n_shingles").alias(n))
    return (pairs.join(side("a", "x", "n_a"), "a").join(side("b", "y", "n_b"), "b")
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "x", "y").mapInArrow(compare, "a long, b long"))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs whose shingle sets are similar enough, and the sets, made from the texts themselves."""

    def shingles(batches):
        reader = TextReader(lower=True)
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(reader, batch.column("text"), size)]
            keys = [hashlib.blake2b(s, digest_size=16).digest() if s else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], names=["id", "set_key", "shingles"])

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    sets = stored(sets.mapInArrow(shingles, "id long, set_key binary, shingles binary"), "shingle_sets")
    close = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))
    return stored(close, "links"), sets.select("set_key", "shingles")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set of `left` shares with each set of `right`."""
    x, y = np.concatenate(left), np.concatenate(right)
    i, j = (np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right))
    common = np.intersect1d(x, y)
    out = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return out

    def entries(tokens, rows):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        held = common[at] == tokens
        at, rows = at[held], rows[held]
        order = np.argsort(at, kind="stable")
        return at[order], rows[order]

    (x, i), (y, j) = entries(x, i), entries(y, j)
    for start in range(0, len(common), LINK_COLUMNS):
        parts = []
        for at, rows, n in ((x, i, len(left)), (y, j, len(right))):
            a, b = np.searchsorted(at, (start, start + LINK_COLUMNS))
            part = np.zeros((n, min(LINK_COLUMNS, len(common) - start)), np.float32)
            part[rows[a:b], at[a:b] - start] = 1
            parts.append(part)
        out += (parts[0] @ parts[1].T).astype(np.int64)
    return out


def link_counts(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_key, links): how many documents have another set that is similar enough.

    nodes: set_key, n_shingles, copies (the documents that have the set) and component, for all sets
    with links. sets: set_key and shingles, repeated or not.
    """

    def count(batches):
        for table in whole_buckets(batches):
            buckets = table["bucket"].to_numpy()
            edges = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1, append=buckets[-1] - 1))
            keys, found = [], []
            for a, b in zip(edges[:-1], edges[1:]):
                rows = {r["set_key"]: r for r in table.slice(a, b - a).to_pylist()}
                sides = [[r for r in rows.values() if r["second"] == second] for second in (False, True)]
                left, right = sides if sides[1] else (sides[0], sides[0])
                if not left:
                    continue
                x, y = ([np.frombuffer(r["shingles"], np.uint64) for r in side] for side in (left, right))
                both = overlaps(x, y)
                either = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - both
                linked = 100 * both >= percent * either
                if left is right:
                    np.fill_diagonal(linked, False)
                keys += [r["set_key"] for r in left]
                found.append(linked @ np.array([r["copies"] for r in right], np.int64))
                if left is not right:
                    keys += [r["set_key"] for r in right]
                    found.append(np.array([r["copies"] for r in left], np.int64) @ linked)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(np.concatenate(found))], names=["set_key", "links"])

    # Every two blocks of a group meet in a bucket of their own, and so does each with itself.
    blocks = nodes.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / LINK_TEXTS), F.ceil(F.sum("n_shingles") / LINK_TOKENS)).cast("int").alias("blocks"))
    placed = nodes.join(blocks, "component").withColumn("mine", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    members = (placed.select("set_key", "copies", "component", "mine", "blocks").join(sets, "set_key")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.xxhash64("component", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"),
                       (F.col("mine") > F.col("other")).alias("second"), "set_key", "copies", "shingles"))
    return (members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "set_key binary, links long")
            .groupBy("set_key").agg(F.sum("links").alias("links")))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """Texts linked by similar word shingles, and the groups that the links form.

    docs: doc_id (integer) and text; other columns are ignored. A-Z count as a-z. A text's set has
    its distinct `size`-word shingles, or the whole sequence if it has fewer words. Two texts link
    when 100 * intersection >= percent * union.

    Returns one row per input row: doc_id, n_shingles, component_id, the smallest doc_id that links
    lead to, the row's own included, and n_links, the number of other documents that the text links
    with. Texts that are null or have no word have 0 shingles and link with nothing. Rows with a null
    doc_id are returned with the component and links that their set has among rows with an id, or
    null. Rows that share a doc_id count as one document; if their texts differ, n_links counts each
    distinct set of it. Without `count_links` there is no n_links, and links inside a group that is
    already known are not looked for.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    frequent = frequent_tokens(docs, size).orderBy("token").toPandas()
    tokens = frequent["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(tokens)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((tokens[order], frequent["n"].to_numpy(dtype=np.int64)[order]))
    index = stored(shingle_index(docs, shared, size, percent), "shingle_index")

    # Texts with equal sets are one node, named by the smallest id.
    nodes = stored(index.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.countDistinct("doc_id").alias("copies")), "shingle_nodes")
    entries = (index.select(F.col("doc_id").alias("id"), "signatures").join(nodes.select("id"), "id", "left_semi")
               .select("id", F.explode("signatures").alias("signature")))
    crowded = entries.groupBy("signature").agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
    members = entries.join(crowded, "signature").join(
        index.select(F.col("doc_id").alias("id"), "n_shingles", "bitmap"), "id")
    # A large bucket is cut into blocks, and every two blocks meet in a bucket of their own.
    blocks = F.ceil(F.col("bucket_size") / BUCKET_BLOCK).cast("int")
    members = stored(
        members.withColumn("blocks", blocks).withColumn("mine", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("signature", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"),
                F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).alias("block"),
                "id", "n_shingles", "bitmap", "bucket_size"), "shingle_buckets")

    first = _close(_promising(members.withColumn("group", F.col("id")), percent, SMALL_BUCKET), index, percent)
    links, sets = _verified(stored(first, "link_candidates"), docs, size, percent)
    groups = components(links, "a", "b")
    # Second pass over the large buckets: every pair that the first links left in two groups.
    large = (members.where(F.col("bucket_size") > SMALL_BUCKET)
             .join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id", "left")
             .withColumn("group", F.coalesce("group", "id")))
    more = stored(_close(_promising(large, percent, 1 << 62), index, percent), "link_candidates")
    if not more.isEmpty():
        more, more_sets = _verified(more, docs, size, percent)
        if not more.isEmpty():
            groups, sets = components(links.union(more), "a", "b"), sets.union(more_sets)
    named = nodes.join(groups, nodes["id"] == groups["node"], "left")
    if count_links:
        named = named.join(link_counts(named.where("component IS NOT NULL").select("set_key", "n_shingles", "copies", "component"), sets, percent), "set_key", "left")
        named = named.withColumn("alike", F.col("copies") + F.coalesce("links", F.lit(0)))
    found = ["alike"] if count_links else []
    named = stored(named.select("set_key", "copies", F.coalesce("component", "id").alias("component_id"), *found), "shingle_groups")
    rows = index.select("doc_id", "n_shingles", "set_key")
    # Sets with more than the COMMON-th part of all documents are fewer than COMMON, so they are broadcast;
    # their rows, and those without a set, stay where they are.
    often = F.col("copies") > rows.count() / COMMON
    here = rows.join(F.broadcast(named.where(often)), "set_key", "left")
    away = here.where("set_key IS NOT NULL AND copies IS NULL").select(*rows.columns).join(named.where(~often), "set_key", "left")
    placed = here.where("set_key IS NULL OR copies IS NOT NULL").unionByName(away)
    others = F.col("alike") - F.col("doc_id").isNotNull().cast("long")
    links = [F.when(F.col("component_id").isNotNull(), others).when(F.col("doc_id").isNotNull(), 0).alias("n_links")] if count_links else []
    return placed.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *links)
