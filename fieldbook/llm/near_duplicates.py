"""Group documents that are nearly the same, by min-max hashing of word shingles.

A document is the set of its distinct five-word shingles.  Each permutation of the
shingles gives two values, the smallest and the largest, so a signature needs half as many
permutations as plain MinHash.  Signatures are cut into bands; documents that share a
band are candidates.  Candidates are linked if their full sets are similar enough, and linked
documents form groups.

No step lists all pairs of a large group.  Documents with equal sets are merged first.
Then each band's bucket compares its members with one of them, then with another one,
and only with members that are not yet in its group.  What is still apart after that, usually small
buckets of chance neighbours, is compared in full.  Members of a larger bucket are then compared only if they
share one of their rarest shingles, as similar sets must.  So no link inside a bucket is lost.
With the default bands a pair at the default limit shares no band once in 600,000 times; a
lower limit needs more bands for that, 44 at 80 %.

Words are separated by white space, with A-Z lower-cased.  A text of fewer than five words
is one shingle; a text without words, or NULL, is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.text_arrays import LOWER, SPACE, SYMBOLS, mix, range_hash, running_hash, slices, text_buffers, window_hash, words
from fieldbook.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS = 28
PERMUTATIONS_PER_BAND = 3
#: By what each bucket chooses the member that it compares with the others, in the rounds before the last.
PIVOTS = (F.col, F.xxhash64)
#: The last round looks for shared rare shingles in buckets of more members than this.
SMALL_BUCKET = 64

#: Bits for each id that :func:`likely_among` looks for, and for all of them at most (8 MB).
BITS_PER_ID = 16
MOST_BITS = 2**26

SIGNATURES = "doc_id bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>"


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, end to end, and where each text's begin."""
    data, offsets = text_buffers(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, (~SPACE).astype(np.uint8))
    running = running_hash(range_hash(running_hash(SYMBOLS[data]), starts, ends))
    windows = window_hash(running, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(windows[a : b - size + 1]))
        else:
            sets.append(range_hash(running, np.array([a]), np.array([b])) if b > a else np.zeros(0, dtype=np.uint64))
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def band_keys(hashes: np.ndarray, first: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A row of band keys for each set; sets must not be empty."""
    constants = mix(np.arange(1, 2 * bands * PERMUTATIONS_PER_BAND + 1, dtype=np.uint64)).reshape(-1, 2)
    keys = np.empty((len(first) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(first) - 1, band, dtype=np.uint64)
        for flip, factor in constants[band * PERMUTATIONS_PER_BAND : (band + 1) * PERMUTATIONS_PER_BAND]:
            permuted = (hashes ^ flip) * (factor | np.uint64(1))
            key = mix(key + np.minimum.reduceat(permuted, first[:-1]))
            key = mix(key + np.maximum.reduceat(permuted, first[:-1]))
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, bands: int = BANDS, with_sets: bool = False) -> DataFrame:
    """Per document: the size of its set, a 128-bit sum that equal sets share, and band keys.

    ``with_sets`` adds the set itself as 32-bit hashes, which take about as much room as the text.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = shingle_sets(batch["text"])
            size = np.diff(first)
            full = size > 0
            keys = np.zeros((len(size), bands), dtype=np.uint64)
            low, high = np.zeros((2, len(size)), dtype=np.uint64)
            if full.any():
                edges = np.append(first[:-1][full], len(hashes))
                keys[full] = band_keys(hashes, edges, bands)
                low[full] = np.add.reduceat(mix(hashes), edges[:-1])
                high[full] = np.add.reduceat(mix(~hashes), edges[:-1])
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(size, pa.int64()),
                "low": pa.array(low.view(np.int64)),
                "high": pa.array(high.view(np.int64)),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
            }
            if with_sets:
                short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                columns["shingles"] = pa.ListArray.from_arrays(first.astype(np.int32), short)
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"{SIGNATURES}, shingles array<int>" if with_sets else SIGNATURES
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, schema)


def likely_among(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ``rows`` whose ``key`` is in ``ids``, and the few others whose hash falls on the same bit.

    Rows that a join with ``ids`` would drop are left out before they are shuffled for it.
    """
    bits = min(MOST_BITS, max(1, BITS_PER_ID * ids.count()))
    bit = F.pmod(F.xxhash64(key), F.lit(bits))
    number, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    maps = ids.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(position).alias("map"))
    byte = F.conv(F.hex(F.substring("map", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), (number == F.col("number")) & is_set, "left_semi")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets share at least ``percent`` of their union."""
    x, y = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(s)) for k, s in (("b", "x"), ("a", "y")))
    sized = pairs.join(x, "b").join(y, "a").select("a", "b", F.size("x").alias("x"), F.size("y").alias("y"), F.size(F.array_intersect("x", "y")).alias("both"))
    return sized.where(alike(F.col("x"), F.col("y"), F.col("both"), percent)).select("a", "b")


def alike(x: Column, y: Column, both: Column, percent: int) -> Column:
    """True if sets of ``x`` and ``y`` elements that share ``both`` are similar enough."""
    return 100 * both >= percent * (x + y - both)


def least_reachable(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b) the smallest id it is connected with: rows (id, label).

    Every id takes the smallest label of its neighbours, then that label's own label,
    until nothing changes; the number of rounds grows with the logarithm of a group's width.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnsRenamed({"id": "b"}), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        nearer = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        own = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        stepped = nearer.join(own, "label").select("id", "old", F.least("label", "next").alias("label"))
        stepped = cut_lineage(stepped, "labels")
        labels = stepped.select("id", "label")
        if stepped.where("label != old").isEmpty():
            return labels


def able_to_link(members: DataFrame, held: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``members`` (bucket, doc, label) that can still be linked inside their bucket.

    They come with their sizes n and known, their bands, and their bucket's ``least`` n
    and number of ``members``; ``held`` says how many of ``sets`` hold each shingle.

    A set can share only what other sets hold too, ``known`` of its n shingles.  With
    many shingles of its own a document is too far from all others, whatever they are,
    and needs no comparison.  That thins out large buckets of copies with many changes.
    """
    own = held.where("n = 1").groupBy("doc").agg(F.count("*").alias("own"))
    sizes = sets.select(F.col("doc_id").alias("doc"), F.size("shingles").alias("n"), "bands").join(own, "doc", "left")
    sizes = sizes.select("doc", "n", "bands", (F.col("n") - F.coalesce("own", F.lit(0))).alias("known"))
    members = cut_lineage(members.join(sizes, "doc"), "sized")
    least = cut_lineage(members.groupBy("bucket").agg(F.min("n").alias("least")), "least")
    able = members.join(least, "bucket").where(alike(F.col("n"), F.greatest("least", "known"), F.col("known"), percent))
    able = cut_lineage(able, "able")
    return cut_lineage(able.join(apart(able), "bucket"), "able")


def apart(members: DataFrame) -> DataFrame:
    """The buckets whose members do not all have one label yet, with their number of members.

    It is stored, as the other sides that meet members by bucket: Spark can split the task of a
    large bucket only if the other side of the join is not aggregated in the same stage.
    """
    found = members.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("members"))
    return cut_lineage(found.where("x != y").select("bucket", "members"), "apart-buckets")


def sharing_rare(members: DataFrame, held: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``members`` once for each of their rarest shingles, as many as similar sets cannot all lack.

    Two sets that have to share k shingles share one of the n - k + 1 rarest of either.
    """
    docs = members.select(F.col("doc").alias("doc_id")).distinct()
    shingles = sets.join(docs, "doc_id").select(F.col("doc_id").alias("doc"), F.explode("shingles").alias("shingle"))
    known = shingles.join(held.where("n > 1").select("shingle", F.col("n").alias("holders")), "shingle")
    order = known.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("order"))
    n, share = F.col("n"), F.lit(percent)
    needed = F.greatest(F.ceil(share * n / 100), F.ceil(share * (n + F.col("least")) / (100 + percent)))
    # Shingles that no other set holds are the rarest and are not in ``order``.
    rarest = F.slice("order", 1, F.greatest(F.col("known") - needed + 1, F.lit(0)).cast("int"))
    return cut_lineage(members.join(order, "doc").withColumn("shingle", F.explode(rarest.getField("shingle"))).drop("order"), "rare-shingles")


def last_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (doc, other) of all buckets that can be similar and have different labels."""
    left = cut_lineage(members.select(F.col("doc").alias("doc_id")).distinct(), "left")
    sets = cut_lineage(likely_among(sets, left).join(left, "doc_id", "left_semi"), "left-sets")
    held = sets.select(F.explode("shingles").alias("shingle"), "doc_id").groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc"))
    held = cut_lineage(held, "held-shingles")
    able = able_to_link(members, held, sets, percent)
    small = able.where(F.col("members") <= SMALL_BUCKET).withColumn("shingle", F.lit(0))
    large = able.where(F.col("members") > SMALL_BUCKET)
    if not large.isEmpty():
        small = small.unionByName(sharing_rare(large, held, sets, percent))
    other = small.select("bucket", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("label", "n", "known", "bands")], F.col("doc").alias("other"))
    possible = alike(F.col("n"), F.col("other_n"), F.least("known", "other_known"), percent)
    # Each pair is compared in one of the buckets that it shares.
    once = F.col("bucket") == F.array_min(F.array_intersect("bands", "other_bands"))
    return small.join(other, ["bucket", "shingle"]).where((F.col("label") < F.col("other_label")) & possible & once)


def link_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) that join the documents of each bucket: ``members`` has (bucket, doc).

    Links between documents that earlier links already join are left out.
    """
    links = tested = None
    for pivot in (*PIVOTS, None):
        if links is None:
            grouped = members.withColumn("label", F.col("doc"))
        else:
            labels = least_reachable(links)
            grouped = members.join(labels.withColumnRenamed("id", "doc"), "doc", "left").select(
                "bucket", "doc", F.coalesce("label", "doc").alias("label")
            )
            grouped = cut_lineage(grouped, "labelled")
            grouped = members = cut_lineage(grouped.join(apart(grouped).select("bucket"), "bucket"), "apart")
            members = members.select("bucket", "doc")
        if pivot:
            chosen = grouped.groupBy("bucket").agg(F.min(F.struct(pivot("doc").alias("order"), "doc", "label")).alias("p"))
            other = cut_lineage(chosen.select("bucket", F.col("p.doc").alias("other"), F.col("p.label").alias("other_label")), "pivots")
            pairs = grouped.join(other, "bucket").where("label != other_label")
        else:
            pairs = last_pairs(grouped, sets, percent)
        pairs = pairs.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = cut_lineage(pairs, "pairs")
        found = cut_lineage(similar(pairs, sets, percent), "links")
        links = found if links is None else links.union(found)
        tested = pairs if tested is None else tested.union(pairs)
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT, bands: int = BANDS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept (true for that document).

    Rows that repeat a doc_id share its group.  A NULL doc_id has no group and is kept.
    """
    signed = cut_lineage(signatures(docs, bands), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    # One document stands for all with the same set.
    first = usable.groupBy("low", "high").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    first = cut_lineage(first.select("low", "high", "first.doc_id", "first.bands"), "distinct-sets")
    members = first.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = cut_lineage(shared, "shared-buckets")
    members = cut_lineage(likely_among(members, shared, "bucket").join(shared, "bucket"), "buckets")
    near = cut_lineage(members.select(F.col("doc").alias("doc_id")).distinct(), "near")
    # Most documents share no bucket, so full sets are made only now, and stored only for those that do.
    candidates = likely_among(docs.select(F.col("doc_id").cast("bigint"), "text"), near)
    sets = signatures(candidates, bands, with_sets=True).where("n_shingles > 0").select("doc_id", "shingles", "bands")
    sets = cut_lineage(sets.join(near, "doc_id").dropDuplicates(["doc_id"]), "sets")
    labels = least_reachable(link_candidates(members, sets, percent))
    groups = first.join(labels, first["doc_id"] == labels["id"], "left").select("low", "high", F.coalesce("label", "doc_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "low", "high")
        .join(cut_lineage(groups, "groups"), ["low", "high"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, bands: int = BANDS) -> DataFrame:
    """The documents without all but the first (by doc_id) of each group; columns stay."""
    gone = near_duplicate_groups(docs, percent, bands).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(cut_lineage(gone, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
