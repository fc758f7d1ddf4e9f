"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.components import connected_components
from hydrospark.llm.stored import stored
from hydrospark.llm.words import LOWER_A_TO_Z, find_words, list_array, mix, slices, windows

#: Bands of minima: documents that agree on all minima of a band are compared. A pair at similarity 0.85
#: misses all bands with probability (1 - 0.85 ** 5) ** 24, less than one in a million.
BANDS, ROWS = 24, 5
#: Low bits kept of each minimum; 16 fields fill one 64-bit word of the packed signature.
BITS = 4
PACKED = -(-BANDS * ROWS * BITS // 64)
#: Pairs whose estimated similarity is this many standard errors below the limit aren't confirmed.
ERRORS = 5.0

#: Places of the hashed counts that rank differences between texts by rarity.
BINS = 1 << 20
#: Members of a bucket that are compared with one copy of its first text.
PART = 500

_LOW_FIELDS = 0x1111111111111111


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's part begins."""
    words = find_words(texts)
    words.text = LOWER_A_TO_Z[words.text]
    hashes = words.hashes()
    runs, starts = windows(hashes, words.first, size)
    parts = []
    for k, n in enumerate(words.count):
        if n >= size:
            part = np.sort(runs[starts[k]:starts[k + 1]])
            parts.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        else:  # the whole sequence is one shingle; its length keeps it apart from longer ones
            part = np.full(min(n, 1), n, np.uint64)
            for h in hashes[words.first[k]:words.first[k + 1]]:
                part = mix(part * np.uint64(31) + h)
            parts.append(part)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64))


def _digests(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set; 0 for an empty one."""
    out = np.zeros(len(starts) - 1, np.uint64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = mix(np.add.reduceat(mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts[full]))
    return out


def _signature_batches(size: int):
    factors = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, starts = _shingles(batch.column("text"), size)
            count = np.diff(starts)
            full = np.flatnonzero(count)
            bands = np.zeros((len(full), BANDS), np.uint64)
            packed = np.zeros((len(full), PACKED), np.uint64)
            if len(full):
                short, scaled = (sets >> np.uint64(32)).astype(np.uint32), np.empty(len(sets), np.uint32)
                for k, factor in enumerate(factors):
                    np.multiply(short, factor, out=scaled)
                    lowest = mix(np.minimum.reduceat(scaled, starts[full]).astype(np.uint64) + np.uint64(k << 32))
                    band = bands[:, k // ROWS]
                    band[:] = mix(band * np.uint64(31) + lowest)
                    at = k * BITS
                    packed[:, at // 64] |= (lowest & np.uint64((1 << BITS) - 1)) << np.uint64(at % 64)
            edges = np.concatenate([[0], np.cumsum(count > 0)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(count, pa.int64()),
                pa.array(_digests(sets, starts).view(np.int64)),
                list_array(bands.view(np.int64).ravel(), edges * BANDS, pa.int64()),
                list_array(packed.view(np.int64).ravel(), edges * PACKED, pa.int64()),
            ], names=["doc_id", "text_key", "n_shingles", "digest", "bands", "packed"])

    return digest


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the size of its shingle set, a digest of the set, band keys and the packed low bits."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _signature_batches(size), "doc_id bigint, text_key bigint, n_shingles bigint, digest bigint, "
        "bands array<bigint>, packed array<bigint>")


def _set_batches(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, starts = _shingles(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(_digests(values, starts).view(np.int64)),
                 list_array(values.view(np.int64), starts, pa.int64())], names=["node", "digest", "shingles"])

    return sets


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from two packed signatures: the share of equal fields, corrected for chance agreement.

    A field differs if any of its bits do; folding its bits onto the lowest one lets ``bit_count`` count them.
    """
    differing = F.lit(0)
    for k in range(PACKED):
        x = F.col(left)[k].bitwiseXOR(F.col(right)[k])
        pair = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differing += F.bit_count(pair.bitwiseOR(F.shiftrightunsigned(pair, 2)).bitwiseAND(F.lit(_LOW_FIELDS)))
    chance = 2.0 ** -BITS
    return (1 - differing / F.lit(BANDS * ROWS) - chance) / (1 - chance)


def _sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the ``wanted`` nodes."""
    lead = wanted.join(nodes.select("node", F.col("lead").alias("doc_id")), "node")
    return (docs.select("doc_id", "text").join(lead, "doc_id").select("node", "text")
            .mapInArrow(_set_batches(size), "node bigint, digest bigint, shingles array<bigint>")
            .where("node = digest").select("node", "shingles"))  # a repeated doc_id may have other texts


def _similar(pairs: DataFrame, nodes: DataFrame, limit: float) -> DataFrame:
    """The pairs (a, b) whose packed signatures suggest a similarity of ``limit`` or more."""
    packed = nodes.select("node", "packed")
    return (pairs.distinct().join(packed.toDF("a", "bits_a"), "a").join(packed.toDF("b", "bits_b"), "b")
            .where(estimated_similarity("bits_a", "bits_b") >= limit).select("a", "b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` of their union in common."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b").distinct())


def _difference_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, of_first, first = batch.column("shingles"), batch.column("of_first"), batch.column("first").to_numpy()
        parts = [mix(np.setxor1d(own[k].values.to_numpy(), of_first[k].values.to_numpy()).view(np.uint64) + first[k:k + 1].view(np.uint64))
                 for k in range(batch.num_rows)]
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("group"), pa.array(own.value_lengths(), pa.int64()), list_array(values.view(np.int64), starts, pa.int64())],
            names=["node", "group", "size", "differences"])


def _bin_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BINS, np.int64)
    for batch in batches:
        total += np.bincount(batch.column("differences").flatten().to_numpy() % BINS, minlength=BINS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bin", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """Each text's rarest differences with their ranks: those of which a similar text must hold one."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, differences = batch.column("size").to_numpy(), batch.column("differences").flatten().to_numpy()
            length = batch.column("differences").value_lengths().to_numpy().astype(np.int64)
            owner, often = np.repeat(np.arange(len(length)), length), counts[differences % BINS]
            order = np.lexsort((differences, often, owner))
            place = np.arange(len(differences)) - np.repeat(np.cumsum(length) - length, length) + 1
            # A difference that is counted once is held by no other text.
            kept = (place <= ((100 - percent) * size // percent + 1)[owner]) & (often[order] > 1)
            at = owner[kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(at)), batch.column("group").take(pa.array(at)), pa.array(size[at]),
                 pa.array(length[at]), pa.array(place[kept]), pa.array(differences[order][kept])],
                names=["node", "group", "size", "length", "place", "difference"])

    return rank


def _across_groups(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different groups of one bucket that may be similar enough.

    ``apart`` has node, group, the bucket's first node, and the bucket's size. Each text is described by its
    differences from the first one: shingles that only one of the two holds. Two texts differ from each other exactly
    where one of them alone differs from the first. If they are similar, but not both similar to the first, they
    must share differences, and in one common order one of the foremost of each. Rare differences come first in that
    order. So of thousands of edited copies only those meet that were edited alike. Only the order depends on the
    hashed counts, not what is found.
    """
    # The first text of a large bucket is repeated, so that its members spread over many tasks.
    parts = F.ceil(F.col("size") / PART).cast("int")
    firsts = apart.select("first", "size").distinct().join(sets.select(F.col("node").alias("first"), F.col("shingles").alias("of_first")), "first")
    firsts = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    described = (apart.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).join(firsts, ["first", "size", "part"])
                 .join(sets, "node").select("node", "group", "first", "shingles", "of_first"))
    described = stored(described.mapInArrow(_difference_batches, "node bigint, group bigint, size bigint, differences array<bigint>"), "differences")
    counts = np.zeros(BINS, np.int64)
    found = described.select("differences").mapInArrow(_bin_counts, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()  # BINS rows at most
    counts[found.column("bin").to_numpy()] = found.column("n").to_numpy()
    rare = stored(described.mapInArrow(_rarest(counts, percent), "node bigint, group bigint, size bigint, length bigint, place bigint, difference bigint"),
                  "rare-differences")
    # A difference's largest group is compared with the others only, never with itself.
    top = (rare.groupBy("difference", "group").agg(F.count("*").alias("n")).groupBy("difference")
           .agg(F.max_by("group", F.struct("n", "group")).alias("top"), F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    rare = rare.join(top, "difference")
    x, y = (rare.select("difference", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "group", "size", "length", "place", "top"))) for side in "ab")
    sizes = F.col("size_a") + F.col("size_b")
    shared = (F.col("length_a") + F.col("length_b") - sizes) / 2 + F.ceil(percent * sizes / (100 + percent))
    return (x.where("group_a <> top_a")
            .join(y, (x["difference"] == y["difference"]) & (F.col("group_a") != F.col("group_b"))
                  & ((F.col("group_b") == F.col("top_b")) | (F.col("node_a") < F.col("node_b")))
                  & (F.col("place_a") <= F.col("length_a") - shared + 1) & (F.col("place_b") <= F.col("length_b") - shared + 1))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more, directly or in chains.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with fewer words
    than a shingle is one shingle. Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (doc_id = component_id) for every row.

    - Documents without words, and rows without a doc_id, are linked with nothing.
    - Repeated rows get equal results. Columns other than doc_id and text aren't read.

    Documents with the same shingle set form one node. Bands of minima propose links between each node
    and the first node of its bucket; the packed low bits estimate their similarity, and full sets decide.
    Once links are joined into groups, members of buckets that still hold several groups are compared across
    groups, if they differ from the bucket's first text in the same rare places. So neither thousands of copies nor thousands of texts that
    just miss the limit turn into all their pairs, and no link between groups is lost.
    """
    limit = percent / 100
    limit -= ERRORS * (limit * (1 - limit) / (BANDS * ROWS)) ** 0.5 / (1 - 2.0 ** -BITS)
    marks = stored(signatures(docs, shingle_words), "signatures")
    nodes = (marks.where("doc_id is not null and n_shingles > 0").groupBy(F.col("digest").alias("node"))
             .agg(F.min("doc_id").alias("lead"), F.count("*").alias("copies"),
                  F.first("bands").alias("bands"), F.first("packed").alias("packed")))
    nodes = stored(nodes, "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(buckets, "band").where("node <> first"), "members")
    pairs = stored(_similar(members.select(F.col("node").alias("a"), F.col("first").alias("b")), nodes, limit), "pairs", narrow=True)
    sets = _sets(docs, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), shingle_words)
    parts = connected_components(stored(_confirmed(pairs, sets, percent), "links", narrow=True))

    # Members were compared with the first of their bucket only; compare those that are still in different groups.
    apart = (members.where("size > 2").join(parts, "node", "left")
             .select("band", "node", "first", "size", F.coalesce("component", "node").alias("group")))
    mixed = apart.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = stored(apart.join(mixed.select("band"), "band").groupBy("node", "first", "group").agg(F.max("size").alias("size")), "apart", narrow=True)
    sets = stored(_sets(docs, nodes, apart.select(F.explode(F.array("node", "first")).alias("node")).distinct(), shingle_words), "sets")
    across = stored(_similar(_across_groups(apart, sets, percent), nodes, limit), "pairs", narrow=True)
    more = stored(_confirmed(across, sets, percent), "links", narrow=True)
    # These few links join whole groups, so only the groups' own labels need another search.
    for end in "ab":
        labels = parts.toDF(end, "component")
        more = more.join(labels, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = connected_components(more).toDF("part", "whole")

    lead = nodes.select("node", "lead", "copies").join(parts, "node", "left")
    lead = (lead.join(joined, F.coalesce("component", "node") == F.col("part"), "left")
            .withColumn("component", F.coalesce("whole", "component")))
    lowest = lead.where("component is not null").groupBy("component").agg(F.min("lead").alias("lowest"))
    found = (lead.where("copies > 1 or component is not null").join(lowest, "component", "left")
             .select(F.col("node").alias("digest"), F.coalesce("lowest", "lead").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (marks.select("doc_id", "text_key", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), "text_key")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 percent of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, percent=85).drop("text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns; five-word shingles and similarity 0.8.

    The document with the smallest doc_id of its group stays. Of rows that repeat its doc_id and text, one
    stays. Rows without a doc_id or without words all stay.
    """
    kept = (near_duplicates(docs).where("kept").groupBy("doc_id", "text_key")
            .agg(F.when(F.col("doc_id").isNotNull() & (F.max("n_shingles") > 0), F.count("*")).otherwise(1).alias("rows")))
    kept = stored(kept, "kept").toDF("kept_id", "kept_key", "kept_rows")
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_key"]))
    once = found.where("kept_rows = 1").select(*(docs[c] for c in docs.columns))
    repeated = found.where("kept_rows > 1").dropDuplicates(["kept_id", "kept_key"]).select(*(docs[c] for c in docs.columns))
    return once.unionByName(repeated)
