"""Near-duplicate documents by SetSketch registers over word shingles.

A document is the set of its distinct five-word shingles. Its sketch holds, per register, the
smallest of the exponentially distributed hashes of its shingles, kept as a truncated
exponent of a base close to 1 (Ertl, "SetSketch", 2021). Sketches of parts merge by register
maximum, and two registers agree with a probability close to the sets' Jaccard similarity.

Bands of registers put similar documents into common buckets. Within a bucket, documents are
first compared with its most central one alone, so that a large group of copies falls together
without being paired. Documents of buckets that still hold several groups are then joined by
their rarest shingles, across groups only. Where two documents first share a shingle tells how
many they can share at most, which rules out nearly all copies just below the threshold.
Candidates that pass a likelihood test on both sketches are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.staging import ROW_KEY, RunFolder, early_filter, read_table, with_row_key

SHINGLE_WORDS = 5
#: Two documents are linked from this Jaccard similarity on, in percent.
SIMILAR_PERCENT = 85

#: Registers of a sketch, and how often a pair just similar enough may miss every bucket.
REGISTERS, MISSED = 145, 1 / 80_000
#: Bands compared before all others.
FIRST_BANDS = 2
#: Register scale: rate of the exponential hashes, base of the exponents, largest exponent.
RATE, BASE, LARGEST = 20.0, 1.001, 65_535
#: Candidates stay unless the sketches make the similarity unlikely by this log-likelihood ratio.
DOUBT = 8.0

_ODD = np.random.default_rng(20_210_101).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.random.default_rng(20_210_102).integers(0, 2**63, REGISTERS, dtype=np.uint64)


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer than ``width``
    words has one shingle, the whole sequence; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - span + 1 + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set; registers of a union are the maxima."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        part = shingles[at : at + 512, None] * _ODD
        part += _SHIFT
        np.minimum(low, part.min(axis=0), out=low)
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-52)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype("<u2")


def band_layout(percent: int) -> tuple[int, int]:
    """How many bands, and registers in each, for links from ``percent`` similarity on.

    The widest bands that let a pair at the threshold miss every bucket at most ``MISSED`` times:
    24 bands of 6 registers at 85%, 29 of 5 at 80%.
    """
    for width in range(REGISTERS, 1, -1):
        if (1 - (percent / 100) ** width) ** (REGISTERS // width) <= MISSED:
            return REGISTERS // width, width
    return REGISTERS, 1


def may_be_similar(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similar: float) -> np.ndarray:
    """Whether pairs of sketches leave a similarity of ``similar`` or more plausible.

    The joint likelihood of a similarity J follows from how many registers are larger, smaller
    and equal, given both set sizes. It is maximised over a grid of J.
    """
    larger = (left > right).sum(axis=1)[:, None]
    smaller = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - larger - smaller
    total = (n_left + n_right).astype(np.float64)
    u, v = (n_left / total)[:, None], (n_right / total)[:, None]
    most = np.minimum(u / v, v / u)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = (-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j))
        same = 1 - more - less
        return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in ((larger, more), (smaller, less), (equal, same)))

    grid = most * np.linspace(0, 1, 65)
    values = likelihood(grid)
    best = values.argmax(axis=1)[:, None]
    likeliest = np.take_along_axis(grid, best, axis=1)
    at_limit = likelihood(np.minimum(similar, most))
    close = np.take_along_axis(values, best, axis=1) - at_limit <= DOUBT
    return ((most >= similar - 1e-9) & ((likeliest >= similar) | close))[:, 0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in batch.column("text"):
            shingles = shingle_hashes(text.as_py())
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        kept = [batch.column(name) for name in ("doc_id", *ROW_KEY)]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
            names=["doc_id", *ROW_KEY, "n_shingles", "set_key", "sketch"],
        )


def _plausible(similar: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                for c in ("a_sketch", "b_sketch")
            )
            sizes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("a_size", "b_size"))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(left, right, *sizes, similar)))

    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            linked = []
            for a, a_text, b_text in zip(*(batch.column(c) for c in ("a", "a_text", "b_text"))):
                if last is None or a.as_py() != last:
                    last, last_set = a.as_py(), shingle_hashes(a_text.as_py())
                other = shingle_hashes(b_text.as_py())
                common = len(np.intersect1d(last_set, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(last_set) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = [shingle_hashes(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(shingles, pa.list_(pa.int64()))], names=["node", "shingles"])


def _texts_of(nodes: DataFrame, sets: DataFrame, texts: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """``node, text`` for each of the distinct ``nodes``."""
    wanted = folder.write(nodes.join(sets.select("node", *ROW_KEY), "node"), f"{name}_wanted")
    with early_filter(folder.spark):
        return folder.write(
            texts.join(wanted.where("node >= 0"), ROW_KEY).dropDuplicates(["node"]).select("node", "text"), f"{name}_texts"
        )


def _pairs_across(nodes: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, folder: RunFolder) -> DataFrame:
    """Pairs ``a, b`` of different groups that can share enough shingles; no link between them is left out.

    ``nodes`` has ``node, root, size``. All documents list their shingles in one order, the rarest
    first. Behind the first one that two documents share, both must have enough left.
    """
    found = _texts_of(nodes.select("node"), sets, texts, folder, "across")
    listed = found.mapInArrow(_listed, "node long, shingles array<long>")
    each = folder.write(listed.select("node", F.explode("shingles").alias("shingle")), "shingles")
    owners = each.groupBy("shingle").agg(F.count("*").alias("owners"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("owners", "shingle"))
    early = folder.write(
        each.join(owners, "shingle")
        .withColumn("place", place)
        .where("owners > 1")
        .join(nodes, "node")
        .where(f"100 * (size - place + 1) >= {percent} * size")
        .select("shingle", "node", "root", "size", "place"),
        "early_shingles",
    )
    folder.drop("across_texts")
    folder.drop("shingles")
    # Of two documents in different groups, one at least is outside the largest group.
    groups = early.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = groups.agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"))
    outside = early.join(largest.where("groups > 1"), "shingle").where("root <> largest")
    other = early.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "place")))
    return (
        outside.join(other, "shingle")
        .where("root <> other_root")
        .where(f"(100 + {percent}) * (1 + least(size - place, other_size - other_place)) >= {percent} * (size + other_size)")
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
    )


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, folder: RunFolder, name: str) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar enough."""
    sides = pairs.distinct()
    for end in ("a", "b"):
        side = sets.select(F.col("node").alias(end), F.col("size").alias(f"{end}_size"), F.col("sketch").alias(f"{end}_sketch"))
        sides = sides.join(side, end)
    possible = folder.write(
        sides.select("a", "b", "a_size", "b_size", "a_sketch", "b_sketch")
        .mapInArrow(_plausible(percent / 100), "a long, b long"),
        f"{name}_possible",
    )
    asked = possible.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = _texts_of(asked, sets, texts, folder, name)
    sides = possible
    for end in ("b", "a"):
        sides = sides.join(found.select(F.col("node").alias(end), F.col("text").alias(f"{end}_text")), end)
    links = folder.write(
        sides.select("a", "b", "a_text", "b_text").mapInArrow(_confirmed(percent), "a long, b long"), f"{name}_links"
    )
    folder.drop(f"{name}_texts")
    return links


def _across_groups(rest: DataFrame, roots: DataFrame | None, folder: RunFolder, name: str) -> DataFrame:
    """Members of the buckets that hold several groups, with their group's ``root``."""
    if roots is None:
        labelled = rest.withColumn("root", F.col("node"))
    else:
        labelled = rest.join(roots, "node", "left").select(*rest.columns, F.coalesce("root", "node").alias("root"))
    labelled = folder.write(labelled, name)
    ends = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return labelled.join(ends.where("low < high").select("bucket"), "bucket")


def _joined(roots: DataFrame | None, links: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """``node, root`` of all groups after ``links`` connect some of them."""
    if roots is None:
        return connected_components(links, folder, name)
    if links.isEmpty():
        return roots
    ends = links
    for end in ("a", "b"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        ends = ends.join(known, end, "left").withColumn(end, F.coalesce(f"{end}_root", end)).drop(f"{end}_root")
    moved = connected_components(ends, folder, name)
    onward = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
    before = roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return folder.write(before.unionByName(moved.join(roots, "node", "left_anti")), f"{name}_all")


def _groups(docs: DataFrame, id_col: str, text_col: str, percent: int) -> tuple[DataFrame, DataFrame]:
    """Per document its set size and set, and per set the group's first document."""
    folder = RunFolder(docs.sparkSession, "near-duplicates")
    texts = with_row_key(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketched = folder.write(
        texts.mapInArrow(
            _sketch,
            f"doc_id {id_type}, {ROW_KEY[0]} long, {ROW_KEY[1]} long, n_shingles long, set_key binary, sketch binary",
        ),
        "sketches",
    )
    # Documents with the same set are one node, however many there are.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *ROW_KEY))
    sets = folder.write(
        sketched.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(first.alias("first"), F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch"))
        .select(F.monotonically_increasing_id().alias("node"), "set_key", "size", "sketch", "first", *(f"first.{k}" for k in ROW_KEY)),
        "sets",
    )
    n_bands, band_registers = band_layout(percent)
    width = 2 * band_registers
    bands = [F.xxhash64(F.lit(k), F.substring("sketch", 1 + k * width, width)) for k in range(n_bands)]
    members = sets.select("node", "size", F.posexplode(F.array(*bands)).alias("band", "bucket"))
    shared = folder.write(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    crowd = folder.write(members.join(shared, "bucket"), "crowd")
    # The original of many copies shares more buckets with more documents than any copy does.
    central = folder.write(crowd.groupBy("node").agg((-F.sum("n")).alias("order")), "central")
    rest = crowd.join(central, "node").select("band", "bucket", "node", "order", "size")

    roots = None
    for step in (1, 2):
        # The first bands connect most copies, so the other bands have few pairs left to compare.
        members = rest.where(F.col("band") < FIRST_BANDS) if step == 1 else rest
        now = _across_groups(members, roots, folder, f"rest_{step}")
        pivot = F.min(F.struct("order", "node", "root", "size")).alias("p")
        pivots = now.groupBy("bucket").agg(pivot).select("bucket", *(F.col(f"p.{c}").alias(f"pivot_{c}") for c in ("node", "root", "size")))
        pairs = (
            now.join(folder.write(pivots, f"pivots_{step}"), "bucket")
            .where("root <> pivot_root")
            .where(f"100 * least(size, pivot_size) >= {percent} * greatest(size, pivot_size)")
            .select(F.least("node", "pivot_node").alias("a"), F.greatest("node", "pivot_node").alias("b"))
        )
        roots = _joined(roots, _links(pairs, sets, texts, percent, folder, f"round_{step}"), folder, f"groups_{step}")

    nodes = folder.write(_across_groups(rest, roots, folder, "rest_3").select("node", "root", "size").distinct(), "unsettled")
    pairs = _pairs_across(nodes, sets, texts, percent, folder)
    roots = _joined(roots, _links(pairs, sets, texts, percent, folder, "round_3"), folder, "groups_3")

    linked = sets.select("node", "first").join(roots, "node")
    heads = folder.write(linked.groupBy("root").agg(F.min("first").alias("head")), "heads")
    led = folder.write(roots.join(heads, "root").select("node", "head"), "led")
    owners = folder.write(
        sets.select("node", "set_key", "first").join(led, "node", "left").select("set_key", F.coalesce("head", "first").alias("head")),
        "owners",
    )
    return sketched.drop("sketch"), owners


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links of ``percent`` similarity, the
    document itself included; ``kept`` marks the document that carries it. Documents without
    words are linked with nothing. NULL ids come after all others; a group of only NULL ids has
    a NULL ``component_id`` and keeps its rows. Repeated rows are documents of their own with
    equal results. Other columns of ``docs`` play no part.
    """
    documents, owners = _groups(docs, id_col, text_col, percent)
    component = F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return documents.join(owners, "set_key", "left").select(
        F.col("doc_id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The document with the smallest id stays. Of rows that repeat both id and text one stays.
    """
    documents, owners = _groups(docs, id_col, text_col, percent)
    heads = owners.select(*(F.col(f"head.{k}").alias(k) for k in ROW_KEY))
    wordless = documents.where("set_key IS NULL").select(*ROW_KEY)
    stay = heads.unionByName(wordless).distinct()
    keyed = with_row_key(docs, id_col, text_col)
    return keyed.join(stay, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).drop(*ROW_KEY)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
