"""Near-duplicate documents by the share of word shingles they have in common.

Each text's set of shingles is summed up by a signature of minimum hashes, one
per coordinate; two sets agree on a coordinate as often as they have shingles
in common. Coordinates are taken together in bands, and documents are posted
under the values of their bands: those with enough in common agree on a whole
band somewhere, others hardly ever do. Who meets there is first compared by
signature, and the full sets decide.

A list may hold a large family of near copies, of which not all pairs are
compared. Every member meets one other, then those left over meet a few of the
largest group found so far, for as long as this spares comparisons. In the end
whatever is still outside that group meets every member of other groups. Before
that, members of crowded lists meet under the shingles that few of them have.
From then on two of them can only be linked by shingles that many have, which
rules out most pairs in a family without comparing them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.components import component_roots
from railyard.llm.tables import read_table, save_table, text_slices
from railyard.session import work_dir

COORDINATES = 64  # compared one by one; a long holds one bit of each
MOST_COORDINATES = 320
PLANES = [f"bits{p}" for p in range(4)]
PIVOTS = 8
FEW = 256


def matches_needed(share: float, loss: float = 1e-9) -> int:
    """On how many coordinates two sets with this share in common agree, but for a chance of ``loss``."""
    needed, fewer = 0, (1 - share) ** COORDINATES
    while fewer <= loss:
        needed += 1
        fewer += comb(COORDINATES, needed) * share ** needed * (1 - share) ** (COORDINATES - needed)
    return needed


def bands(share: float, loss: float = 1e-9) -> tuple[int, int]:
    """(bands, coordinates in each): sets with this share in common agree on a whole band, but for a chance of ``loss``.

    The more coordinates a band has, the fewer other sets meet in it, so it has as many as the signature's length allows.
    """
    found = None
    for width in range(1, 9):
        agree = share ** width
        count = 1 if agree == 1 else ceil(log(loss) / log(1 - agree))
        if found and count * width > MOST_COORDINATES:
            break
        found = count, width
    return found


def _shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Hashes of the different shingles of a lower-cased text."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sets(part: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    texts = pc.ascii_lower(pc.fill_null(part["text"], "")).cast(pa.binary())
    return [_shingles(t.as_py(), shingle_words) for t in texts]


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """The smallest hash of each set for every coordinate (one row each); zeros for an empty set."""
    out = np.zeros((coordinates, len(sets)), np.uint32)
    filled = [k for k, s in enumerate(sets) if len(s)]
    if filled:
        hashes = (np.concatenate([sets[k] for k in filled]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *[len(sets[k]) for k in filled[:-1]]])
        factors = np.random.default_rng(7).integers(0, 1 << 32, (coordinates, 2), np.uint32)
        for c, (factor, shift) in enumerate(factors):
            out[c, filled] = np.minimum.reduceat(hashes * (factor | np.uint32(1)) + shift, starts)
    return out


def _band_values(signatures: np.ndarray, count: int, width: int) -> np.ndarray:
    """One number for the coordinates of each band, set by set."""
    mixed = np.zeros((count, signatures.shape[1]), np.uint64)
    for k in range(width):
        mixed = (mixed + signatures[k:count * width:width]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(32)).astype(np.uint32).T.ravel()


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values))


def sketches(docs: DataFrame, shingle_words: int, share: float) -> DataFrame:
    """Every row's number of different shingles, a key of the whole set, and its signature in bands and bits."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_key", "n_shingles", "set_key", "bands", *PLANES]
    count, width = bands(share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = _sets(part, shingle_words)
            signatures = _signatures(sets, max(COORDINATES, count * width))
            compared = np.ascontiguousarray(signatures[:COORDINATES].T)
            planes = [np.packbits(compared >> p & 1, axis=1, bitorder="little").view(np.int64).ravel()
                      for p in range(len(PLANES))]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 _lists(_band_values(signatures, count, width).view(np.int32), [count] * len(sets)),
                 *map(pa.array, planes)], names)
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, bands array<int>, "
                           + ", ".join(f"{p} long" for p in PLANES))


def postings(sets: DataFrame) -> DataFrame:
    """The lists (``list``) in which a set meets others: one for every value of a band that several sets have."""
    entries = sets.select("node", F.posexplode("bands").alias("band", "value")).select(
        F.expr("shiftleft(CAST(band AS LONG), 32) + value").alias("list"), "node")
    held = entries.withColumn("held", F.count("*").over(Window.partitionBy("list")))
    return held.filter("held > 1").drop("held").join(sets.drop("bands"), "node").select("list", "node", "n_shingles", *PLANES)


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) for the rows that ``wanted`` names by doc_id and text_key."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").alias("d")
    texts = rows.join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id and d.text_key = w.text_key"))
    texts = texts.groupBy("node").agg(F.any_value("text").alias("text"))  # rows may be repeated

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = _sets(part, shingle_words)
            yield pa.RecordBatch.from_arrays(
                [part["node"], _lists(np.concatenate(found).view(np.int64), [len(s) for s in found])], ["node", "shingles"])
    return texts.mapInArrow(run, "node long, shingles array<long>")


def _in_buckets(shingles: DataFrame) -> str:
    """Write the sets as a table in buckets by node, which later joins read without a shuffle; returns its name."""
    spark, name = shingles.sparkSession, f"shingles_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shingles.write.bucketBy(buckets, "node").option("path", work_dir(spark, "shingles")).saveAsTable(name)
    return name


def _seldom_shared(members: DataFrame, shingles: DataFrame, share: float) -> DataFrame:
    """(node, own, rarest): how many shingles of each set at most ``FEW`` of ``members`` have, and which to meet under.

    Two linked sets both have their rarest common shingle among the first of
    each. Either few sets have it, or the two share no shingle that few have.
    """
    cells = shingles.join(members.select("node").distinct(), "node").select("node", F.explode("shingles").alias("shingle"))
    held = cells.groupBy("shingle").agg(F.count("*").alias("held"))
    ranked = cells.join(held, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("all"))
    first = F.expr(f"slice(all, 1, int(floor({1 - share + 1e-12} * size(all))) + 1)")
    return save_table(ranked.select(
        "node", F.size(F.filter("all", lambda c: c.held <= FEW)).cast("long").alias("own"),
        F.filter(first, lambda c: (c.held > 1) & (c.held <= FEW)).shingle.alias("rarest")), "seldom")


def _links(left: DataFrame, right: DataFrame, shingles: DataFrame, share: float) -> DataFrame:
    """Pairs (a, b) of sets of different groups that meet in a list and have ``share`` in common.

    Two sets that both met others under their seldom shared shingles already have no more
    in common than either has besides these (``own``, null for sets that did not).
    """
    differ = " | ".join(f"(l.{p} ^ r.{p})" for p in PLANES)
    most = """if(l.own is null or r.own is null, least(l.n_shingles, r.n_shingles),
                 least(l.n_shingles - l.own, r.n_shingles - r.own))"""
    met = left.alias("l").join(right.alias("r"), F.expr(f"""
        l.list = r.list and l.root <> r.root and bit_count({differ}) <= {COORDINATES - matches_needed(share)}
        and {most} >= {share - 1e-12} * (l.n_shingles + r.n_shingles - {most})"""))
    pairs = save_table(met.select(F.expr("least(l.node, r.node)").alias("a"),
                                  F.expr("greatest(l.node, r.node)").alias("b")).distinct(), "pairs")
    both = (pairs.join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a"))
    sizes = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                        (F.size("of_a") + F.size("of_b")).alias("total"))
    return save_table(sizes.filter(F.col("common") >= (share - 1e-12) * (F.col("total") - F.col("common")))
                      .select("a", "b"), "links")


def _open_lists(posted: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of lists that hold several groups, with their group (``root``) and the list's largest (``main``)."""
    members = posted.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = members.groupBy("list", "root").agg(F.count("*").alias("size"))
    largest = groups.groupBy("list").agg(
        F.max_by("root", F.struct("size", -F.col("root"))).alias("main"), F.sum("size").alias("held"),
        F.max("size").alias("most")).filter("held > most")
    return save_table(members.join(largest, "list"), "members")


def linked_roots(posted: DataFrame, shingles: DataFrame, share: float) -> DataFrame:
    """(node, root): the posted sets that are linked to others, each with the smallest one reachable."""
    links = shingles.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    posted, before = posted.withColumn("own", F.lit(None).cast("long")), None
    while True:
        members = _open_lists(posted, roots)
        others = members.filter("root <> main")
        rows, ahead = others.agg(F.count("*"), F.coalesce(F.sum("held"), F.lit(0))).first()
        spared = before is None or before - ahead > 2 * PIVOTS * rows
        if ahead <= PIVOTS * rows or not spared:
            # The lists in which one group prevails are one place to meet, so that its members are met once.
            place = F.when(F.col("most") > PIVOTS, F.xxhash64("main")).otherwise(F.col("list"))
            members = members.select(place.alias("list"), "node", "root", "main", "n_shingles", "own", *PLANES).distinct()
            return component_roots(links.union(_links(members.filter("root <> main"), members, shingles, share)))
        pivots = members.filter("root = main").groupBy("list", F.pmod(F.xxhash64("node"), F.lit(PIVOTS))).agg(
            F.min_by(F.struct("node", "root", "n_shingles", "own", *PLANES), F.xxhash64("node", F.lit(ahead))).alias("one"))
        links = links.union(_links(others, pivots.select("list", "one.*"), shingles, share))
        roots = save_table(component_roots(links), "roots")
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))  # says the same in fewer rows
        if before is None:
            crowded = _open_lists(posted, roots).filter(F.col("held") > FEW)
            seldom = _seldom_shared(crowded, shingles, share)
            rare = crowded.select("node", "root", "n_shingles", "own", *PLANES).distinct().join(
                seldom.select("node", F.explode("rarest").alias("list")), "node")
            links = links.union(_links(rare, rare, shingles, share))
            # All members of these lists have met; those with too few other shingles for a link need not meet there again.
            own = seldom.select("node", "own")
            done = crowded.drop("own").join(own, "node").filter(
                F.col("n_shingles") - F.col("own") < (share - 1e-12) * F.col("n_shingles")).select("list", "node")
            posted = save_table(posted.drop("own").join(own, "node", "left").join(done, ["list", "node"], "left_anti"), "postings")
        before = ahead


def shingle_groups(docs: DataFrame, shingle_words: int = 5, share: float = 0.8) -> DataFrame:
    """Every document with the group of documents it is linked to by common word shingles.

    Two documents are linked when the shingles that both have make up at least
    ``share`` of those that either has. A-Z are lower-cased, words are what
    ASCII white space separates, and a text of fewer words than a shingle is
    one shingle. Returns one row per input row: doc_id, text_key (tells rows
    apart that share an id), n_shingles, component_id (the smallest doc_id
    reachable over links, its own included) and kept.

    Null, empty and blank texts have no shingles and stay alone, also where
    they repeat. Null ids are carried but never name a group that has another
    id; rows that repeat both id and text are alike in every column. An empty
    table gives no rows; other columns are not looked at. The chance that a link at
    the very limit is missed is one in a thousand million, less above it.
    """
    rows = save_table(sketches(docs, shingle_words, share), "sketches")
    first = F.min_by(F.struct("doc_id", "text_key", "n_shingles", "bands", *PLANES), F.struct(
        F.col("doc_id").isNull(), "doc_id", "text_key"))
    sets = save_table(rows.filter("n_shingles > 0").groupBy("set_key").agg(first.alias("first")).select(
        F.monotonically_increasing_id().alias("node"), "set_key", "first.*"), "sets")
    posted = save_table(postings(sets), "postings")
    wanted = sets.join(posted.select("node").distinct(), "node").select("node", "doc_id", "text_key")
    table = _in_buckets(_shingle_sets(docs, wanted, shingle_words))
    roots = linked_roots(posted, rows.sparkSession.table(table), share)
    rows.sparkSession.sql(f"DROP TABLE {table}")  # from the catalog; its files stay with the other working tables
    linked = sets.select("node", "set_key", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = save_table(linked.join(named, "root").select("set_key", "component_id"), "groups")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(groups, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def run_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that have four fifths of their word pairs in common."""
    groups = shingle_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
