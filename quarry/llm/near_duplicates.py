"""Groups of near-duplicate documents: a forest of MinHash prefixes finds similar texts, which are then compared exactly.

Each tree of the forest is a sorted list of all texts by its own order of their labels, so that the
texts with the longest common prefix stand side by side.  The forest finds nearly all similar texts;
the rest are found by small parts of their shingles that two similar texts must have in common, so no
link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import mix, window_hashes, word_hashes
from quarry.llm.tables import read_table, row_key
from quarry.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
LABELS = 128
# Share of the most distant linked pairs that may share no prefix in any tree.
MISSED = 1e-6
# Labels by which a tree is sorted.
DEPTH = 16
# Texts of the sample that tells common shingles from rare ones, and the most common ones that are told.
# They only set the order in which shingles are looked up, so they never decide which links are found.
SAMPLE_TEXTS = 10_000
COMMON_SHINGLES = 300_000
COMMON_BITS = 22
# Texts and bytes that one side of a comparison holds; larger families are dealt out in blocks.
BLOCK_TEXTS = 2_000
BLOCK_BYTES = 8_000_000
# Shingles in more texts than this are compared as a matrix, others pair by pair.
FEW = 32
# Nodes that a task joins in memory before it passes their groups on.
CONTRACT_NODES = 1_000_000

_FACTORS = np.random.default_rng(11).integers(1, 2**63, (LABELS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of the five-word runs of a lower-cased text; a shorter text is one run."""
    words = word_hashes((text or "").lower())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def shortest_prefix(similarity: float, missed: float = MISSED) -> int:
    """Most labels that a pair of this similarity still shares at the start of some tree, but for a share of `missed`."""
    return max([k for k in (1, 2, 4, 8, 16) if (1 - similarity**k) ** (LABELS // k) <= missed], default=1)


def least_agreement(similarity: float, missed: float = MISSED) -> int:
    """Labels in which a pair of this similarity agrees at least, but for a share of `missed`."""
    below, k = 0.0, 0
    while (below := below + comb(LABELS, k) * similarity**k * (1 - similarity) ** (LABELS - k)) <= missed:
        k += 1
    return k


def signature(hashes: np.ndarray) -> bytes:
    """One byte per label; a label is the smallest value of the shingles under a hash function."""
    smallest = np.full(LABELS, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), 1024):
        smallest = np.minimum(smallest, (hashes[None, i : i + 1024] * _FACTORS).min(axis=1))
    return mix(smallest).astype(np.uint8).tobytes()


def _neighbours(texts: DataFrame, shortest: int) -> DataFrame:
    """Pairs (a, b) of texts that stand side by side in a tree and share at least its `shortest` first labels.

    A text's neighbours are those for which its prefix has to be shortened least, so a node shared by
    very many texts gives each of them two neighbours per tree, not all others.  Trees are cut into
    ranges wherever rows are many; the ends of all ranges are matched afterwards.
    """

    def adjacent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for rows in batches:
            if not len(rows):
                continue
            if last is None:
                yield rows[:1].assign(b=None)
            rows = pd.concat([last, rows])
            paths = np.frombuffer(b"".join(rows["path"]), np.uint8).reshape(len(rows), -1)[:, : shortest + 1]
            same = (paths[1:] == paths[:-1]).all(axis=1)
            yield pd.DataFrame({"path": None, "a": rows["a"].to_numpy()[1:][same], "b": rows["a"].to_numpy()[:-1][same]})
            last = rows[-1:]
        if last is not None:
            yield last.assign(b=None)

    tree = F.explode(F.sequence(F.lit(0), F.lit(LABELS // shortest - 1)))
    path = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.substring(F.concat("labels", "labels"), F.col("tree") * shortest + 1, F.lit(DEPTH)))
    paths = texts.select(F.col("text_id").alias("a"), "labels", tree.alias("tree")).select(path.alias("path"), "a")
    found = (paths.repartitionByRange("path", "a").sortWithinPartitions("path", "a")
             .mapInPandas(adjacent, "path binary, a long, b long").checkpoint())
    node = F.substring("path", 1, shortest + 1)
    ends = found.where("b is null").withColumn("b", F.lag("a").over(Window.partitionBy(node).orderBy("path", "a")))
    return found.where("b is not null").union(ends).where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """Neighbours in the forest whose labels agree as often as those of texts of this similarity do."""

    @F.pandas_udf("int")
    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, LABELS) for side in (left, right))
        return pd.Series((a == b).sum(axis=1))

    labels = texts.select("text_id", "labels")
    pairs = (_neighbours(texts, shortest_prefix(similarity))
             .join(labels.toDF("a", "left"), "a").join(labels.toDF("b", "right"), "b"))
    return pairs.where(agreement("left", "right") >= least_agreement(similarity)).select("a", "b")


def common_shingles(docs: DataFrame, text_col: str) -> np.ndarray:
    """By the first bits of a shingle: in how many texts of a bounded sample it occurs, if in more than one."""

    @F.pandas_udf("array<long>")
    def listed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).view(np.int64) for t in texts], dtype=object)

    share = F.lit(max(1, docs.count() // SAMPLE_TEXTS))
    found = (docs.where(F.pmod(F.xxhash64(text_col), share) == 0).select(F.explode(listed(text_col)).alias("shingle"))
             .groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toPandas())
    often = np.zeros(1 << COMMON_BITS, np.uint8)
    np.maximum.at(often, found["shingle"].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - COMMON_BITS), found["count"].clip(upper=255).to_numpy(np.uint8))
    return often


def set_id(hashes: np.ndarray) -> int:
    """Id of a set of shingles; texts with the same shingles share it."""
    return int(mix(hashes + np.uint64(5)).sum(dtype=np.uint64).view(np.int64))


def telling_parts(hashes: np.ndarray, common: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of parts of a set of shingles; each set of this similarity has one of them among its own.

    The remainder of a shingle says in which part it lies.  Shingles that only one of two sets has
    change at most one part each, so of one part more than there can be such shingles, one is the
    same in both.  There are some more parts than that, as a few are empty, and those least likely to be
    shared by chance are taken: with rare shingles, then with many.  The number of parts goes by the
    power of two that the size of a set does not exceed; a set also gets the parts of larger sets that
    it may resemble.
    """
    differ = int(len(hashes) * (1 - similarity) / similarity + 1e-6)
    often, mixed, found = common[hashes >> np.uint64(64 - COMMON_BITS)], mix(hashes), []
    for power in range((len(hashes) - 1).bit_length(), (int(len(hashes) / similarity + 1e-6) - 1).bit_length() + 1):
        most = (1 << power) * (1 - similarity) / similarity
        parts = int(1.1 * most + 2 * most**0.5) + 1
        part = (hashes % np.uint64(parts)).view(np.int64)
        total, least = np.arange(parts, dtype=np.uint64) + np.uint64(power << 32), np.full(parts, 256, np.int16)
        np.add.at(total, part, mixed)
        np.minimum.at(least, part, often)
        total = mix(total)
        found.append(total[np.lexsort((total, -np.bincount(part, minlength=parts), least))[: differ + 1]])
    return np.concatenate(found)


def parity(hashes: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit; two texts differ in no more bits than shingles."""
    bits = max(128, 1 << (2 * len(hashes)).bit_length())
    return np.packbits((np.bincount((hashes & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def parity_distance(left: bytes, right: bytes) -> int:
    """Bits in which two parities differ; the longer one is folded to the length of the other."""
    size = min(len(left), len(right))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, size), axis=0) for x in (left, right))
    return int(np.bitwise_count(a ^ b).sum())


def _starred(shared: DataFrame) -> DataFrame:
    """Edges (a, b) from each text to the first one with the same part, and whether `others` have that part too.

    So many edited copies of one text are joined by as many edges, not by one for each two of them.
    """
    of_part = Window.partitionBy("part")
    first = F.min(F.struct("text_id", "size")).over(of_part)
    return (shared.withColumn("first", first).withColumn("others", F.count("*").over(of_part) > 2).where("text_id <> first.text_id")
            .groupBy(F.col("text_id").alias("a"), F.col("first.text_id").alias("b"))
            .agg(F.max("others").alias("others"), F.first("size").alias("size_a"), F.first("first.size").alias("size_b")))


def _missed(texts: DataFrame, signed: DataFrame, families: DataFrame, common: np.ndarray, similarity: float) -> DataFrame:
    """Edges (a, b) that connect all texts of this similarity or more that are of different families.

    `texts` has one column, the text.  If only two texts have a part, they are left apart unless they can
    be that similar: two sets of sizes m and n with this Jaccard similarity differ in at most
    (m + n) * (1 - similarity) / (1 + similarity) shingles.
    """

    @F.pandas_udf("text_id long, parts array<long>")
    def listed(texts: pd.Series) -> pd.DataFrame:
        rows = [(set_id(x), telling_parts(x, common, similarity).view(np.int64)) if len(x) else (None, None) for x in map(shingles, texts)]
        ids, parts = zip(*rows) if rows else [()] * 2
        return pd.DataFrame({"text_id": pd.Series(ids, dtype="Int64"), "parts": pd.Series(parts, dtype=object)})

    found = texts.select(listed(texts.columns[0]).alias("s")).select(F.explode("s.parts").alias("part"), "s.text_id")
    of_part = Window.partitionBy("part")
    differ = lambda rows, column: (rows.withColumn("low", F.min(column).over(of_part)).withColumn("high", F.max(column).over(of_part))
                                   .where("low <> high").drop("low", "high"))
    members = (signed.where("text_id is not null").select("text_id", "size").distinct().join(families, "text_id", "left")
               .withColumn("family", F.coalesce("family", "text_id")))
    shared = differ(differ(found, "text_id").distinct().join(members, "text_id"), "family").checkpoint()
    edges = _starred(shared)

    @F.pandas_udf("int")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([parity_distance(x, y) for x, y in zip(left, right)], dtype="int32")

    ends = edges.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    parities = signed.select("text_id", "parity").join(ends, "text_id", "left_semi").dropDuplicates(["text_id"]).checkpoint()
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * similarity - 1e-6
    near = distance("left", "right") <= (F.col("size_a") + F.col("size_b")) * (1 - similarity) / (1 + similarity) + 1e-6
    return (edges.join(parities.toDF("a", "left"), "a").join(parities.toDF("b", "right"), "b")
            .where(F.col("others") | (alike & near)).select("a", "b"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shared values of each pair of a left and a right array; each array's values are distinct."""
    both, n = np.zeros((len(left), len(right)), np.float32), len(left)
    owner = np.repeat(np.arange(n + len(right)), [len(x) for x in [*left, *right]])
    _, column, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = counts[column]
    few = (shared > 1) & (shared <= FEW)
    c, o = column[few], owner[few]
    for step in range(1, FEW):
        same = np.flatnonzero(c[step:] == c[:-step])
        a, b = o[same], o[same + step]
        across = (a < n) & (b >= n)
        np.add.at(both, (a[across], b[across] - n), 1)
    many = shared > FEW
    place = np.cumsum(counts > FEW) - 1
    c, o = place[column[many]], owner[many]
    for start in range(0, int(c[-1]) + 1 if len(c) else 0, 2048):
        i, j = np.searchsorted(c, [start, start + 2048])
        held = np.zeros((n + len(right), 2048), np.float32)
        held[o[i:j], c[i:j] - start] = 1
        both += held[:n] @ held[n:].T
    return both


def linked(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of a left and a right set have this Jaccard similarity or more."""
    both, sizes = overlaps(left, right), np.array([len(x) for x in right], np.float64)
    return np.array([row / (len(x) + sizes - row) >= similarity for x, row in zip(left, both)])


def _reached(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, a row that it is connected with; -1 for a column without links."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for start in range(len(rows)):
        new = np.array([start]) if rows[start] < 0 else ()
        while len(new):
            rows[new] = start
            found = np.flatnonzero(links[new].any(axis=0) & (columns < 0))
            columns[found] = start
            new = np.flatnonzero(links[:, found].any(axis=1) & (rows < 0))
    return rows, columns


def _compared(texts: DataFrame, similarity: float, block_texts: int) -> DataFrame:
    """Compare all texts of each family: text_id, n_links and a connected text `root`, in one or more rows per text.

    `texts` has text_id, text, copies (how many different texts have these shingles) and family.  A
    large family is dealt out in blocks, and each pair of blocks is compared by one task; small
    families share a block.  Tasks pass on counts and one edge per text, never the single links.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["part"] == rows[side].iloc[0]] for side in ("low", "high")]
        sets = [shingles(t) for t in sides[0]["text"]]
        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        links = linked(sets, sets if same else [shingles(t) for t in sides[1]["text"]], similarity) if all(map(len, sides)) else np.zeros((len(sides[0]), len(sides[1])), bool)
        if same:
            np.fill_diagonal(links, False)
        ids, copies = ([side[c].to_numpy(np.int64) for side in sides] for c in ("text_id", "copies"))
        near, far = _reached(links)
        out = [pd.DataFrame({"text_id": ids[0], "n_links": links @ copies[1], "root": ids[0][near]})]
        joined = far >= 0
        out.append(pd.DataFrame({"text_id": ids[1][joined], "n_links": 0 if same else (copies[0] @ links)[joined], "root": ids[0][far[joined]]}))
        return pd.concat(out).astype("int64")

    sizes = texts.groupBy("family").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = lambda n, size: F.ceil(F.greatest(n / block_texts, size / BLOCK_BYTES))
    sizes = sizes.withColumn("parts", blocks(F.col("n"), F.col("bytes"))).withColumn("small", F.col("n") * 4 <= block_texts).checkpoint()
    shared = sizes.where("small and parts = 1").agg(F.coalesce(blocks(F.sum("n"), F.sum("bytes")), F.lit(1)).alias("n")).first().n
    family = F.when(F.col("small") & (F.col("parts") == 1), F.pmod(F.xxhash64("family"), F.lit(shared))).otherwise(F.col("family"))
    placed = (texts.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("text_id"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("text_id", "text", "copies", "part", "parts", family.alias("family"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return placed.groupBy("family", "parts", "low", "high").applyInPandas(compare, "text_id long, n_links long, root long")


def _contract(edges: DataFrame) -> DataFrame:
    """Replace the edges that a task holds by one edge from each node to the smallest it reaches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[up]
            return node

        def stars() -> pd.DataFrame:
            nodes = [(n, top(n)) for n in list(parent)]
            return pd.DataFrame([x for x in nodes if x[0] != x[1]], columns=["u", "v"], dtype="int64")

        for batch in batches:
            for u, v in zip(batch["u"].tolist(), batch["v"].tolist()):
                low, high = sorted((top(u), top(v)))
                parent[high] = low
            if len(parent) > CONTRACT_NODES:
                yield stars()
                parent.clear()
        yield stars()

    return edges.mapInPandas(run, "u long, v long")


def components(edges: DataFrame) -> DataFrame:
    """Smallest member (`root`) of the connected component of each `node` in edges (a, b).

    Each round first contracts the edges within every task, then takes a large-star and a small-star
    step across tasks; both replace edges by edges to smaller nodes, and nothing but totals reaches
    the driver.
    """
    total = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    while True:
        edges = _contract(edges).checkpoint()
        before = total(edges)
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        if total(edges) == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                          block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Return for each row: its key `doc`, class_id (smallest id of its group), n_links and
    is_first (the one document that stands for the group).

    Texts whose five-word runs overlap by `similarity` or more are linked, and linked texts form a
    group.  Copies are one text.  n_links counts the different texts that a text is linked with.
    Null and empty texts have no links and are groups of their own, also when the id is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for found in map(shingles, texts):
            if len(found):
                rows.append((set_id(found), signature(found), len(found), parity(found)))
            else:
                rows.append((None, None, 0, None))
        ids, labels, sizes, parities = zip(*rows) if rows else [()] * 4
        return pd.DataFrame({"text_id": pd.Series(ids, dtype="Int64"), "labels": pd.Series(labels, dtype=object), "size": pd.Series(sizes, dtype="int32"),
                             "parity": pd.Series(parities, dtype=object)})

    columns = "text_id long, labels binary, size int, parity binary"
    signed = (docs.select(row_key(id_col, text_col).alias("doc"), F.pandas_udf(sign, columns)(text_col).alias("s"))
              .select("doc", "s.*").checkpoint())
    no_id = F.col("doc.id").isNull().alias("no_id")  # rows without id come last
    # Different texts can have the same runs, as when only case or spacing differs.
    texts = (signed.where("text_id is not null").groupBy("text_id", "doc.text_hash").agg(F.min(F.struct(no_id, "doc", "labels")).alias("first"))
             .groupBy("text_id").agg(F.min("first").alias("first"), F.count("*").alias("copies")).select("text_id", "first.doc", "first.labels", "copies").checkpoint())
    with_roots = lambda found: found.union(found.select("root", "root")).distinct().select(F.col("node").alias("text_id"), F.col("root").alias("family"))
    near = components(_candidates(texts, similarity))
    missed = _missed(docs.select(text_col), signed, with_roots(near), common_shingles(docs, text_col), similarity).checkpoint()
    families = with_roots(near if missed.isEmpty() else components(near.toDF("a", "b").union(missed)))

    # The text of each candidate, once.
    wanted = texts.select("text_id", "doc", "copies").join(families, "text_id")
    bodies = (docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
              .join(wanted, "doc").dropDuplicates(["text_id"]).drop("doc").checkpoint())
    compared = _compared(bodies, similarity, block_texts).checkpoint()
    roots = components(compared.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    degrees = compared.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))

    grouped = (texts.select("text_id", "doc", "copies").join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
               .join(degrees, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
               .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1))
    smallest = grouped.groupBy("root").agg(F.min(F.struct(no_id, "doc")).alias("first")).select("root", F.col("first.doc").alias("first"))
    classes = grouped.join(smallest, "root").select("text_id", "first", "n_links")
    return signed.select("doc", "text_id").join(classes, "text_id", "left").select(
        "doc", F.coalesce("first", "doc")["id"].alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("doc") == F.coalesce("first", "doc")).alias("is_first"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest id of its near-duplicate group and its links."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("doc.id").alias("doc_id"), "class_id", "n_links")
