"""Finding benchmark items inside documents by SimHash, with built-in expressions only.

A window is a stretch of a document with as many words as some item. Windows and items get 64-bit SimHash
fingerprints of their weighted shingles. Multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing") pairs every window with all items of its size whose fingerprint lies within a radius, and the
exact weighted Jaccard similarity decides.

Fingerprinting every window of every size would cost dozens of passes over the corpus. A window can only be similar
enough if most of its shingles occur somewhere in the benchmark, so one scan first rules out the others. That
loses no match.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.functions.parsing import prevent_inlining
from jamline.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    materialize_lookup_table,
    stage,
    join_on_document_key,
    exclude_documents,
)
from jamline.llm.expressions import (
    indices,
    let,
    hash_shingles,
    build_shingles,
    extract_words,
)

FINGERPRINT_BITS = 64

# Weights are whole numbers of this many steps per unit, so that sums do not depend on their order.
_WEIGHT_SCALE = 100
_MAX_FLIP_MASKS = 10_000


@dataclass(frozen=True)
class LeakSearchSettings:
    """What counts as a leak, and how widely it is searched.

    Attributes:
        shingle_words: The words in a shingle. Words are runs of letters and digits, in lower case.
        similarity: The least weighted Jaccard similarity between a window and an item.
        radius: Every window whose fingerprint differs from an item's in this many bits or fewer is verified.
            A verbatim item differs in none, and a window of similarity 0.8 in about 10.
        n_blocks: The parts into which fingerprints are cut for the index.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 2 <= self.n_blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "shingle_words must be positive, radius not negative and n_blocks from 2 to 64"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """One row per document ``KEY`` and leaked ``item_id``: the best ``similarity`` and its window's ``first_word``.

    ``benchmark`` has ``item_id`` and ``text``. Shingles that many items share, such as a question template, weigh
    less. An item with fewer words than a shingle is one shingle. A document shorter than an item is compared whole.
    Texts without words, null ones too, match nothing. Repeated items count once; of equal windows the first counts.
    """
    spelled = benchmark.select(
        "item_id", _tokenize(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    item = F.struct("item_id", F.xxhash64("words").alias("spelling")).alias("item")
    items = stage(
        spelled.select(item, F.size("words").alias("length"), "words").distinct()
    )
    weigher = _IdfWeighter(items, search.shingle_words)
    item_terms = weigher.terms(items, "item")
    windows = stage(_windows(select_keyed_texts(docs), items, search))

    near = join_within_hamming_radius(
        _compute_simhash(weigher.terms(windows, "window"), "window"),
        _compute_simhash(item_terms, "item"),
        search,
    )
    pairs = windows.join(near.select("window", "item"), "window").withColumn(
        "pair", F.struct("window", "item")
    )
    matches = _compute_weighted_jaccard(
        weigher.terms(pairs, "pair"), item_terms
    ).filter(F.col("similarity") >= search.similarity)
    best = F.max_by("start", F.struct("similarity", -F.col("start"))).alias(
        "first_word"
    )
    found = matches.select("pair.window.*", "pair.item.item_id", "similarity")
    return found.groupBy(*DOC_KEY, "item_id").agg(
        F.max("similarity").alias("similarity"), best
    )


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found by :func:`find_leaks`, and the best ``similarity`` or 0."""
    summary = [
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    ]
    leaks = stage(find_leaks(docs, benchmark, search).groupBy(*DOC_KEY).agg(*summary))
    return join_on_document_key(
        docs,
        leaks,
        lambda leak: {
            "contaminated": leak.isNotNull(),
            "item_ids": F.coalesce(leak["item_ids"], F.array()),
            "similarity": F.coalesce(leak["similarity"], F.lit(0.0)),
        },
    )


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """The documents in which :func:`find_leaks` finds nothing."""
    return exclude_documents(
        docs,
        materialize_lookup_table(find_leaks(docs, benchmark, search).select(*DOC_KEY)),
    )


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, search: LeakSearchSettings
) -> DataFrame:
    """Join rows of equal ``length`` whose ``fingerprint`` differs in at most ``search.radius`` bits, each pair once.

    Such fingerprints differ in at most ``radius // n_blocks`` bits in some block. The index lists each block of
    each fingerprint under all values that near, so an equi-join on block values misses no pair.
    """
    edges = list(
        pairwise(
            FINGERPRINT_BITS * block // search.n_blocks
            for block in range(search.n_blocks + 1)
        )
    )
    tolerance = search.radius // search.n_blocks

    def blocks(bits: Column) -> Column:
        return F.array(
            *(
                F.shiftrightunsigned(bits, a).bitwiseAND((1 << b - a) - 1)
                for a, b in edges
            )
        )

    flips = F.array(*(_bit_flip_masks(b - a, tolerance) for a, b in edges))
    index = (
        indexed.select(
            "*", F.posexplode(blocks(F.col("fingerprint"))).alias("block", "bits")
        )
        .withColumn("flip", F.explode(flips[F.col("block")]))
        .select(
            *indexed.columns,
            "block",
            F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"),
        )
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
    )
    probing = probes.select(
        "*", F.posexplode(blocks(F.col("fingerprint"))).alias("block", "bits")
    )
    difference = F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint"))
    first_near_block = F.array_position(
        F.transform(blocks(difference), lambda b: F.bit_count(b) <= tolerance), True
    )
    return (
        probing.join(materialize_lookup_table(index), ["length", "block", "bits"])
        .filter(
            (F.bit_count(difference) <= search.radius)
            & (first_near_block == F.col("block") + 1)
        )
        .drop("block", "bits")
    )


class _IdfWeighter:
    """Inverse item frequencies as shingle weights. A shingle of no item weighs as much as one of a single item."""

    def __init__(self, items: DataFrame, width: int):
        self._shingles = build_shingles(F.col("words"), width)
        self._n_items = items.count()
        held = items.select(
            F.explode(F.array_distinct(self._shingles)).alias("shingle")
        )
        self._shared = materialize_lookup_table(
            held.groupBy("shingle").count().filter(F.col("count") > 1)
        )

    def terms(self, passages: DataFrame, name: str) -> DataFrame:
        """A row per occurrence of a ``shingle`` in ``words``, with its ``weight``, the ``length`` and ``name``."""
        weight = F.ceil(
            _WEIGHT_SCALE * F.log1p(self._n_items / F.coalesce("count", F.lit(1)))
        ).alias("weight")
        shingles = passages.select(
            name, "length", F.explode(self._shingles).alias("shingle")
        )
        return shingles.join(self._shared, "shingle", "left").select(
            name, "length", "shingle", weight
        )


def _tokenize(text: Column) -> Column:
    return extract_words(F.lower(text), r"[\p{L}\p{N}]+")


def _windows(
    texts: DataFrame, items: DataFrame, search: LeakSearchSettings
) -> DataFrame:
    """The ``window``, ``length`` and ``words`` of all stretches that hold enough benchmark shingles to match."""
    width = F.least("length", F.lit(search.shingle_words))
    widths = items.agg(F.collect_set(width)).first()[0] or [search.shingle_words]
    places = reduce(
        DataFrame.union,
        (
            _find_candidate_windows(
                texts, items.filter(width == w), w, search.similarity
            )
            for w in widths
        ),
    )
    wanted = stage(
        places.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct("length", "start")).alias("places")
        )
    )

    def cut(words: Column) -> Column:
        return F.transform(
            "places",
            lambda at: at.withField(
                "words", F.slice(words, at["start"] + 1, at["length"])
            ),
        )

    suspects = texts.join(wanted, DOC_KEY).dropDuplicates(DOC_KEY)
    windows = suspects.select(*DOC_KEY, F.inline(let(_tokenize(F.col("text")), cut)))
    return windows.select(
        F.struct(*DOC_KEY, "length", "start").alias("window"), "length", "words"
    )


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, width: int, similarity: float
) -> DataFrame:
    """The ``length`` and ``start`` of those stretches, for items whose shingles have ``width`` words."""
    known = items.select(
        "length", F.explode(hash_shingles(F.col("words"), width)).alias("hash")
    ).distinct()
    hashes = hash_shingles(_tokenize(F.col("text")), width).alias("hashes")
    hashed = texts.select(
        prevent_inlining(F.struct(*DOC_KEY, hashes)).alias("row")
    ).select("row.*")
    shingles = hashed.select(
        *DOC_KEY,
        F.size("hashes").alias("n_shingles"),
        F.posexplode("hashes").alias("at", "hash"),
    )
    hits = shingles.join(materialize_lookup_table(known), "hash").groupBy(
        *DOC_KEY, "n_shingles", "length"
    )
    hits = hits.agg(F.sort_array(F.collect_set("at")).alias("positions"))
    starts = _find_dense_window_starts(
        F.col("positions"), F.col("length") - width + 1, F.col("n_shingles"), similarity
    )
    return hits.select(*DOC_KEY, "length", F.explode(starts).alias("start"))


def _find_dense_window_starts(
    hits: Column, length: Column, n_shingles: Column, similarity: float
) -> Column:
    """The starts of all runs of ``length`` shingles of which the share ``similarity`` are among the sorted hits."""
    needed = F.greatest(
        F.floor(F.least(length, n_shingles) * similarity).cast("int"), F.lit(1)
    )

    def with_first_hit(i: Column) -> Column:
        earliest = F.greatest(
            F.lit(0), F.get(hits, i - 1) + 1, hits[i + needed - 1] - length + 1
        )
        latest = F.least(hits[i], F.greatest(n_shingles - length, F.lit(0)))
        return F.when(earliest <= latest, F.sequence(earliest, latest)).otherwise(
            F.array()
        )

    return F.flatten(F.transform(indices(F.size(hits) - needed + 1), with_first_hit))


def _compute_simhash(terms: DataFrame, name: str) -> DataFrame:
    """SimHash: each bit is the weighted majority of that bit in the hashes of the shingles."""
    majority = (
        "shiftleft(bigint(2 * sum(weight * getbit(hash, {0})) > sum(weight)), {0})"
    )
    fingerprint = F.expr(
        " | ".join(majority.format(bit) for bit in range(FINGERPRINT_BITS))
    )
    return (
        terms.withColumn("hash", F.xxhash64("shingle"))
        .groupBy(name, "length")
        .agg(fingerprint.alias("fingerprint"))
    )


def _bit_flip_masks(n_bits: int, tolerance: int) -> Column:
    """All masks of this width in which at most ``tolerance`` bits are set."""
    if sum(math.comb(n_bits, n) for n in range(tolerance + 1)) > _MAX_FLIP_MASKS:
        raise ValueError("the index would be huge; use more blocks for this radius")
    masks = (
        sum(1 << bit for bit in bits)
        for n in range(tolerance + 1)
        for bits in combinations(range(n_bits), n)
    )
    return F.expr(f"array({', '.join(map(str, masks))})")


def _compute_weighted_jaccard(
    pair_terms: DataFrame, item_terms: DataFrame
) -> DataFrame:
    """The weighted Jaccard ``similarity`` of each ``pair``, on the shingles as spelled and with their repeats."""
    in_item = item_terms.groupBy("item", "shingle").agg(
        F.sum("weight").alias("in_item")
    )
    item_totals = item_terms.groupBy("item").agg(F.sum("weight").alias("item_total"))
    in_window = pair_terms.groupBy("pair", "shingle").agg(
        F.sum("weight").alias("in_window")
    )
    compared = in_window.withColumn("item", F.col("pair.item")).join(
        materialize_lookup_table(in_item.join(item_totals, "item")),
        ["item", "shingle"],
        "left",
    )
    shared = F.sum(F.least("in_window", F.coalesce("in_item", F.lit(0))))
    united = F.sum("in_window") + F.max("item_total") - shared
    return compared.groupBy("pair").agg((shared / united).alias("similarity"))
