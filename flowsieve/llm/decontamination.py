"""Benchmark items inside documents, found by the SimHash of item-sized windows, with built-in functions alone.

1. Shingles are weighted by how few items have them, so a template that many items share counts for little.
2. For each size that an item has, windows of that size get a weighted SimHash, from two running sums each.
3. Fingerprints are cut into blocks. Two that lie within the radius have a block within its share of the radius, and
   the items are indexed under all such variants of their blocks, so none is missed (Norouzi et al., 2012).
4. The exact weighted Jaccard similarity of the shingles, repeats counted, verifies each candidate.

A window in which too few shingles occur anywhere in the benchmark cannot pass the last step against any item.
Stretches that hold only such windows are not fingerprinted, which changes no result.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import any_of
from flowsieve.llm.corpus import row_key, text_or_empty
from flowsieve.operators.skew import lookup_join
from flowsieve.sources.scratch import Workspace, new_folder

_WORD = r"[\p{L}\p{M}\p{N}]+"
_BLOCKS = tuple(pairwise((0, 13, 26, 39, 52, 64)))
_ROW_BYTES = 64


@dataclass(frozen=True)
class ContaminationRule:
    """A window leaks an item if their fingerprints are within ``radius`` bits and they are ``similarity`` alike.

    The default radius lets 19 of 20 pairs at a similarity of 0.8 through, and practically all from 0.9 on.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 14


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Per document and item in it: ``doc_id``, ``item_id``, and the best window's ``similarity`` and ``first_word``.

    ``items`` has ``item_id`` and ``text``. Words are runs of letters and digits, so case and punctuation do not
    matter. An item shorter than a shingle must occur whole, and one without words never matches. A text shorter than
    an item is one window, if it has at least the similarity's share of the item's length. Repeated rows count once.
    """
    return _find_matches(docs, items, rule).select(
        "key.doc_id", "item_id", "similarity", "first_word"
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Every row with ``contaminated``, ``n_items`` and the highest ``similarity``, replacing columns so named.

    A clean text, such as a null or empty one, has 0 for both. Rows are judged by their own text whatever their id.
    """
    summary = (
        _find_matches(docs, items, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.max("similarity").alias("best"))
    )
    rows = docs.drop("contaminated", "n_items", "similarity").select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    return lookup_join(
        rows, summary, ["key"], _ROW_BYTES * summary.count(), "left"
    ).select(
        "row.*",
        F.isnotnull("n").alias("contaminated"),
        F.zeroifnull("n").alias("n_items"),
        F.zeroifnull("best").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, unchanged."""
    leaks = _find_matches(docs, items, rule).select("key")
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return lookup_join(
        rows, leaks, ["key"], _ROW_BYTES * leaks.count(), "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _Votes:
    """The 64 bit counters of a SimHash, packed into ``bits`` longs with lanes of that many bits.

    Long ``k`` counts the hash bits ``k``, ``k + bits`` and so on. The top two bits of a lane stay free.
    """

    bits: int

    @classmethod
    def up_to(cls, total_weight: int) -> "_Votes":
        return cls(next(bits for bits in (16, 32, 64) if total_weight < 1 << bits - 2))

    def of(self, shingle: str, weight: str) -> list[Column]:
        """One shingle's votes, followed by its weight."""
        lanes = (
            F.shiftrightunsigned(shingle, k).bitwiseAND(self._ones)
            for k in range(self.bits)
        )
        return [*(lane * F.col(weight) for lane in lanes), F.col(weight)]

    def bias(self, weight: Column) -> Column:
        """Added to votes, this makes exactly the lanes with more than half the weight carry into a free bit."""
        return ((1 << self.bits - 2) - 1 - F.shiftright(weight, 1)) * self._ones

    def fingerprint(self, votes: list[Column], bias: Column) -> Column:
        carries = (
            F.shiftright(vote + bias, self.bits - 2).bitwiseAND(self._ones)
            for vote in votes
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.shiftleft(carry, k) for k, carry in enumerate(carries)),
        )

    @property
    def _ones(self) -> int:
        return sum(1 << place for place in range(0, 64, self.bits))


@dataclass(frozen=True)
class _Benchmark:
    """The stored items of one shingle ``width``, with their distinct ``sizes`` in shingles."""

    width: int
    sizes: list[int]
    top_weight: int
    votes: _Votes
    shingles: DataFrame
    shingle_bytes: int
    fingerprints: DataFrame
    item_count: int

    @classmethod
    def of(
        cls,
        items: DataFrame,
        width: int,
        items_by_size: dict[int, int],
        work: Workspace,
    ) -> "_Benchmark":
        item_count = sum(items_by_size.values())
        sizes = sorted(items_by_size)
        top_weight = item_count.bit_length()
        votes = _Votes.up_to((_windows_per_chunk(sizes) + sizes[-1]) * top_weight)
        shingle_bytes = _ROW_BYTES * sum(
            size * number for size, number in items_by_size.items()
        )

        uses = (
            _explode_shingles(items, width, "item")
            .groupBy("item", "shingle")
            .agg(F.count("*").alias("item_uses"))
        )
        rarity = F.length(F.bin(F.floor(item_count / F.count("*")))).cast("long")
        weights = uses.groupBy("shingle").agg(rarity.alias("weight"))
        shingles = work.store(
            lookup_join(uses, weights, ["shingle"], shingle_bytes), f"shingles-{width}"
        )
        *sums, weight = (
            F.sum(vote * F.col("item_uses")) for vote in votes.of("shingle", "weight")
        )
        fingerprints = shingles.groupBy("item").agg(
            votes.fingerprint(sums, votes.bias(weight)).alias("item_print"),
            weight.alias("item_weight"),
            F.sum("item_uses").alias("size"),
        )
        return cls(
            width,
            sizes,
            top_weight,
            votes,
            shingles,
            shingle_bytes,
            fingerprints,
            item_count,
        )

    def weigh(self, shingles: DataFrame, how: str) -> DataFrame:
        weights = self.shingles.select("shingle", "weight").distinct()
        return lookup_join(shingles, weights, ["shingle"], self.shingle_bytes, how)


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    work = Workspace(new_folder(docs.sparkSession, "leaks"))
    texts = docs.select(row_key().alias("key"), "text")
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    items = (
        items.select(item.alias("item"), _words()).where(F.size("words") > 0).distinct()
    )
    items = work.store(
        items.withColumn("width", F.least(F.size("words"), F.lit(rule.shingle_words))),
        "items",
    )
    shapes = (
        items.groupBy("width", F.size("words") - F.col("width") + 1).count().collect()
    )

    no_item = F.lit(None).cast(items.schema["item"].dataType).alias("item")
    matches = texts.select(
        "key", no_item, F.lit(0.0).alias("similarity"), F.lit(0).alias("first_word")
    ).limit(0)
    for width in sorted({shape[0] for shape in shapes}):
        items_by_size = {
            size: number for own_width, size, number in shapes if own_width == width
        }
        benchmark = _Benchmark.of(
            items.where(F.col("width") == width), width, items_by_size, work
        )
        stretches = work.store(
            _find_candidate_chunks(texts, benchmark, rule), f"stretches-{width}"
        )
        windows = _fingerprint_windows(
            work.store(
                _compute_prefix_sums(texts, stretches, benchmark), f"sums-{width}"
            ),
            benchmark,
            rule,
        )
        matches = matches.unionByName(
            _verify_candidates(
                _find_candidate_pairs(windows, benchmark, rule), benchmark, rule
            )
        )

    best = F.max(F.struct("similarity", F.negative("first_word").alias("earliness")))
    leaks = matches.groupBy("key", F.col("item.item_id").alias("item_id")).agg(
        best["similarity"].alias("similarity"),
        F.negative(best["earliness"]).cast("long").alias("first_word"),
    )
    return work.store(leaks, "leaks")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0).alias(
        "words"
    )


def _explode_shingles(rows: DataFrame, width: int, *kept: str) -> DataFrame:
    """One row per ``position`` in ``words`` at which a ``shingle`` starts."""
    words = F.col("words")
    position = F.col("position")
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    shingle = F.xxhash64(*(words[position + step] for step in range(width)))
    return rows.withColumn("position", F.explode(starts)).select(
        *kept, position, shingle.alias("shingle")
    )


def _windows_per_chunk(sizes: list[int]) -> int:
    """Texts are cut into overlapping stretches with this many window starts each, which bounds every row."""
    return 4 * sizes[-1]


def _find_candidate_chunks(
    texts: DataFrame, benchmark: _Benchmark, rule: ContaminationRule
) -> DataFrame:
    """Per ``key``, the ranges of shingles that hold all windows with enough shingles from the benchmark."""
    step = _windows_per_chunk(benchmark.sizes)
    longest = benchmark.sizes[-1]
    position = F.col("position")
    slack = math.ceil((1 - rule.similarity) * longest)
    hits = benchmark.weigh(
        _explode_shingles(texts.select("key", _words()), benchmark.width, "key"),
        "left_semi",
    )
    covering = F.sequence(
        F.floor(F.greatest(position - longest + 1, F.lit(0)) / step),
        F.floor(position / step),
    )
    begin = F.col("stretch") * step
    stretches = (
        hits.withColumn("stretch", F.explode(covering))
        .groupBy("key", "stretch")
        .agg(
            F.count("*").alias("hits"),
            F.greatest(F.min(position) - slack, begin).cast("int").alias("first"),
            F.least(F.max(position) + slack, begin + step + longest - 2)
            .cast("int")
            .alias("last"),
        )
        .where(F.col("hits") / benchmark.sizes[0] >= rule.similarity)
    )
    return stretches.groupBy("key").agg(
        F.collect_list(F.struct("stretch", "first", "last")).alias("stretches")
    )


def _compute_prefix_sums(
    texts: DataFrame, stretches: DataFrame, benchmark: _Benchmark
) -> DataFrame:
    """One row per stretch, with its ``shingles`` and, from 0 on, the running sums of their ``hits`` and ``votes``."""
    size = _ROW_BYTES * (stretches.agg(F.sum(F.size("stretches") + 1)).first()[0] or 0)
    first, last, words = map(F.col, ("first", "last", "words"))
    worded = lookup_join(texts, stretches, ["key"], size).select(
        "key", "stretches", _words()
    )
    place = F.struct(
        "stretch", first, (F.size(words) - benchmark.width + 1).alias("text_size")
    ).alias("place")
    cut = worded.select("key", words, F.inline("stretches")).select(
        "key",
        place,
        F.slice(words, first + 1, last - first + benchmark.width).alias("words"),
    )
    weighed = benchmark.weigh(
        _explode_shingles(cut.distinct(), benchmark.width, "key", "place"), "left"
    ).withColumns(
        {
            "hit": F.isnotnull("weight").cast("int"),
            "weight": F.coalesce("weight", F.lit(benchmark.top_weight)),
        }
    )
    so_far = (
        Window.partitionBy("key", "place")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    votes = F.array(
        *(F.sum(vote).over(so_far) for vote in benchmark.votes.of("shingle", "weight"))
    )
    summed = weighed.withColumns({"hits": F.sum("hit").over(so_far), "votes": votes})
    steps = F.sort_array(
        F.collect_list(F.struct("position", "shingle", "weight", "hits", "votes"))
    )
    no_votes = F.array_repeat(F.lit(0).cast("long"), benchmark.votes.bits + 1)
    return (
        summed.groupBy("key", "place")
        .agg(steps.alias("steps"))
        .select(
            "key",
            "place",
            F.col("steps.shingle").alias("shingles"),
            F.col("steps.weight").alias("weights"),
            F.array_prepend("steps.hits", 0).alias("hits"),
            F.concat(no_votes, F.flatten("steps.votes")).alias("votes"),
        )
    )


def _fingerprint_windows(
    stretches: DataFrame, benchmark: _Benchmark, rule: ContaminationRule
) -> DataFrame:
    """The ``fingerprint`` of every window with enough hits, which is made for items of ``size`` shingles."""
    start, length, hits, votes = map(F.col, ("start", "length", "hits", "votes"))
    step = _windows_per_chunk(benchmark.sizes)
    fields = benchmark.votes.bits + 1
    own_starts = ((F.col("place.stretch") + 1) * step - F.col("place.first")).cast(
        "int"
    )
    last_start = F.least(F.size("shingles") - length, own_starts - 1)
    # Named parts are computed once, and so is the fingerprint behind its generator, into which no filter is pushed.
    # That keeps the generated loop short enough for the JVM to compile.
    ends = {"low": start * fields, "high": (start + length) * fields}
    *sums, weight = (
        F.get(votes, F.col("high") + n) - F.get(votes, F.col("low") + n)
        for n in range(fields)
    )
    return (
        stretches.withColumn("size", F.explode(F.lit(benchmark.sizes)))
        .withColumn("length", F.least("size", "place.text_size"))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .where((hits[start + length] - hits[start]) / F.col("size") >= rule.similarity)
        .withColumns(ends)
        .withColumn("bias", benchmark.votes.bias(weight))
        .withColumn(
            "fingerprint",
            F.explode(F.array(benchmark.votes.fingerprint(sums, F.col("bias")))),
        )
    )


def _find_candidate_pairs(
    windows: DataFrame, benchmark: _Benchmark, rule: ContaminationRule
) -> DataFrame:
    """Every window with every item of its size within the radius, once: at the first block in which they meet."""
    block_radius = rule.radius // len(_BLOCKS)
    block = F.col("block")
    masks = [(1 << end) - (1 << begin) for begin, end in _BLOCKS]
    flips = [
        [
            sum(bits)
            for count in range(block_radius + 1)
            for bits in combinations(_bits(end - begin), count)
        ]
        for begin, end in _BLOCKS
    ]
    index = (
        benchmark.fingerprints.select("*", _explode_fingerprint_blocks("item_print"))
        .withColumn(
            "flip",
            F.explode(F.from_json(F.lit(str(flips)), "ARRAY<ARRAY<BIGINT>>")[block]),
        )
        .select(
            "item",
            "item_print",
            "item_weight",
            _block_join_key(F.col("value").bitwiseXOR(F.col("flip"))),
        )
    )
    probes = windows.select("*", _explode_fingerprint_blocks("fingerprint")).select(
        "*", _block_join_key(F.col("value"))
    )
    pairs = lookup_join(
        probes,
        index,
        ["slot"],
        _ROW_BYTES * benchmark.item_count * sum(map(len, flips)),
    )

    difference = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    met_before = any_of(
        (block > earlier) & (F.bit_count(difference.bitwiseAND(mask)) <= block_radius)
        for earlier, mask in enumerate(masks[:-1])
    )
    return pairs.where((F.bit_count(difference) <= rule.radius) & ~met_before)


def _bits(count: int) -> list[int]:
    return [1 << place for place in range(count)]


def _explode_fingerprint_blocks(fingerprint: str) -> Column:
    values = (
        F.shiftrightunsigned(fingerprint, begin).bitwiseAND((1 << end - begin) - 1)
        for begin, end in _BLOCKS
    )
    return F.posexplode(F.array(*values)).alias("block", "value")


def _block_join_key(value: Column) -> Column:
    """Size, block number and block value as one number to join on."""
    return (
        F.shiftleft(F.col("size").cast("long") * len(_BLOCKS) + F.col("block"), 16)
        + value
    ).alias("slot")


def _verify_candidates(
    candidates: DataFrame, benchmark: _Benchmark, rule: ContaminationRule
) -> DataFrame:
    pair = ["key", "item", "item_weight", "first_word"]
    weight = F.col("weight")
    uses = F.col("uses")
    content = (
        F.slice(name, F.col("start") + 1, F.col("length"))
        for name in ("shingles", "weights")
    )
    counted = (
        candidates.withColumn("first_word", F.col("place.first") + F.col("start"))
        .select(*pair, F.inline(F.arrays_zip(*content)).alias("shingle", "weight"))
        .groupBy(*pair, "shingle", "weight")
        .agg(F.count("*").alias("uses"))
    )
    both = lookup_join(
        counted,
        benchmark.shingles.drop("weight"),
        ["item", "shingle"],
        benchmark.shingle_bytes,
        "left",
    )
    shared = F.sum(weight * F.least(uses, F.zeroifnull("item_uses")))
    similarity = shared / (F.sum(weight * uses) + F.col("item_weight") - shared)
    scored = both.groupBy(*pair).agg(similarity.alias("similarity"))
    return scored.where(F.col("similarity") >= rule.similarity).drop("item_weight")
