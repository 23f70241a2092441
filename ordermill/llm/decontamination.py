"""Detect benchmark passages in training documents with spaced seeds, using only built-in Spark SQL functions.

A mask selects some words of an n-gram and ignores the others, so the hash of the selected words is unaffected by a
substitution at an ignored position. Documents and benchmark items are joined on these hashes. Each hit determines
an alignment between the two texts, which is then verified by comparing the surrounding words one by one.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.joins import BloomFilter, with_keys, without_keys
from ordermill.session import apply_defaults, checkpoint

MAX_BROADCAST_WORDS = 500_000
# Hits are verified per block of this many item words, so that the text between distant hits is never compared.
BLOCK_WORDS = 256
_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding overlaps: ``window`` consecutive words with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed word and 0 an ignored one. Mask sets that could miss an overlap raise ``ValueError``.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in self.hashed_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                hashed_positions.isdisjoint(mismatches)
                for hashed_positions in placements
            ):
                raise ValueError(f"No mask survives substitutions at {mismatches}")

    @staticmethod
    def hashed_offsets(mask: str) -> list[int]:
        return [offset for offset, flag in enumerate(mask) if flag == "1"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per overlapping document, ``benchmark`` item (``item_id``, ``text``) and alignment.

    The output columns are ``document`` (``id`` and ``text_hash``), ``item_id``, ``start_word`` and ``n_words`` (the
    span from the first to the last matching window), and ``n_substituted`` (the mismatched words in those windows).
    Text is tokenized into lowercase runs of letters and digits, so punctuation cannot hide an overlap. An item
    shorter than the window must match exactly and in full, and one shorter than every mask never matches. If an
    item repeats a passage verbatim, documents are aligned with the first occurrence, so the cost for two
    repetitive texts is the sum of their lengths rather than the product.

    A benchmark of up to ``MAX_BROADCAST_WORDS`` is broadcast, so the tasks that scan the documents emit only hits.
    For a larger benchmark, a Bloom filter of bounded size is broadcast instead, and the seeds that pass it go
    through a shuffle join.
    """
    apply_defaults(docs.sparkSession)
    texts = docs.select(
        _document_key(doc_id, text).alias("document"), F.col(text).alias("text")
    )
    items = checkpoint(
        benchmark.select(
            _document_key("item_id", "text").alias("item"), _hash_words("text")
        ).distinct()
    )
    n_benchmark_words = items.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    can_broadcast = n_benchmark_words <= MAX_BROADCAST_WORDS
    # Set the join strategy explicitly, because Spark's size estimate ignores that each word becomes several seeds.
    with_join_hint = F.broadcast if can_broadcast else lambda df: df.hint("merge")

    item_seeds = _distinct_seeds(items, seeds)
    doc_seeds = _explode_seeds(
        texts.select("document", _hash_words("text")), "document", seeds
    )
    if not can_broadcast:
        bloom = BloomFilter.of(
            item_seeds, F.col("seed"), n_benchmark_words * len(seeds.masks)
        )
        doc_seeds = bloom.passed(doc_seeds, F.col("seed"))
    hits = doc_seeds.join(with_join_hint(item_seeds), "seed")
    shift = F.col("position") - F.col("item_position")
    block = F.floor(F.col("item_position") / BLOCK_WORDS)
    alignments = checkpoint(
        hits.groupBy(
            "document", "item", shift.alias("shift"), block.alias("block")
        ).agg(F.min("position").alias("first_hit"), F.max("position").alias("last_hit"))
    )

    candidate_docs = with_keys(
        texts, F.col("document"), alignments.select("document").distinct()
    ).distinct()
    start = F.greatest(F.col("first_hit") - seeds.window + 1, F.col("shift"), F.lit(0))
    hit_context = F.slice("words", start + 1, F.col("last_hit") + seeds.window - start)
    passages = (
        candidate_docs.select("document", _hash_words("text"))
        .join(alignments, "document")
        .select(
            "document",
            "item",
            "shift",
            start.alias("start"),
            hit_context.alias("passage"),
        )
    )
    return _verify_overlaps(passages.join(with_join_hint(items), "item"), seeds)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ID, ``contaminated``, overlapping ``item_ids`` and ``longest_overlap_words`` for each row of ``docs``.

    Each row is checked on its own full text, even if its ID is null or duplicated. Null and empty texts on either
    side never match. An item with a null ID still flags a document but is omitted from ``item_ids``, and duplicate
    items count once. An empty benchmark flags nothing, empty ``docs`` produce no rows, and other columns are ignored.
    """
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, seeds, doc_id, text)
        .groupBy("document")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("n_words").alias("longest"),
        )
    )
    return (
        docs.select(_document_key(doc_id, text).alias("document"))
        .join(overlaps_by_doc, "document", "left")
        .select(
            F.col("document.id").alias(doc_id),
            F.col("longest").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("longest", F.lit(0)).cast("long").alias("longest_overlap_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the columns unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, seeds, doc_id, text)
        .select("document")
        .distinct()
    )
    return without_keys(docs, _document_key(doc_id, text), contaminated_keys)


def _document_key(id_column: str, text: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def _hash_words(text: str) -> Column:
    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), _WORD_SEPARATOR), ""
    )
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _explode_seeds(
    df: DataFrame, key: str, seeds: SpacedSeeds, *extra_columns: Column
) -> DataFrame:
    """Return one row per ``position`` and mask. ``seed`` is null where the mask extends past the end of the text."""
    words = F.col("words")
    position = F.col("position")
    last_position = F.greatest(F.size(words) - min(map(len, seeds.masks)), F.lit(0))
    hashes = [
        F.when(
            position + len(mask) <= F.size(words),
            F.xxhash64(
                F.lit(mask_index),
                *[words[position + offset] for offset in seeds.hashed_offsets(mask)],
            ),
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    positions = df.select(
        key, words, F.explode(F.sequence(F.lit(0), last_position)).alias("position")
    )
    return positions.select(
        key, position, *extra_columns, F.explode(F.array(*hashes)).alias("seed")
    )


def _distinct_seeds(items: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each item's seeds, deduplicated by their surrounding words.

    Seeds with identical context find the same overlaps, so only the first occurrence is needed.
    """
    position = F.col("position")
    n_preceding = F.least(position, F.lit(seeds.window - 1))
    context_hash = F.xxhash64(
        n_preceding,
        F.slice("words", position - n_preceding + 1, n_preceding + seeds.window),
    )
    item_seeds = _explode_seeds(
        items, "item", seeds, context_hash.alias("surroundings")
    ).dropna(subset="seed")
    return item_seeds.groupBy("item", "seed", "surroundings").agg(
        F.min(position).alias("item_position")
    )


def _verify_overlaps(passages: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Verify candidates by comparing each ``passage`` with the item's aligned ``words`` over a sliding window."""
    start, width, passage, aligned_words = map(
        F.col, ["start", "width", "passage", "opposite"]
    )
    positions = F.sequence(F.lit(0), F.size(aligned_words) - 1)
    max_mismatches = F.when(width == seeds.window, seeds.substitutions).otherwise(0)

    def is_in_window(offset: Column, pos: Column) -> Column:
        return (offset <= pos) & (pos < offset + width)

    def window_matches(offset: Column) -> Column:
        mismatches = F.filter("differences", lambda pos: is_in_window(offset, pos))
        return (offset + width <= F.size(aligned_words)) & (
            F.size(mismatches) <= max_mismatches
        )

    derived_columns = {
        "width": F.least(F.size("words"), F.lit(seeds.window)),
        "opposite": F.slice("words", start - F.col("shift") + 1, F.size(passage)),
        "differences": F.filter(
            positions, lambda pos: passage[pos] != aligned_words[pos]
        ),
        "offsets": F.filter(positions, window_matches),
    }
    # The output of explode is computed once, whereas a plain column expression would be inlined into every use.
    for name, expr in derived_columns.items():
        passages = passages.withColumn(name, F.explode(F.array(expr)))

    overlap_mismatches = F.filter(
        "differences",
        lambda pos: F.exists("offsets", lambda offset: is_in_window(offset, pos)),
    )
    substitutions = F.flatten(
        F.collect_list(F.transform(overlap_mismatches, lambda pos: start + pos))
    )
    overlap_start = F.min(start + F.array_min("offsets"))
    overlap_end = F.max(start + F.array_max("offsets") + width)
    return (
        passages.filter(F.size("offsets") > 0)
        .groupBy("document", "item", "shift")
        .agg(
            overlap_start.alias("start_word"),
            (overlap_end - overlap_start).alias("n_words"),
            F.size(F.array_distinct(substitutions)).alias("n_substituted"),
        )
        .select(
            "document",
            F.col("item.id").alias("item_id"),
            "start_word",
            "n_words",
            "n_substituted",
        )
    )
