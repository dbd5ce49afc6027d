"""Find documents that contain benchmark test items, using only built-in Spark functions.

The Jaccard similarity of a short item and a long document is nearly zero even if the item appears
verbatim, so equal-length MinHash signatures would rarely match. Containment MinHash (Koslicki and
Zabeti, 2019) instead counts how many of an item's smallest hashes occur in the document. Items are
partitioned by size, and each partition's signatures are long enough to avoid false negatives for
its largest items. A document searches only the partitions it is large enough to match, and its
sketch holds its hashes up to the maximum in their signatures. Candidate pairs are then verified
against the shingle text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tasklane.llm.frames import (
    filter_by_ids,
    select_texts_with_id,
    checkpoint_and_free_shuffles,
)
from tasklane.operators.joins import lookup_join

# A match shares at least this many signature hashes, so one common phrase yields no candidate.
_EXTRA_HASHES = 3


@dataclass(frozen=True)
class _ContainmentSearch:
    shingle_words: int
    percent: int

    def with_words(self, df: DataFrame, key: str) -> DataFrame:
        """Tokenize each text and return `key` and `words`, dropping rows with no words."""
        words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        # Using a generator makes Spark tokenize once instead of once per downstream expression.
        tokenized = df.select(key, explode(array(words)).alias("words"))
        return tokenized.filter(array_size("words") > 0)

    def n_windows(self) -> Column:
        return greatest(array_size("words") - self.shingle_words + 1, lit(1))

    def starts(self) -> Column:
        return sequence(lit(0), self.n_windows() - 1)

    def window(self, start: Column) -> list[Column]:
        """Return a shingle's words. Out-of-range ones are null; xxhash64 and concat_ws skip them."""
        return [get("words", start + offset) for offset in range(self.shingle_words)]

    def shingles(self) -> Column:
        shingle_texts = transform(
            self.starts(), lambda start: concat_ws(" ", *self.window(start))
        )
        return array_distinct(shingle_texts)

    def signatures(self, items: DataFrame) -> DataFrame:
        """Return each item's smallest hashes, with the minimum hits and document size to match."""
        hashes = transform(self.starts(), lambda start: xxhash64(*self.window(start)))
        sorted_hashes = items.select(
            "item", sort_array(array_distinct(hashes)).alias("hashes")
        )
        partition = length(F.bin(array_size("hashes")))
        min_size = F.pow(2, partition - 1)
        max_size = F.pow(2, partition) - 1
        max_missing = floor(max_size * (100 - self.percent) / 100).cast("int")
        signature = F.slice("hashes", 1, max_missing + _EXTRA_HASHES)
        return sorted_hashes.select(
            "item",
            (array_size(signature) - max_missing).alias("min_hits"),
            floor(min_size * self.percent / 100).alias("min_windows"),
            explode(signature).alias("hash"),
        )

    def candidates(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return the (`doc_id`, `item`) candidate pairs that pass the signature filter."""
        windows = self.with_words(texts, "doc_id").select(
            "*", explode(self.starts()).alias("at")
        )
        hashes = windows.select(
            "doc_id",
            self.n_windows().alias("n_windows"),
            xxhash64(*self.window(col("at"))).alias("hash"),
        )
        signatures = checkpoint_and_free_shuffles(self.signatures(items))
        sketches = hashes.filter(_is_in_sketch(signatures))
        # The hash column alone can still be broadcast when the full signatures are too large.
        hits = lookup_join(sketches, signatures.select("hash"), ["hash"], "left_semi")
        return (
            lookup_join(hits, signatures, ["hash"])
            .filter(col("n_windows") >= col("min_windows"))
            .groupBy("doc_id", "item", "min_hits")
            .agg(count("*").alias("hits"))
            .filter(col("hits") >= col("min_hits"))
            .select("doc_id", "item")
        )


def _is_in_sketch(signatures: DataFrame) -> Column:
    """Check whether a document's `hash` is in range for any of the (at most 32) size partitions."""
    in_sketch = lit(False)
    for min_windows, max_hash in (
        signatures.groupBy("min_windows").max("hash").collect()
    ):
        in_sketch |= (col("n_windows") >= min_windows) & (col("hash") <= max_hash)
    return in_sketch


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `containment` meets the `percent` threshold.

    Containment is the fraction of an item's distinct shingles found in the document. Words are
    lowercased runs of letters and digits, so matching ignores punctuation and spacing. A text with
    fewer than `shingle_words` words is a single shingle and matches only a text of the same words.

    Null texts and texts with no words never match, and long texts are not truncated. Duplicate
    rows produce each pair once. Documents without an id are skipped; items without one are
    reported with a null `item_id`. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the containment must be 1 to 100 percent"
        )
    search = _ContainmentSearch(shingle_words, percent)
    texts = select_texts_with_id(docs)
    item_key = struct("item_id", xxhash64("text").alias("version"))
    items = search.with_words(
        benchmark.select(item_key.alias("item"), "text").distinct(), "item"
    )
    items = checkpoint_and_free_shuffles(items.withColumn("wanted", search.shingles()))
    candidates = checkpoint_and_free_shuffles(search.candidates(texts, items))
    candidate_docs = search.with_words(filter_by_ids(texts, candidates), "doc_id")
    overlap = array_size(array_intersect("present", "wanted"))
    item_size = array_size("wanted")
    return (
        lookup_join(candidates, items.select("item", "wanted"), ["item"])
        .hint("merge")
        .join(
            candidate_docs.select("doc_id", search.shingles().alias("present")),
            "doc_id",
        )
        .filter(100 * overlap.cast("long") >= percent * item_size.cast("long"))
        .groupBy("doc_id", col("item.item_id").alias("item_id"))
        .agg(F.max(overlap / item_size).alias("containment"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Flag each row of `docs` as `contaminated` if `find_contamination` matches it to an item.

    `n_items` counts the matched items. `item_id` and `containment` describe the item with the
    highest containment, with ties broken by the lowest id, and are null for a clean document.
    Rows without an id are reported as clean.
    """
    sort_key = struct((-col("containment")).alias("rank"), "item_id")
    matches = (
        find_contamination(docs, benchmark, shingle_words, percent)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.min(sort_key)["item_id"].alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches.hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            "containment",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_contamination`, leaving the rest unchanged."""
    return filter_by_ids(
        docs, find_contamination(docs, benchmark, shingle_words, percent), keep=False
    )
