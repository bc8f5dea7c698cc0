"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that occur on multiple
pages. This gives each word a *page frequency*: the number of pages on which it appears in the same context. The
article is the element with the most low-frequency text. Text with a higher page frequency than the article itself is
boilerplate, so an article published twice on the same host is retained. Markup is used to detect boilerplate that does
not repeat, such as reader comments and the page chrome of a single-page host.

Pages are shuffled once, by host. A host too large for one task is split into partitions. Its substrings are first
counted across all its pages and each partition receives the counts it needs, so the result is independent of the split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.arrays import (
    lengths_to_offsets,
    hash_all,
    offsets_to_row_indices,
    mix64,
)
from mirrorhouse.llm.html_blocks import Block, Element, split_blocks
from mirrorhouse.llm.suffix_array import Substrings
from mirrorhouse.llm.tasks import ship_package, text_slices, sanitize_text
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.sources.storage import materialize

# The target size of a host partition is a quarter of the average input per task, clamped to these limits.
PARTITIONS_PER_TASK = 4
MIN_PARTITION_BYTES = 128 << 10
MAX_PARTITION_BYTES = 8 << 20

# Score multiplier for text next to a main heading, so that an article outranks a long thread of unmarked comments.
TITLE_BONUS = 10

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARTITION_KEYS = ["host", "part"]


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting a host's boilerplate.

    A substring of ``least_tokens`` words and tags is repeated if it occurs on at least two pages, regardless of host
    size. Because articles can quote each other, a paragraph inside an article is only removed if it is *sitewide*:
    present on at least five pages and on at least ``sitewide_share`` of the host's pages.
    """

    least_tokens: int = 6
    sitewide_share: float = 0.8

    def sitewide(self, pages: int) -> int:
        """Return the minimum page frequency of a sitewide substring, given the host's page count."""
        return max(5, math.ceil(self.sitewide_share * pages))


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    part_bytes: int | None = None,
) -> DataFrame:
    """Return ``(key, url, text, repeated_words)`` per row, where ``repeated_words`` counts words removed as repeats.

    ``text`` contains the article's blocks in page order, separated by blank lines, with whitespace in each block
    collapsed to single spaces. It is empty if the page is null, is empty or has no article. Pages whose URL is null or
    has no host are grouped as one host. Each row is treated as a page, so keys may be null or duplicated. Other
    columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1)
    pages_df = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        host.alias("host"),
        F.col(html).alias("html"),
    )
    pages_df = pages_df.withColumn("html", sanitize_text("html"))
    large_hosts_df = _find_large_hosts(pages_df, part_bytes)
    # Pages are read once for counting and once for extraction, so the partition ID must depend only on the row.
    partition_id = F.pmod(
        F.xxhash64("key", "url", "html"), F.coalesce("parts", F.lit(1))
    )
    large_host_pages_df = skew_join(
        pages_df, large_hosts_df, ["host"], "inner"
    ).withColumn("part", partition_id)
    skewed_partitions_df = _find_skewed_partitions(large_host_pages_df)
    num_salts = F.coalesce("pieces", F.lit(1))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), "key", "url"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    partitioned_df = skew_join(pages_df, large_hosts_df, ["host"]).withColumn(
        "part", partition_id
    )
    salted_df = skew_join(
        partitioned_df, skewed_partitions_df, _PARTITION_KEYS
    ).withColumn("piece", salt)
    repeats_df = skew_join(
        _find_hostwide_repeats(large_host_pages_df, rules),
        skewed_partitions_df,
        _PARTITION_KEYS,
    )
    repeats_df = repeats_df.select(
        *_PARTITION_KEYS, all_salts.alias("piece"), "substring", "pages"
    )
    cogrouped = salted_df.groupBy(*_PARTITION_KEYS, "piece").cogroup(
        repeats_df.groupBy(*_PARTITION_KEYS, "piece")
    )
    schema = (
        pages_df.select("key", "url")
        .schema.add("text", "string")
        .add("repeated_words", "long")
        .toNullable()
    )
    return cogrouped.applyInArrow(partial(_extract_partition, rules), schema).toDF(
        key, url, "text", "repeated_words"
    )


class _TokenStream:
    """Concatenated tokens (words and the tags around each block) for a batch of pages from one host.

    A paragraph in an article declared by markup is kept or removed as a unit. It is encoded as a separate run in which
    a single token represents all its words.
    """

    def __init__(self, html: pa.Array | pa.ChunkedArray, substring_length: int) -> None:
        self.pages = [split_blocks(page.as_py()) for page in html]
        self.first_words: list[list[int]] = []
        tokens, run_offsets, page_offsets = [], [0], [0]
        for blocks in self.pages:
            self.first_words.append([])
            for block in blocks:
                self.first_words[-1].append(len(tokens) + 1)
                if _is_indivisible(block):
                    run_offsets += [len(tokens), len(tokens) + substring_length]
                    tokens += [
                        "",
                        " ".join(block.words),
                        *[""] * (substring_length - 2),
                    ]
                else:
                    tokens += [f"< {block.element.tag}", *block.words, "< /"]
            run_offsets.append(len(tokens))
            page_offsets.append(len(tokens))
        self._tokens = hash_all([token.encode() for token in tokens])
        remaining_in_run = np.repeat(run_offsets[1:], np.diff(run_offsets)) - np.arange(
            len(tokens)
        )
        self.substrings = Substrings.of(
            self._tokens,
            offsets_to_row_indices(np.array(page_offsets)),
            remaining_in_run,
            substring_length,
        )

    def substring_hashes(self) -> np.ndarray:
        """Return a hash of each substring that is stable across the host's partitions."""
        hashes = np.zeros(len(self.substrings.starts), np.uint64)
        for offset in range(self.substrings.length):
            hashes = mix64(hashes ^ self._tokens[self.substrings.starts + offset])
        return hashes.view(np.int64)


def _find_large_hosts(pages_df: DataFrame, part_bytes: int | None) -> DataFrame:
    """Return ``(host, host_pages, parts, part_bytes)`` for hosts that need more than one partition."""
    hosts_df = materialize(
        pages_df.groupBy("host").agg(
            F.count("*").alias("host_pages"), _total_page_bytes().alias("bytes")
        ),
        "hosts",
    )
    if part_bytes is None:
        num_tasks = int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        avg_partition_bytes = (hosts_df.agg(F.sum("bytes")).first()[0] or 0) // (
            PARTITIONS_PER_TASK * num_tasks
        )
        part_bytes = min(
            max(avg_partition_bytes, MIN_PARTITION_BYTES), MAX_PARTITION_BYTES
        )
    num_partitions = F.least(F.ceil(F.col("bytes") / part_bytes), "host_pages").alias(
        "parts"
    )
    partition_counts_df = hosts_df.select(
        "host", "host_pages", num_partitions, F.lit(part_bytes).alias("part_bytes")
    )
    return materialize(partition_counts_df.filter("parts > 1"), "large-hosts")


def _find_skewed_partitions(large_host_pages_df: DataFrame) -> DataFrame:
    """Return ``(host, part, pieces)`` for partitions that need salting, such as those skewed by duplicate rows."""
    num_salts = F.least(
        F.floor(_total_page_bytes() / F.max("part_bytes")), F.count("*")
    ).alias("pieces")
    return materialize(
        large_host_pages_df.groupBy(*_PARTITION_KEYS)
        .agg(num_salts)
        .filter("pieces > 1"),
        "crowded-parts",
    )


def _total_page_bytes() -> Column:
    """Sum the page sizes in a group, adding a fixed per-page overhead so that empty pages also count."""
    return F.sum(F.octet_length("html") + 100)


def _find_hostwide_repeats(
    large_host_pages_df: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    """Return ``(host, part, substring, pages)`` for each partition's substrings found on multiple pages of the host.

    A partition receives at most one row per token, regardless of how much repetition the host has overall.
    """
    schema = "host string, part long, substring long, pages long"
    counts_df = large_host_pages_df.select(*_PARTITION_KEYS, "html").mapInArrow(
        partial(_count_substrings, rules), schema
    )
    partition_ids = F.collect_set("part").alias("holders")
    totals_df = counts_df.groupBy("host", "substring").agg(
        F.sum("pages").alias("pages"), partition_ids
    )
    return totals_df.filter("pages > 1").select(
        "host", F.explode("holders").alias("part"), "substring", "pages"
    )


def _count_substrings(
    rules: BoilerplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch.sort_by([(name, "ascending") for name in _PARTITION_KEYS])
        for batch in batches
    ):
        group_ends = {
            end
            for name in _PARTITION_KEYS
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(group_ends)]):
            html = batch["html"][start:stop]
            for stream in (
                _TokenStream(html[row_slice], rules.least_tokens)
                for row_slice in text_slices(html)
            ):
                counts = {
                    "substring": stream.substring_hashes(),
                    "pages": stream.substrings.pages,
                }
                partition_cols = {
                    name: pa.repeat(batch[name][start], len(counts["pages"]))
                    for name in _PARTITION_KEYS
                }
                yield pa.record_batch({**partition_cols, **counts})


def _extract_partition(
    rules: BoilerplateRules, pages: pa.Table, hostwide: pa.Table
) -> pa.Table:
    stream = _TokenStream(pages["html"], rules.least_tokens)
    counts = stream.substrings.pages
    host_page_count = pc.max(pages["host_pages"]).as_py()
    if host_page_count:
        indices = pc.index_in(
            stream.substring_hashes(), hostwide["substring"].combine_chunks()
        )
        counts = (
            hostwide["pages"].combine_chunks().take(indices).fill_null(1).to_numpy()
        )
    host_page_count = host_page_count or len(pages)
    token_freqs = stream.substrings.cover(counts).tolist()
    texts, repeated_word_counts = [], []
    for blocks, word_offsets in zip(stream.pages, stream.first_words, strict=True):
        lengths = (
            1 if _is_indivisible(block) else len(block.words) for block in blocks
        )
        block_freqs = [
            token_freqs[start : start + length]
            for start, length in zip(word_offsets, lengths, strict=True)
        ]
        paragraphs, removed_count = _extract_page_text(
            blocks, block_freqs, rules.sitewide(host_page_count), rules.least_tokens
        )
        texts.append("\n\n".join(" ".join(words) for words in paragraphs if words))
        repeated_word_counts.append(removed_count)
    results = {
        "text": pa.array(texts, pa.string()),
        "repeated_words": pa.array(repeated_word_counts, pa.int64()),
    }
    return pa.table({"key": pages["key"], "url": pages["url"], **results})


def _extract_page_text(
    blocks: list[Block],
    block_freqs: list[list[int]],
    sitewide_threshold: int,
    min_run_length: int,
) -> tuple[list[list[str]], int]:
    """Return a page's retained words, grouped by block, and the number of words removed as repeats."""
    article = _find_article(blocks, block_freqs)
    article_indices = range(article.start, article.stop)
    article_freq = _article_page_frequency(
        blocks[article.start : article.stop], block_freqs[article.start : article.stop]
    )
    # An article with neither article markup nor its own title may continue outside its element.
    may_continue = article.article is None and not any(
        blocks[idx].element.tag == "h1" for idx in article_indices
    )
    paragraphs, removed_count = [], 0
    for idx, (block, freqs) in enumerate(zip(blocks, block_freqs, strict=True)):
        if idx in article_indices:
            is_repeated = min(freqs) >= max(
                article_freq + 1, sitewide_threshold if block.is_prose else 0
            )
            words = [] if is_repeated else block.words
            include_block = True
        else:
            words = _filter_repeated_words(
                block.words,
                freqs,
                min(article_freq + 1, sitewide_threshold),
                min_run_length,
            )
            include_block = may_continue and not block.is_links
        removed_count += len(block.words) - len(words)
        if include_block and not block.element.is_furniture:
            paragraphs.append(words)
    return paragraphs, removed_count


def _find_article(blocks: list[Block], block_freqs: list[list[int]]) -> Element:
    """Return the element with the most words, weighted by inverse page frequency. Article markup takes priority."""
    weights = defaultdict(float)
    titled_containers = set()
    for block, freqs in zip(blocks, block_freqs, strict=True):
        if not block.element.is_furniture and not block.is_links:
            container, is_title = (
                block.element.article or block.container,
                block.element.tag == "h1",
            )
            weight = len(block.words) * sum(1 / freq for freq in freqs) / len(freqs)
            weights[container] += weight / TITLE_BONUS if is_title else weight
            if is_title:
                titled_containers.add(container)

    def rank(container: Element) -> tuple[bool, bool, float]:
        has_article_markup = container.article is not None
        has_title = container in titled_containers
        return (
            has_article_markup,
            has_article_markup and has_title,
            weights[container] * (TITLE_BONUS if has_title else 1),
        )

    return max(weights, key=rank, default=Element("", 0))


def _article_page_frequency(blocks: list[Block], block_freqs: list[list[int]]) -> int:
    """Estimate the article's page frequency as the word-weighted lower quartile of its blocks' minimum frequencies."""
    block_stats = sorted(
        (min(freqs), len(block.words))
        for block, freqs in zip(blocks, block_freqs, strict=True)
    )
    cumulative_words = lengths_to_offsets(
        [word_count for _, word_count in block_stats]
    )[1:]
    return (
        block_stats[np.searchsorted(cumulative_words, cumulative_words[-1] / 4)][0]
        if block_stats
        else 1
    )


def _filter_repeated_words(
    words: list[str], freqs: list[int], threshold: int, min_run_length: int
) -> list[str]:
    """Keep words with a page frequency below ``threshold``, except short runs next to repeats (e.g. a byline date)."""
    if max(freqs) < threshold:
        return words
    runs = groupby(zip(words, freqs, strict=True), key=lambda item: item[1] < threshold)
    unique_runs = ([word for word, _ in run] for is_unique, run in runs if is_unique)
    return [word for run in unique_runs if len(run) >= min_run_length for word in run]


def _is_indivisible(block: Block) -> bool:
    return block.element.article is not None and block.is_prose
