"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
N-grams are identified by 64-bit hashes, and each order is stored in one `CountTable`.

The highest order is counted first. Each lower order needs sums over the *distinct* n-grams of the
next higher order, such as the number of distinct words that follow a context. Grouping by context
would cause skew by sending everything after "the" to one task. Instead, the corpus is rescanned,
and each occurrence of an n-gram with count c contributes 1/c.

If the tables fit on one machine, every task memory-maps those it needs. Otherwise, each file is
mapped only by the task that owns its hash range. Counts and scores are the same either way.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, unhex

from feedwarden.llm.arrays import (
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
)
from feedwarden.llm.batches import arrow_schema, apply_text_udf
from feedwarden.llm.count_tables import CountTable, write_counts
from feedwarden.llm.frames import (
    corpus_bytes,
    materialize_with_cleanup,
    text_or_empty,
    with_struct_fields,
)
from feedwarden.llm.look_ups import (
    LookupTables,
    map_with_table_subsets,
    map_with_tables,
)
from feedwarden.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Columns, estimate_shard_count
from feedwarden.llm.words import Words, to_utf8_bytes
from feedwarden.operators.groups import join_groups
from feedwarden.sources.folder import Folder, resolve_folder

# At about ten bytes per n-gram, this limit corresponds to 80 GB of page cache per machine.
MAX_MAPPED_NGRAMS = 8_000_000_000

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, score double, perplexity double, unigram_score double"
)
_MANIFEST_FILE = "model.json"
_BEGIN, _END = mix64(np.array([1, 2]))


class _TokenizedChunk:
    """A chunk's concatenated tokens, with each text left-padded with begin tokens for context."""

    def __init__(self, chunk: pa.RecordBatch, order: int):
        words = Words(to_utf8_bytes(chunk["text"]), lower=True)
        self.counts = words.counts + 1
        bounds = offsets(words.counts + order)
        self.hashes = np.full(bounds[-1], _BEGIN)
        self.hashes[concat_ranges(bounds[:-1] + order - 1, words.counts)] = (
            words.hashes()
        )
        self.hashes[bounds[1:] - 1] = _END
        self.predicted = concat_ranges(bounds[:-1] + order - 1, self.counts)

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the `length` tokens ending at each position."""
        ngrams = self.hashes
        for _ in range(1, length):
            ngrams = combine_hashes(np.roll(ngrams, 1), self.hashes)
        return ngrams


def _extract_ngrams(
    lengths: Iterable[int], order: int, chunk: pa.RecordBatch
) -> list[np.ndarray]:
    return list(map(_TokenizedChunk(chunk, order).grams, lengths))


def _make_count_table(
    folder: Folder, length: int, order: int, num_shards: int
) -> CountTable:
    """Create the table for n-grams of `length`. The highest order stores only raw counts.

    Lower orders also store the adjusted count (the number of distinct preceding tokens) and context
    statistics: the sum of the extensions' adjusted counts and how many of those are 1, 2 and 3+.
    """
    types = ("i8",) if length == order else ("i8", *["f4"] * 5)
    return CountTable(folder, f"{length}-grams", num_shards, types)


def _get_adjusted_counts(counts) -> np.ndarray:
    return counts[min(1, len(counts) - 1)]


def _count_ngrams(
    length: int, order: int, higher_tables: LookupTables, chunk: pa.RecordBatch
) -> Columns:
    tokens = _TokenizedChunk(chunk, order)
    ngrams = tokens.grams(length)
    positions = tokens.predicted
    if not higher_tables:
        return [ngrams[positions], np.ones(len(positions), "i8")]
    higher_counts = higher_tables[0].look_up(
        combine_hashes(ngrams[positions - 1], tokens.hashes[positions])
    )
    weights = 1 / higher_counts[0]
    adjusted = _get_adjusted_counts(higher_counts)
    occurrences = np.zeros(len(ngrams), "i8")
    sums = np.zeros((5, len(ngrams)), "f4")
    occurrences[positions] = 1
    sums[0, positions] = weights
    sums[1, positions - 1] = weights * adjusted
    sums[1 + np.minimum(adjusted, 3), positions - 1] = weights
    return [ngrams, occurrences, *sums]


def _build_count_blocks(
    texts: DataFrame,
    table: CountTable,
    length: int,
    order: int,
    higher_tables: LookupTables,
    fits_in_memory: bool,
) -> DataFrame:
    """Build shuffle blocks for `table`. `higher_tables` holds the next higher order, if any."""

    def send_counts(
        sender_id: int, chunk: pa.RecordBatch, tables: LookupTables
    ) -> pa.Table:
        return table.send(_count_ngrams(length, order, tables, chunk), sender_id)

    if fits_in_memory or not higher_tables:
        return map_with_tables(texts, higher_tables, send_counts, SHUFFLE_BLOCK_SCHEMA)
    return map_with_table_subsets(
        texts,
        higher_tables,
        partial(_extract_ngrams, [length + 1], order),
        send_counts,
        SHUFFLE_BLOCK_SCHEMA,
    )


def _summarize_counts(counts: list[np.ndarray]) -> list[int]:
    """Return the raw and adjusted totals, and how many adjusted counts are 1, 2, 3, 4 and 5+."""
    adjusted = _get_adjusted_counts(counts)
    return [
        counts[0].sum(),
        adjusted.sum(),
        *np.bincount(np.minimum(adjusted, 5), minlength=6)[1:],
    ]


def _estimate_discounts(n: list[int]) -> list[float]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if all(n[:4]):
        ratio = n[0] / (n[0] + 2 * n[1])
        estimates = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return [0.0, 0.5, 1.0, 1.5]


@dataclass
class NgramModel:
    """A persisted n-gram model. `ngrams` is the number of n-grams across all orders.

    `discounts` has one entry per order; the fields after it are unigram statistics.
    """

    folder: Folder
    shards: int
    ngrams: int
    discounts: list[list[float]]
    tokens: int
    vocabulary: int
    adjusted_total: int
    discounted_total: float

    @cached_property
    def tables(self) -> list[CountTable]:
        """The count table for each order, starting with unigrams."""
        order = len(self.discounts)
        return [
            _make_count_table(self.folder, length, order, self.shards)
            for length in range(1, order + 1)
        ]

    def describe(self, chunk: pa.RecordBatch, subsets: LookupTables = ()) -> dict:
        """Compute a chunk's `score_documents` columns from the full tables or their `subsets`."""
        tokens = _TokenizedChunk(chunk, len(self.discounts))
        tables = subsets or self.tables
        positions = tokens.predicted
        text_idx = segment_ids(tokens.counts)
        probability = np.full(len(positions), 1 / (self.vocabulary + 1))
        context_total = self.adjusted_total
        backoff_mass = self.discounted_total
        for length, (table, discounts) in enumerate(
            zip(tables, self.discounts), start=1
        ):
            counts = table.look_up(tokens.grams(length))
            discounts = np.array(discounts)
            adjusted = _get_adjusted_counts(counts)[positions]
            mass = (
                adjusted
                - discounts[np.minimum(adjusted, 3)]
                + backoff_mass * probability
            )
            np.divide(mass, context_total, out=probability, where=context_total > 0)
            if length == 1:
                unigram_counts = counts[0][positions]
            if length < len(self.discounts):
                # The n-gram that ends one token earlier is the context at the next order.
                context_total = counts[2][positions - 1]
                backoff_mass = np.dot(
                    self.discounts[length][1:], counts[3:, positions - 1]
                )
        unigram_probability = (unigram_counts + 0.5) / (
            self.tokens + 0.5 * (self.vocabulary + 1)
        )
        score = np.bincount(text_idx, np.log10(probability))
        return {
            "n_tokens": tokens.counts,
            "n_known": np.bincount(text_idx[unigram_counts > 0], minlength=len(chunk)),
            "score": score,
            "perplexity": 10 ** (-score / tokens.counts),
            "unigram_score": np.bincount(text_idx, np.log10(unigram_probability)),
        }


def train_ngram_model(
    docs: DataFrame,
    location: str,
    order: int = 3,
    mapped_ngrams: int = MAX_MAPPED_NGRAMS,
) -> NgramModel:
    """Count all n-grams in `docs` up to `order` and save the model to the folder `location`.

    `docs` is scanned once per order and must not change during training. Null text is treated as
    empty, giving one end token; duplicate rows each count. If the corpus is too small or uniform to
    estimate discounts, they default to 0.5, 1 and 1.5. The model is complete once `model.json`
    exists. Orders larger than `mapped_ngrams` are looked up via a shuffle, with the same result.
    """
    folder = resolve_folder(docs.sparkSession, location)
    texts = docs.select(text_or_empty().alias("text"))
    num_shards = estimate_shard_count(corpus_bytes(texts))
    higher_tables, num_higher_ngrams, num_ngrams, discounts = [], 0, 0, []
    for length in range(order, 0, -1):
        table = _make_count_table(folder, length, order, num_shards)
        blocks = _build_count_blocks(
            texts,
            table,
            length,
            order,
            higher_tables,
            num_higher_ngrams <= mapped_ngrams,
        )
        num_tokens, adjusted_total, *counts_of_counts = write_counts(
            table, blocks, _summarize_counts
        )
        higher_tables, num_higher_ngrams, discounts = (
            [table],
            sum(counts_of_counts),
            [_estimate_discounts(counts_of_counts), *discounts],
        )
        num_ngrams += num_higher_ngrams
    manifest = {
        "shards": num_shards,
        "ngrams": num_ngrams,
        "discounts": discounts,
        "tokens": num_tokens,
        "vocabulary": sum(counts_of_counts),
        "adjusted_total": adjusted_total,
        "discounted_total": sum(
            n * discounts[0][min(k, 3)] for k, n in enumerate(counts_of_counts, start=1)
        ),
    }
    folder.write(_MANIFEST_FILE, json.dumps(manifest, indent=2).encode())
    return NgramModel(folder, **manifest)


def load_ngram_model(spark: SparkSession, location: str) -> NgramModel:
    """Load the model that `train_ngram_model` saved at `location`."""
    folder = resolve_folder(spark, location)
    with folder.open(_MANIFEST_FILE) as manifest:
        return NgramModel(folder, **json.loads(manifest.read()))


def _score_with_table_subsets(docs: DataFrame, model: NgramModel) -> DataFrame:
    order = len(model.tables)
    ddl = f"digest binary, {_SCORES_SCHEMA}"
    schema = arrow_schema(ddl)
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")

    def score_chunk(_: int, chunk: pa.RecordBatch, subsets: LookupTables) -> pa.Table:
        return pa.table(
            {"digest": chunk["digest"], **model.describe(chunk, subsets)}, schema
        )

    texts = docs.select(digest, text_or_empty().alias("text"))
    extract_keys = partial(_extract_ngrams, range(1, order + 1), order)
    scores = map_with_table_subsets(
        texts, model.tables, extract_keys, score_chunk, ddl
    ).dropDuplicates(["digest"])
    score_cols = schema.names[1:]
    keyed_docs = docs.drop(*score_cols).select(digest, struct("*").alias("doc"))
    return join_groups(keyed_docs, materialize_with_cleanup(scores), ["digest"]).select(
        "doc.*", *score_cols
    )


def score_documents(
    docs: DataFrame, model: NgramModel, mapped_ngrams: int = MAX_MAPPED_NGRAMS
) -> DataFrame:
    """Add each text's log10 probability as `score`, and its per-token `perplexity`.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and a baseline `unigram_score`, the
    log10 probability under a unigram model with add-0.5 smoothing. All unknown words share one
    extra vocabulary entry, so a model trained on no documents scores every text 0.

    A null or empty text is a single end token. Texts are never truncated, and each row is scored
    independently, regardless of its `doc_id` or any duplicates. Empty input produces empty output.
    Existing columns with the names above are replaced.

    A model with up to `mapped_ngrams` n-grams is memory-mapped by every task, avoiding a shuffle.
    For larger models, n-grams are shuffled to the tasks owning their counts, with the same result.
    """
    if model.ngrams > mapped_ngrams:
        return _score_with_table_subsets(docs, model)
    return with_struct_fields(
        docs, apply_text_udf(lambda: model.describe, _SCORES_SCHEMA)
    )
