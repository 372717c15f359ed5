"""Exact BM25 search with integer arithmetic over blocks of bit-sliced Bloom signatures.

A block's signatures overestimate term frequencies, so weighted sums of their slices give an upper bound on every
document's score. Documents whose bound is below the current top-``k`` threshold are pruned, and the rest are scored
exactly from their term counts. Blocks are searched in place, so neither document text nor the posting lists of
frequent terms are ever shuffled.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from racelake.llm.signatures import LEVELS, Signatures
from racelake.llm.tables import store, store_large_rows
from racelake.llm.tasks import (
    to_binary_array,
    get_binary_buffers,
    to_bytes_list,
    iter_rows,
    to_single_row_list,
    compress_integers,
    iter_run_bounds,
    slice_by_text_bytes,
    decompress_integers,
)
from racelake.operators.joins import skew_join

BLOCK_BYTES = 8 << 20
QUERY_TERMS_PER_BATCH = 100_000

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)
_LOOKUP_BATCH_SIZE = 1 << 20
_BLOCK_SCHEMA = (
    "doc_ids array<long>, vocabulary array<struct<term binary, documents long>>, widths binary, slices binary,"
    " distinct_terms binary, terms binary, counts binary, n_documents long, n_terms long"
)


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters: saturation k1 in tenths, length normalisation b in percent. Scores scale by 1e9."""

    k1_tenths: int = 8
    b_percent: int = 75

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length norms in percent (100 at the mean length). The intermediate product may exceed 64 bits."""
        scaled_lengths = (
            self.b_percent * n_documents * doc_lengths.astype(object) // max(n_terms, 1)
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, scaled to a maximum of one million."""
        return (
            1_000_000_000
            * counts
            // np.maximum(1000 * counts + self.k1_tenths * norms, 1)
        )


def build_index(
    docs: DataFrame, folder: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Index every ``doc_id`` and its full ``text`` in one pass without a shuffle, and return the stored blocks.

    Only ASCII letters are lower-cased. Null texts and texts without terms never match and are excluded from statistics.
    A very long text produces a larger block. Duplicate rows and rows with a null id are separate documents. Blocks hold
    no corpus-level statistics, so indexing more documents into the same ``folder`` appends to the existing index.
    """
    input_df = docs.select(col("doc_id").cast("long"), "text")
    return store_large_rows(
        input_df.mapInArrow(partial(_index_blocks, block_bytes), _BLOCK_SCHEMA), folder
    )


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that ``build_index`` wrote to ``folder``."""
    return spark.read.schema(_BLOCK_SCHEMA).parquet(folder)


def search(
    index: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` of the top ``k`` matches for each item's ``text``.

    Terms are weighted by their frequency in the query. Only positive scores are returned, so an item with null text or
    no known terms gets no rows. Ties go to the smaller id, nulls last. Items are deduplicated, and different texts with
    the same id (including null) are ranked separately. The result is empty if ``items`` or the index is empty.
    """
    n_documents, n_terms = (
        total or 0
        for total in index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    )
    queries = store(
        items.select("item_id", "text")
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    term_weights_df = store(_compute_query_term_weights(index, queries, n_documents))
    batch_count = max(math.ceil(term_weights_df.count() / QUERY_TERMS_PER_BATCH), 1)
    query_terms = sort_array(collect_list(struct("query", "term", "weight"))).alias(
        "asked"
    )
    batches = store_large_rows(
        term_weights_df.groupBy(
            pmod(xxhash64("query"), batch_count).alias("batch")
        ).agg(query_terms)
    )
    blocks = index.withColumn(
        "batch", explode(sequence(lit(0).cast("long"), lit(batch_count - 1)))
    )
    hits_df = skew_join(blocks, batches, "batch").mapInArrow(
        partial(_search_blocks, k, scoring, n_documents, n_terms),
        "query long, doc_id long, score long",
    )
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked_df = hits_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked_df.join(queries.drop("text"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


class IndexBlock:
    """A decoded index block that computes upper bounds and exact scores using corpus-level statistics."""

    def __init__(
        self, row: pa.StructScalar, scoring: Bm25Params, n_documents: int, n_terms: int
    ):
        self.doc_ids = row["doc_ids"].values
        self.vocabulary = row["vocabulary"].values.field("term")
        self._scoring = scoring
        self._signatures = Signatures.decode(
            row["widths"].as_buffer(), row["slices"].as_buffer()
        )
        doc_indices = np.repeat(
            np.arange(len(self.doc_ids)),
            decompress_integers(row["distinct_terms"].as_py()),
        )
        self._keys = doc_indices << 32 | decompress_integers(row["terms"].as_py())
        self._counts = decompress_integers(row["counts"].as_py()).astype(np.int64)
        doc_lengths = np.bincount(doc_indices, self._counts, len(self.doc_ids)).astype(
            np.int64
        )
        self._norms = scoring.norms(doc_lengths, n_documents, n_terms)
        max_tf = np.zeros_like(doc_lengths)
        np.maximum.at(max_tf, doc_indices, self._counts)
        max_tf_by_level = [
            *(np.minimum(next_level - 1, max_tf) for next_level in LEVELS[1:]),
            max_tf,
        ]
        self._gain_at_level = np.diff(
            scoring.saturated(np.array(max_tf_by_level), self._norms), axis=0, prepend=0
        )

    def upper_bounds(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on every document's score, using only the signatures."""
        return (
            self._signatures.weighted_sums(hashes, weights) * self._gain_at_level
        ).sum(axis=0)

    def scores(
        self, doc_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score the given documents exactly. ``terms`` holds vocabulary indices, out of range for unknown terms."""
        scores = []
        for chunk in np.array_split(
            doc_indices, len(doc_indices) * len(terms) // _LOOKUP_BATCH_SIZE + 1
        ):
            lookup_keys = chunk[:, None] << 32 | terms
            positions = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            counts = np.where(
                self._keys[positions] == lookup_keys, self._counts[positions], 0
            )
            scores.append(
                self._scoring.saturated(counts, self._norms[chunk, None]) @ weights
            )
        return np.concatenate(scores)


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Return the 64-bit hash that identifies each term in the signatures."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(terms)), np.uint64, len(terms)
    )


@dataclass
class _TopK:
    """The top ``k`` (score, document id) pairs seen so far."""

    k: int
    best: list[tuple[int, int | None]] = field(default_factory=list)

    def least_score(self) -> int:
        return self.best[-1][0] if len(self.best) == self.k else 1

    def offer(
        self, doc_ids: pa.Array, doc_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored documents into the top ``k``. Requires ascending ``doc_indices`` into a block sorted by id."""
        candidates = np.flatnonzero(scores >= self.least_score())
        candidates = candidates[
            np.argsort(-scores[candidates], kind="stable")[: self.k]
        ]
        self.best += [
            (int(scores[i]), doc_ids[doc_indices[i]].as_py()) for i in candidates
        ]
        self.best = sorted(
            self.best, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0)
        )[: self.k]


def _index_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        block.sort_by("doc_id") for block in slice_by_text_bytes(batches, block_bytes)
    ):
        data, offsets = get_binary_buffers(docs["text"])
        tokens = pc.ascii_split_whitespace(
            to_binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.string())
        )
        is_term = pc.not_equal(tokens.values, "")
        encoded_terms = (
            tokens.values.filter(is_term).view(pa.binary()).dictionary_encode()
        )
        parent_indices = (
            pc.list_parent_indices(tokens).filter(is_term).to_numpy().astype(np.int64)
        )
        keys, counts = np.unique(
            parent_indices << 32 | encoded_terms.indices.to_numpy(), return_counts=True
        )
        doc_indices = keys >> 32
        term_ids = keys & 0xFFFFFFFF
        distinct_terms = np.bincount(doc_indices, minlength=len(docs))
        vocabulary = pa.StructArray.from_arrays(
            [encoded_terms.dictionary, np.bincount(term_ids)], ["term", "documents"]
        )
        widths, slices = Signatures.encode(
            len(docs),
            doc_indices,
            term_hashes(encoded_terms.dictionary)[term_ids],
            counts,
        )
        yield pa.record_batch(
            {
                "doc_ids": to_single_row_list(docs["doc_id"]),
                "vocabulary": to_single_row_list(vocabulary),
                "widths": [widths],
                "slices": [slices],
                "distinct_terms": [compress_integers(distinct_terms)],
                "terms": [compress_integers(term_ids)],
                "counts": [compress_integers(counts)],
                "n_documents": [np.count_nonzero(distinct_terms)],
                "n_terms": [len(encoded_terms)],
            }
        )


def _compute_query_term_weights(
    index: DataFrame, queries: DataFrame, n_documents: int
) -> DataFrame:
    """Return each ``query`` and ``term`` with a positive ``weight``, computed as query term frequency times IDF."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0).cast(
        "array<binary>"
    )
    query_terms_df = store(
        queries.select("query", explode(terms).alias("term"))
        .groupBy("query", "term")
        .count()
    )
    matched_vocab_df = skew_join(
        index.select(inline("vocabulary")),
        query_terms_df.select("term").distinct(),
        "term",
        "left_semi",
    )
    idf = floor(1000 * log((2 * n_documents + 2) / (2 * F.sum("documents") + 1)))
    with_idf_df = skew_join(
        query_terms_df,
        matched_vocab_df.groupBy("term").agg(idf.alias("rarity")),
        "term",
    )
    return with_idf_df.select(
        "query", "term", (col("count") * col("rarity")).alias("weight")
    ).where("weight > 0")


def _search_blocks(
    k: int,
    scoring: Bm25Params,
    n_documents: int,
    n_terms: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition, reusing pruning thresholds across consecutive blocks with the same query batch."""
    for _, rows in groupby(iter_rows(batches), lambda row: row["batch"].as_py()):
        top_k_by_query: dict[int, _TopK] = {}
        for row in rows:
            _search_block(
                IndexBlock(row, scoring, n_documents, n_terms),
                row["asked"].values,
                top_k_by_query,
                k,
            )
        hits = [
            (query_id, doc_id, score)
            for query_id, top_k in top_k_by_query.items()
            for score, doc_id in top_k.best
        ]
        if columns := [pa.array(column, pa.int64()) for column in zip(*hits)]:
            yield pa.record_batch(columns, ["query", "doc_id", "score"])


def _search_block(
    block: IndexBlock,
    query_terms: pa.StructArray,
    top_k_by_query: dict[int, _TopK],
    k: int,
) -> None:
    query_ids = query_terms.field("query").to_numpy()
    all_weights = query_terms.field("weight").to_numpy()
    hashes = term_hashes(query_terms.field("term"))
    all_term_ids = (
        pc.index_in(query_terms.field("term"), block.vocabulary)
        .fill_null(len(block.vocabulary))
        .to_numpy()
    )
    for start, stop in iter_run_bounds(query_ids):
        top_k = top_k_by_query.setdefault(int(query_ids[start]), _TopK(k))
        term_ids = all_term_ids[start:stop]
        weights = all_weights[start:stop]
        bounds = block.upper_bounds(hashes[start:stop], weights)
        candidates = np.flatnonzero(bounds >= top_k.least_score())
        batch_size = 2 * k
        while len(candidates):
            partitioned = candidates[
                np.argpartition(
                    -bounds[candidates], min(batch_size, len(candidates) - 1)
                )
            ]
            doc_indices = np.sort(partitioned[:batch_size])
            candidates = partitioned[batch_size:]
            top_k.offer(
                block.doc_ids, doc_indices, block.scores(doc_indices, term_ids, weights)
            )
            candidates = candidates[bounds[candidates] >= top_k.least_score()]
            batch_size = 4 * batch_size
