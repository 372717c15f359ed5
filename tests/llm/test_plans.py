"""Test the output schema and derived values of each predefined corpus job on a sample corpus."""

import hashlib
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from racelake.llm import plans, plans_sql
from racelake.llm.main_text import main_text
from racelake.llm.simhash import fingerprint
from tests.llm.corpus import BYTE_BPE, WORD_BPE, encode_text, tokenizer
from tests.llm.test_quality import reference_quality_counts
from tests.support import rows, get_sample_archive_path


@pytest.fixture(scope="module")
def sample():
    return get_sample_archive_path("sf0.001")


@pytest.fixture(scope="module")
def sample_docs(spark, sample):
    return plans.read_table(spark, sample, "documents").orderBy("doc_id").collect()


def select_leading_columns(df, schema):
    """Assert that the leading columns match ``schema`` and return them as sorted rows."""
    expected_dtypes = [tuple(column.split()) for column in schema.split(",")]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return rows(df, *dict(expected_dtypes))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (plans.similar_document_groups, plans_sql.SIMILAR_DOCUMENT_GROUPS),
        (plans.training_triplets, plans_sql.TRAINING_TRIPLETS),
        (plans.benchmark_matches, plans_sql.BENCHMARK_MATCHES),
    ],
    ids=["groups", "triplets", "matches"],
)
def test_job_matches_reference_sql(spark, sample, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = spark.createDataFrame(connection.sql(sql).to_arrow_table())
    actual = job(spark, sample)
    assert actual.dtypes == expected.dtypes and rows(actual) == rows(expected) != []


def test_shard_manifest(spark, sample, sample_docs):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    actual = select_leading_columns(plans.shard_manifest(spark, sample), schema)
    slots = defaultdict(list)
    for (doc_id, size, checksum, law, shard, slot, grown_shard), doc in zip(
        actual, sample_docs, strict=True
    ):
        content = doc.text.encode()
        assert (doc_id, size, checksum, law, grown_shard) == (
            doc.doc_id,
            len(content) + 1,
            zlib.crc32(content),
            "bytes",
            None,
        )
        slots[shard].append(slot)
    assert sorted(slots) == list(range(16)) and all(
        sorted(used) == list(range(len(used))) for used in slots.values()
    )


def test_nearest_neighbours_of_every_hundredth_vector(spark, sample):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in plans.read_table(spark, sample, "embeddings").collect()
    }
    actual = select_leading_columns(
        plans.nearest_neighbours(spark, sample),
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    query_ids = [vec_id for vec_id in sorted(vectors) if vec_id % 100 == 0]
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    distances = [
        np.linalg.norm(vectors[query_id] - vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances)


def test_packed_piece_lengths_and_checksums(spark, sample, sample_docs):
    token_ids = {
        doc.doc_id: np.array([*encode_text(WORD_BPE, doc.text), 1], "<u4")
        for doc in sample_docs
    }
    schema = ", ".join(
        f"{name} bigint"
        for name in "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    )
    pieces = select_leading_columns(plans.packed_pieces(spark, sample), schema)
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        assert offset + length <= 2048
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))


def test_license_report(spark, sample, sample_docs):
    actual = select_leading_columns(
        plans.license_report(spark, sample),
        "doc_id bigint, license string, probability double",
    )
    assert [doc_id for doc_id, _, _ in actual] == [doc.doc_id for doc in sample_docs]
    mentions_license = [
        any(
            term in doc.text.lower() for term in ("licens", "reserved", "public domain")
        )
        for doc in sample_docs
    ]
    assert [name != "unknown" for _, name, _ in actual] == mentions_license and any(
        mentions_license
    )


def test_page_texts(spark, sample):
    pages = rows(plans.read_table(spark, sample, "pages"), "page_id", "url", "html")
    actual = select_leading_columns(
        plans.page_texts(spark, sample),
        "page_id bigint, url string, text string, n_chars bigint",
    )
    assert actual == [
        (page_id, url, main_text(html), len(main_text(html)))
        for page_id, url, html in pages
    ]


def test_quality_verdicts_keep_good_documents_and_reject_bad_ones(spark):
    sample = get_sample_archive_path("sf0.01")
    verdicts = plans.quality_verdicts(spark, sample)
    docs = plans.read_table(spark, sample, "documents")
    count_columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".replace(
            " ", " bigint, "
        )
    )
    actual = select_leading_columns(
        verdicts, f"{count_columns} bigint, base_failed boolean, kept boolean"
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text in rows(docs, "doc_id", "text")
    ]
    labelled_df = verdicts.where("NOT base_failed").join(
        plans.read_table(spark, sample, "labels"), "doc_id"
    )
    (_, bad_pass_rate), (_, good_pass_rate) = rows(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    assert bad_pass_rate < 0.1 and good_pass_rate > 0.99


def test_fingerprints_are_hex_encoded(spark, sample, sample_docs):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    actual = select_leading_columns(plans.near_duplicate_groups(spark, sample), schema)
    expected = [
        (doc.doc_id, f"{fingerprint(doc.text.encode(), 3) % 2**64:016x}")
        for doc in sample_docs
    ]
    assert [row[:2] for row in actual] == expected


def test_round_trip_digests(spark, sample, sample_docs):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc.doc_id, encode_text(WORD_BPE, doc.text)) for doc in sample_docs]
    assert rows(plans.bpe_round_trip(spark, sample)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer(WORD_BPE).decode(ids, False)),
        )
        for doc_id, ids in encoded
    ]


def test_token_file_checksums(spark, sample, sample_docs):
    assert rows(plans.token_file_manifest(spark, sample), "doc_id", "ids_crc32") == [
        (doc.doc_id, zlib.crc32(np.array([*encode_text(BYTE_BPE, doc.text), 2], "<u4")))
        for doc in sample_docs
    ]


def test_language_prediction_accuracy_on_held_out_documents(spark, sample, sample_docs):
    predictions = plans.language_predictions(spark, sample).orderBy("doc_id").collect()
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(doc.doc_id).encode()) % 5 == 0 for doc in sample_docs
    ]
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(predictions, sample_docs)
        if row.held_out
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)
