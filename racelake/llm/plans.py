"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents``, ``embeddings``, ``pages`` and ``benchmark``; each job reads only the ones it needs.
Jobs with large outputs return a manifest with checksums that can be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from racelake.llm import (
    bpe,
    hard_negatives,
    jaccard,
    language,
    lexical_search,
    licenses,
    main_text,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
)
from racelake.llm.token_files import read_token_files, write_token_files
from racelake.llm.tokenizer import tokenizer_path
from racelake.sources.storage import create_session_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size. Slot maps are stored in ``out_dir``."""
    docs_df = read_table(spark, data_dir, "documents")
    return sharding.shard_documents(
        docs_df, out_dir or create_session_folder(spark, "shard-maps"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    return (
        bpe.decode(encoded_df, tokenizer_file)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th embedding by Euclidean distance."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where(col("vec_id") % 100 == 0),
        k=10,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in 2048-token sequences, with similar documents adjacent."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with a checksum in place of their token ids."""
    chunks_df = packing.pack_documents(
        docs_df, tokenizer_path(WORD_TOKENIZER), length=2048, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family declared by each document, or ``unknown``."""
    docs_df = read_table(spark, data_dir, "documents")
    return licenses.document_licenses(
        docs_df, licenses.scan_licenses(docs_df, licenses.train(spark))
    )


def token_file_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as Simple-8b token files, then read them back to build a manifest."""
    token_dir = out_dir or create_session_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER),
        token_dir,
        end_id=2,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules for its language and source, with the underlying counts."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are excluded from training and flagged as ``held_out``."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    predictions_df = language.identify_languages(
        docs_df, language.fit(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with 5-gram Jaccard similarity >= 80%."""
    return jaccard.self_join(
        read_table(spark, data_dir, "documents"), shingle_words=5, percent=80
    ).groups()


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the top five positives, with three hard negatives each, for every 50th embedding."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


def build_training_triplets(vectors_df: DataFrame) -> DataFrame:
    """Mine triplets for every 50th vector, using negatives that score 50% to 95% of their positive's score."""
    anchors_df = vectors_df.where(col("vec_id") % 50 == 0)
    return hard_negatives.mine_triplets(
        vectors_df,
        anchors_df,
        positives=5,
        negatives=3,
        percent_range=(50, 95),
        scale=256,
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=10)
