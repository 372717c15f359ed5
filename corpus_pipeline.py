"""Corpus preprocessing pipeline: language filtering, quality filtering, near-deduplication and sequence packing.

Each stage takes a session, the previous stage's output and the data folder. Stage outputs are checkpointed as Parquet
in the shared folder, so losing an executor recomputes at most part of one stage.
The filtering stages preserve the input schema and row values. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from racelake.llm import language, quality, simhash
from racelake.llm.plans import build_packing_manifest, read_table
from racelake.llm.tables import store, work_area
from racelake.sources.storage import delete_folder, create_session_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that match no known language.

    Texts that are null, empty or contain no letters are also dropped. Long texts are not truncated. Duplicate rows
    are kept or dropped together, and a tie between two languages does not drop a text.
    """
    return language.drop_rejected(docs, language.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, too short or repetitive, or outliers for their language and source.

    Long texts are not truncated. Duplicate rows are kept or dropped together, and a text exactly at an outlier
    threshold is kept.
    """
    return quality.filter_by_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null, empty and blank texts form one group. Long texts are hashed without truncation. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the packing manifest.

    A null or empty text yields only an end token, and a long text spans multiple sequences. Duplicate rows are each
    packed, and ties in the curve ordering are broken by a hash of the document id.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    After each stage is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_session_folder(spark, name)
        with work_area(spark):
            docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            delete_folder(spark, previous_folder)
        previous_folder = folder
    return docs
