"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from racelake.llm.plans import BYTE_TOKENIZER, WORD_TOKENIZER
from racelake.llm.tokenizer import tokenizer_path
from tests.support import make_df

WORD_BPE = tokenizer_path(WORD_TOKENIZER)
BYTE_BPE = tokenizer_path(BYTE_TOKENIZER)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ing tion".split(),
    "bb": "sch ein ung keit ver ge zu ach lich ber tz pf ä ö ü".split(),
    "cc": "ción os ar que mente ado ñ ez ll rr í ga bo ja mi".split(),
    "dd": "при вет мир сло во ка жи ны дру го ст ра".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    key _key before range ids row words score size shard fingerprint group count place cell
    block batch digest family query term rank vector window lot
""".split()


def generate_text(seed: int, words: int = 120, language: str = "aa") -> str:
    """Generate a few lines of sentences made of synthetic words."""
    rng = random.Random(f"{language} {seed}")
    generated_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in generated_words
    ).capitalize()


# Covers nulls in every column, empty, blank and very long texts, duplicate rows and ids, and special characters.
EDGE_CASE_ROWS = [
    (900, None, "aa", "web"),
    (901, "", None, None),
    (902, " \t\n\v\f\r ", "aa", "web"),
    (None, generate_text(903), "aa", None),
    (None, None, None, None),
    (904, generate_text(904), None, "web"),
    (904, generate_text(904), None, "web"),
    (904, generate_text(905), "aa", "web"),
    (-(2**63), "one", "aa", "web"),
    (2**63 - 1, "Two WORDS", "aa", "web"),
    (
        906,
        "é İstanbul ΟΔΟΣ 漢字 😀\x00 a  b　   it's <|endoftext|> <|ENDOFTEXT|>x,.",
        "aa",
        "web",
    ),
    (907, generate_text(907, words=40_000), "aa", "web"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text, language, source) rows, plus columns with conflicting names."""
    docs = make_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    return with_clashing_columns(docs).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which operators must ignore without failing."""
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def make_clean_rows(count: int) -> list[tuple]:
    """Generate clean documents of varying length in three languages."""
    languages = ["aa", "bb", "cc"]
    return [
        (
            doc_id,
            generate_text(doc_id, 40 + doc_id % 7 * 30, languages[doc_id % 3]),
            languages[doc_id % 3],
            "web",
        )
        for doc_id in range(count)
    ]


@cache
def tokenizer(path: str) -> Tokenizer:
    """Load the reference tokenizer, which is applied to whole texts."""
    return Tokenizer.from_file(path)


def encode_text(path: str, text: str | None) -> list[int]:
    """Encode a whole text into token ids with the reference tokenizer."""
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Unpack little-endian 32-bit token ids into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()
