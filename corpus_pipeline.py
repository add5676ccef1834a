"""From raw documents to training tokens, stage by stage.

Each stage reads what the one before it wrote, so a stage that fails can be run again by
itself. Quality rules, near-duplicate removal and decontamination come before masking,
which changes texts, and before tokens are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.llm.byte_bpe import encode_texts, rank_file
from lakeprep.llm.decontaminate import cut_benchmark_words
from lakeprep.llm.ngram_join import drop_near_duplicates
from lakeprep.llm.personal_data import mask_personal_data
from lakeprep.llm.texts import staged, with_own_columns
from lakeprep.llm.tokenizer_quality import judge_texts

RANKS = "byte_bpe_multi_50k.tiktoken"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    return with_own_columns(docs, lambda d: judge_texts(d, rank_file(RANKS)).filter("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that they share with benchmark items."""
    return cut_benchmark_words(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return mask_personal_data(docs)


def make_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and whether decoding them gives the text back."""
    coded = encode_texts(docs, rank_file(RANKS), decode=True)
    exact = "decoded = cast(coalesce(text, '') AS binary) AS round_trip"
    return coded.selectExpr("doc_id", "lang", "source", "token_ids",
                            "cast(octet_length(token_ids) / 4 AS long) AS n_tokens", exact)


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", mask_private_values),
    ("byte-level BPE", make_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
