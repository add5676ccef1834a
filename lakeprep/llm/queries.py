"""The corpus operators applied to whole ``documents`` tables, one function per report."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from lakeprep.llm.byte_bpe import encode_texts, rank_file
from lakeprep.llm.decontaminate import mark_benchmark_words
from lakeprep.llm.kd_shards import kd_shards
from lakeprep.llm.language_id import learn_languages, predict_languages
from lakeprep.llm.maxent_lm import score_texts
from lakeprep.llm.ngram_join import near_duplicates
from lakeprep.llm.personal_data import find_personal_data
from lakeprep.llm.projection_forest import nearest_neighbours
from lakeprep.llm.repeated_substrings import cut_repeated_strings
from lakeprep.llm.resampling import resample
from lakeprep.llm.sentence_spans import cut_repeated_sentences
from lakeprep.llm.tokenizer_quality import judge_texts

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(docs, _table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in 24 training shards of nearly equal bytes, alike in metadata."""
    return kd_shards(_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and its number of links."""
    return near_duplicates(_table(spark, folder, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that an earlier document holds too."""
    return cut_repeated_sentences(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents hold in strings of 50 bytes, and a digest of the rest."""
    cut = cut_repeated_strings(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    filters = learn_languages(docs.filter(~held_out))
    return predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), filters).drop("text")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, token statistics and the verdict of the quality rules for every document."""
    return judge_texts(_table(spark, folder, "documents").select("doc_id", "text"), rank_file(RANKS)).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts by kind, all spans and a digest of the basic ones."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")

    def of(*kinds):
        return F.filter("pii", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in basic],
                        F.sha2(listed(of(*basic)), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the multilingual vocabulary and decoded again."""
    ranks = rank_file(RANKS)
    coded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks, decode=True)
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return score_texts(docs).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")


def like_the_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and a quarter of them drawn by it."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings for every fiftieth id."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
