"""Jobs over a folder of corpus tables: ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.extract import read_table
from ..storage import job_folder
from .contamination import covered_words, find_test_passages
from .language import identify_language, learn_languages
from .lines import repeated_lines
from .mixing import mix_sources, taken_words
from .phrases import collocations
from .quality_model import learn_quality, quality_score
from .quality_rules import judge_quality
from .search import rank_documents
from .sharding import read_shards, write_shards
from .simhash import simhash_groups
from .tokens import ids_crc32, read_token_files, write_token_files
from .urls import UNWANTED_PAGES, judge_urls, site_rule

#: Sites whose pages are always or never taken.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: The id that closes each document in token files.
END_OF_DOCUMENT = 2


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    filters = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(F.col("text"), filters, spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token files of all documents and reads back each document's place, length and checksum."""
    path = job_folder(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_json(), END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark, and a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_test_passages(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that quality rules use, and which documents their weighed votes keep."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and its group of near copies."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def quality_model_job(spark: SparkSession, tables_dir: str, good_from: float = 0.7) -> DataFrame:
    """The probability that a reviewer would call each document good, learned from reviewed ones that aren't held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))), "quality")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def sharding_job(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Writes all documents to shards along a Hilbert curve and reads back where each one stands."""
    path = job_folder(spark, "shards")
    write_shards(read_table(spark, tables_dir, "documents"), path, ["source", "lang", "n_chars"], shards)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return read_shards(spark, path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    shares, mix = mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), total_share=1.5, most_repeats=2)
    return taken_words(shares, mix).select("doc_id", "size", "source_size", "target", "taken")


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, but for two edits at most."""
    return repeated_lines(read_table(spark, tables_dir, "documents"), edits=2)


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is taken, by its site, or else by signs of advertising and account pages in its URL."""
    rules = [*(site_rule(site, verdict) for site, verdict in SITE_RULES.items()), *UNWANTED_PAGES]
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    site = F.when(F.col("judged.rule").isin(*SITE_RULES), F.col("judged.rule"))
    return judged.select("page_id", "judged.host", "judged.path", site.alias("rule"), "judged.verdict", F.col("judged.rule").alias("decided_by"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations(read_table(spark, tables_dir, "documents"), least=100, most=2000)


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that are closest to each benchmark item by their words."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), most=20)
