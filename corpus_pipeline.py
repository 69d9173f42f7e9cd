"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes all documents that the one before it kept and returns a table with the
same columns; the last writes token files and returns each document's place in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.llm.contamination import find_test_passages
from opskpi.llm.jobs import END_OF_DOCUMENT, held_out, tokenizer_json
from opskpi.llm.language import UNDETERMINED, identify_language, learn_languages
from opskpi.llm.mixing import mix_sources, mixed_documents
from opskpi.llm.simhash import simhash_groups
from opskpi.llm.tokens import ids_crc32, read_token_files, write_token_files
from opskpi.sources.extract import read_table
from opskpi.storage import job_folder, materialize

# A text is rejected if its likeliest language knows less than this share of its letter n-grams.
# Texts in a learned language score more, short ones with keys or addresses in them included;
# most texts in another language of the same script score less.
LEAST_KNOWN = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that look like none of the corpus's languages."""
    filters = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.withColumn("found_language", identify_language(F.col("text"), filters, spark))
    known = (F.col("found_language.lang_pred") != UNDETERMINED) & (F.col("found_language.score") >= LEAST_KNOWN)
    return found.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = simhash_groups(docs, shingle_words=3, radius=3)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id"), spark, "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = find_test_passages(docs, read_table(spark, tables_dir, "benchmark"), into="found_passages")
    return found.where(F.size("found_passages.spans") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or thins out each source's documents to its share of the mix."""
    _, mix = mix_sources(docs)
    mixed = mixed_documents(docs, materialize(mix, spark, "mix"))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token files and reads back where each document stands."""
    path = job_folder(spark, "corpus_tokens")
    write_token_files(docs, path, tokenizer_json(), END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each but the last is written to the shared folder before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
