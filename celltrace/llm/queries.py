"""The document jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the Parquet tables documents (doc_id, text, lang, source,
n_chars), labels (doc_id, quality, toxic) and embeddings (vec_id, embedding). Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm import (class_lm, fingerprints, mixing, piece_bpe, quality_rules, quality_trees, simhash, suffix_dedup, token_files,
                           toxicity, whitening)
from celltrace.llm.common import in_fold
from celltrace.session import work_dir
from celltrace.sources.files import read_table

END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels")


def mix_sources(spark, tables_dir):
    """What a mix of all sources at weights 3, 1, 2 takes of each document, and where in the mix it comes first."""
    _, taken = mixing.mix_sources(documents(spark, tables_dir))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "first_position")


def fingerprint_documents(spark, tables_dir):
    """Fingerprints of all documents and of half-edited versions, and how alike they are."""
    return fingerprints.fingerprint_documents(documents(spark, tables_dir))


def score_toxicity(spark, tables_dir):
    """Toxicity of all documents, learned outside one fold of four."""
    held_out = in_fold("doc_id", 4, 2)
    docs = documents(spark, tables_dir).withColumn("held_out", held_out)
    return toxicity.score_toxicity(docs, labels(spark, tables_dir), held_out, ("doc_id", "held_out")).select(
        "doc_id", "held_out", "score", "predicted", "toxic_words")


def remove_repeats(spark, tables_dir):
    """What is left of each document without 200-byte strings that occur again anywhere."""
    return suffix_dedup.remove_repeats(documents(spark, tables_dir))


def encode_pieces(spark, tables_dir):
    """Lengths and checksums of all documents' SentencePiece ids and of the text decoded from them."""
    return piece_bpe.encode_documents(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def apply_quality_rules(spark, tables_dir):
    """Quality statistics and the rules' verdict for all documents."""
    return quality_rules.apply_rules(documents(spark, tables_dir))


def write_token_files(spark, tables_dir):
    """Write all documents as compressed token files and report what reading these back gives."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path)


def group_near_duplicates(spark, tables_dir):
    """SimHash fingerprint and group of near duplicates of each document."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_language(spark, tables_dir):
    """Log probability of all documents under a class-based language model learned outside one fold of seven."""
    return class_lm.score_documents(documents(spark, tables_dir), in_fold("doc_id", 7, 2))


def score_quality(spark, tables_dir):
    """Quality of all documents, learned outside one fold of five."""
    held_out = in_fold("doc_id", 5, 0)
    docs = documents(spark, tables_dir).withColumn("held_out", held_out)
    return quality_trees.score_quality(docs, labels(spark, tables_dir), held_out, ("doc_id", "held_out"))


def whiten_embeddings(spark, tables_dir):
    """All embeddings on the components that explain most of their variance, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
