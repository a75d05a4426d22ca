"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns its result.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text)
as Parquet. Models learn from fixed folds of the documents, so that the rows held
out tell how good they are.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (decontamination, language, mixing, near_duplicates, quality, secret_scan, site_style, token_counts, token_files,
                         toxicity, vector_codes)
from tessera.llm.common import fold, saved
from tessera.session import work_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, held_out: int) -> Column:
    """Whether a row belongs to the fold held out; a row without an id does not."""
    return F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))


def judged(scores: DataFrame, folds: int, held_out: int, accept: float = 0.7) -> DataFrame:
    """``scores`` (doc_id, score) with whether a row was held out, and whether it is accepted."""
    return scores.select("doc_id", in_fold(folds, held_out).alias("held_out"), "score",
                         (F.col("score") >= accept).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources have target sizes."""
    return mixing.mix(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model of the folds other than 1 of 3."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.toxicity_model(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return judged(toxicity.with_toxicity(docs, model), 3, 1)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, by a model of the folds other than 2 of 4."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality.quality_model(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    return judged(quality.with_quality(docs, model), 4, 2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page and its number of characters."""
    return site_style.main_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the edits between them."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, by a model of the folds other than 0 of 5."""
    docs = read(spark, root, "documents")
    model = language.language_model(docs.where(fold(F.col("doc_id"), 5) != 0))
    return (language.with_languages(docs, model)
            .select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score", "languages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, named by its least doc_id, and the links found."""
    return near_duplicates.near_duplicates(read(spark, root, "documents")).select("doc_id", "class_id", "links")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    vocabulary = token_counts.unigram_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.token_counts(read(spark, root, "documents"), vocabulary)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = work_path(spark, "llm", "token-files", unique=True)
    token_files.write_token_files(read(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's code and its error, with the error of all that share its label and a digest of the codebooks."""
    codes, books = vector_codes.compress(read(spark, root, "embeddings"))
    # Saved, so that Spark knows their size when it chooses the join.
    by_label = saved(codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("own_label")))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of each document: how many match each known pattern, and where these and all others stand."""
    def listed(spans: Column) -> Column:
        name = lambda s: F.element_at(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"] + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    found = secret_scan.secrets(read(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select("doc_id", *map(number, range(len(secret_scan.KINDS))), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
