"""Text operators applied to stored tables.

Each function reads whole tables from ``tables_dir`` and returns a DataFrame.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import (
    bpe, host_reputation, language_id, lexical_search, line_dedup, phrase_index, quality_classifier, quality_outliers, simhash, warc)
from roomflow.sources.tables import read_table

# Below the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _held_out(doc_id):
    """A third of all documents, chosen by checksum, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; learned outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~_held_out("doc_id")))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels are learned outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out("doc_id"))
    model = quality_classifier.fit_quality(docs, labels)
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before and after removing lines shared with an
    earlier document, and a digest of the remaining text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the
    text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_texts(bpe.encode_texts(docs, rank_file()), rank_file())
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    index = phrase_index.build_index(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = phrase_index.contamination(index, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", "near_items")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                 read_table(spark, tables_dir, "benchmark"))


URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page's path ends in the id of the document it shows.  Pages whose document
    is labelled are the outcomes that hosts are judged by.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    document = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?([0-9]+)[^0-9?#]*(?:[?#]|$)", 1)
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("_document"), (F.col("quality") == 0).alias("bad"))
    outcomes = pages.withColumn("_document", document.try_cast("long"))
    return host_reputation.judge_urls(outcomes.join(labels, "_document", "left"), URL_RULES)


def judged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether rules and peers keep it."""
    return quality_outliers.judge_texts(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    records = warc.archive_and_read(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))

    def page(record_id):
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.where("kind = 'record'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
