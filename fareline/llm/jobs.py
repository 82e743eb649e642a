"""One job per function of (spark, tables folder) over the text corpus; each returns one row per document or page."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import html_text, katz, licenses, mixing, pieces, quality, secret_scan, simhash, substrings
from fareline.llm.text import read, words


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences and licences found in every document."""
    return licenses.find_licenses(read(spark, tables_dir, "documents", "doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates (3-word shingles, at most 2 bits apart)."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    return simhash.near_duplicates(docs, shingle_words=3, radius=2).select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in runs of 20 words seen earlier, and a digest of the words that stay."""
    cut = substrings.remove_repeats(read(spark, tables_dir, "documents", "doc_id", "text"), window=20)
    kept = F.array_join(words(F.col("row.text")), " ")
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.encode(kept, "UTF-8"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read(spark, tables_dir, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def vocabulary() -> pieces.Vocabulary:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids of the vocabulary, and a digest of the text that they decode to."""
    known = vocabulary()
    encoded = pieces.encode(read(spark, tables_dir, "documents", "doc_id", "text"), known)
    restored = F.encode(pieces.decode(F.col("pieces"), known), "UTF-8")
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2(restored, 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a word bigram model that nine tenths of the documents teach."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    scores = katz.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    assessed = quality.assess(read(spark, tables_dir, "documents", "doc_id", "lang", "text"))
    return assessed.select("row.doc_id", *(c for c in assessed.columns if c != "row"))


def word_count(text: str) -> Column:
    """The number of words in a text column; a null text has none."""
    return F.size(words(F.col(text)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of sources weighted 3, 1, 2 in turn takes from every document."""
    sizes = read(spark, tables_dir, "documents", "doc_id", "source", "text").select("doc_id", "source", word_count("text").alias("n_words"))
    return mixing.mix(sizes, F.col("n_words")).select(
        "row.doc_id", "size", "source_size", "target", (F.size("places") * F.col("size")).alias("taken"), "places"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds likely secrets: how many of each known form, a digest of their places, and all places."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents", "doc_id", "text"))

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("spans", lambda span: span["kind"] != "random")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("row.doc_id", *counts, F.sha2(F.encode(listed(known), "UTF-8"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
