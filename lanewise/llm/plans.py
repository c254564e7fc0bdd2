"""Jobs that run the corpus operators with production settings. Each job takes `(spark, data_dir)`.

Input tables: documents (doc_id, text, lang, source), labels (doc_id, toxic), pages (page_id, url, html) and embeddings
(vec_id, embedding, label), each stored as `<data_dir>/<name>.parquet`. Jobs return digests instead of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.batches import encode_utf8
from lanewise.llm.budgets import Mixture
from lanewise.llm.embedding_dedup import cluster_embeddings
from lanewise.llm.html_text import extract_main_text
from lanewise.llm.mixing import mix_sources, word_count
from lanewise.llm.packing import tokenize_and_split, assign_sequences
from lanewise.llm.quality import evaluate_quality
from lanewise.llm.simhash import cluster_by_simhash
from lanewise.llm.staging import staged
from lanewise.llm.suffix_dedup import remove_repeats
from lanewise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lanewise.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from lanewise.llm.warc import read_archives, write_archives
from lanewise.operators.skew import ensure_parallelism
from lanewise.session import new_scratch_dir

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Documents have no domain column, so sources are mapped to domains here. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
OTHER_DOMAIN = "web"
MIXTURE = Mixture(
    weights={
        "domain": {"web": 0.45, "news": 0.3, "reference": 0.25},
        "lang": {"en": 3, "de": 1, "fr": 1, "es": 1},
    },
    max_epochs=2,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-heavy text jobs, partitioned across all cores even if the input is one file."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def summarize_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, bytes and spans removed as repeats of 200+ bytes, and remaining text's SHA-256."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.length(encode_utf8("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding held-out labels."""
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, and prediction at a threshold of 0.3."""
    docs = read_repartitioned_documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES`, falling back to the character models."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES).drop(
        "url"
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, distances from its language's reference distributions, and `kept` flag."""
    return evaluate_quality(read_repartitioned_documents(spark, data_dir))


def source_domain() -> Column:
    """Map a document's source to its domain."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit(OTHER_DOMAIN))


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample by the `MIXTURE` weights with the corpus word count as budget, returning a row per document and epoch."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id",
        source_domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return mix_sources(staged(doc_sizes), MIXTURE, F.col("n_tokens"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory and read back each page's record metadata."""
    archive_dir = new_scratch_dir(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each piece of `docs` a position in a 4,096-token sequence, replacing its token ids with their CRC-32.

    `tokenizer_dir` must contain `TOKENIZER_FILE` and defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_layout` on all documents."""
    return build_packing_layout(read_repartitioned_documents(spark, data_dir))


def find_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_repartitioned_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.98, its cluster, and a representative flag."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
