"""Jobs that run each operator with production settings on the full corpus tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    near_dedup,
    pii,
    token_ledger,
    toxicity,
    unigram,
    url_filter,
)
from starcast.llm.pii_labelers import HIGH_CONFIDENCE_KINDS
from starcast.sources import storage
from starcast.sources.tables import table_path

# Default vocabulary files, relative to the directory in the TOKENIZER_DIR environment variable.
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or pages."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb"
    ) as file:
        return file.read()


def load_sentencepiece_model(path: str | None = None) -> unigram.UnigramModel:
    """Load a SentencePiece model from a file, which only needs to exist on the driver."""
    return unigram.UnigramModel.load(
        _read_vocabulary_file(path, SENTENCEPIECE_MODEL_FILE)
    )


def load_tokenizers(
    rank_file: str | None = None, model_file: str | None = None
) -> list[token_ledger.Tokenizer]:
    """Load the tokenizers for token counts: a byte-level BPE and the corpus SentencePiece model."""
    bpe_tokenizer = token_ledger.BytePairTokenizer(
        _read_vocabulary_file(rank_file, RANK_FILE)
    )
    return [bpe_tokenizer, load_sentencepiece_model(model_file)]


def is_held_out() -> Column:
    """Return true for the 25% of documents excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(high_confidence_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    high_confidence_spans = F.filter("pii", lambda span: span["certain"])
    return pii.find_pii(docs, pii.fit_pii_model(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_KINDS),
        F.sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine threshold of 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they round-trip to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return unigram.encode(docs, load_sentencepiece_model(model_file), verify=True).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with its nearest labelled examples as evidence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by its own URL rule, falling back to its aliases' rules."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and mixture with a model fit on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "mixture"
    )


def token_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently commit document token counts to the ledger at ``output`` and return its totals."""
    ledger = token_ledger.TokenLedger(
        spark, storage.resolve_output_folder(spark, "token_totals", output)
    )
    counts = token_ledger.count_tokens(
        read_table(spark, data_dir, "documents"), load_tokenizers()
    )
    ledger.commit(
        token_ledger.build_insert_deltas(counts), table_path(data_dir, "documents")
    )
    return ledger.totals()
