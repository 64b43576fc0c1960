"""Jobs that run a single operator over a corpus table and return per-document results.

Each job is a function ``(spark, data_dir) -> DataFrame``. Texts and ids are reported as digests so that
two runs can be compared cheaply; the underlying operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.bpe import encode_documents
from fundmill.llm.corpus import read_corpus_table, resolve_tokenizer_path
from fundmill.llm.decontamination import find_contamination
from fundmill.llm.language import LanguageModel, fit_language_model, identify_languages
from fundmill.llm.line_dedup import build_keep_bitmaps, build_line_report
from fundmill.llm.pii import find_pii, fit_pii_model
from fundmill.llm.simhash import find_near_duplicate_groups
from fundmill.llm.token_counts import count_tokens
from fundmill.llm.token_shards import write_token_shards
from fundmill.scratch import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048
N_FOLDS = 5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS


def fit_on_training_folds(docs: DataFrame) -> LanguageModel:
    """Fit the language model on four of five folds, split by id, holding out fold 0 for evaluation."""
    return fit_language_model(docs.filter(_fold_id() != 0))


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark, "token-shards")
    shards = write_token_shards(
        _read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_on_training_folds(docs))
    return predictions.select(
        "doc_id", _fold_id().eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines that deduplication drops from each document and a digest of the remaining text."""
    docs = _read_documents(spark, data_dir)
    report = build_line_report(docs, build_keep_bitmaps(docs))
    return report.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based (``certain``) spans, plus a list of all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(_read_documents(spark, data_dir), fit_pii_model()).select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a digest of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILENAME)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
