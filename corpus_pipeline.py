"""Turn raw documents into token ids: filter by language, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve
the input columns. Texts are never truncated, extra columns may have any name, and empty input produces
empty output. Each result is materialized before the next stage reads it, so losing an executor only
reruns tasks from the current stage.

    spark-submit --py-files fundmill.zip corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.bpe import encode_documents
from fundmill.llm.corpus import read_corpus_table, resolve_tokenizer_path
from fundmill.llm.decontamination import drop_contaminated
from fundmill.llm.jobs import TOKENIZER_FILENAME, fit_on_training_folds
from fundmill.llm.language import filter_identified_languages
from fundmill.llm.line_dedup import drop_repeated_lines
from fundmill.llm.simhash import drop_near_duplicates
from fundmill.scratch import materialize, scratch_scope
from fundmill.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no majority language, using a model trained on the ``lang`` labels.

    Null and empty texts are dropped. Rows with a null id or language are excluded from training but are
    still classified. If there are no usable training rows, every document is dropped.
    """
    return filter_identified_languages(docs, fit_on_training_folds(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that appear in five or more documents, and recompute ``n_chars`` if present.

    No rows are dropped. Null texts stay null, rows sharing an id count once, and rows with a null id are unchanged.
    """
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep the smallest id per cluster.

    Texts that are null or have no words form one cluster. Identical rows are deduplicated; null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows and rows with a null id are each checked independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``n_tokens`` and binary ``ids``, with SHA-256 digests of the ids and decoded text.

    Returns one row per input row, including duplicates and null ids. Null and empty texts produce no tokens.
    """
    encoded = encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), with_decoded=True
    )
    digests = {
        "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
