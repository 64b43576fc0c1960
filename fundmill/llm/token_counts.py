"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.batches import BATCH_BYTES, make_batched_udf
from fundmill.llm.chunks import make_library_encoder_getter
from fundmill.llm.corpus import null_to_empty


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` as counted by the tokenizer library.

    An Arrow UDF splits the texts at safe token boundaries, encodes the chunks in evenly sized
    batches of up to about ``batch_bytes``, and returns only the counts. A long text therefore spans
    multiple batches, and no shuffle is needed.

    Null and empty texts have 0 bytes and 0 tokens. Rows are counted independently, including
    duplicates and rows with a null id. Empty input returns no rows.
    """
    get_encoder = make_library_encoder_getter(docs.sparkSession, tokenizer_path)
    count_udf = make_batched_udf(
        lambda texts: pa.array(get_encoder().count(texts, batch_bytes)), "long"
    )
    text = null_to_empty()
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )
