"""Input table schemas and readers. Each table is a Parquet file or folder named ``<name>.parquet`` in a data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BYTES_PER_BATCH = 32 << 30

_PIECES_SCHEMA = (
    "piece_id bigint, file_name string, published_at timestamp_ntz, content binary"
)
_REGISTER_SCHEMA = "cnpj string, denom_social string, classe string, rentab_fundo string, taxa_perfm double, taxa_adm double"

SCHEMAS = {
    "quotas": "row_id bigint, cnpj string, ref_date date, quota double",
    "fund_register": _REGISTER_SCHEMA,
    "cdi_rates": "ref_date date, cdi double",
    "index_prices": "ref_date date, adj_close double",
    "loaded_files": "file_name string, last_modified date",
    "listings": "listing_id bigint, folder string, fetched_at timestamp_ntz, body string",
    "price_files": _PIECES_SCHEMA,
    "register_files": _PIECES_SCHEMA,
    "rate_files": "file_name string, content string",
    "name_searches": "search_id bigint, searched_at timestamp_ntz, query_text string, chosen_cnpj string",
    "report_requests": (
        "request_id bigint, requested_at timestamp_ntz, fund_ids array<string>, "
        "start_date date, end_date date, benchmark_id string, best_start_date boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    limit_batch_bytes: bool = True,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first.

    A backlog is processed in micro-batches of ``files_per_batch`` files, or about `BYTES_PER_BATCH` by default.
    If ``limit_batch_bytes`` is false, the default is a single batch, for feeds that must sort all rows themselves.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif limit_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # Using a glob path lets the file source accept a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow embeds them in the query plan, so no task is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
