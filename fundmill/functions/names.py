"""Column expressions for fund names and search queries."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NORMALIZED_ALPHABET = b" 0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_CHAR_CODES = bytes.maketrans(
    NORMALIZED_ALPHABET, bytes(range(len(NORMALIZED_ALPHABET)))
)


def encode_chars(normalized_text: str) -> np.ndarray:
    """Map each character of normalized text to its index in `NORMALIZED_ALPHABET`. Runs on executors."""
    return np.frombuffer(normalized_text.encode().translate(_CHAR_CODES), np.uint8)


def _normalize_nfkd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFKD")


def strip_accents(text: Column | str) -> Column:
    """Apply Unicode NFKD and drop non-ASCII characters: 'AÇÕES Nº 1' becomes 'ACOES No 1'."""
    # Spark has no built-in Unicode normalization. Marking the UDF nondeterministic stops the
    # optimizer from re-evaluating it for each filter on the result.
    nfkd_udf = F.pandas_udf(_normalize_nfkd, StringType()).asNondeterministic()
    return F.regexp_replace(nfkd_udf(text), r"[^\x00-\x7F]+", "")


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for matching: uppercase ASCII words separated by single spaces."""
    return F.trim(F.regexp_replace(F.upper(strip_accents(text)), "[^A-Z0-9]+", " "))


def trigrams(normalized_text: Column | str) -> Column:
    """Return the distinct character trigrams of the words in normalized text, each word space-padded on both sides.

    The normalized alphabet has 37 characters, so there are fewer than 37³ possible trigrams.
    """
    padded = F.concat(F.lit(" "), normalized_text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(.[^ ].))"), 1))


def first_word(name: Column | str) -> Column:
    """Return the first word of a name, or null if it has none. Non-breaking spaces also separate words."""
    return F.regexp_substr(name, F.lit(r"(?U)\S+"))
