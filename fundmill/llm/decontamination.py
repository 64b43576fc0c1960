"""Finding and removing benchmark passages in training documents, with built-in functions only.

Words are runs of digits, A-Z, a-z and anything beyond ASCII, with A-Z in lower case. A window is
``window_words`` consecutive words of a benchmark item, or the whole of a shorter item. The windows'
hashes are broadcast, every stretch of a document is looked up among them, and the words of each hit
are compared, so that a collision of hashes can never mark a document.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.llm.corpus import get_keyed_rows, get_keyed_texts, let, null_to_empty
from fundmill.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_THRESHOLD_BYTES = 128 << 20

# All of ASCII but letters and digits. Listed one by one, they compile to a bit set instead of a chain of ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_BYTES_PER_ENTRY = 96


def _words(text: Column) -> Column:
    # On pure ASCII both give the same, and lower is many times faster.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, f"[{_SEPARATORS}]+"), "")


def _with_words(texts: DataFrame, key: str) -> DataFrame:
    # A generator's output is computed once, whatever filters the optimizer derives from it later.
    split = texts.select(
        key, F.explode(F.array(_words(null_to_empty()))).alias("words")
    )
    return split.withColumn(
        "hashes",
        F.explode(F.array(F.transform("words", lambda word: F.xxhash64(word)))),
    )


def _slice_window(words: str) -> Column:
    return F.slice(words, F.col("start") + 1, F.col("length"))


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct ``window`` of each ``item_id``, with its ``hash`` and ``window_length`` in words."""
    return (
        _with_words(benchmark, "item_id")
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .filter("length > 0")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .select(
            "item_id",
            F.concat_ws(" ", _slice_window("words")).alias("window"),
            F.xxhash64(_slice_window("hashes")).alias("hash"),
            F.col("length").alias("window_length"),
        )
        .distinct()
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """A row for every occurrence of an item's window, marked ``is_hit``, and at least one for every document."""
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    size = F.sum(
        F.octet_length(F.concat_ws("", "window", "item_id")) + _BYTES_PER_ENTRY
    )
    lengths, n_bytes = windows.agg(F.collect_set("window_length"), size).first()
    stretches = (
        _with_words(get_keyed_texts(docs), "key")
        .withColumn("n_words", F.size("words"))
        .withColumn("length", F.explode(F.lit(sorted(lengths) or [window_words])))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.col("n_words") - F.col("length"), F.lit(0))
                )
            ),
        )
        .withColumn("hash", F.xxhash64(_slice_window("hashes")))
    )
    seen = F.concat_ws(" ", _slice_window("words"))
    if (n_bytes or 0) <= broadcast_bytes:
        candidates = stretches.join(F.broadcast(windows), "hash", "left")
    else:
        candidates = _salted_lookup(
            stretches.withColumn("seen", seen).drop("words", "hashes"), windows
        )
        seen = F.col("seen")
    stop = F.col("start") + F.col("length")
    is_equal = (stop <= F.col("n_words")) & (seen == F.col("window"))
    is_hit = F.when(F.isnotnull("window"), is_equal).otherwise(False)
    marked = candidates.select(
        "key", "n_words", "start", stop.alias("stop"), "item_id", is_hit.alias("is_hit")
    )
    return marked.filter("start = 0 OR is_hit")


def _salted_lookup(
    stretches: DataFrame, windows: DataFrame, n_lanes: int = 32
) -> DataFrame:
    """The lookup for a benchmark too large to broadcast. A common phrase is dealt over ``n_lanes`` tasks."""
    dealt = stretches.withColumn("lane", F.pmod(F.hash("key", "start"), F.lit(n_lanes)))
    copied = windows.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1)))
    )
    return dealt.join(copied.hint("merge"), ["hash", "lane"], "left")


def _aggregate_matched_words(hits: DataFrame) -> DataFrame:
    """Per ``key``: ``n_words``, the ascending numbers of the ``hit_words``, and the ``item_ids``."""
    spans = F.collect_set(F.when(F.col("is_hit"), F.struct("start", "stop")))
    numbers = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["stop"] - 1))
    )
    return hits.groupBy("key", "n_words").agg(
        F.sort_array(F.array_distinct(numbers)).alias("hit_words"),
        F.sort_array(F.collect_set(F.when(F.col("is_hit"), F.col("item_id")))).alias(
            "item_ids"
        ),
    )


def _merge_into_spans(hit_words: Column) -> Column:
    following = F.transform(hit_words, lambda number: number + 1)
    starts = F.array_except(hit_words, following)
    stops = F.array_except(following, hit_words)
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``, in one scan of the texts.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies in an occurrence of a window.
    ``spans`` are the runs of hit words, numbered from 0, and ``item_ids`` the items that occur. Windows
    that take more than ``broadcast_bytes`` are joined by a shuffle instead, with the same result.

    A null text has no words, and an item without words has no window. An item without an id marks words
    but is not listed. Rows equal in id and text are reported once; any others each have their own row,
    also without an id. An empty benchmark marks nothing, and an empty table gives no rows.
    """
    return _aggregate_matched_words(
        _find_window_matches(docs, benchmark, window_words, broadcast_bytes)
    ).select(
        "key.doc_id",
        F.col("n_words").cast("long"),
        F.size("hit_words").cast("long").alias("n_hit"),
        "item_ids",
        _merge_into_spans(F.col("hit_words")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """The rows, with all their columns, in which `find_contamination` hits no word. Repeated rows stay repeated."""
    hits = _find_window_matches(docs, benchmark, window_words, broadcast_bytes).filter(
        "is_hit"
    )
    return (
        get_keyed_rows(docs)
        .join(materialize(hits.select("key").distinct()), "key", "left_anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """All rows and columns, with each run of hit words cut out of ``text``, from its first letter to its last.

    The rest of a text keeps its case and punctuation, and a null text stays null.
    """

    def outside_spans(pieces: Column) -> Column:
        def gap(number: Column) -> Column:
            first = F.coalesce(2 * F.get("spans", number - 1)["stop"], F.lit(0))
            stop = F.coalesce(2 * F.get("spans", number)["start"] + 1, F.size(pieces))
            return F.slice(pieces, first + 1, stop - first)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size("spans")), gap))

    covered = _aggregate_matched_words(
        _find_window_matches(docs, benchmark, window_words, broadcast_bytes).filter(
            "is_hit"
        )
    )
    spans = materialize(
        covered.select("key", _merge_into_spans(F.col("hit_words")).alias("spans"))
    )
    text = F.col("row.text")
    # With a space in front, separators and words alternate and word n is piece 2n + 1.
    pieces = F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(f"[{_SEPARATORS}]++|[^{_SEPARATORS}]++"), 0
    )
    rest = F.substr(F.concat_ws("", let(pieces, outside_spans)), F.lit(2))
    cut = F.when(F.col("spans").isNull(), text).otherwise(rest)
    marked = get_keyed_rows(docs).join(spans, "key", "left")
    return marked.select(F.col("row").withField("text", cut).alias("row")).select(
        "row.*"
    )
