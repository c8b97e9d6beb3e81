"""Benchmark decontamination by winnowing, using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps the minimum hash in each sliding
window. Identical windows select the same fingerprint at the same offset, so joining documents and benchmark items on
fingerprint finds an anchor in every window they share. Each anchor is then extended word by word in both directions,
so matches are always verified on the words themselves, never on hashes alone.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tripmarts.llm.frames import salted_left_join, row_key, unique_column_name
from tripmarts.session import materialize

# Word separators: all non-alphanumeric ASCII characters. Java regexes match an explicit list faster than ranges.
_SEPARATORS = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Pack the fingerprint into the high bits and its position into the low bits, so that a single minimum returns both.
# No Spark array reaches 2**28 words.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Benchmark fingerprints are broadcast modulo this number, which bounds the broadcast size for any benchmark.
_PREFILTER_SLOTS = 1 << 22


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def _lower_case_words() -> Column:
    return _split_words(translate("text", _UPPERCASE, _UPPERCASE.lower()))


def _ngram_size(window: int) -> int:
    return (window + 1) // 2


def _select_anchors(df: DataFrame, window: int) -> DataFrame:
    """Winnow each row's ``words``, returning one row per selected ``fingerprint`` with its zero-based ``position``."""
    ngram_size = _ngram_size(window)

    def map_windows(
        array_col: str, length: int, function: Callable[[list[Column], Column], Column]
    ) -> Column:
        # Access elements individually, because a slice inside a lambda copies the whole array each time.
        starts = when(
            F.size(array_col) >= length, sequence(lit(0), F.size(array_col) - length)
        )
        return transform(
            starts,
            lambda start: function(
                [get(array_col, start + offset) for offset in range(length)], start
            ),
        )

    packed_hashes = map_windows(
        "words",
        ngram_size,
        lambda words, start: xxhash64(*words)
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(start),
    )
    window_minima = map_windows(
        "marks",
        window - ngram_size + 1,
        lambda hashes, _: least(*hashes) if hashes[1:] else hashes[0],
    )
    hashed = df.withColumn("marks", packed_hashes)
    # With a plain explode, the optimizer would add a filter that recomputes the whole array.
    anchors = hashed.withColumn("marks", array_distinct(window_minima)).withColumn(
        "mark", explode_outer("marks")
    )
    return anchors.select(
        *df.columns,
        shiftright("mark", _POSITION_BITS).alias("fingerprint"),
        col("mark").bitwiseAND(_POSITION_MASK).cast("int").alias("position"),
    )


def _anchor_context(window: int) -> Column:
    """Return the words a window containing the anchor can cover: ``ahead`` (inclusive) and ``behind`` (reversed)."""
    lookback = least("position", lit(window - _ngram_size(window)))
    return struct(
        F.slice("words", col("position") + 1, window).alias("ahead"),
        reverse(F.slice("words", col("position") - lookback + 1, lookback)).alias(
            "behind"
        ),
    )


def _match_length(side: str) -> Column:
    """Count the consecutive words that match between the document and the item on one side of an anchor."""
    is_match = zip_with(
        f"in_document.{side}",
        f"in_item.{side}",
        lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
    )
    return (array_position(array_append(is_match, False), False) - 1).cast("int")


def _find_matching_spans(
    documents: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return document word spans whose union is exactly the set of windows shared with a benchmark item."""
    item_anchors = _select_anchors(items, window).select(
        "fingerprint", "item_id", _anchor_context(window).alias("in_item")
    )
    item_anchors = materialize(item_anchors.distinct())
    slot = pmod("fingerprint", lit(_PREFILTER_SLOTS))
    prefilter = broadcast(item_anchors.select(slot.alias("slot")).distinct())

    doc_anchors = _select_anchors(
        documents.select(
            row_key().alias("row_key"), _lower_case_words().alias("words")
        ),
        window,
    )
    filtered_anchors = doc_anchors.join(prefilter, slot == col("slot"), "left_semi")
    candidates = filtered_anchors.select(
        "row_key",
        "fingerprint",
        "position",
        _anchor_context(window).alias("in_document"),
    )
    spans = salted_left_join(
        materialize(candidates), item_anchors, "fingerprint", spread_by="row_key"
    ).select(
        "row_key",
        "item_id",
        (col("position") - _match_length("behind")).alias("start"),
        (col("position") + _match_length("ahead")).alias("end"),
    )
    return spans.filter(col("end") - col("start") >= window)


def _find_all_matching_spans(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", _lower_case_words().alias("words"))
    item_window = least(F.size("words"), lit(window))
    window_sizes = [
        row[0] for row in items.select(item_window).distinct().collect() if row[0]
    ]
    span_dfs = (
        _find_matching_spans(documents, items.filter(item_window == size), size)
        for size in window_sizes or [window]
    )
    return reduce(DataFrame.union, span_dfs)


def _positions_to_spans(positions_col: str) -> Column:
    """Merge consecutive positions in a sorted array into half-open spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions_col,
            lambda position, index: ~get(positions_col, index + step).eqNullSafe(
                position + step
            ),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find every span where a document matches ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is matched as a whole; each distinct shorter length requires another scan of the documents.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``spans`` (matching word ranges, ``start``
    inclusive and ``end`` exclusive), ``n_hit`` (the number of matched words), the sorted distinct ``item_ids``
    and ``contaminated``.

    Null or empty text in either input has no words, and long texts are not truncated. Rows with a null or duplicate
    ``doc_id`` are evaluated on their own text. Items that share an id are listed once; an item with a null id still
    matches but is not listed. Other columns are ignored. With an empty benchmark every document is clean, and empty
    ``documents`` produce an empty result.
    """
    positions = array_distinct(flatten(collect_set(sequence("start", col("end") - 1))))
    spans_by_doc = _find_all_matching_spans(documents, benchmark, window).groupBy(
        "row_key"
    )
    matches = spans_by_doc.agg(
        sort_array(positions).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_words = F.size(_split_words(col("text"))).cast("long")
    df = documents.select(
        "doc_id", row_key().alias("row_key"), n_words.alias("n_words")
    )
    df = materialize(df.withColumn("number", monotonically_increasing_id()))
    df = salted_left_join(df, matches, "row_key", spread_by="number")
    return df.withColumns(
        {name: coalesce(name, array()) for name in ("hit", "item_ids")}
    ).select(
        "doc_id",
        "n_words",
        _positions_to_spans("hit").alias("spans"),
        F.size("hit").cast("long").alias("n_hit"),
        "item_ids",
        (F.size("hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all columns."""
    join_key = unique_column_name(documents, "row_key")
    contaminated_keys = materialize(
        _find_all_matching_spans(documents, benchmark, window)
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    return (
        documents.withColumn(join_key, row_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )
