"""Finding benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of every run of consecutive k-grams only the one with the lowest hash is kept as a fingerprint. A run
spans exactly one window of words, so a window that a document shares with an item gives both the same
fingerprint. Equal fingerprints are joined, and each hit is extended to its window and compared word
by word. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.corpus import (
    alphanumeric_words,
    ascii_lower,
    bind,
    select_deduplicated_texts,
    indices,
    join_by_id,
    exclude_ids,
)
from tillstream.llm.working import stored_result
from tillstream.plans.scratch import materialize

# A gram's position takes the place of its hash's low bits, so the lowest value is the leftmost lowest hash.
_POSITION_MASK = (1 << 30) - 1


@stored_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Per document: `n_words`, the sorted positions `hit_words` (from 0) and the sorted `item_ids` that hit.

    A word is hit if it lies in an occurrence of `window` consecutive words of an item (`item_id`,
    `text`); a shorter item must occur whole. Any ASCII character but a letter or digit ends a word, and
    A to Z match in either case. Up to `broadcast_rows` benchmark fingerprints are broadcast, and more
    are joined by shuffle.

    Null and empty texts have no words, and long ones are searched whole. Documents or items without an
    id are left out. Of documents that share an id, the greatest text counts; items that share one all
    count, under that id. An empty benchmark hits nothing. Other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError("a gram must have at least one word and fit into the window")
    texts = select_deduplicated_texts(docs)
    windows = materialize(_item_windows(benchmark, window), "windows")
    suspects = _find_candidate_windows(texts, windows, gram, broadcast_rows)

    def with_words(words: Column) -> Column:
        return transform(
            "suspects",
            lambda at: at.withField("words", F.slice(words, at.start + 1, at.length)),
        )

    extended = join_by_id(texts, suspects).select(
        "doc_id", inline(bind(_words(), with_words))
    )
    covered = sequence("start", col("start") + col("length") - 1)
    hits = (
        extended.join(windows, "words")
        .groupBy("doc_id")
        .agg(
            _collect_array_union(covered).alias("hit_words"),
            _collect_array_union(col("item_ids")).alias("item_ids"),
        )
    )
    sizes = texts.select(
        "doc_id", F.size(alphanumeric_words(col("text"))).cast("long").alias("n_words")
    )
    found = sizes.join(hits, "doc_id", "left")
    return found.withColumns(
        {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The documents, with all their columns, in which `find_contamination` hits no word."""
    return exclude_ids(
        docs,
        find_contamination(docs, benchmark, window, gram).filter(
            F.size("hit_words") > 0
        ),
    )


def _words() -> Column:
    return alphanumeric_words(ascii_lower(col("text")))


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window's `words`, with the `item_ids` that hold it."""

    def windows(words: Column) -> Column:
        count = when(F.size(words) > 0, greatest(F.size(words) - window + 1, lit(1)))
        return transform(
            indices(count), lambda start: F.slice(words, start + 1, window)
        )

    each = benchmark.filter(isnotnull("item_id")).select(
        "item_id", explode(bind(_words(), windows)).alias("words")
    )
    return each.groupBy("words").agg(collect_set("item_id").alias("item_ids"))


def winnow(words: Column, gram: int, span: int) -> Column:
    """The lowest gram of every `span` consecutive words, each once, as a hash with its position in the low bits."""
    run = span - gram + 1

    def hashed(start: Column) -> Column:
        return (
            xxhash64(F.slice(words, start + 1, gram))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(start)
        )

    def lowest(grams: Column) -> Column:
        return transform(
            indices(F.size(grams) - run + 1),
            lambda start: array_min(F.slice(grams, start + 1, run)),
        )

    grams = transform(indices(F.size(words) - gram + 1), hashed)
    return grams if run == 1 else array_distinct(bind(grams, lowest))


def _find_candidate_windows(
    texts: DataFrame, windows: DataFrame, gram: int, broadcast_rows: int
) -> DataFrame:
    """Per document that shares a fingerprint, `suspects`: the `start` and `length` at which a window may lie.

    Items shorter than a window keep the guarantee by being winnowed with a shorter span, and those
    shorter than a gram with grams of their own size.
    """
    length = F.size("words")
    gram_size = least(length, lit(gram))
    spans = dict(windows.groupBy(gram_size).agg(F.min(length)).collect()) or {
        gram: gram
    }
    value = col("mark").bitwiseAND(~_POSITION_MASK).alias("fingerprint")
    position = col("mark").bitwiseAND(_POSITION_MASK).cast("int")

    first_marks = (
        when(gram_size == size, winnow(col("words"), size, span)[0])
        for size, span in spans.items()
    )
    marked = windows.select(
        length.alias("length"), coalesce(*first_marks).alias("mark")
    )
    wanted = materialize(
        marked.select(value, position.alias("offset"), "length").distinct(),
        "fingerprints",
    )
    if wanted.count() <= broadcast_rows:
        wanted = broadcast(wanted)

    marks = bind(
        _words(),
        lambda words: concat(
            *(winnow(words, size, span) for size, span in spans.items())
        ),
    )
    held = texts.select("doc_id", explode(marks).alias("mark")).select(
        "doc_id", value, position.alias("position")
    )
    hits = held.join(wanted, "fingerprint").withColumn(
        "start", col("position") - col("offset")
    )
    return (
        hits.filter("start >= 0")
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "length")).alias("suspects"))
    )
