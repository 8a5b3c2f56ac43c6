"""Corpus-wide deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a fixed number of consecutive lines, or fewer if they meet a word threshold. The minimum line hash of each
window is a fingerprint, so identical runs that contain a window share a fingerprint at the same offset. Each occurrence
of a repeated fingerprint is extended in both directions to windows, which are matched against the earliest identical
window. A common passage therefore costs one match per occurrence rather than one per pair. A single short line does not
fill a window, so such boilerplate is detected by counting all line hashes. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyward.llm.documents import document_key, to_keyed_documents
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    min_words: int = 50,
    min_copies: int = 3,
    report: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate long runs of lines and duplicate boilerplate lines from ``text``, keeping first occurrences.

    A run is long if it has at least ``min_lines`` lines or ``min_words`` words, so a repeated paragraph is removed even
    if it is a single line. A line of any length is boilerplate if it occurs at least ``min_copies`` times in the corpus.

    Occurrences are ordered by id (nulls last), text hash and line number, so duplicates within a document are also
    detected, and the first occurrence of every line is kept. Lines are split on line feeds and must match exactly.
    Blank lines are ignored when matching and are removed only if they fall inside a removed run.

    Returns all rows and columns, plus a column named by ``report`` with the zero-based numbers of the removed lines.
    Null texts stay null, and a text with all lines removed becomes empty. Rows with the same id and text are treated as
    one document and get the same result. Empty input produces empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word.")
    hashed_docs = checkpoint(_hash_lines(docs))
    duplicate_lines = (
        _find_duplicate_runs(hashed_docs, min_lines, min_words)
        .unionByName(_find_duplicate_boilerplate(hashed_docs, min_copies))
        .groupBy("key")
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )

    lines = when(isnotnull("numbers"), split("document.text", "\n"))
    retained_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "numbers")
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda line_number: get("lines", line_number)),
        "\n",
    )
    document = (
        col("document")
        .withField("text", coalesce(deduplicated_text, "document.text"))
        .withField(report, coalesce("numbers", array()))
    )
    joined_docs = join_parent(
        to_keyed_documents(docs), duplicate_lines, ["key"]
    ).withColumn("lines", lines)
    return joined_docs.select(document.alias("document")).select("document.*")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and a ``lines`` array with the ``number``, ``hash`` and ``words`` of non-blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = regexp_count(line, lit(r"\S+"))
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )

    lines = F.filter(
        transform(split("text", "\n"), to_line_struct), lambda line: line["words"] > 0
    )
    return docs.select(document_key(), lines.alias("lines"))


def _find_duplicate_runs(
    hashed_docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return the ``key`` and ``number`` of each line in a long run that duplicates an earlier run."""
    fingerprints = _select_fingerprints(hashed_docs, min_lines, min_words)
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs = checkpoint(
        _extend_to_windows(
            join_parent(
                fingerprints, repeated_fingerprints, ["fingerprint"], "left_semi"
            ),
            min_lines,
            min_words,
        )
    )
    first_occurrences = runs.groupBy("fingerprint", "run").agg(
        F.min("place").alias("earliest")
    )
    duplicate_runs = join_parent(
        runs,
        first_occurrences,
        ["fingerprint", "run"],
        "inner",
        where="earliest < place",
    )
    return duplicate_runs.select(
        "place.key", explode(sequence("place.first_line", "last_line")).alias("number")
    )


def _find_duplicate_boilerplate(hashed_docs: DataFrame, min_copies: int) -> DataFrame:
    """Return the ``key`` and ``number`` of lines that occur at least ``min_copies`` times, except first occurrences."""
    occurrences = hashed_docs.select("key", inline("lines")).select(
        "hash", struct("key", "number").alias("place")
    )
    is_frequent = col("count") >= min_copies
    # The first count is a prefilter that shuffles only hashes. The second counts duplicate document rows only once.
    candidate_hashes = (
        occurrences.groupBy("hash").count().filter(is_frequent).select("hash")
    )
    candidate_lines = checkpoint(
        join_parent(occurrences, candidate_hashes, ["hash"], "left_semi").distinct()
    )
    first_occurrences = (
        candidate_lines.groupBy("hash")
        .agg(F.min("place").alias("earliest"), count("*").alias("count"))
        .filter(is_frequent)
    )
    return join_parent(
        candidate_lines, first_occurrences, ["hash"], "inner", where="earliest < place"
    ).select("place.*")


def _select_fingerprints(
    hashed_docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return each winnowed ``fingerprint`` with its ``key`` and nearby lines' ``numbers``, ``hashes`` and ``words``."""

    def find_min_hash_indices(_: Column, start: Column) -> Column:
        """Return the index of the rightmost minimum hash in each window that begins at ``start``."""
        run = [get("lines", start + offset) for offset in range(min_lines)]
        word_counts = [line["words"] for line in run]
        sort_keys = [
            struct(line["hash"].alias("hash"), (-start - offset).alias("at"))
            for offset, line in enumerate(run)
        ]
        return array(
            *(
                when(
                    _is_long_run(word_counts[:length], min_lines, min_words),
                    -array_min(array(*sort_keys[:length]))["at"],
                )
                for length in range(1, min_lines + 1)
            )
        )

    def to_fingerprint_struct(index: Column) -> Column:
        context_lines = [
            get("lines", index + offset) for offset in range(1 - min_lines, min_lines)
        ]
        return struct(
            get("lines", index)["hash"].alias("fingerprint"),
            array(*(line["number"] for line in context_lines)).alias("numbers"),
            array(*(line["hash"] for line in context_lines)).alias("hashes"),
            array(*(line["words"] for line in context_lines)).alias("words"),
        )

    selected_indices = array_compact(
        array_distinct(flatten(transform("lines", find_min_hash_indices)))
    )
    return hashed_docs.select(
        "key", inline(transform(selected_indices, to_fingerprint_struct))
    )


def _extend_to_windows(
    fingerprints: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Extend each fingerprint in both directions to every window in which it is the minimum hash."""

    def to_window_struct(first: int, last: int) -> Column:
        hashes = F.slice("hashes", first + 1, last - first + 1)
        word_counts = [get("words", index) for index in range(first, last + 1)]
        return struct(
            (
                _is_long_run(word_counts, min_lines, min_words)
                & (array_min(hashes) == col("fingerprint"))
            ).alias("fits"),
            xxhash64(hashes).alias("run"),
            get("numbers", first).alias("first_line"),
            get("numbers", last).alias("last_line"),
        )

    candidate_windows = (
        to_window_struct(first, last)
        for first in range(min_lines)
        for last in range(min_lines - 1, first + min_lines)
    )
    return (
        fingerprints.select("key", "fingerprint", inline(array(*candidate_windows)))
        .filter("fits")
        .select(
            "fingerprint",
            "run",
            struct("key", "first_line").alias("place"),
            "last_line",
        )
    )


def _is_long_run(word_counts: list[Column], min_lines: int, min_words: int) -> Column:
    """Check whether consecutive lines with these word counts form a long run. Null if any line is out of bounds."""
    return sum(word_counts) >= (min_words if len(word_counts) < min_lines else 0)
