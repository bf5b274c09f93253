"""Quality rules, built on the lines that many documents of one host share.

Menus, footers and notices repeat across a host's documents. Such lines are removed, and a document
that loses most of its words that way is rejected, as is one that is too short or too repetitive.
Only built-in functions are used. Judging shuffles hashes of lines and never a text, and counts are
keyed by host and line together, so a dominant host is spread over all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.llm.documents import nest_doc_struct, unnest_doc_struct
from sensorlake.operators.joins import lookup
from sensorlake.sources.scratch import materialise

SYMBOLS = "#*$%&|<>"
_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_LINE_KEY = ["host_hash", "line_hash"]


@dataclass(frozen=True)
class QualityThresholds:
    """When a line is boilerplate, and when a document is rejected.

    A line goes if more than ``line_documents`` distinct documents of its host hold it, and these
    are more than ``line_percent`` of the host's or, on a host of any size, more than
    ``line_ceiling``. A document is rejected with fewer than ``min_words``, with more than
    ``repeat_percent`` of its words in repeated three-word windows, or with more than
    ``removed_percent`` of them in lines that go. With ``copy_percent`` of its words in shared
    lines, it may be a near copy: see :func:`judge_documents`.
    """

    line_documents: int = 10
    line_percent: float = 2
    min_words: int = 50
    repeat_percent: int = 50
    removed_percent: int = 50
    line_ceiling: int = 20
    copy_percent: int = 80


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Per row: its ``doc_id``, the measures below, and whether it is ``kept``.

    - ``n_words``, ``word_chars``: runs of anything but ASCII white space, and their characters.
    - ``n_symbols``: characters out of :data:`SYMBOLS`.
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    - ``n_repeat_words``: words in three-word windows that the text holds more than once.
    - ``base_failed``: too few words, or too many of them repeated.
    - ``removed_lines``, ``n_removed_words``: the boilerplate lines, from 0, and their words.

    Lines are compared by their letters alone, in lower case; a line without letters always stays.
    Equal texts of a host count as one document, so copies don't turn each other into boilerplate.
    A null or empty text has no words and is rejected. Null hosts form one host. Ids may be null or
    repeat, texts of any length are used whole, other columns are ignored, and no rows give none.

    The ceiling alone would reject a large group of near copies whole. So a line within the host's
    ``line_percent`` is a group's text if most of its holders consist mostly of shared lines. The
    first of these keeps all such lines. The near copies among them keep the line too, unless the
    holders that have a text of their own pass the ceiling by themselves.
    """
    return _compute_quality_results(docs, host, limits).drop("content")


def filter_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all columns and without boilerplate."""
    kept = (
        _compute_quality_results(docs, host, limits)
        .filter("kept")
        .select("doc_id", "content", "removed_lines")
    )
    rows = nest_doc_struct(docs, "doc_id", _content_key(host))
    rows = lookup(
        rows, kept.distinct(), ["doc_id", "content"], "inner", match_nulls=True
    )
    removed = col("removed_lines")
    rows = rows.withColumn("lines", prevent_filter_pushdown(split("doc.text", "\n")))
    staying = array_except(sequence(lit(0), size("lines") - 1), removed)
    text = array_join(transform(staying, lambda number: col("lines")[number]), "\n")
    return unnest_doc_struct(rows, text)


def _content_key(host: str) -> Column:
    """A digest of all that a verdict depends on: the host and the text."""
    content = concat_ws(":", xxhash64(host).cast("string"), "text")
    return unhex(md5(content)).alias("content")


def _words(text: Column) -> Column:
    # Plain replacements and a split on one character are much faster than a regular expression.
    for space in _OTHER_WHITE_SPACE:
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def _count_chars(characters: str, text: Column) -> Column:
    """How many of a text's characters are among these ASCII characters."""
    rest = text
    for character in characters:
        rest = replace(rest, lit(character))
    return octet_length(text) - octet_length(rest)


def _sorted_trigrams(words: Column) -> Column:
    """The three-word windows with their positions, sorted so that equal ones are neighbours."""
    count = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, shift + 1, count).alias(f"word{shift}") for shift in range(3)
    ]
    positions = F.slice(sequence(lit(0), count), 1, count).alias("position")
    return sort_array(arrays_zip(*shifted, positions))


def _count_repeated_words(windows: Column) -> Column:
    """The number of words that lie in a window which equals its neighbour in sorted order."""

    def equals_previous(at: Column) -> Column:
        first, second, third = (
            windows[at][f"word{n}"] == windows[at - 1][f"word{n}"] for n in range(3)
        )
        return third & second & first

    def words_of_both(at: Column) -> Column:
        return array(
            *(windows[it]["position"] + n for it in (at - 1, at) for n in range(3))
        )

    twins = F.filter(sequence(lit(1), size(windows) - 1), equals_previous)
    covered = array_distinct(flatten(transform(twins, words_of_both)))
    return when(size(windows) > 1, size(covered)).otherwise(0)


def _line_stats(line: Column) -> Column:
    letters = regexp_replace(lower(line), r"[^\p{L}\p{M}]+", "")
    return struct(
        *alias_columns(line_hash=xxhash64(letters), line_words=size(_words(line)))
    )


def _compute_metrics(docs: DataFrame, host: str) -> DataFrame:
    """Everything that needs the text, in one pass over it."""
    text = col("text")
    lines = col("lines")
    words = col("words")
    rows = docs.select(
        "doc_id",
        _content_key(host),
        *alias_columns(host_hash=xxhash64(host), text=coalesce(text, lit(""))),
    )
    rows = rows.withColumn("lines", prevent_filter_pushdown(split(text, "\n")))
    rows = rows.withColumn("words", prevent_filter_pushdown(_words(text)))
    rows = rows.withColumn("windows", prevent_filter_pushdown(_sorted_trigrams(words)))
    worded_lines = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = {
        "n_words": size(words),
        "word_chars": length(text) - _count_chars(" " + _OTHER_WHITE_SPACE, text),
        "n_symbols": _count_chars(SYMBOLS, text),
        "n_dup_lines": size(worded_lines) - size(array_distinct(worded_lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return rows.select(
        *("doc_id", "content", "host_hash"),
        *(measure.cast("long").alias(name) for name, measure in measures.items()),
        transform(lines, _line_stats).alias("lines"),
    )


def _exceeds_removal_limit(removed_words: Column, limits: QualityThresholds) -> Column:
    return 100 * removed_words > limits.removed_percent * col("n_words")


def _find_shared_lines(measured: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Per ``content`` that has any: the ``lines`` that more than ``line_documents`` hold."""
    described = ["content", "host_hash", "n_words", "base_failed"]
    contents = measured.groupBy(*described, "lines").agg(
        F.min("doc_id").alias("doc_id")
    )
    line_hashes = array_remove(array_distinct("lines.line_hash"), xxhash64(lit("")))
    held = contents.select("host_hash", explode(line_hashes).alias("line_hash"))
    holders = held.groupBy(*_LINE_KEY).agg(F.count("*").alias("holders"))
    hosts = contents.groupBy("host_hash").agg(F.count("*").alias("documents"))
    frequent = lookup(
        holders.filter(col("holders") > limits.line_documents), hosts, ["host_hash"]
    )
    is_host_wide = 100 * col("holders") > limits.line_percent * col("documents")
    is_over_limit = is_host_wide | (col("holders") > limits.line_ceiling)
    frequent = frequent.select(
        *_LINE_KEY, *alias_columns(host_wide=is_host_wide, over_limit=is_over_limit)
    )

    lines = contents.select(
        *described, "doc_id", posexplode("lines").alias("number", "line")
    )
    lines = lines.select(*described, "doc_id", "number", "line.*")
    line = struct("number", "line_hash", "line_words", "host_wide", "over_limit")
    sums = alias_columns(
        shared_words=F.sum("line_words"),
        host_wide_words=F.sum(when(col("host_wide"), col("line_words")).otherwise(0)),
    )
    return (
        lookup(lines, frequent, _LINE_KEY, "inner")
        .groupBy(*described, "doc_id")
        .agg(collect_list(line).alias("lines"), *sums)
    )


def _find_group_lines(shared: DataFrame, limits: QualityThresholds) -> DataFrame:
    """The lines that are a group's text, with its ``first`` content and their other holders."""
    viable = shared.filter(
        ~col("base_failed") & ~_exceeds_removal_limit(col("host_wide_words"), limits)
    )
    line_hashes = array_distinct(
        F.filter("lines", lambda line: ~line["host_wide"])["line_hash"]
    )
    is_member = _exceeds_removal_limit(col("shared_words"), limits)
    summary = alias_columns(
        members=count_if(is_member),
        outsiders=count_if(~is_member),
        first=F.min(when(is_member, struct("doc_id", "content")))["content"],
    )
    held = viable.withColumn("line_hash", explode(line_hashes))
    return held.groupBy(*_LINE_KEY).agg(*summary).filter("members > outsiders")


def _find_boilerplate(measured: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Per ``content`` with shared lines: its ``removed_lines`` and ``n_removed_words``."""
    shared = materialise(_find_shared_lines(measured, limits), "shared_lines")
    lines = shared.select(
        "content", "host_hash", "n_words", "shared_words", inline("lines")
    )
    lines = lookup(
        lines.filter("over_limit"), _find_group_lines(shared, limits), _LINE_KEY
    )
    of_group = col("first").isNotNull()
    is_near_copy = 100 * col("shared_words") >= limits.copy_percent * col("n_words")
    is_copied = of_group & is_near_copy & (col("outsiders") <= limits.line_ceiling)
    is_first = bool_or(col("first").eqNullSafe(col("content")))

    def all_but(stays: Column) -> Column:
        numbers = sort_array(collect_list(when(~stays, col("number"))))
        words = F.sum(when(~stays, col("line_words")))
        return struct(*alias_columns(removed_lines=numbers, n_removed_words=words))

    removed = when(is_first, all_but(of_group)).otherwise(all_but(is_copied))
    return (
        lines.groupBy("content")
        .agg(removed.alias("removed"))
        .select("content", "removed.*")
    )


def _compute_quality_results(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    words = col("n_words")
    removed_words = coalesce("n_removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * words
    measured = materialise(_compute_metrics(docs, host), "measures")
    measured = measured.withColumn(
        "base_failed", (words < limits.min_words) | is_repetitive
    )
    measures = measured.drop("host_hash", "lines")
    return lookup(measures, _find_boilerplate(measured, limits), ["content"]).select(
        *measures.columns,
        (~col("base_failed") & ~_exceeds_removal_limit(removed_words, limits)).alias(
            "kept"
        ),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
        removed_words.alias("n_removed_words"),
    )
