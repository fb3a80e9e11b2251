"""Detect and remove training documents that overlap with an evaluation set. No Python runs on the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.columns import document_key, unique_column_name, words
from opslake.llm.positional_index import PositionalIndex
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import broadcast_if_small
from opslake.runtime import keeps_only_result, stage


@keeps_only_result
def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slack: int = 0,
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items (``item_id``, ``text``).

    Every n-gram of ``window`` words in an item is looked up in a positional index of the documents; a shorter item
    is a single n-gram. Words may be displaced by up to ``slack`` positions, which catches lightly edited quotations.

    Returns one row per input row: its ``doc`` key and ``doc_id``, ``n_words``, the matched ``spans`` (word offsets,
    end exclusive), the number of words they cover (``n_hit``), the matched ``item_ids``, and a ``contaminated`` flag
    that is true when at least ``min_percent`` percent of its words are matched.

    A null or empty document is clean, and a null or empty item matches nothing. An item with a null id still matches
    but is omitted from ``item_ids``. Duplicate documents produce identical rows, and duplicate items count once.
    """
    item_ngrams = stage(_benchmark_ngrams(benchmark, window))
    phrases = stage(
        with_sql_columns(
            item_ngrams.select("terms").distinct(),
            phrase_id="monotonically_increasing_id()",
        )
    )
    index = PositionalIndex.build(docs, vocabulary=phrases.select(F.explode("terms")))

    matches = index.search(phrases, slack).join(
        item_ngrams.join(phrases, "terms").drop("terms"), "phrase_id"
    )
    hits = summarize(
        matches,
        ["doc"],
        spans="sort_array(collect_set(struct(start, start + length AS end)))",
        item_ids="sort_array(collect_set(item_id))",
    )
    hits = with_sql_columns(
        hits,
        n_hit="size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.end - 1)))))",
    )
    return (
        index.lengths()
        .join(hits, "doc", "left")
        .selectExpr(
            "doc",
            "doc.doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(100L * n_hit >= {min_percent} * n_words, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated with ``options``, preserving all columns."""
    key_col = unique_column_name(docs, "doc")
    contaminated = (
        benchmark_overlap(docs, benchmark, **options)
        .where("contaminated")
        .selectExpr(f"doc AS {key_col}")
    )
    return docs.join(
        broadcast_if_small(contaminated.distinct()),
        document_key() == F.col(key_col),
        "left_anti",
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", words().alias("words")).where("size(words) > 0")
    ngram_starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS start"
    )
    return ngram_starts.selectExpr(
        "item_id", f"slice(words, start, {window}) AS terms"
    ).distinct()
