"""Positional inverted index with exact phrase and proximity search. No Python code runs on the executors."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.columns import document_key, words
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import semi_join, broadcast_if_small, lookup_join
from opslake.runtime import new_scratch_dir, stage

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_OF_DOCUMENT = ""

_MATCH_KEY = ["phrase_id", "doc", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings, each with a ``term``, a ``doc`` key and a zero-based word ``position``.

    The index is partitioned by document. Each file holds the posting lists of one input split, so building the index
    requires no shuffle and frequent terms are spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        vocabulary: DataFrame | None = None,
    ) -> Self:
        """Index all documents and write the postings to ``path``, which defaults to a scratch directory.

        If the queries are known in advance, pass their terms as ``vocabulary`` to store only those posting lists. Such
        an index is read in full, so it is left unsorted. A full index sorts each file by term to enable data skipping.
        """
        spark = docs.sparkSession
        keyed_docs = docs.select(document_key().alias("doc"), "text")
        terms = F.array_append(words(), END_OF_DOCUMENT)
        postings = keyed_docs.select(
            "doc", F.posexplode(terms).alias("position", "term")
        )
        if vocabulary is None:
            postings = postings.sortWithinPartitions("term")
        else:
            postings = semi_join(
                postings,
                vocabulary.toDF("term").union(
                    spark.range(1).select(F.lit(END_OF_DOCUMENT))
                ),
            )
        path = path or new_scratch_dir(spark, "postings")
        postings.write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc`` and ``n_words`` for every indexed row."""
        end_markers = self.postings.where(F.col("term") == END_OF_DOCUMENT)
        return end_markers.selectExpr("doc", "bigint(position) AS n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return one row per phrase match, with ``phrase_id``, ``doc``, ``start`` and the phrase ``length``.

        ``phrases`` must have a unique ``phrase_id`` and an array of ``terms``. Empty phrases never match. A phrase
        matches at ``start`` if its first term is at that position and every other term is within ``slop`` words of its
        expected position. With nonzero slop, a single word can match two identical terms.

        Each posting list is shifted by its term's offset in the phrase to give candidate start positions. The lists of
        the two rarest terms are intersected first, and the longer lists are read only for the remaining documents.
        """
        term_slots = self._slots(phrases, slop)
        rarest_starts, second_rarest_starts = (
            self._starts(term_slots.where(f"rarity = least({rank}, length)"))
            for rank in (1, 2)
        )
        candidates = stage(
            rarest_starts.join(second_rarest_starts, _MATCH_KEY, "left_semi").distinct()
        )

        expected_postings = with_sql_columns(
            candidates.join(term_slots, "phrase_id"), position="start + distance"
        )
        matched_postings = expected_postings.join(
            semi_join(self.postings, candidates.select("doc")),
            ["doc", "position", "term"],
            "left_semi",
        )
        match_counts = summarize(
            matched_postings,
            [*_MATCH_KEY, "length"],
            terms_found="size(collect_set(offset))",
        )
        return match_counts.where("terms_found = length").drop("terms_found")

    def _slots(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Return one row per phrase term and allowed ``distance`` from the start, with the term's ``rarity`` rank."""
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        query_terms = terms.select("term").where(F.col("term") != END_OF_DOCUMENT)
        frequencies = summarize(
            semi_join(self.postings, query_terms), ["term"], frequency="count(*)"
        )
        ranked_terms = with_sql_columns(
            lookup_join(terms, frequencies, "term"),
            rarity="row_number() OVER (PARTITION BY phrase_id ORDER BY frequency, offset)",
            known_terms="count(frequency) OVER (PARTITION BY phrase_id)",
        )
        distances_expr = (
            f"if(offset = 0, array(0), sequence(offset - {slop}, offset + {slop}))"
        )
        matchable_terms = ranked_terms.where("known_terms = length")
        return stage(
            matchable_terms.selectExpr(
                "phrase_id",
                "length",
                "offset",
                "term",
                "rarity",
                f"explode({distances_expr}) AS distance",
            )
        )

    def _starts(self, term_slots: DataFrame) -> DataFrame:
        term_postings = self.postings.join(
            broadcast_if_small(term_slots.select("term", "phrase_id", "distance")),
            "term",
        )
        return term_postings.selectExpr(
            "phrase_id", "doc", "position - distance AS start"
        )
