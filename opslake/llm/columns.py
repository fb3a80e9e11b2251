"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a sequence of letters, digits and non-ASCII characters in lowercased text.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Matches a sequence of any characters other than ASCII whitespace.
TOKEN = r"\S+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def words() -> Column:
    """Extract the words of ``text``, dropping ASCII punctuation and lowercasing A-Z."""
    text = text_or_empty()
    # lower() is many times faster than translate(), but would also change non-ASCII letters.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def token_count() -> Column:
    """Count the whitespace-delimited tokens in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(TOKEN)).cast("long")


def document_key() -> Column:
    """Build a compact, non-null join key from ``doc_id`` and the text hash. Joins on it also match null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``num_folds`` stable folds. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
