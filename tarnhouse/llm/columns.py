"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that identifies and orders documents, even when ids are null or duplicated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bit_field(word: Column | str, shift: int, width: int) -> Column:
    """Extract `width` bits from a 64-bit word, starting at bit `shift`. `width` must be less than 64."""
    return F.shiftrightunsigned(word, shift).bitwiseAND(F.lit(2**width - 1))


def to_hex64(word: Column | str) -> Column:
    """Format a 64-bit word, treated as unsigned, as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(word)), 16, "0")
