"""Find strings at edit distance 1 without comparing all pairs.

A string's *signature* is the XOR of its (character, position) hashes. Two strings differ by a
substitution when their signatures match with one position masked, and by an insertion when one's
signature matches the other's with a character deleted. A join on signatures therefore yields only
true matches regardless of group size, and the cost is linear in the string length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    greatest,
    least,
    length,
    lit,
    overlay,
    posexplode,
    split,
    when,
    xxhash64,
)

from tallyhouse.workspace import stage


def find_one_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Find string pairs in each group that differ by one inserted or substituted code point.

    ``df`` must hold non-empty strings, deduplicated per group, with a unique ``id_col``. It is read
    several times. The result has the keys, ``<text_col>_a`` and the greater ``<text_col>_b``.
    """
    signatures_df = stage(_build_edit_signatures(df, keys, text_col, id_col))

    def join_on_signature(left_col: str, right_col: str) -> DataFrame:
        left_df = signatures_df.select(left_col, id_col).toDF("signature", "_a")
        right_df = signatures_df.select(right_col, id_col, "at").toDF(
            "signature", "_b", "at"
        )
        return left_df.join(right_df, "signature")

    substitutions_df = join_on_signature("blanked", "blanked").filter(
        col("_a") < col("_b")
    )
    # Deduplicate: deleting any character in a run of identical characters yields the same pair.
    insertions_df = (
        join_on_signature("whole", "shortened")
        .groupBy("_a", "_b")
        .agg(F.min("at").alias("at"))
    )
    candidates_df = (
        insertions_df.unionByName(substitutions_df.drop("signature"))
        .join(df.withColumnsRenamed({id_col: "_a", text_col: "_text_a"}), "_a")
        .join(df.withColumnsRenamed({id_col: "_b", text_col: "_text_b"}), ["_b", *keys])
    )
    # Compare the actual strings with the edit removed to rule out hash collisions.
    is_same_length = (length("_text_a") == length("_text_b")).cast("int")
    remainder_a = overlay("_text_a", lit(""), col("at") + 1, is_same_length)
    remainder_b = overlay("_text_b", lit(""), col("at") + 1, 1)
    return candidates_df.filter(remainder_a == remainder_b).select(
        *keys,
        least("_text_a", "_text_b").alias(f"{text_col}_a"),
        greatest("_text_a", "_text_b").alias(f"{text_col}_b"),
    )


def _build_edit_signatures(
    df: DataFrame, keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Compute signatures with each character masked (``blanked``) and deleted (``shortened``).

    The first character's row also holds the signature of the full string (``whole``).
    """
    texts_df = df.repartition(id_col).withColumn("group", xxhash64(*keys))
    chars_df = texts_df.select(
        id_col, "group", posexplode(split(text_col, "")).alias("at", "char")
    )
    text_window = Window.partitionBy(id_col).orderBy("at")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    char_hash = xxhash64("char", "at")
    shifted_hash = xxhash64("char", col("at") - 1)
    full_hash = bit_xor(char_hash).over(full_window)
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )

    def hash_with_group(signature: Column) -> Column:
        return xxhash64("group", signature)

    return chars_df.select(
        id_col,
        "at",
        hash_with_group(full_hash.bitwiseXOR(char_hash)).alias("blanked"),
        hash_with_group(prefix_hash.bitwiseXOR(suffix_hash)).alias("shortened"),
        when(col("at") == 0, hash_with_group(full_hash)).alias("whole"),
    )
