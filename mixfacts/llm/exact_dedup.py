"""Exact deduplication using only DataFrame operations.

Rows are grouped by a 128-bit hash of their text, and the bytes are compared within each group, so a
hash collision never merges different texts. Duplicates are partially aggregated before the shuffle,
so each task emits a text once even if it has a billion copies.

Texts of any length are compared byte for byte, and null is treated as empty. Among duplicates, the
row with the smallest ``doc_id`` is kept, or the largest with ``keep="largest"``. A null id is kept
only if the text has no non-null id. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from mixfacts.llm.groups import join_groups
from mixfacts.operators.joins import join_lookup
from mixfacts.sources.scratch import stage


def find_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Identical rows each count towards ``group_size`` and get the same result. Input columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    keep_id = (F.min if _should_keep_smallest(keep) else F.max)("doc_id").alias(
        "keep_id"
    )

    def group_by_text(df: DataFrame) -> DataFrame:
        groups = df.groupBy("hash", "content").agg(
            keep_id, count("*").alias("group_size")
        )
        return groups.withColumn("text_sha256", sha2("content", 256))

    keyed_df = docs.select("doc_id", *_dedup_key_columns())
    groups = stage(group_by_text(keyed_df).drop("content"))
    hashes = stage(keyed_df.drop("content"))
    collisions = stage(
        groups.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )

    # Join on the hash alone where it identifies one text. For collisions, also join on content.
    if collisions.isEmpty():
        joined_df = join_groups(hashes, groups, "hash", hashes.count())
    else:
        hash_matches = join_groups(
            hashes, groups.join(collisions, "hash", "anti"), "hash", hashes.count()
        )
        colliding = stage(
            join_lookup(keyed_df, collisions, ["hash"], "semi", census=hashes)
        )
        text_matches = join_lookup(
            colliding, stage(group_by_text(colliding)), ["hash", "content"]
        )
        joined_df = hash_matches.unionByName(text_matches.drop("content"))
    is_kept = equal_null("doc_id", "keep_id").alias("kept")
    return joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return one complete, unmodified row per distinct text, using a single shuffle.

    Identical rows collapse to one. Ties on text and id are broken by the remaining columns.
    """
    other_cols = (
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    )
    payload = struct(*other_cols).alias("rest")
    keyed_df = docs.select(
        *_dedup_key_columns(), payload, isnull("text").alias("no_text")
    )

    keep_smallest = _should_keep_smallest(keep)
    doc_id = col("rest.doc_id")
    candidate = struct("rest", "no_text")
    sort_key = struct(doc_id.isNull() == lit(keep_smallest), doc_id, to_json(candidate))
    selected_row = (min_by if keep_smallest else max_by)(candidate, sort_key).alias(
        "winner"
    )
    deduplicated_df = keyed_df.groupBy("hash", "content").agg(selected_row)

    text = when(~col("winner.no_text"), col("content").cast("string"))
    output_cols = {name: col("winner.rest")[name] for name in docs.columns} | {
        "text": text
    }
    return deduplicated_df.select(
        *(output_cols[name].alias(name) for name in docs.columns)
    )


def _dedup_key_columns() -> tuple[Column, Column]:
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return unhex(md5(content)).alias("hash"), content.alias("content")


def _should_keep_smallest(keep: str) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    return keep == "smallest"
