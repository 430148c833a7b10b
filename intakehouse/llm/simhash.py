"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from intakehouse.functions.comparing import ascending
from intakehouse.llm.documents import ROW_KEY, pack, tie_breaker, unpack
from intakehouse.llm.hamming_trie import BITS, find_spanning_edges
from intakehouse.llm.hot_keys import salted_lookup
from intakehouse.operators.graphs import connected_components
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import first_per_key
from intakehouse.sources.scratch import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Maximum number of votes a 16-bit counter can hold without overflowing.
_VOTE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased; every occurrence counts. A text
    shorter than ``shingle_words`` is one shingle. Null texts and texts without words hash to zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(item.as_py() or b"", shingle_words) for item in texts
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts are clustered like any other. Duplicate rows and ids are preserved, other
    columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    component_ids = clusters.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = salted_lookup(
        clusters.select("fingerprint", "group"), component_ids, ["group"]
    )
    labelled_docs = salted_lookup(doc_fingerprints, components, ["fingerprint"])
    return labelled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component: the lowest id, nulls last."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = first_per_key(clusters, ["group"], ascending(*ROW_KEY))
    # Matching join key types, including nullability, let the join reuse the shuffle of the texts.
    join_key = (
        F.struct(*ROW_KEY).cast("struct<doc_id:bigint,text_hash:bigint>").alias("key")
    )
    keyed_docs = pack(docs, tie=tie_breaker()).select("*", join_key)
    distinct_docs = first_per_key(keyed_docs, ["key"], ascending("tie"))
    return unpack(
        distinct_docs.join(representatives.select(join_key), "key", "semi"), docs
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's first row key and ``group``.

    Exact duplicates share a fingerprint, so the join and connected components process each text once.
    """
    fingerprint_column = fingerprint(F.col("text"), shingle_words)
    doc_fingerprints = materialize(
        pack(docs).select(*ROW_KEY, fingerprint_column.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        first_per_key(doc_fingerprints, ["fingerprint"], ascending(*ROW_KEY))
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    clusters = lookup(distinct_fingerprints, components, ["fingerprint"])
    return doc_fingerprints, clusters.withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view("<i8")[0]
