"""Score documents by the cross-entropy difference of two language models.

A target model and a background model of word pairs share one vocabulary and
one smoothing.  A token's loss under the target model minus its loss under the
background model says how much more typical it is of the target; the mean over
a document is its score, and low scores are close to the target.

Texts are dealt into blocks.  A block asks for the counts of its distinct
words and pairs, bucket by bucket of their codes, and gets them back summed
over the blocks of the other half of the corpus, so no document vouches for
itself.  A word found everywhere is one entry per block, whatever its count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import LOWER_CODES, mix, text_blocks, word_codes
from pricelens.llm.mixing import WORD
from pricelens.llm.tables import read_table

ASKED_DDL = "bucket bigint, block bigint, codes binary, counts binary"
COUNTS_DDL = "block bigint, bucket bigint, counts binary"
SCORES_DDL = ("doc_id bigint, n_tokens bigint, target_loss double, background_loss double, "
              "score double")
#: How many tokens the next simpler distribution weighs in each smoothing step.
PRIOR = 4.0


def packed(values: np.ndarray) -> bytes:
    """``values`` byte by byte, highest and lowest bytes apart, which compresses well in a shuffle."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The 8-byte values that ``packed`` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def text_grams(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, the place of each gram among them, and the number of words per text.

    Grams are all words, then the pair that each word ends, then one start per
    text with words.  A start has code 0 and stands before the first word.
    """
    words, pairs, sizes = [], [], []
    for _, _, data, offsets in text_blocks(column):
        codes, firsts = word_codes(data, offsets, LOWER_CODES)
        codes = np.maximum(codes, 1)
        before = np.zeros(len(codes) + 1, dtype=np.uint64)
        before[1:] = codes
        before[firsts] = 0
        words.append(codes)
        pairs.append(np.maximum(mix(before[:-1] * np.uint64(31) + codes), 1))
        sizes.append(np.diff(firsts))
    lengths = np.concatenate([np.zeros(0, dtype=np.int64), *sizes])
    starts = np.zeros(np.count_nonzero(lengths), dtype=np.uint64)
    codes, places = np.unique(np.concatenate([*words, *pairs, starts]), return_inverse=True)
    return codes, places, lengths


def asked_counts(texts: DataFrame, ids: DataFrame, buckets: int) -> DataFrame:
    """Counts of the distinct words and pairs of each block, in all and in wanted texts, by bucket.

    ``ids`` holds the wanted ids of each block.
    """
    def ask(table: pa.Table, wanted_ids: pa.Table) -> pa.Table:
        codes, places, sizes = text_grams(table["text"])
        wanted = pc.is_in(table["doc_id"], wanted_ids["doc_id"]).to_numpy()
        each = np.repeat(wanted, sizes)
        counts = np.stack([np.bincount(places, minlength=len(codes)),
                           np.bincount(places, np.concatenate([each, each, wanted[sizes > 0]]), len(codes))
                           .astype(np.int64)])
        # Buckets follow the order of the codes, so each is one stretch.
        bucket = ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        spans = list(zip(cuts, np.append(cuts, len(codes))[1:], strict=True))
        return pa.table({"bucket": pa.array(bucket[cuts]),
                         "block": pa.array(table["block"][:1].to_pylist() * len(cuts), pa.int64()),
                         "codes": pa.array([packed(codes[a:b]) for a, b in spans], pa.binary()),
                         "counts": pa.array([packed(counts[:, a:b]) for a, b in spans], pa.binary())})

    return texts.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(ask, ASKED_DDL)


def counts_elsewhere(asked: DataFrame) -> DataFrame:
    """For every row of ``asked``, the counts of its codes summed over the blocks of the other half."""
    def add(table: pa.Table) -> pa.Table:
        halves = table["block"].to_numpy() % 2
        codes = [unpacked(c.as_py(), np.uint64) for c in table["codes"]]
        known, places = np.unique(np.concatenate(codes), return_inverse=True)
        places = np.split(places, np.cumsum([len(c) for c in codes])[:-1])
        sums = np.zeros((2, 2, len(known)), dtype=np.int64)
        for half, at, counts in zip(halves, places, table["counts"], strict=True):
            # A block names each code once.
            sums[half][:, at] += unpacked(counts.as_py(), np.int64).reshape(2, -1)
        found = [packed(sums[1 - half][:, at]) for half, at in zip(halves, places, strict=True)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "counts": pa.array(found, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(add, COUNTS_DDL)


def token_losses(counts: np.ndarray, tokens: float, shared: np.ndarray, words: np.ndarray, before: np.ndarray,
                 pairs: np.ndarray) -> np.ndarray:
    """Negative log-probability of each word after the word before it.

    Pairs are smoothed by words alone, and those by ``shared``, the
    probabilities that both models fall back to.
    """
    alone = (counts[words] + PRIOR * shared) / (tokens + PRIOR)
    return -np.log((counts[pairs] + PRIOR * alone) / (counts[before] + PRIOR))


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame, block_bytes: int = 6 << 20) -> DataFrame:
    """Score every document against the documents whose id is in ``wanted``.

    Both models count whole texts: the target model those of ``wanted``, the
    background model all.  Words are lower-cased from A to Z.  Tasks hold
    blocks of about ``block_bytes`` of text, or one longer text.

    Returns doc_id, n_tokens, target_loss and background_loss (means per token)
    and score, their difference.  Losses and score are null for texts without
    words.  Repeated ids in ``wanted`` count once, repeated rows of ``docs``
    each; a null id is never wanted.  Further columns are ignored.
    """
    ids = wanted.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # Blocks follow from the id, so that wanted ids find their block without a join of the texts.
    code = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    half = F.pmod(code, F.lit(2))
    sizes = (texts.select("doc_id", half.alias("half"), F.octet_length("text").alias("size"),
                          F.regexp_count("text", F.lit(WORD)).alias("words"))
             .join(ids.withColumn("wanted", F.lit(True)), "doc_id", "left"))
    sums = {"size": F.col("size"), "words": F.col("words"), "wanted": F.when(F.col("wanted"), F.col("words"))}
    totals = {r.half: r for r in sizes.groupBy("half").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()]).collect()}
    pairs_of_blocks = sum(r["size"] for r in totals.values()) // (2 * block_bytes) + 1
    # Tokens of the other half, in all and in wanted texts.
    tokens = [(totals[1 - h]["words"], totals[1 - h]["wanted"]) if 1 - h in totals else (0, 0) for h in (0, 1)]
    corpus = max(1, sum(r["words"] for r in totals.values()))
    block = (half + 2 * F.pmod(F.shiftright(code, 1), F.lit(pairs_of_blocks))).alias("block")
    texts = texts.select("doc_id", "text", block)
    ids = ids.select("doc_id", F.lit(None).cast("string").alias("text")).select("doc_id", block)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, places, sizes = text_grams(table["text"])
        n = int(sizes.sum())
        means = np.zeros((2, len(sizes)))
        if n:
            parts = answers.sort_by("bucket")["counts"]
            everything, target = np.concatenate([unpacked(c.as_py(), np.int64).reshape(2, -1) for c in parts],
                                                axis=1).astype(np.float64)
            of_all, of_target = tokens[table["block"][0].as_py() % 2]
            word, pair = places[:n], places[n:2 * n]
            before = np.append(0, word[:-1])
            ends = np.cumsum(sizes)
            before[(ends - sizes)[sizes > 0]] = 0
            # No corpus has more distinct words than tokens.
            shared = (everything[word] + 1) / (of_all + corpus)
            # Matched models weigh as much, so that smoothing takes an equal share of both.
            weight = max(of_target, 1) / max(of_all, 1)
            for row, (counts, size) in enumerate([(target, of_target), (everything * weight, of_all * weight)]):
                sums = np.append(0, np.cumsum(token_losses(counts, size, shared, word, before, pair)))
                means[row] = (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)
        none = sizes == 0
        return pa.table([table["doc_id"], pa.array(sizes),
                         *(pa.array(m, mask=none) for m in (*means, means[0] - means[1]))],
                        ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    answers = counts_elsewhere(asked_counts(texts, ids, 2 * pairs_of_blocks))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES_DDL)


def domain_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """How typical each document is of those labelled as good."""
    good = read_table(spark, folder, "labels").filter("quality = 1")
    return cross_entropy_difference(read_table(spark, folder, "documents"), good)
