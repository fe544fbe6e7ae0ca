"""Language identification by sparse multinomial logistic regression.

Features are the one to three character runs of the lower-cased text, hashed
into a table of fixed size and weighted by TF-IDF.  Training follows the
regularised leader with an elastic-net penalty; the temperature of the
softmax is then fitted on rows that the training did not see.

The softmax only compares the learned languages.  Whether a text is in any of
them is told by the share of its runs that the predicted language knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import text_blocks
from pricelens.llm.tables import read_table
from pricelens.operators.relational import broadcast_if_small
from pricelens.session import ensure_checkpoint_dir

BITS = 16
FEATURES = 1 << BITS
UNKNOWN = "und"
#: Brings typical feature values near 1, which suits the learning rate.
SCALE = 10.0
#: Share of runs that a text may have beyond those that labelled texts of its language do not know.
SPARE = 0.1

_LETTERS = np.fromiter((chr(c).isalpha() for c in range(1 << 16)), dtype=bool)


def gram_blocks(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """(first row, end row, features of the runs by length, offsets in characters, letters per text).

    All but letters reads as one blank.  A run that would leave its text gets
    the feature 0, which no run within a text has.
    """
    for first, end, data, offsets in text_blocks(pc.utf8_lower(column)):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        heads = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
        borders = heads[offsets]
        letters = _LETTERS[np.minimum(points, 0xFFFF)]
        far = np.flatnonzero(points > 0xFFFF)
        if len(far):
            kinds, which = np.unique(points[far], return_inverse=True)
            letters[far] = np.array([chr(c).isalpha() for c in kinds])[which]
        points = np.where(letters, points, np.uint32(32))
        known = np.zeros(len(points) + 1, dtype=np.int64)
        np.cumsum(letters, out=known[1:])
        runs, features = points * np.uint32(0x01000193) + np.uint32(1), []
        for length in (1, 2, 3):
            if length > 1:
                runs = runs[:-1] * np.uint32(0x01000193) ^ points[length - 1:]
            codes = np.zeros(len(points), dtype=np.uint32)
            codes[:len(runs)] = ((runs ^ (runs >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            np.maximum(codes, 1, out=codes)
            for back in range(1, length):
                last = borders[1:] - back
                codes[last[last >= borders[:-1]]] = 0
            features.append(codes)
        yield first, end, features, borders, known[borders[1:]] - known[borders[:-1]]


@dataclass
class LanguageModel:
    """Learned languages, one row of weights per feature, a bias and a temperature.

    ``known`` marks the features that are usual in each language, and ``limits``
    holds the least share of them in a text of that language.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    known: np.ndarray
    limits: np.ndarray

    def familiar(self, column: pa.Array, labels: pa.Array) -> np.ndarray:
        """Does each text hold enough runs that are usual in the language of its label?"""
        enough, names = [], {name: i for i, name in enumerate(self.languages)}
        which = np.array([names.get(label, -1) for label in labels.to_pylist()], dtype=np.int64)
        for first, end, features, borders, _ in gram_blocks(column):
            sizes, own = np.diff(borders), which[first:end]
            if not self.languages:
                enough.append(np.zeros(len(own), dtype=bool))
                continue
            each, sums = np.repeat(own, sizes), np.zeros(len(features[0]) + 1, dtype=np.int64)
            np.cumsum(sum(self.known[f, each].astype(np.int64) for f in features), out=sums[1:])
            shares = (sums[borders[1:]] - sums[borders[:-1]]) / np.maximum(3 * sizes, 1)
            enough.append((own >= 0) & (shares + leeway(sizes) >= self.limits[own]))
        return np.concatenate(enough) if enough else np.zeros(0, dtype=bool)

    def predict(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Language and its probability for each text; und and 0 for a text without letters."""
        labels, scores = [], []
        for _, _, features, borders, letters in gram_blocks(column):
            if not self.languages:
                labels += [UNKNOWN] * len(letters)
                scores.append(np.zeros(len(letters)))
                continue
            sums = np.zeros((len(features[0]) + 1, len(self.languages)))
            np.cumsum(sum(self.weights[f] for f in features), axis=0, out=sums[1:])
            total = np.maximum(3 * np.diff(borders), 1)[:, None]
            logits = (sums[borders[1:]] - sums[borders[:-1]]) / total * SCALE + self.bias
            shares = softmax(logits / self.temperature)
            best = shares.argmax(axis=1)
            labels += [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
            scores.append(np.where(letters > 0, shares.max(axis=1), 0.0))
        return pa.array(labels, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())


def leeway(sizes: np.ndarray) -> np.ndarray:
    """By how much the share of known runs may vary by chance in texts of so many characters."""
    return 1 / np.sqrt(np.maximum(sizes, 1))


def usual_features(rows: list[tuple[int, np.ndarray, np.ndarray, int]], classes: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Which features are usual in each class, and the least share of them in its texts.

    Rows are (class, features, shares, characters).  Each row is held against
    the other rows of its class.  The limit lies as far below the lowest
    hundredth of them as that lies below the median, and ``SPARE`` further, so
    that clean texts stay, and those with some foreign lines or marks.
    """
    counts = np.zeros((FEATURES, classes), dtype=np.int64)
    for label, at, _, _ in rows:
        counts[at, label] += 1
    counts[0] = 0
    least = np.maximum(np.bincount([r[0] for r in rows], minlength=classes) // 20, 1)
    limits = np.zeros(classes)
    for label in range(classes):
        shares = [values[counts[at, label] > least[label]].sum() + leeway(np.array(size))
                  for own, at, values, size in rows if own == label]
        low, middle = np.quantile(shares, [0.01, 0.5])
        limits[label] = 2 * low - middle - SPARE
    return counts >= least, limits


def softmax(logits: np.ndarray) -> np.ndarray:
    """Shares of each row that sum to 1."""
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, over all rows, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for _, end, features, borders, _ in gram_blocks(batch["text"]):
                for low, high in zip(borders[:-1], borders[1:], strict=True):
                    seen = np.zeros(FEATURES, dtype=bool)
                    for codes in features:
                        seen[codes[low:high]] = True
                    held += seen
                    held[0] += not seen[0]
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["feature", "n"])

    totals = (texts.select("text").mapInArrow(count, "feature bigint, n bigint")
              .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(FEATURES)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return counts, int(counts[0])


def sampled_rows(labelled: DataFrame, per_language: int) -> DataFrame:
    """Feature counts of at most ``per_language`` different texts of each language, chosen by a hash."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, grams, borders, _ in gram_blocks(batch["text"]):
                rows, sizes = [], pa.array(np.diff(borders))
                for low, high in zip(borders[:-1], borders[1:], strict=True):
                    codes, counts = np.unique(np.concatenate([g[low:high] for g in grams]), return_counts=True)
                    rows.append((codes.astype(np.int32).tobytes(),
                                 (counts / max(1, 3 * (high - low))).astype(np.float32).tobytes()))
                codes, shares = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(first, end - first), pa.array(codes), pa.array(shares), sizes],
                    ["lang", "codes", "shares", "size"])

    keyed = labelled.withColumn("key", F.xxhash64("text", F.lit(7)))
    ensure_checkpoint_dir(labelled.sparkSession)
    sizes = keyed.groupBy("lang").agg(F.count_distinct("key").alias("texts")).checkpoint()
    drawn = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(drawn, "key"))
    return (keyed.join(broadcast_if_small(sizes), "lang").filter(drawn * F.col("texts") < per_language)
            .dropDuplicates(["lang", "key"]).withColumn("rank", rank).filter(F.col("rank") <= per_language)
            .select("lang", "text").mapInArrow(features, "lang string, codes binary, shares binary, size bigint"))


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int, rate: float,
          l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from (class, features, values) rows by following the regularised leader."""
    leads = np.zeros((FEATURES + 1, classes))
    squares = np.zeros((FEATURES + 1, classes))

    def weights(at):
        z = leads[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            truth, at, values = rows[row]
            at, values = np.append(at, FEATURES), np.append(values, 1.0)
            now = weights(at)
            error = softmax(values @ now)
            error[truth] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope ** 2
            leads[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    everything = weights(np.arange(FEATURES + 1))
    return everything[:-1], everything[-1]


def fit_language_model(labelled: DataFrame, per_language: int = 500, epochs: int = 4, rate: float = 0.5,
                       l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Learn from rows with text and lang.

    Document frequencies cover all rows.  The weights are fitted on a sample of
    at most ``per_language`` texts of each language, which bounds what reaches the
    Spark driver.  Rows with a null in either column are left out.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    sample = sampled_rows(labelled, per_language).toArrow().sort_by([("lang", "ascending"), ("codes", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0,
                             np.zeros((FEATURES, 0), dtype=bool), np.zeros(0))
    counts, texts = document_frequencies(labelled)
    rarity = np.log((1 + texts) / (1 + counts)) + 1
    rarity[0] = 0
    plain = [(languages.index(lang), np.frombuffer(codes, dtype=np.int32), np.frombuffer(shares, dtype=np.float32), size)
             for lang, codes, shares, size in zip(*(sample[c].to_pylist() for c in ("lang", "codes", "shares", "size")),
                                                  strict=True)]
    rows = [(label, at, shares * rarity[at] * SCALE) for label, at, shares, _ in plain]
    spared = rows[::5] if len(rows) >= 50 else rows
    learned = [r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
    weights, bias = train(learned, len(languages), epochs, rate, l1, l2)
    logits = np.stack([values @ weights[at] + bias for _, at, values in spared])
    truth = np.array([r[0] for r in spared])

    def loss(temperature):
        return -np.log(softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return LanguageModel(languages, (weights * rarity[:, None]).astype(np.float32), bias, float(temperature),
                         *usual_features(plain, len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row; the whole text is read.

    A null text, or one without letters, is und with score 0, as is every
    text if the model has learned no language.  Repeated rows each get a row.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *model.predict(batch["text"])],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` that are in a language the model has learned."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"].cast(pa.string())
            labels, _ = model.predict(text)
            yield batch.filter(pa.array(model.familiar(text, labels)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in three, by checksum of its id, that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learned_languages(docs: DataFrame) -> LanguageModel:
    """A model learned from the labelled documents that are not held out."""
    return fit_language_model(docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return (identify_languages(docs, learned_languages(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
