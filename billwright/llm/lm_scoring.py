"""Scoring texts with a log-bilinear language model.

A word is predicted in two steps. The model chooses among outcomes: each of the
most frequent words, the end of the text, and classes of all other words by
their last letters. A word of a class then has its share of the class by its
count. Both steps are normalised, so a text's score is the log-probability of
its words and its end. The more words the training documents have, the more of
them are outcomes of their own.

The energy of an outcome is bilinear: the vector of the word before plus that of
the group of the word before that, times the outcome's vector. Training is
noise-contrastive: the model learns to tell counted successors from noise drawn
by overall frequency. Successors are counted in all training documents, and every
step of the training goes over all of them. Those of a large corpus stay in a stored
table: tasks sum the slopes over its rows, and only the sums are gathered. Batched
products of all contexts with all outcomes then give the totals that normalise the
scores.

Counts are exact and cover every word of every training document. Words of a
dictionary, the most frequent ones, are counted where they stand. All others are
counted by their 64-bit hash in a shuffle, and documents look the counts up there;
the few that hold a thousandth of these words each are looked up where they stand.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.llm.batches import beside
from billwright.session import work_dir
from billwright.sources.store import write_table

DICTIONARY = 30_000
LONGEST = 64
FORMS = 64
COMMON_SHARE = 1000
OUTCOME_RATE = 12
GATHERED = 500_000
TRAITS = 191
GROUPS = 16
TOKENS_AT_ONCE = 2_000_000
END = 0


def _split(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def dictionary(documents: DataFrame, size: int = DICTIONARY) -> tuple[list[bytes], int]:
    """The ``size`` most frequent words of all training documents, most frequent first, and how many words these have.

    Words beyond ``LONGEST`` bytes are left to the counts by hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text in batch.column("text"):
                words.update(_split(text.as_py()))
            short = {word: n for word, n in words.items() if len(word) <= LONGEST}
            short[b""] = words.total() - sum(short.values())
            yield pa.RecordBatch.from_arrays([pa.array(short, pa.binary()), pa.array(short.values(), pa.int64())], ["word", "n"])

    counted = documents.where("NOT held_out").select("text").mapInArrow(count, "word binary, n long")
    counted = write_table(counted.groupBy("word").agg(F.sum("n").alias("n")), work_dir(documents.sparkSession, "words"))
    top = counted.where("word <> X''").orderBy(F.desc("n"), "word").limit(size)
    return [bytes(row.word) for row in top.collect()], counted.agg(F.sum("n")).first()[0] or 0


def own_outcomes(words: int, tokens: int) -> int:
    """How many of ``words`` known words the model tells apart after training on ``tokens``: 16 times the text doubles it."""
    return min(words, int(OUTCOME_RATE * tokens**0.25))


def encode(documents: DataFrame, words: list[bytes]) -> DataFrame:
    """(doc_id, held_out, row, codes, rest) per document, stored.

    ``codes`` holds one 16-bit number per token: 0 for the end, a dictionary place from 1, or the form class of any
    other word, counted from the end of the dictionary. ``rest`` holds the hashes of those other words, in order.
    """
    places = {word: place for place, word in enumerate(words, 1)}
    first_form = len(words) + 1

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, get, forms = TaskContext.get().partitionId() << 36, places.get, {}
        for batch in batches:
            codes, rest = [], []
            for text in batch.column("text"):
                tokens = _split(text.as_py())
                found = np.fromiter(map(get, tokens, repeat(-1)), np.int32, len(tokens))
                others = [tokens[i] for i in np.flatnonzero(found < 0).tolist()]
                endings = [word[-2:] for word in others]
                for ending in set(endings).difference(forms):
                    forms[ending] = first_form + zlib.crc32(ending) % FORMS
                found[found < 0] = [forms[ending] for ending in endings]
                codes.append(np.append(found, END).astype("<u2").tobytes())
                rest.append(np.fromiter(map(xxhash.xxh64_intdigest, others), "<u8", len(others)).tobytes())
            yield beside(batch, ["doc_id", "held_out"], row=row + np.arange(len(batch)), codes=pa.array(codes, pa.binary()),
                         rest=pa.array(rest, pa.binary()))
            row += len(batch)

    kind = documents.schema["doc_id"].dataType.simpleString()
    source = documents.select("doc_id", "held_out", F.col("text").alias("text"))
    return write_table(source.mapInArrow(coded, f"doc_id {kind}, held_out boolean, row long, codes binary, rest binary"),
                       work_dir(documents.sparkSession, "codes"))


def count_cells(encoded: DataFrame, cells: int, cell_of) -> np.ndarray:
    """How often each of ``cells`` numbered events occurs in the training documents; ``cell_of`` numbers those of codes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(cells, np.int64)
        for batch in batches:
            for codes in batch["codes"]:
                np.add.at(totals, cell_of(np.frombuffer(codes, "<u2")), 1)
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"cell": seen, "n": totals[seen]})

    found = encoded.where("NOT held_out").select("codes").mapInPandas(count, "cell long, n long")
    found = found.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most one row per cell
    out = np.zeros(cells, np.int64)
    out[found["cell"].to_numpy(np.int64)] = found["n"]
    return out


def count_successors(encoded: DataFrame, cell_of) -> DataFrame:
    """(cell, n): the numbered events that occur in training documents and how often each does, stored."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = np.cumsum([len(codes) for codes in batch["codes"]]) // TOKENS_AT_ONCE
            for _, codes in batch["codes"].groupby(ends):
                cells, n = np.unique(np.concatenate([cell_of(np.frombuffer(c, "<u2")) for c in codes]), return_counts=True)
                yield pd.DataFrame({"cell": cells, "n": n})

    found = encoded.where("NOT held_out").select("codes").mapInPandas(count, "cell long, n long")
    return write_table(found.groupBy("cell").agg(F.sum("n").alias("n")), work_dir(encoded.sparkSession, "successors"))


def _rest(batch: pd.DataFrame, first_form: int) -> pd.DataFrame:
    """(hash, row, form, trains) of every word outside the dictionary."""
    rest = [np.frombuffer(r, "<i8") for r in batch["rest"]]
    codes = [np.frombuffer(c, "<u2") for c in batch["codes"]]
    sizes = [len(r) for r in rest]
    return pd.DataFrame({"hash": np.concatenate([*rest, np.zeros(0, np.int64)]), "row": np.repeat(batch["row"].to_numpy(), sizes),
                         "form": np.concatenate([*(c[c >= first_form] - first_form for c in codes), np.zeros(0, np.uint16)]).astype(np.int16),
                         "trains": np.repeat(~batch["held_out"].to_numpy(bool), sizes)})


def count_rest(encoded: DataFrame, first_form: int) -> DataFrame:
    """(hash, form, n, seen): every word outside the dictionary with its count in training documents and in all, stored.

    Each batch sends a word once, with its count, so a common word costs its task no more than a rare one.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = _rest(batch, first_form)
            hashes, first, place = np.unique(words["hash"], return_index=True, return_inverse=True)
            yield pd.DataFrame({"hash": hashes, "form": words["form"].to_numpy()[first],
                                "n": np.bincount(place, weights=words["trains"], minlength=len(first)).astype(np.int64),
                                "seen": np.bincount(place, minlength=len(first))})

    counted = encoded.select("row", "held_out", "codes", "rest").mapInPandas(tally, "hash long, form short, n long, seen long")
    counted = counted.groupBy("hash").agg(F.min("form").alias("form"), F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    return write_table(counted, work_dir(encoded.sparkSession, "rare-words"))


def rest_logs(encoded: DataFrame, words: DataFrame, common: np.ndarray, first_form: int) -> DataFrame:
    """(row, logs, known) per document: the sum of log10(n + 1) over its words in ``words``, and those with n > 0.

    Words whose hash is in the sorted array ``common`` are left out. Words and documents meet in as many partitions as
    the session's shuffle setting says, so that what a document receives does not depend on how many are merged.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rest = _rest(batch, first_form)
            yield rest.loc[~np.isin(rest["hash"], common), ["hash", "row"]]

    parts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spreaded = encoded.select("row", "held_out", "codes", "rest").mapInPandas(spread, "hash long, row long").repartition(parts, "hash")
    return spreaded.join(words.select("hash", "n"), "hash").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1.0)).alias("logs"), F.count(F.when(F.col("n") > 0, F.lit(1))).alias("known"))


def group_outcomes(pairs: np.ndarray, groups: int = GROUPS, rounds: int = 12) -> np.ndarray:
    """Outcomes put into ``groups`` by what follows them (k-means on the square roots of successor shares)."""
    shares = np.sqrt((pairs + 0.01) / (pairs + 0.01).sum(axis=1, keepdims=True))
    centres = shares[np.argsort(-pairs.sum(axis=1), kind="stable")[:groups]]
    for _ in range(rounds):
        group = np.argmax(shares @ centres.T, axis=1)
        for g in np.unique(group):
            centre = shares[group == g].sum(axis=0)
            centres[g] = centre / np.linalg.norm(centre)
    return group


@dataclass
class Model:
    """Vectors of a log-bilinear model, and the log of the total over all outcomes in each context."""

    last: np.ndarray
    earlier: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    total: np.ndarray

    def logs(self, last: np.ndarray, earlier: np.ndarray, own: np.ndarray, block: int = 65_536) -> float:
        """Log10-probability of the outcomes ``own`` after the outcomes ``last`` and the groups ``earlier``, summed."""
        energy = 0.0
        for i in range(0, len(own), block):
            a, g, o = last[i:i + block], earlier[i:i + block], own[i:i + block]
            energy += np.einsum("ij,ij->", self.last[a] + self.earlier[g], self.target[o], dtype=float)
            energy += (self.bias[o] - self.total[a, g]).sum(dtype=float)
        return energy / np.log(10)


def slopes(weights: dict[str, np.ndarray], noise: np.ndarray, cells: np.ndarray, shares: np.ndarray,
           block: int = 1024) -> dict[str, np.ndarray]:
    """How the training objective changes with each weight, summed over successors and the noise expected beside them.

    ``cells`` are in order. The parts of a context may be summed apart.
    """
    outcomes, groups = len(weights["target"]), len(weights["earlier"])
    sums = {name: np.zeros_like(w) for name, w in weights.items()}
    context, successor = np.divmod(cells, outcomes)
    contexts, starts = np.unique(context, return_index=True)
    starts = np.append(starts, len(cells))
    for i in range(0, len(contexts), block):
        here = contexts[i:i + block]
        part = slice(starts[i], starts[i + len(here)])
        data = np.zeros((len(here), outcomes), np.float32)
        data[np.searchsorted(here, context[part]), successor[part]] = shares[part]
        before, group = np.divmod(here, groups)
        vectors = weights["last"][before] + weights["earlier"][group]
        real = 1 / (1 + np.exp(np.clip(np.log(noise) - vectors @ weights["target"].T - weights["bias"], -30, 30)))
        slope = data - real * (data + data.sum(axis=1, keepdims=True) * noise)
        back = slope @ weights["target"]
        np.add.at(sums["last"], before, back)
        np.add.at(sums["earlier"], group, back)
        sums["target"] += slope.T @ vectors
        sums["bias"] += slope.sum(axis=0)
    return sums


def train(cells: np.ndarray, counts: np.ndarray, outcomes: int, groups: int = GROUPS, **settings) -> Model:
    """A model of the successors seen in training.

    ``cells`` holds (outcome before * groups + group of the one before that) * outcomes + successor, in order, and
    ``counts`` how often each occurs.
    """
    shares = (counts / max(counts.sum(), 1)).astype(np.float32)
    seen = np.bincount(cells % outcomes, weights=counts, minlength=outcomes)
    return _fit(lambda weights, noise: slopes(weights, noise, cells, shares), seen, groups, **settings)


def train_stored(successors: DataFrame, outcomes: int, groups: int = GROUPS, **settings) -> Model:
    """The model that ``train`` makes, from a table (cell, n) that stays where it is."""
    spark = successors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_context = successors.repartition(parts, F.expr(f"cell div {outcomes}")).sortWithinPartitions("cell")
    stored = write_table(by_context, work_dir(spark, "successors-by-context"))
    seen = np.zeros(outcomes)
    for row in stored.groupBy((F.col("cell") % outcomes).alias("own")).agg(F.sum("n").alias("n")).collect():  # one row per outcome
        seen[row.own] = row.n
    total = seen.sum()

    def summed(weights: dict[str, np.ndarray], noise: np.ndarray) -> dict[str, np.ndarray]:
        def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(sum(w.size for w in weights.values()), np.float32)
            for batch in batches:
                found = slopes(weights, noise, batch["cell"].to_numpy(), (batch["n"].to_numpy() / total).astype(np.float32))
                sums += np.concatenate([s.ravel() for s in found.values()])
            yield pd.DataFrame({"sums": [sums.tobytes()]})

        rows = stored.mapInPandas(of_task, "sums binary").collect()  # one row per task, as large as the model
        flat = np.sum([np.frombuffer(row.sums, np.float32) for row in rows], axis=0)
        cuts = np.cumsum([w.size for w in weights.values()])[:-1]
        return {name: part.reshape(weights[name].shape) for name, part in zip(weights, np.split(flat, cuts))}

    return _fit(summed, seen, groups, **settings)


def _fit(slopes_of, seen: np.ndarray, groups: int, width: int = 24, noise: int = 8, steps: int = 60, seed: int = 1) -> Model:
    """Follow the slopes over all successors for ``steps`` steps; ``seen`` is how often each outcome occurs.

    Noise follows the outcomes' overall frequency; its expectation is summed over all outcomes, so no noise need be drawn.
    """
    rng = np.random.default_rng(seed)
    outcomes = len(seen)
    frequency = (seen + 1.0) / (seen + 1.0).sum()
    expected = (noise * frequency).astype(np.float32)
    shapes = {"last": (outcomes, width), "earlier": (groups, width), "target": (outcomes, width)}
    weights = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    weights["bias"] = np.log(frequency).astype(np.float32)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    for step in range(1, steps + 1 if seen.any() else 1):
        for name, g in slopes_of(weights, expected).items():
            mean, square = moments[name]
            mean += 0.1 * (g - mean)
            square += 0.1 * (g * g - square)
            rate = 0.15 * (1 - (step - 1) / steps)
            weights[name] += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.9**step)) + 1e-10)
    total = np.zeros((outcomes, groups), np.float32)
    for before in range(outcomes):
        energy = (weights["last"][before] + weights["earlier"]) @ weights["target"].T + weights["bias"]
        peak = energy.max(axis=1)
        total[before] = peak + np.log(np.exp(energy - peak[:, None]).sum(axis=1))
    return Model(**weights, total=total)


@dataclass
class Tables:
    """What scoring looks up per code, and per context and outcome."""

    outcome: np.ndarray
    group: np.ndarray
    logs: np.ndarray
    within: np.ndarray
    known: np.ndarray
    model: Model | None

    def contexts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: the outcome before it, the group of the one before that, and its own outcome."""
        outcomes = self.outcome[codes]
        padded = np.concatenate(([self.outcome[END]] * 2, outcomes))
        return padded[1:-1], self.group[padded[:-2]], outcomes


def score(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of ``documents``.

    ``documents`` has doc_id, text (binary or string; NULL is empty) and held_out; only rows with held_out false train.
    ``base_score`` is the log10-probability by add-one word counts alone. Without any training rows all words are
    unknown. Repeated rows are scored, and counted, once each.
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"), "held_out")
    words, size = dictionary(documents)
    first_form = len(words) + 1
    frequent = own_outcomes(len(words), size)
    outcomes = frequent + 1 + FORMS
    encoded = encode(documents, words)
    forms = np.concatenate(([0], [zlib.crc32(word[-2:]) % FORMS for word in words], np.arange(FORMS))).astype(int)
    places = np.arange(len(forms))

    def apart(most: int) -> np.ndarray:
        """The outcome of each code if the ``most`` most frequent words have their own."""
        return np.where((places <= most) & (places < first_form), places, most + 1 + forms)

    outcome, trait = apart(frequent), apart(TRAITS)
    traits = TRAITS + 1 + FORMS
    tables = Tables(outcome, np.zeros(outcomes, int), *[np.zeros(len(outcome))] * 3, None)

    def pairs(codes: np.ndarray) -> np.ndarray:
        return np.concatenate((codes, len(outcome) + tables.contexts(codes)[0] * traits + trait[codes]))

    counted = count_cells(encoded, len(outcome) + outcomes * traits, pairs)
    counts = counted[:len(outcome)]
    tables.group = group_outcomes(counted[len(outcome):].reshape(outcomes, traits))

    def triples(codes: np.ndarray) -> np.ndarray:
        last, earlier, own = tables.contexts(codes)
        return (last * GROUPS + earlier) * outcomes + own

    successors = count_successors(encoded, triples)
    if successors.count() > GATHERED:
        model = train_stored(successors, outcomes)
    else:
        few = successors.orderBy("cell").toPandas()  # at most GATHERED rows
        model = train(few["cell"].to_numpy(np.int64), few["n"].to_numpy(np.int64), outcomes)

    rest = count_rest(encoded, first_form)
    distinct = np.zeros(FORMS)
    for row in rest.where("n > 0").groupBy("form").count().collect():  # one row per form class
        distinct[row.form] = row["count"]
    least = (rest.agg(F.sum("seen")).first()[0] or 0) // COMMON_SHARE
    common = rest.where(F.col("seen") > least).select("hash", "n").orderBy("hash").toPandas()  # fewer than COMMON_SHARE
    common_hashes, common_counts = common["hash"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    in_dictionary = np.arange(len(outcome)) < first_form
    train_tokens = int(counts.sum())
    vocabulary = int((counts[in_dictionary] > 0).sum() + distinct.sum())
    classed = outcome > frequent
    size = np.bincount(outcome[classed] - frequent - 1, weights=counts[classed], minlength=FORMS)
    size += distinct + np.bincount(outcome[classed & in_dictionary] - frequent - 1,
                                   weights=counts[classed & in_dictionary] > 0, minlength=FORMS)
    logs = np.where(in_dictionary, np.log10(counts + 1), 0.0)
    within = np.where(classed, logs - np.log10(size + 1)[np.maximum(outcome - frequent - 1, 0)], 0.0)
    tables = Tables(outcome, tables.group, logs, within, in_dictionary & (counts > 0), model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(batch), 4))
            for i, (codes, others) in enumerate(zip(batch.column("codes"), batch.column("rest"))):
                codes, others = np.frombuffer(codes.as_py(), "<u2"), np.frombuffer(others.as_py(), "<i8")
                found = common_counts[np.searchsorted(common_hashes, others[np.isin(others, common_hashes)])]
                logs = np.log10(found + 1).sum()
                chance = tables.model.logs(*tables.contexts(codes)) + tables.within[codes].sum()
                rows[i] = (len(codes), tables.known[codes].sum() + (found > 0).sum(), tables.logs[codes].sum() + logs, chance + logs)
            yield beside(batch, ["row", "doc_id", "held_out"], n_tokens=rows[:, 0].astype(np.int64),
                         _known=rows[:, 1].astype(np.int64), _logs=rows[:, 2], _chance=rows[:, 3])

    kind = documents.schema["doc_id"].dataType.simpleString()
    partly = encoded.select("row", "doc_id", "held_out", "codes", "rest").mapInArrow(
        scored, f"row long, doc_id {kind}, held_out boolean, n_tokens long, _known long, _logs double, _chance double")
    looked_up = rest_logs(encoded, rest, common_hashes, first_form)
    more = F.coalesce("logs", F.lit(0.0))
    return partly.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") + more - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1)))
        .alias("base_score"),
        (F.col("_chance") + more).alias("score"),
    )
