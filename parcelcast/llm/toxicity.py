"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector. A text's log odds are the sum of its term weights plus all
pairwise dot products of their vectors, so two terms that are harmless on their own, such as an insult and the
name of a group, can be toxic in combination.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
)

from parcelcast.llm import text_batches as batches
from parcelcast.llm.training import (
    Parameters,
    optimise_with_adam,
    sigmoid,
    sum_rows_by_group,
)
from parcelcast.runtime import materialize
from parcelcast.sources.fitted import storable

_STEM_BYTES = 6
_RECURRENCE_WORDS = 200
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN\pS]"
# Chi-squared critical value for one degree of freedom at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_SKETCH_TERMS = 12
_BATCH_ROWS = 256


class Bags(NamedTuple):
    """Binary bags of words, stored as a flat array of term IDs and the size of each bag."""

    terms: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, term_hashes: pa.ListArray, vocabulary: np.ndarray) -> Self:
        """Encode each list of hashes as distinct ``vocabulary`` indices, dropping out-of-vocabulary hashes."""
        vocab_indices = pc.index_in(term_hashes.flatten(), pa.array(vocabulary))
        bag_ids = (
            pc.list_parent_indices(term_hashes)
            .filter(vocab_indices.is_valid())
            .to_numpy()
        )
        bag_ids, term_ids = np.divmod(
            np.unique((bag_ids << 32) + vocab_indices.drop_null().to_numpy()), 2**32
        )
        return cls(term_ids, np.bincount(bag_ids, minlength=len(term_hashes)))

    def owner(self) -> np.ndarray:
        """Return the bag index of each entry in ``terms``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, rows: np.ndarray) -> "Bags":
        """Return the bags at the given row indices."""
        sizes = self.sizes[rows]
        starts = batches.start_offsets(self.sizes)[rows]
        return Bags(
            self.terms[np.repeat(starts, sizes) + batches.positions_within_runs(sizes)],
            sizes,
        )

    def parts(self) -> Iterator[tuple[np.ndarray, "Bags"]]:
        """Yield row indices and their bags in small batches to bound memory usage."""
        for rows in np.array_split(
            np.arange(len(self.sizes)), len(self.sizes) // _BATCH_ROWS + 1
        ):
            yield rows, self.take(rows)

    def among(self, term_ids: np.ndarray, vocab_size: int) -> "Bags":
        """Filter each bag to the vocabulary subset ``term_ids`` and re-encode it as indices into that subset."""
        index_map = np.full(vocab_size, -1, np.int32)
        index_map[term_ids] = np.arange(len(term_ids))
        filtered_terms, sizes = [], []
        for rows, batch in self.parts():
            remapped = index_map[batch.terms]
            filtered_terms.append(remapped[remapped >= 0])
            sizes.append(np.bincount(batch.owner()[remapped >= 0], minlength=len(rows)))
        return Bags(np.concatenate(filtered_terms), np.concatenate(sizes))


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return two hashes per lower-cased word: one for the word and one for its stem, shared by inflected forms.

    If either occurs at least once per ``_RECURRENCE_WORDS`` words in a text, its repeats hash to a separate term.
    This distinguishes frequent use of a word from an incidental mention.
    """
    data, offsets = batches.to_utf8_buffers(
        pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " "))
    )
    words = batches.split_words(
        batches.from_utf8_buffers(_PUNCTUATION_TO_SPACE.take(data), offsets)
    )
    stems = batches.splitmix64(batches.prefix_sort_keys(words.values, _STEM_BYTES))
    hashes = np.column_stack([batches.hash_texts(words.values), stems]).ravel()
    rows = words.owner.repeat(2)
    codes = batches.factorise_keys(hashes + batches.splitmix64(rows))
    is_recurring = batches.duplicate_mask(codes) & (
        np.bincount(codes)[codes] * _RECURRENCE_WORDS >= words.counts[rows]
    )
    hashes[is_recurring] = batches.splitmix64(hashes[is_recurring])
    return batches.split_into_lists(hashes.view(np.int64), 2 * words.counts)


def log_odds(parameters: Parameters, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Return each bag's log odds and latent vector sum. The sum gives all pairwise interactions in linear time."""
    bag_ids = bags.owner()
    vectors = parameters["vectors"]
    n_bags = len(bags.sizes)
    vector_sums = sum_rows_by_group(vectors.take(bags.terms, axis=0), bag_ids, n_bags)
    adjusted_weights = parameters["weights"] - 0.5 * (vectors**2).sum(axis=1)
    weight_sums = np.bincount(bag_ids, adjusted_weights[bags.terms], n_bags)
    return (
        parameters["bias"] + weight_sums + 0.5 * (vector_sums**2).sum(axis=1),
        vector_sums,
    )


def loss_gradients(
    parameters: Parameters, bags: Bags, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean logistic loss."""
    logits, vector_sums = log_odds(parameters, bags)
    errors = (sigmoid(logits) - labels) / len(labels)
    bag_ids = bags.owner()
    vectors = parameters["vectors"]
    weight_grads = np.bincount(bags.terms, errors[bag_ids], len(vectors))
    pair_grads = sum_rows_by_group(
        (errors[:, None] * vector_sums).take(bag_ids, axis=0), bags.terms, len(vectors)
    )
    return {
        "bias": errors.sum(),
        "weights": weight_grads,
        "vectors": pair_grads - weight_grads[:, None] * vectors,
    }


@storable
@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its term hashes. Out-of-vocabulary terms have zero weights and vectors."""

    vocabulary: np.ndarray
    parameters: Parameters

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the text is toxic, preserving all rows and other columns.

        Empty or null texts are scored from the bias alone. Each term counts once regardless of text length, and
        duplicate rows get the same score. Empty input produces empty output.
        """
        return docs.withColumn(
            "score",
            batches.apply_text_udf(docs.sparkSession, self.probabilities, "double"),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        logits, _ = log_odds(
            self.parameters, Bags.of(hashed_terms(texts), self.vocabulary)
        )
        return pa.array(sigmoid(logits))


class _Penalties(NamedTuple):
    """Per-term regularisation strengths for the squared norm (ridge) or norm (lasso) of the weight or vector."""

    weight_ridge: np.ndarray
    weight_lasso: np.ndarray
    vector_ridge: np.ndarray
    vector_lasso: np.ndarray


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a model on a hash sample of at most ``max_examples`` labelled rows, with near-duplicates removed.

    Every sampled term is eligible for a weight and a vector of length ``factors``. G-tests only set the penalties:
    the weaker the evidence that a term is toxic on its own, the more its weight is penalised. Its vector is penalised
    likewise, based on its best pair. Terms significant in neither test, except the ``common_terms`` most frequent,
    get a lasso penalty above the gradient expected by chance, so the model cannot overfit to rare words.
    """

    max_examples: int = 30_000
    common_terms: int = 64
    factors: int = 8
    steps: int = 400
    rate: float = 0.1
    weight_penalty: float = 0.5
    common_term_penalty: float = 2.0
    vector_penalty: float = 16.0
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model to ``labels``, which has one ``label`` per ``doc_id``. With no labels, every text scores 0."""
        examples = self._examples(docs, labels)
        n_docs, n_toxic = examples.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        bias = np.array(
            [np.log((n_toxic + 0.5) / (n_docs - n_toxic + 0.5)) if n_docs else -np.inf]
        )
        if not 0 < n_toxic < n_docs:
            return ToxicityModel(np.empty(0, np.int64), self._initial(bias, 0))
        vocabulary, doc_freqs, term_scores = _compute_term_statistics(
            examples, n_docs, n_toxic
        )
        active_terms, parameters = self._solve(
            bias, *self._collect_bags(examples, vocabulary), doc_freqs, term_scores
        )
        return ToxicityModel(vocabulary[active_terms], parameters)

    def _examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        matched_labels = labels.select("doc_id", "label").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            self.max_examples
        )
        terms = array_distinct(
            batches.apply_text_udf(docs.sparkSession, hashed_terms, "array<long>")
        )
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        sort_key = xxhash64("text", "label").alias("order")
        row_id = monotonically_increasing_id().alias("row")
        hashed = materialize(
            labelled.select(sort_key, row_id, "label", terms.alias("terms"))
        )
        # Near-duplicates usually share their smallest hashes. Deduplicate, or all their words would look significant.
        by_sketch = hashed.groupBy(
            "label", xxhash64(F.slice(sort_array("terms"), 1, _SKETCH_TERMS))
        )
        deduped = by_sketch.agg(
            min_by("row", "order").alias("row"), F.min("order").alias("order")
        ).orderBy("order")
        return hashed.join(
            broadcast(materialize(deduped.limit(self.max_examples).select("row"))),
            "row",
            "left_semi",
        )

    def _collect_bags(
        self, examples: DataFrame, vocabulary: np.ndarray
    ) -> tuple[Bags, np.ndarray]:
        @arrow_udf("array<int>")
        def encode_terms(term_hashes: pa.Array) -> pa.Array:
            bags = Bags.of(term_hashes, vocabulary)
            return batches.split_into_lists(bags.terms.astype(np.int32), bags.sizes)

        table = (
            examples.select("order", "label", encode_terms("terms").alias("terms"))
            .toArrow()
            .sort_by("order")
        )
        terms = table["terms"].combine_chunks()
        bags = Bags(terms.flatten().to_numpy(), terms.value_lengths().to_numpy())
        return bags, table["label"].to_numpy()

    def _initial(self, bias: np.ndarray, n_terms: int) -> Parameters:
        vectors = np.random.default_rng(self.seed).normal(
            0, 0.02, (n_terms, self.factors)
        )
        return {"bias": bias.copy(), "weights": np.zeros(n_terms), "vectors": vectors}

    def _solve(
        self,
        bias: np.ndarray,
        bags: Bags,
        labels: np.ndarray,
        texts: np.ndarray,
        term_scores: np.ndarray,
    ) -> tuple[np.ndarray, Parameters]:
        """Fit all terms with the active-set method and return the active term IDs and their parameters.

        Lasso keeps a term at zero until its gradient exceeds its penalty, so inactive terms need no updates. After
        each fit, the gradients of all terms are checked, and training continues until no new term becomes active.
        """
        penalties = self._penalties(
            texts, term_scores, _score_term_pairs(bags, labels, texts), labels.var()
        )
        active = np.flatnonzero(penalties.vector_lasso == 0)
        parameters = self._initial(bias, len(active))
        lr = self.rate
        while True:
            active_bags = bags.among(active, len(texts))
            self._train(
                parameters,
                active_bags,
                labels,
                _Penalties(*(p[active] / len(labels) for p in penalties)),
                lr,
            )
            weight_grads, vector_grads = _inactive_term_gradients(
                parameters, active_bags, bags, labels, len(texts)
            )
            exceeds_penalty = (weight_grads > penalties.weight_lasso) | (
                vector_grads > penalties.vector_lasso
            )
            if not len(
                new_terms := np.setdiff1d(np.flatnonzero(exceeds_penalty), active)
            ):
                return active, parameters
            # Halve the learning rate so that gradient noise does not keep activating more terms.
            active, lr = np.append(active, new_terms), lr / 2
            parameters["weights"] = np.pad(parameters["weights"], (0, len(new_terms)))
            parameters["vectors"] = np.pad(
                parameters["vectors"], ((0, len(new_terms)), (0, 0))
            )

    def _penalties(
        self, texts: np.ndarray, term_g: np.ndarray, pair_g: np.ndarray, variance: float
    ) -> _Penalties:
        is_exempt = np.maximum(term_g, pair_g) >= _SIGNIFICANCE_THRESHOLD
        is_exempt[np.argsort(-texts, kind="stable")[: self.common_terms]] = True
        noise_floor = ~is_exempt * (
            self.common_term_penalty
            + np.sqrt(_SIGNIFICANCE_THRESHOLD * variance * texts)
        )
        return _Penalties(
            weight_ridge=self.weight_penalty
            * (_SIGNIFICANCE_THRESHOLD / np.maximum(term_g, _SIGNIFICANCE_THRESHOLD))
            ** 2,
            weight_lasso=np.maximum(
                noise_floor,
                self.common_term_penalty * (term_g < _SIGNIFICANCE_THRESHOLD),
            ),
            vector_ridge=self.vector_penalty
            * _SIGNIFICANCE_THRESHOLD
            / np.maximum(pair_g, _SIGNIFICANCE_THRESHOLD),
            vector_lasso=noise_floor * np.sqrt(self.factors),
        )

    def _train(
        self,
        parameters: Parameters,
        bags: Bags,
        labels: np.ndarray,
        penalties: _Penalties,
        lr: float,
    ) -> None:
        rng = np.random.default_rng(self.seed)
        weight_ridge, weight_lasso, vector_ridge, vector_lasso = penalties

        def compute_gradients() -> Parameters:
            rows = rng.choice(len(labels), min(_BATCH_ROWS, len(labels)), replace=False)
            loss_grads = loss_gradients(parameters, bags.take(rows), labels[rows])
            weights = parameters["weights"]
            vectors = parameters["vectors"]
            shrinkage = vector_ridge + vector_lasso / np.maximum(
                np.linalg.norm(vectors, axis=1), 1e-12
            )
            return {
                "bias": loss_grads["bias"],
                "weights": loss_grads["weights"]
                + weight_ridge * weights
                + weight_lasso * np.sign(weights),
                "vectors": loss_grads["vectors"] + shrinkage[:, None] * vectors,
            }

        optimise_with_adam(parameters, compute_gradients, self.steps, lr)


def _inactive_term_gradients(
    parameters: Parameters,
    active_bags: Bags,
    bags: Bags,
    labels: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient magnitudes of the summed loss for the weight and vector of each inactive (zero) term."""
    gradients = np.zeros((1 + parameters["vectors"].shape[1], vocab_size), np.float32)
    for rows, batch in bags.parts():
        logits, sums = log_odds(parameters, active_bags.take(rows))
        errors = sigmoid(logits) - labels[rows]
        for gradient, doc_grads in zip(
            gradients,
            np.vstack([errors, errors * sums.T]).astype(np.float32),
            strict=True,
        ):
            np.add.at(gradient, batch.terms, doc_grads.repeat(batch.sizes))
    return np.abs(gradients[0]), np.sqrt(
        np.einsum("ij,ij->j", gradients[1:], gradients[1:])
    )


def _compute_term_statistics(
    examples: DataFrame, n_docs: int, n_toxic: int
) -> list[np.ndarray]:
    """Return the sorted term hashes, their document frequencies and their one-sided G statistics for toxicity."""
    occurrences = examples.select("label", explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    above_base_rate = col("toxic") * n_docs > col("texts") * n_toxic
    g_score = when(
        above_base_rate, _g_statistic(col("toxic"), col("texts"), n_toxic, n_docs)
    ).otherwise(0.0)
    term_stats = (
        counts.select("term", "texts", g_score.alias("evidence"))
        .toArrow()
        .sort_by("term")
    )
    return [column.to_numpy() for column in term_stats.columns]


def _score_term_pairs(bags: Bags, labels: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return each term's highest G statistic among its pairs that are toxic more often than either term alone.

    ``texts`` holds the document frequencies. To correct for multiple comparisons, the maximum expected by chance
    is subtracted. Pairs are counted in toxic texts first, and pruned if they could not be significant even with
    no occurrences in non-toxic texts.
    """
    toxic_bags, scores = bags.take(np.flatnonzero(labels)), np.zeros(len(texts))
    toxic_counts = np.bincount(toxic_bags.terms, minlength=len(texts))
    toxic_rates = np.maximum(toxic_counts / texts, labels.mean())
    upper_bounds = -2 * toxic_counts * np.log(toxic_rates)
    correction = 4 * np.log(
        max(np.count_nonzero(upper_bounds >= _SIGNIFICANCE_THRESHOLD), 1)
    )
    candidates = np.flatnonzero(upper_bounds >= correction + _SIGNIFICANCE_THRESHOLD)
    toxic_bags, toxic_rates = (
        toxic_bags.among(candidates, len(texts)),
        toxic_rates[candidates],
    )
    term_positions = np.split(
        np.argsort(toxic_bags.terms), np.cumsum(toxic_counts[candidates])
    )
    bag_starts = batches.start_offsets(toxic_bags.sizes)[toxic_bags.owner()]
    doc_bitmaps = np.zeros((len(candidates), len(labels) // 64 + 1), np.uint64)
    for rows, batch in bags.among(candidates, len(texts)).parts():
        word, bit = np.divmod(rows[batch.owner()], 64)
        np.bitwise_or.at(doc_bitmaps, (batch.terms, word), 1 << bit.astype(np.uint64))
    max_scores = np.zeros(len(candidates))
    for i in range(len(candidates)):
        # Bags are sorted, so the entries before a term are its co-occurring terms with lower IDs.
        spans = zip(
            bag_starts[term_positions[i]].tolist(),
            term_positions[i].tolist(),
            strict=True,
        )
        n_toxic = np.bincount(
            np.concatenate([toxic_bags.terms[start:end] for start, end in spans]),
            minlength=i,
        )
        expected = np.maximum(toxic_rates[:i], toxic_rates[i])
        co_terms = np.flatnonzero(
            -2 * n_toxic * np.log(expected) >= correction + _SIGNIFICANCE_THRESHOLD
        )
        pair_counts = np.bitwise_count(doc_bitmaps[co_terms] & doc_bitmaps[i]).sum(
            axis=1
        )
        p_null = expected[co_terms]
        p_obs = np.maximum(n_toxic[co_terms] / pair_counts, expected[co_terms])
        divergence = p_obs * np.log(p_obs / p_null) + (1 - p_obs) * np.log(
            np.maximum(1 - p_obs, 1e-12) / (1 - p_null)
        )
        pair_scores = 2 * pair_counts * divergence - correction
        max_scores[co_terms], max_scores[i] = np.maximum(
            max_scores[co_terms], pair_scores
        ), pair_scores.max(initial=0)
    scores[candidates] = max_scores
    return scores


def _g_statistic(
    toxic_freq: Column, doc_freq: Column, n_toxic: int, n_docs: int
) -> Column:
    """Return the likelihood-ratio (G) statistic for independence between term presence and toxicity."""

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(lit(count) * log(greatest(lit(count), lit(1))) for count in counts)

    non_toxic_freq = doc_freq - toxic_freq
    joint = sum_xlogx(
        toxic_freq,
        non_toxic_freq,
        n_toxic - toxic_freq,
        n_docs - n_toxic - non_toxic_freq,
    )
    return 2 * (
        joint
        - sum_xlogx(doc_freq, n_docs - doc_freq, n_toxic, n_docs - n_toxic)
        + sum_xlogx(n_docs)
    )
