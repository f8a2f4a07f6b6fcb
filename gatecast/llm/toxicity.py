"""k-nearest-neighbour toxicity scoring that returns the matched labelled examples as evidence.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its language and
topic. The TF-IDF space is therefore restricted by supervised feature selection (Yang and Pedersen,
"A Comparative Study on Feature Selection in Text Categorization"). Cosine similarity search in that space is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import to_list_array, find_run_offsets, expand_segment_indices
from gatecast.llm.nearest_examples import (
    NEAREST,
    ExampleIndex,
    PartitionedExampleIndex,
    index_examples,
)
from gatecast.llm.tables import select_id_and_text
from gatecast.llm.words import make_text_udf, extract_normalized_words, iter_text_slices
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.joins import lookup_join
from gatecast.operators.tally import repartition_for_training, build_frequency_table
from gatecast.session import checkpoint

# Longer words also emit a prefix stem of this length, so rare variants of the same slur share a feature.
_STEM_BYTES = 5
# A term must be this many times more frequent in toxic examples than in clean ones, with G-test p < 0.0001.
_MIN_LIFT = 10
_MIN_G_STATISTIC = 15.14
# It must also precede this many distinct words, which filters out terms from a single heavily duplicated text.
_MIN_CONTEXTS = 3
# Initial value and regularisation target for calibration: (intercept, toxic vote slope, clean vote slope).
_PRIOR_CALIBRATION = (-2.0, 3.0, -3.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected terms, an index of examples containing any of them, and calibration parameters."""

    terms: np.ndarray
    examples: ExampleIndex | PartitionedExampleIndex
    neighbours: int
    calibration: tuple[float, float, float] = _PRIOR_CALIBRATION

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and ``evidence`` for each row of ``docs``.

        ``evidence`` lists the nearest examples, most similar first. Each votes for its label, weighted by squared
        cosine similarity. Texts are not truncated. A text that is null, empty or has no selected term gets no
        evidence and the low baseline score learned from such examples. Empty input gives an empty result. No
        shuffle is needed unless there are too many examples for one task.
        """
        evidence = F.transform(NEAREST, lambda example: example.dropFields("main_term"))
        with_neighbours = self._with_nearest(select_id_and_text(docs))
        return with_neighbours.select(
            "doc_id",
            self._chance(F.col(NEAREST)).alias("score"),
            evidence.alias("evidence"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
        return (
            self._with_nearest(docs)
            .filter(self._chance(F.col(NEAREST)) < threshold)
            .drop(NEAREST)
        )

    def _with_nearest(self, docs: DataFrame) -> DataFrame:
        return self.examples.with_nearest(
            docs, _term_counts_column(self.terms), self.neighbours
        )

    def _chance(self, evidence: Column) -> Column:
        intercept, toxic_slope, clean_slope = self.calibration
        margin = (
            intercept
            + toxic_slope * _weighted_vote(evidence, True)
            + clean_slope * _weighted_vote(evidence, False)
        )
        return 1 / (1 + F.exp(-margin))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, neighbours: int = 15, max_terms: int = 20_000
) -> ToxicityModel:
    """Fit a model on the rows of ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Every labelled id is used as an example, and at most ``max_terms`` terms are selected.
    Document frequencies are computed over all of ``docs``. Scores are calibrated by logistic regression on
    leave-one-out votes.

    Other label values, null ids and null texts carry no training signal. An id with conflicting labels is treated
    as toxic, and an id with multiple texts is indexed once. If either class is missing, no terms are selected and
    all texts get the same score.
    """
    texts = select_id_and_text(docs)
    doc_labels = labels.filter(F.col("toxic").cast("double").isin(0, 1)).select(
        F.col("doc_id").cast("long"), "toxic"
    )
    doc_labels = doc_labels.join(texts.select("doc_id").distinct(), "doc_id").groupBy(
        "doc_id"
    )
    doc_labels = checkpoint(
        doc_labels.agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    n_toxic, n_clean = _count_labels(doc_labels)

    terms = _select_terms(
        lookup_join(texts, doc_labels, "doc_id"), n_toxic, n_clean, max_terms
    )
    vectors = checkpoint(
        texts.select("doc_id", _term_counts_column(terms).alias("counts"))
    )
    doc_freqs = np.zeros(len(terms))
    for term, doc_freq in (
        vectors.select(F.explode("counts.term").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[term] = doc_freq
    idf = np.log((1 + vectors.count()) / (1 + doc_freqs)) + 1

    examples = lookup_join(
        vectors.filter(F.size("counts") > 0), doc_labels, "doc_id"
    ).groupBy("doc_id", "toxic")
    examples = checkpoint(examples.agg(F.max("counts").alias("counts")))
    model = ToxicityModel(
        terms, index_examples(examples, idf, neighbours + 1), neighbours
    )
    return replace(
        model,
        calibration=_fit_platt_scaling(
            _compute_leave_one_out_votes(model, examples, n_toxic, n_clean)
        ),
    )


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hash, text index and next-word hash for every occurrence of a word or stem."""
    words = extract_normalized_words(texts)
    word_hashes = words.hashes()
    text_idx = expand_segment_indices(words.counts)[0]
    long_idx = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stem_hashes = replace(
        words, starts=words.starts[long_idx], ends=words.starts[long_idx] + _STEM_BYTES
    ).hashes()
    word_idx = np.concatenate([np.arange(len(word_hashes)), long_idx])
    next_hashes = np.roll(word_hashes, -1)
    next_hashes[words.borders[1:][words.counts > 0] - 1] = 0
    return (
        np.concatenate([word_hashes, stem_hashes]).view(np.int64),
        text_idx[word_idx],
        next_hashes[word_idx],
    )


def _count_term_frequencies(texts: pa.Array, terms: np.ndarray) -> pa.ListArray:
    """Return sparse term counts for each text, identifying each term by its index in ``terms``."""
    hashes, text_idx, _ = _extract_term_occurrences(texts)
    term_idx = (
        pc.index_in(hashes, value_set=pa.array(terms, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    packed_keys, counts = np.unique(
        text_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [packed_keys.astype(np.int32), counts.astype(np.int32)], ["term", "count"]
    )
    return to_list_array(
        entries, np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    )


def _term_counts_column(terms: np.ndarray) -> Column:
    count_terms = make_text_udf(
        lambda texts: _count_term_frequencies(texts, terms),
        "array<struct<term int, count int>>",
    )
    return count_terms(F.col("text").cast("string"))


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per term: toxic and clean document counts, and a 64-bit bitmap of next-word hashes."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            hashes, text_idx, next_hashes = _extract_term_occurrences(
                batch["text"][text_slice]
            )
            encoded = pc.dictionary_encode(hashes)
            term_idx, n_terms = encoded.indices.to_numpy().astype(np.int64), len(
                encoded.dictionary
            )
            contexts = np.zeros(n_terms, np.uint64)
            np.bitwise_or.at(
                contexts, term_idx, np.uint64(1) << (next_hashes & np.uint64(63))
            )
            packed_keys = np.sort(text_idx << 32 | term_idx)
            text_idx, term_idx = np.divmod(
                packed_keys[find_run_offsets(packed_keys)[:-1]], 2**32
            )
            is_toxic = batch["toxic"][text_slice].to_numpy(zero_copy_only=False)[
                text_idx
            ]
            toxic, clean = (
                np.bincount(term_idx[mask], minlength=n_terms)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic,
                    "clean": clean,
                    "contexts": contexts.view(np.int64),
                }
            )


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> np.ndarray:
    """Return the hashes of the terms most significantly associated with the toxic class, ranked by G-statistic."""
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64)
    stats = examples.mapInArrow(
        _aggregate_term_stats, "term long, toxic long, clean long, contexts long"
    ).groupBy("term")
    stats = stats.agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean")),
        F.bit_or("contexts").alias("seen"),
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    contingency = [
        (toxic, n_toxic * pooled_rate),
        (clean, n_clean * pooled_rate),
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0))
        for observed, expected in contingency
    )
    significant = stats.filter(
        (toxic / n_toxic >= _MIN_LIFT * clean / n_clean)
        & (F.bit_count("seen") >= _MIN_CONTEXTS)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    return np.array(
        [
            row.term
            for row in significant.orderBy(g_statistic.desc(), "term").take(max_terms)
        ],
        np.int64,
    )


def _weighted_vote(evidence: Column, toxic: bool) -> Column:
    class_neighbours = F.filter(evidence, lambda example: example.toxic == toxic)
    return F.log1p(
        F.aggregate(
            class_neighbours, F.lit(0.0), lambda acc, example: acc + example.cosine**2
        )
    )


def _compute_leave_one_out_votes(
    model: ToxicityModel, examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return a frequency table of leave-one-out votes and labels. Examples with no selected term get zero votes."""
    spark = examples.sparkSession
    repartitioned = examples.repartition(spark.sparkContext.defaultParallelism)
    with_neighbours = model.examples.with_nearest(
        repartitioned, F.col("counts"), model.neighbours + 1
    )
    neighbours = F.slice(
        F.filter(NEAREST, lambda example: example.example_id != F.col("doc_id")),
        1,
        model.neighbours,
    )
    votes = with_neighbours.select(
        _weighted_vote(neighbours, True).alias("toxic_vote"),
        _weighted_vote(neighbours, False).alias("clean_vote"),
        "toxic",
    )
    votes = build_frequency_table(votes, votes.columns)
    n_indexed_toxic, n_indexed_clean = _count_labels(examples)
    zero_vote_rows = [
        (0.0, 0.0, True, n_toxic - n_indexed_toxic),
        (0.0, 0.0, False, n_clean - n_indexed_clean),
    ]
    votes = votes.sortWithinPartitions(*votes.columns).union(
        create_small_dataframe(spark, zero_vote_rows, votes.schema)
    )
    return repartition_for_training(checkpoint(votes))


def _fit_platt_scaling(votes: DataFrame) -> tuple[float, float, float]:
    """Fit Platt scaling to the toxic and clean votes using Newton's method with backtracking."""
    params = np.array(_PRIOR_CALIBRATION)
    loss, gradient, hessian = _calibration_loss(votes, params)
    while True:
        step = np.linalg.solve(hessian, gradient)
        # On very large datasets, a smaller improvement would be lost to floating-point error in the loss.
        if gradient @ step < max(1e-6, 1e-12 * loss):
            return tuple((params - step).tolist())
        while (trial := _calibration_loss(votes, params - step))[0] > loss:
            step /= 2
        params, (loss, gradient, hessian) = params - step, trial


def _calibration_loss(
    votes: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularised log loss, gradient and Hessian at ``params`` from one row of partial sums per task."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(3)
        hessian = np.zeros((3, 3))
        for batch in batches:
            *vote_columns, is_toxic, sample_weights = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            features = np.column_stack([np.ones(len(batch)), *vote_columns])
            margins = features @ params
            probabilities = np.exp(-np.logaddexp(0, -margins))
            loss += sample_weights @ (np.logaddexp(0, margins) - is_toxic * margins)
            gradient += features.T @ (sample_weights * (probabilities - is_toxic))
            hessian += (
                features.T * sample_weights * probabilities * (1 - probabilities)
            ) @ features
        yield pa.record_batch(
            {"loss": [loss], "gradient": [gradient], "hessian": [hessian.ravel()]}
        )

    partial_sums = votes.mapInArrow(
        aggregate_partition,
        "loss double, gradient array<double>, hessian array<double>",
    ).collect()
    loss, gradient, hessian = (np.sum(column, axis=0) for column in zip(*partial_sums))
    prior_delta = params - _PRIOR_CALIBRATION
    return (
        loss + prior_delta @ prior_delta / 2,
        gradient + prior_delta,
        hessian.reshape(3, 3) + np.eye(3),
    )
