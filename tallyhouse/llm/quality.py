"""Document quality classification using co-training (Blum and Mitchell, 1998).

Each defect type has one classifier for the text and another for the page metadata. In each round,
both score all documents, and each one's confident predictions become pseudo-labels for the other.
Their calibrated scores are combined into the final score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    floor,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
)

from tallyhouse.llm.corpus import exclude_documents
from tallyhouse.llm.logistic import sigmoid
from tallyhouse.llm.quality_features import VIEWS, build_feature_views
from tallyhouse.llm.quality_model import ViewFeatures, DefectModel
from tallyhouse.llm.steps import (
    take_bounded_sample,
    lot,
    materialize,
    materialize_lookup,
    stored_result,
)

DefectModels = Mapping[str, DefectModel]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Only the samples bounded here are collected to the driver.

    At most ``max_labelled`` labelled documents are used, sampled uniformly. Training runs for up to
    ``exchanges`` rounds. In each round, each view labels up to ``pseudo_labels`` documents per
    defect for the other view. These are sampled from predictions that meet the ``confidence``
    threshold, stratified to match the class proportions of the true labels.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 6000
    exchanges: int = 2
    pseudo_labels: int = 500
    confidence: float = 0.95


@stored_result
def score_quality(
    docs: DataFrame, faults: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train defect classifiers from a labelled subset and score every document.

    ``faults`` has ``doc_id`` and one boolean label column per defect, which is null where unknown.
    Returns one row per document with ``doc_id``, each defect's probability as ``<defect>_score``,
    the probability of no defects as ``quality_score``, and ``kept`` (true if that is at least 0.5).

    A text without words has quality 0. Null metadata is a separate category. Conflicting labels
    resolve to true. A defect without both positive and negative examples gets no model and scores
    0. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null
    id are ignored.
    """
    names = [name for name in faults.columns if name != "doc_id"]
    views = materialize(build_feature_views(docs, training.metadata))
    models = co_train(views.filter("n_words > 0"), faults, training)
    score_fields = "".join(f"`{name}_score` double, " for name in names)
    scores = views.mapInArrow(
        partial(_score_batches, names=names, models=models),
        f"doc_id bigint, {score_fields}quality_score double",
    )
    return scores.withColumn("kept", col("quality_score") >= 0.5)


def drop_low_quality_documents(
    docs: DataFrame, faults: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as ``kept``, with all their columns."""
    return exclude_documents(
        docs, score_quality(docs, faults, training).filter("NOT kept")
    )


def co_train(
    views: DataFrame, faults: DataFrame, training: CoTrainingConfig
) -> DefectModels:
    """Fit a model on the materialized ``views`` for each defect with examples of both classes."""
    names = [name for name in faults.columns if name != "doc_id"]
    label_array = array(*(F.max(col(name).cast("double")) for name in names)).alias(
        "verdicts"
    )
    labelled = faults.dropna(how="all", subset=names).groupBy("doc_id").agg(label_array)
    labelled = materialize(labelled.join(views, "doc_id", "left_semi"))
    sample = _collect_sample(
        views, take_bounded_sample(labelled, ["doc_id"], training.max_labelled)
    )
    label_matrix = np.array(sample["verdicts"].to_pylist(), float).reshape(
        -1, len(names)
    )
    true_labels = {
        name: labels
        for name, labels in zip(names, label_matrix.T)
        if {0, 1} <= set(labels)
    }
    if not true_labels:
        return {}

    examples = sample.select(VIEWS)
    labels = {(name, view): true_labels[name] for name in true_labels for view in VIEWS}
    models = _fit_models(examples, labels, true_labels)
    positive_rates = {
        name: float(np.nanmean(y_true)) for name, y_true in true_labels.items()
    }
    labelled_ids = labelled.select("doc_id")
    for _ in range(training.exchanges):
        predictions = views.mapInArrow(
            partial(
                _predict_confident_labels, models=models, confidence=training.confidence
            ),
            "doc_id bigint, fault string, teacher string, label boolean",
        )
        selected = _sample_pseudo_labels(
            materialize(predictions.join(labelled_ids, "doc_id", "left_anti")),
            positive_rates,
            training,
        )
        pseudo_labelled = _collect_sample(views, selected)
        if not len(pseudo_labelled):
            break
        pseudo_labels = pseudo_labelled["lessons"].to_pylist()
        examples = pa.concat_tables([examples, pseudo_labelled.select(VIEWS)])
        labels = {
            key: np.append(existing, _get_pseudo_labels(pseudo_labels, *key))
            for key, existing in labels.items()
        }
        models = _fit_models(examples, labels, true_labels)
        labelled_ids = labelled_ids.union(selected.select("doc_id"))
    return models


def _collect_sample(views: DataFrame, sample: DataFrame) -> pa.Table:
    return views.join(materialize_lookup(sample), "doc_id").toArrow().sort_by("doc_id")


def _fit_models(
    table: pa.Table,
    labels: Mapping[tuple[str, str], np.ndarray],
    true_labels: Mapping[str, np.ndarray],
) -> DefectModels:
    features = {view: ViewFeatures.of(table[view].combine_chunks()) for view in VIEWS}
    return {
        name: DefectModel.fit(
            features,
            {view: labels[name, view] for view in VIEWS},
            np.flatnonzero(~np.isnan(y_true)),
        )
        for name, y_true in true_labels.items()
    }


def _sample_pseudo_labels(
    predictions: DataFrame,
    positive_rates: Mapping[str, float],
    training: CoTrainingConfig,
) -> DataFrame:
    """Sample predictions by defect, view and label, and group them per document as ``lessons``."""
    strata_cols = ["fault", "teacher", "label"]
    rate = map_from_arrays(
        lit(list(positive_rates)), lit(list(positive_rates.values()))
    )[col("fault")]
    quota = floor(training.pseudo_labels * when(col("label"), rate).otherwise(1 - rate))
    sample_key = lot("doc_id", *strata_cols)
    # Small enough to broadcast: there are only four strata per defect (two views, two labels).
    strata_counts = broadcast(predictions.groupBy(*strata_cols).count())
    return materialize(
        predictions.join(strata_counts, strata_cols)
        .filter(sample_key * col("count") < 2 * quota + 100)
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(*strata_cols).orderBy(sample_key)),
        )
        .filter(col("rank") <= quota)
        .groupBy("doc_id")
        .agg(collect_list(struct(*strata_cols)).alias("lessons"))
    )


def _get_pseudo_labels(
    pseudo_labels: Sequence[Sequence[dict]], defect: str, student_view: str
) -> list[float]:
    """Return the other view's pseudo-label for each document, or NaN if there is none."""
    return [
        next(
            (
                x["label"]
                for x in doc_labels
                if x["fault"] == defect and x["teacher"] != student_view
            ),
            np.nan,
        )
        for doc_labels in pseudo_labels
    ]


def _predict_confident_labels(
    batches: Iterable[pa.RecordBatch], models: DefectModels, confidence: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for view in VIEWS:
            features = ViewFeatures.of(batch[view])
            for name, model in models.items():
                probabilities = sigmoid(model.views[view].log_odds(features))
                confident_rows = np.flatnonzero(
                    np.maximum(probabilities, 1 - probabilities) >= confidence
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(confident_rows),
                        "fault": pa.repeat(name, len(confident_rows)),
                        "teacher": pa.repeat(view, len(confident_rows)),
                        "label": probabilities[confident_rows] > 0.5,
                    }
                )


def _score_batches(
    batches: Iterable[pa.RecordBatch], names: Sequence[str], models: DefectModels
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = {view: ViewFeatures.of(batch[view]) for view in VIEWS}
        scores = {f"{name}_score": np.zeros(len(batch)) for name in names}
        scores.update(
            {f"{name}_score": model.chance(features) for name, model in models.items()}
        )
        p_no_defect = np.prod([1 - score for score in scores.values()], axis=0)
        quality = p_no_defect * (batch["n_words"].to_numpy() > 0)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **scores, "quality_score": quality}
        )
