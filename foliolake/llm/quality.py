"""Score document quality with an additive model that can explain low scores.

Executors extract features from the labelled sample, and the model's small lookup tables are
fitted on those features. Scoring is a single pass over all texts without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from foliolake.llm.additive_model import AdditiveModel, fit_additive_model, probability
from foliolake.llm.batches import with_arrow_columns, to_list_array
from foliolake.llm.text_features import FEATURES, extract_text_features

QUALITY_SCHEMA = {"score": "double", "worst_term": "string"}


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from text alone, joining on ``doc_id``.

    Samples up to ``max_examples`` labels by id hash. Labels other than 0 and 1 are ignored, as are
    those with a null id or no matching document. Identical labels are deduplicated; conflicting
    labels are both kept. With no usable labels, every score is 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
        .orderBy(sample_key, "quality")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = with_arrow_columns(
        examples, "text", _compute_feature_arrays, {"features": "array<float>"}
    )
    # Sort for a deterministic fit, and reapply the limit in case documents have duplicate ids.
    table = (
        features_df.orderBy(sample_key, "quality", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(np.asfortranarray(features), table["quality"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Score the full ``text`` and replace it with the ``QUALITY_SCHEMA`` columns.

    ``score`` is the probability of label 1. ``worst_term`` names the feature or feature pair that
    lowers it the most. Null text is scored as empty. Other columns pass through.
    """
    term_names = np.array(
        [" & ".join(FEATURES[i] for i in term) for term in model.tables], object
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        contributions = model.contributions(extract_text_features(texts))
        return [
            probability(model.intercept + contributions.sum(axis=0)),
            term_names[contributions.argmin(axis=0)],
        ]

    return with_arrow_columns(documents, "text", score_batch, QUALITY_SCHEMA)


def _compute_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )
    ]
