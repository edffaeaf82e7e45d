"""Models that predict the risk of missing grade A and impute boroughs from coordinates."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from platewatch.analytics.totals import SCORED_AND_DATED
from platewatch.functions import geo
from platewatch.functions.grades import GRADE_B_MIN_SCORE
from platewatch.functions.sql import literal, aliased_columns
from platewatch.functions.text import label, trim_to_null
from platewatch.operators.skew import salted_join
from platewatch.runtime import materialize, repartition_if_needed
from platewatch.sources.tables import StoreTables

_CATEGORICAL_FEATURES = ("inspection_type", "boro", "cuisine_description", "nta")

# Pseudo-count of inspections that shrinks history features towards zero. ``familiarity`` is the shrinkage factor.
_PRIOR_VISITS = 3
_PRIOR_DAYS_WINDOW = "OVER (PARTITION BY camis ORDER BY inspection_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_HISTORY_FEATURES = {
    "familiarity": f"sum(n) {_PRIOR_DAYS_WINDOW} / (sum(n) {_PRIOR_DAYS_WINDOW} + {_PRIOR_VISITS})",
    "past_outcomes": f"sum(outcomes) {_PRIOR_DAYS_WINDOW} / (sum(n) {_PRIOR_DAYS_WINDOW} + {_PRIOR_VISITS})",
    "past_margins": f"sum(margins) {_PRIOR_DAYS_WINDOW} / (sum(n) {_PRIOR_DAYS_WINDOW} + {_PRIOR_VISITS})",
    "last_outcome": f"last(outcomes / n) {_PRIOR_DAYS_WINDOW}",
}

# Borough votes are counted on grids with cells of 2**n lattice steps, from about 300 m to the whole bounding box.
# A vote on one grid has 64 times the weight of a vote on the next coarser grid, whose cells have 16 times the area.
_VOTING_LEVELS = (15, 17, 19, 21, 23)
_FINER_VOTE_WEIGHT = 64


def build_risk_features(tables: StoreTables) -> DataFrame:
    """Build one row per scored, dated inspection with the ``missed_a`` label and features known before that day.

    History features use a window over one row per restaurant and day. This prevents leakage from same-day
    inspections and bounds the window size by the number of days.
    """
    inspections_df = tables.inspections.filter(SCORED_AND_DATED).selectExpr(
        "id AS inspection_id",
        "camis",
        "inspection_date",
        "inspection_type",
        "score",
        f"score >= {GRADE_B_MIN_SCORE} AS missed_a",
    )
    history_df = (
        inspections_df.groupBy("camis", "inspection_date")
        .agg(
            *aliased_columns(
                n="count(*)",
                outcomes="sum(IF(missed_a, 1, -1))",
                margins=f"sum(ln((greatest(score, 0) + 1) / {GRADE_B_MIN_SCORE}))",
            )
        )
        .select(
            "camis",
            "inspection_date",
            *aliased_columns(
                **{
                    name: f"coalesce({feature_expr}, 0D)"
                    for name, feature_expr in _HISTORY_FEATURES.items()
                }
            ),
        )
        .join(tables.restaurants, "camis")
    )
    return salted_join(
        inspections_df,
        history_df,
        ["camis", "inspection_date"],
        row_key="inspection_id",
    ).select(
        "inspection_id",
        "camis",
        "inspection_date",
        "missed_a",
        *_HISTORY_FEATURES,
        *aliased_columns(**{name: label(name) for name in _CATEGORICAL_FEATURES}),
    )


def train_risk_model(features_df: DataFrame, cutoff_date: date) -> PipelineModel:
    """Train a logistic regression on the inspections dated before ``cutoff_date``.

    Feature hashing handles unseen categories without a vocabulary. One featureless example per class is added as a
    prior, so the model can still be fitted when the training set is empty or has only one class.
    """
    feature_cols = [*_HISTORY_FEATURES, *_CATEGORICAL_FEATURES]
    train_df = features_df.filter(
        f"inspection_date < {literal(cutoff_date)}"
    ).selectExpr("*", "CAST(missed_a AS DOUBLE) AS label")
    prior_df = features_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(id AS DOUBLE) AS label"
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**12
    )
    hashed_df = hasher.transform(
        repartition_if_needed(train_df, "inspection_id").unionByName(
            prior_df, allowMissingColumns=True
        )
    )
    classifier = LogisticRegression(
        regParam=0.001,
        standardization=False,
        maxIter=25,
        tol=1e-4,
        probabilityCol="chances",
    )
    return PipelineModel(
        [hasher, classifier.fit(materialize(hashed_df.select("label", "features")))]
    )


def predict_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return the predicted ``probability`` that each inspection misses grade A, along with the actual outcome."""
    probability = vector_to_array("chances")[1].alias("probability")
    return model.transform(features_df).select(
        "inspection_id", "camis", "missed_a", probability
    )


def evaluate_risk_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the prediction count, ROC AUC, and the predicted and actual rates of missing grade A.

    The ROC curve is built from 10,000 probability bins to avoid sorting the predictions.
    """
    return (
        predictions_df.groupBy(*aliased_columns(bin="floor(probability * 10000)"))
        .agg(
            *aliased_columns(
                missed="count_if(missed_a)",
                passed="count_if(NOT missed_a)",
                expected="sum(probability)",
            )
        )
        .selectExpr("*", "sum(passed) OVER (ORDER BY bin) - passed / 2 AS outranked")
        .agg(
            *aliased_columns(
                inspections="coalesce(sum(missed + passed), 0)",
                auc="try_divide(try_divide(sum(missed * outranked), sum(missed)), sum(passed))",
                predicted_share="sum(expected) / sum(missed + passed)",
                true_share="sum(missed) / sum(missed + passed)",
            )
        )
    )


def impute_boroughs(restaurants_df: DataFrame) -> DataFrame:
    """Return the recorded, predicted and filled-in borough for each restaurant within the map bounds.

    The prediction is a weighted vote in which nearby restaurants count far more than distant ones. A restaurant's
    own vote is excluded (leave-one-out), so a mismatch suggests that the recorded borough is wrong. Votes are
    aggregated per grid cell, so the model's size depends on the map extent rather than the row count.
    """
    finest_level = _VOTING_LEVELS[0]
    cell_exprs = {
        f"cell_{axis}": f"shiftright({coord_expr}, {finest_level})"
        for axis, coord_expr in geo.LATTICE_POINT.items()
    }
    locations_df = restaurants_df.filter(geo.IN_MAP_BOX).select(
        "camis",
        *aliased_columns(stated="coalesce(upper(trim(boro)), '')", **cell_exprs),
    )
    cell_counts_df = materialize(
        locations_df.groupBy(*cell_exprs, "stated").agg(*aliased_columns(n="count(*)"))
    )

    grid_structs = ", ".join(
        f"struct({level - finest_level} AS zoom, {float(_FINER_VOTE_WEIGHT) ** -rank}D AS weight)"
        for rank, level in enumerate(_VOTING_LEVELS)
    )
    grid_cells_df = cell_counts_df.selectExpr(
        "*", f"inline(array({grid_structs}))"
    ).selectExpr(
        "*",
        "shiftright(cell_y, zoom) AS block_y",
        "shiftright(cell_x, zoom) AS block_x",
    )
    votes_df = (
        grid_cells_df.filter("stated != ''")
        .selectExpr("*", geo.NEIGHBOUR_CELL_OFFSETS)
        .groupBy(
            "zoom",
            *aliased_columns(
                block_y="block_y + dy", block_x="block_x + dx", candidate="stated"
            ),
        )
        .agg(*aliased_columns(votes="sum(n)"))
    )
    predictions_df = (
        grid_cells_df.join(votes_df, ["zoom", "block_y", "block_x"])
        .groupBy(*cell_exprs, "stated", "candidate")
        .agg(
            *aliased_columns(
                support="sum(weight * (votes - IF(candidate = stated, 1, 0)))"
            )
        )
        .groupBy(*cell_exprs, "stated")
        .agg(
            *aliased_columns(
                predicted_boro="min_by(candidate, struct(-support, candidate))"
            )
        )
    )
    return salted_join(
        locations_df,
        predictions_df,
        [*cell_exprs, "stated"],
        row_key="camis",
        how="left",
    ).select(
        "camis",
        *aliased_columns(
            known_boro=trim_to_null("stated"),
            predicted_boro="predicted_boro",
            filled_boro=f"coalesce({trim_to_null('stated')}, predicted_boro)",
        ),
    )


def evaluate_borough_imputation(imputed_df: DataFrame) -> DataFrame:
    """Return one row with the count of restaurants that have a recorded borough and the prediction accuracy on them."""
    return imputed_df.agg(
        *aliased_columns(
            labelled="count(known_boro)",
            agreement="avg(CAST(predicted_boro = known_boro AS INT))",
        )
    )
