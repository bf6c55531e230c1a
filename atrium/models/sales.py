"""Estimate annual sales for non-reporting stores from features available for all stores."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import CATEGORY_LEVELS
from atrium.models.evaluation import regression_metrics
from atrium.models.features import build_feature_pipeline, repartition_deterministically
from atrium.models.runs import TrainingRun

# Sales follow a power law in area and traffic, so both are log-transformed. Stores without a
# footfall counter get a separate intercept and area slope instead of imputed traffic.
NUMERIC_FEATURES = (
    "ln(gla)",
    "IF(daily_visits > 0, ln(daily_visits), 0)",
    "IF(daily_visits > 0, 0, 1)",
    "IF(daily_visits > 0, 0, ln(gla))",
)
CATEGORICAL_FEATURES = (*CATEGORY_LEVELS, "cur_code")

# Ridge penalty, as an equivalent number of stores. Prevents overfitting on rare categories.
RIDGE_PRIOR_STORES = 10


def predict_store_sales(samples: DataFrame, run: TrainingRun) -> DataFrame:
    """Fit a log-sales model on the "train" split, save it, and predict with the saved model.

    ``predicted_sales`` is in the store's currency. It is null if the currency is missing or the
    training set is empty.
    """
    samples, _ = repartition_deterministically(
        samples.withColumn("log_sales", F.ln("sales_r12m")), "store_code"
    )
    train = samples.where("data_split = 'train'")
    n_train = train.count()
    parameters = {
        "n_samples": n_train,
        "numbers": NUMERIC_FEATURES,
        "labels": CATEGORICAL_FEATURES,
        "ridge": RIDGE_PRIOR_STORES,
    }
    if n_train:
        stages = build_feature_pipeline(
            NUMERIC_FEATURES, CATEGORICAL_FEATURES, one_hot=True
        ).getStages()
        regression = LinearRegression(
            labelCol="log_sales", regParam=RIDGE_PRIOR_STORES / n_train
        )
        model = Pipeline(stages=[*stages, regression]).fit(train)
        predictions = predict_sales(samples, run.save_model("model", model))
        labelled = predictions.where("data_split <> 'unlabelled'")
        split_metrics = regression_metrics(
            labelled, "log_sales", by=["data_split"]
        ).collect()
        parameters["n_features"] = model.stages[-1].numFeatures
        run.record(parameters, {row.data_split: row.asDict() for row in split_metrics})
    else:
        predictions = samples.withColumn("predicted_sales", F.lit(None).cast("double"))
        run.record(parameters, {})
    return predictions.select(
        "store_code", "cur_code", "sales_r12m", "data_split", "predicted_sales"
    )


def predict_sales(stores: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_sales`` from a saved model to rows in the ``build_sales_samples`` schema."""
    predictions = PipelineModel.load(model_path).transform(stores)
    predicted_sales = F.expr("IF(cur_code IS NULL, NULL, exp(prediction))")
    return predictions.withColumn("predicted_sales", predicted_sales)
