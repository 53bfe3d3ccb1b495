"""Model registry that saves fitted models in the warehouse to decouple scoring from training."""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import NotBuiltError, Warehouse


def _model_metadata_key(name: str) -> str:
    return f"model.{name}"


def fit_and_store(
    warehouse: Warehouse, name: str, pipeline: Pipeline, train_df: DataFrame
) -> None:
    """Fit and save a model, and register it as the current version of ``name``.

    If the training data is empty, the model is registered with a location of ``None``.
    """
    location = None
    if not train_df.isEmpty():
        location = f"models/{name}/{uuid4().hex}"
        pipeline.fit(train_df).save(f"{warehouse.folder}/{location}")
    warehouse.commit({}, {_model_metadata_key(name): location})


def score(
    warehouse: Warehouse, name: str, df: DataFrame, output_col: str, prediction: Column
) -> DataFrame:
    """Apply the saved model and add ``prediction``, evaluated on its output, as ``output_col``.

    The column is 0 if the model had no training data.
    """
    if _model_metadata_key(name) not in warehouse.notes:
        raise NotBuiltError(f"model {name} has not been trained in {warehouse.folder}")
    location = warehouse.notes[_model_metadata_key(name)]
    if location is None:
        return df.withColumn(output_col, F.lit(0.0))
    model = PipelineModel.load(f"{warehouse.folder}/{location}")
    return model.transform(df).select(*df.columns, prediction.alias(output_col))
