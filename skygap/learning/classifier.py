"""Train, save, apply and evaluate a random forest that predicts a string label."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, current_timestamp, get, lit

from skygap.storage.folders import SharedPath
from skygap.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Replaces null and non-finite feature values. It is below all real values, so a tree can isolate it with a split.
_MISSING_VALUE_SENTINEL = -1e9


@dataclass(frozen=True)
class Classifier:
    """A random forest classifier whose model versions are saved under ``name`` in a warehouse."""

    name: str
    features: Sequence[str]
    trees: int = 20
    depth: int = 6

    def train(
        self, training_df: DataFrame, label_col: str, warehouse: Warehouse
    ) -> None:
        """Fit and save a new model version. Nothing is saved if ``training_df`` is empty."""
        if training_df.isEmpty():
            log.warning("%s: nothing to train on", self.name)
            return
        # Reserving an index for unseen labels gives the forest two classes even if the training data has only one.
        indexer = StringIndexer(
            inputCol=label_col,
            outputCol="label",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        forest = RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, seed=1
        )
        model = Pipeline(stages=[indexer, forest]).fit(self._vectors(training_df))
        model_dir = SharedPath(warehouse.spark, warehouse.model_path(self.name))
        version = len(model_dir.names()) + 1
        model.save(str(model_dir / f"draft-{version:06d}"))
        (model_dir / f"draft-{version:06d}").rename(
            model_dir / f"version-{version:06d}"
        )

    def predict(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Add ``predicted`` and its probability ``confidence`` using the latest saved model, or nulls if none exists."""
        model_dir = SharedPath(warehouse.spark, warehouse.model_path(self.name))
        saved_versions = [
            name for name in model_dir.names() if name.startswith("version-")
        ]
        if not saved_versions:
            return df.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            )
        indexer, forest = PipelineModel.load(str(model_dir / saved_versions[-1])).stages
        return forest.transform(self._vectors(df)).select(
            *df.columns,
            get(lit(list(indexer.labels)), col("prediction").cast("int")).alias(
                "predicted"
            ),
            array_max(vector_to_array("probability")).alias("confidence"),
        )

    def score(
        self, predictions: DataFrame, label_col: str, warehouse: Warehouse
    ) -> float | None:
        """Compute the accuracy of holdout ``predictions`` against ``label_col``, log it, and append it to ``model_scores``."""
        row_count, accuracy = predictions.agg(
            count("*"), F.expr(f"avg(double(predicted = {label_col}))")
        ).first()
        log.info("%s: accuracy %s on %d held-out rows", self.name, accuracy, row_count)
        score_df = warehouse.spark.range(1, numPartitions=1).select(
            lit(self.name).alias("model"),
            current_timestamp().alias("scored_at"),
            lit(row_count).cast("bigint").alias("held_out_rows"),
            lit(accuracy).cast("double").alias("accuracy"),
        )
        warehouse.table("model_scores").append(score_df)
        return accuracy

    def _vectors(self, df: DataFrame) -> DataFrame:
        feature_exprs = {
            f"_{name}": f"if(abs(double({name})) < double('inf'), {name}, {_MISSING_VALUE_SENTINEL}D)"
            for name in self.features
        }
        imputed_df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
        )
        return VectorAssembler(
            inputCols=list(feature_exprs), outputCol="features"
        ).transform(imputed_df)
