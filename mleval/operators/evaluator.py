"""A Spark ML `Evaluator` that computes a whole metric suite per call.

`SuiteEvaluator` can stand in for any stock evaluator, including inside
Spark's own `CrossValidator` and `TrainValidationSplit`. Each `evaluate` runs
the family's full suite as one grouped aggregation, optionally records every
metric and the evaluator settings under a run in the tracking store, and
returns the configured objective metric (the family's default unless
`metricName` is set). `isLargerBetter` follows the metric's direction.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.operators.suite import DEFAULT_OBJECTIVE, evaluate, evaluator_settings, larger_is_better


class SuiteEvaluator(Evaluator):
    family: Param[str] = Param(Params._dummy(), "family", "regression, binary, multiclass, multilabel or ranking", TypeConverters.toString)
    metricName: Param[str] = Param(Params._dummy(), "metricName", "objective metric", TypeConverters.toString)
    metricLabel: Param[float] = Param(Params._dummy(), "metricLabel", "label of a per-label objective", TypeConverters.toFloat)
    labelCol: Param[str] = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol: Param[str] = Param(Params._dummy(), "predictionCol", "prediction (or score) column", TypeConverters.toString)
    probabilityCol: Param[str] = Param(Params._dummy(), "probabilityCol", "class probabilities (multiclass)", TypeConverters.toString)
    weightCol: Param[str] = Param(Params._dummy(), "weightCol", "weight column", TypeConverters.toString)
    k: Param[int] = Param(Params._dummy(), "k", "ranking cut-off", TypeConverters.toInt)
    labelValues: Param[list[float]] = Param(Params._dummy(), "labelValues", "labels of the per-label metrics (default: those found)", TypeConverters.toListFloat)
    beta: Param[float] = Param(Params._dummy(), "beta", "weight of recall in F-measures (multiclass)", TypeConverters.toFloat)
    eps: Param[float] = Param(Params._dummy(), "eps", "smallest probability of the log loss (multiclass)", TypeConverters.toFloat)
    throughOrigin: Param[bool] = Param(Params._dummy(), "throughOrigin", "r2 against zero (regression)", TypeConverters.toBoolean)
    numBins: Param[int] = Param(Params._dummy(), "numBins", "thresholds of approximate areas, 0 for exact ones (binary)", TypeConverters.toInt)
    metricPrefix: Param[str] = Param(Params._dummy(), "metricPrefix", "prefix of recorded metric keys", TypeConverters.toString)
    runId: Param[str] = Param(Params._dummy(), "runId", "run to record metrics under", TypeConverters.toString)
    trackingRoot: Param[str] = Param(Params._dummy(), "trackingRoot", "tracking store root", TypeConverters.toString)

    @keyword_only
    def __init__(
        self,
        *,
        family="regression",
        metricName=None,
        metricLabel=None,
        labelCol="label",
        predictionCol="prediction",
        probabilityCol=None,
        weightCol=None,
        k=10,
        labelValues=None,
        beta=1.0,
        eps=1e-15,
        throughOrigin=False,
        numBins=0,
        metricPrefix="eval/",
        runId=None,
        trackingRoot=None,
    ):
        super().__init__()
        self._setDefault(
            family="regression", labelCol="label", predictionCol="prediction", k=10,
            beta=1.0, eps=1e-15, throughOrigin=False, numBins=0, metricPrefix="eval/",
        )
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _get(self, p):
        return self.getOrDefault(p) if self.isDefined(p) else None

    def objective_name(self) -> str:
        return self._get(self.metricName) or DEFAULT_OBJECTIVE[self._get(self.family)]

    def suite(self, dataset: DataFrame) -> DataFrame:
        """Every metric of the family over `dataset`, as long rows."""
        family = self._get(self.family)
        pred = self._get(self.predictionCol)
        kwargs = dict(
            label=self._get(self.labelCol),
            weight=self._get(self.weightCol),
            k=self._get(self.k),
            labels=self._get(self.labelValues),
            beta=self._get(self.beta),
            eps=self._get(self.eps),
            through_origin=self._get(self.throughOrigin),
            num_bins=self._get(self.numBins),
        )
        if family == "binary":
            kwargs["score"] = pred
            if dict(dataset.dtypes).get(pred) == "vector":
                from pyspark.ml.functions import vector_to_array

                dataset = dataset.withColumn(pred, vector_to_array(pred)[1])
        else:
            kwargs["prediction"] = pred
        if family == "multiclass" and self._get(self.probabilityCol):
            prob = self._get(self.probabilityCol)
            if dict(dataset.dtypes).get(prob) == "vector":
                from pyspark.ml.functions import vector_to_array

                dataset = dataset.withColumn(prob, vector_to_array(prob))
            kwargs["probability"] = prob
        return evaluate(dataset, family, [], self._get(self.metricPrefix), **kwargs)

    def _settings_used(self) -> dict:
        """The columns and options of this evaluator, by their Spark names."""
        family = self._get(self.family)
        prediction = "rawPredictionCol" if family == "binary" else "predictionCol"
        used = {"metricName": self.objective_name(), "labelCol": self._get(self.labelCol), prediction: self._get(self.predictionCol)}
        if self._get(self.weightCol):
            used["weightCol"] = self._get(self.weightCol)
        own = {
            "regression": [self.throughOrigin],
            "binary": [self.numBins],
            "multiclass": [self.beta, self.eps, self.probabilityCol, self.metricLabel, self.labelValues],
            "multilabel": [self.metricLabel, self.labelValues],
            "ranking": [self.k],
        }[family]
        return used | {param.name: self._get(param) for param in own if self.isDefined(param)}

    def _evaluate(self, dataset: DataFrame) -> float:
        suite = self.suite(dataset)
        run_id = self._get(self.runId)
        if run_id:
            from mleval.sinks.store import TrackingStore, new_batch_id, settings_rows

            store = TrackingStore(dataset.sparkSession, self._get(self.trackingRoot))
            batch = new_batch_id()
            target = store.log_metrics(suite.withColumn("run_id", F.lit(run_id)).select("run_id", "key", "value"), batch_id=batch)
            suite = dataset.sparkSession.read.parquet(target).select("key", "metric", "label", "value")
            settings = evaluator_settings(self._get(self.family), **self._settings_used())
            runs = dataset.sparkSession.createDataFrame([(run_id,)], "run_id STRING")
            store.log_params(settings_rows(runs, settings), batch_id=batch)
        metric = self.objective_name()
        label = self._get(self.metricLabel)
        cond = F.col("metric") == metric
        cond = cond & (F.col("label").isNull() if label is None else F.col("label") == float(label))
        row = suite.filter(cond).select("value").first()
        if row is None:
            raise ValueError(f"metric {metric!r} not produced for this data")
        return float(row["value"]) if row["value"] is not None else float("nan")

    def isLargerBetter(self) -> bool:
        return larger_is_better(self.objective_name())
