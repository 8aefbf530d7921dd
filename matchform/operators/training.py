"""Fitting multinomial outcome models with Spark ML.

The fitted model matches an L2-penalized multinomial logistic regression with
a summed log loss: minimize  sum_i -ln p(y_i) + 1/(2C) * ||W||^2  over the
standardized features, intercepts unpenalized. Spark's estimator averages the
loss instead, so the same optimum is reached with regParam = 1 / (C * n_train).
Preprocessing follows the training rows only: nulls take the interpolated
median, then (x - mean) / population deviation (1 when zero). A feature with
no value in training is dropped.

The result is a ``PipelineModel`` (a SQL transformer holding the fitted
constants, an assembler, the classifier and the label decoder) that saves and
loads with Spark's own writer, plus the same numbers as an ``OutcomeModel`` so
the catalog scorer can use it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import preprocessing as PP
from matchform.operators.scoring import OutcomeModel

MAX_ITER = 1000
TOL = 1e-10


def _z(f: str) -> str:
    return f"__z_{f}"


def preprocessing_statement(features: Sequence[str], medians: Sequence[float],
                            means: Sequence[float], scales: Sequence[float]) -> str:
    """SQL for a ``SQLTransformer`` that fills and standardizes the features."""
    cols = [f"(coalesce(CAST(`{f}` AS DOUBLE), {m!r}D) - {mu!r}D) / {s!r}D AS `{_z(f)}`"
            for f, m, mu, s in zip(features, medians, means, scales)]
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def fit_outcome_model(train: DataFrame, features: Sequence[str], name: str,
                      label: str = "FTR", c: float = 1.0, max_iter: int = MAX_ITER,
                      tol: float = TOL, weight: str | None = None) -> tuple[OutcomeModel, PipelineModel, int]:
    """Fit preprocessing and classifier on ``train``; returns the model as
    numbers, as a Spark pipeline, and the number of training rows. ``weight``
    names a column that tells how many equal rows each one stands for."""
    train = train.where(F.col(label).isNotNull())
    sizes = dict(train.groupBy(label).agg(F.sum(weight) if weight else F.count(F.lit(1))).collect())
    n_train = sum(sizes.values())
    if n_train == 0:
        raise ValueError("the training set is empty")
    meds = {f: m for f, m in PP.fitted_medians(train, features, weight).items() if m is not None}
    kept = [f for f in features if f in meds]
    if not kept:
        raise ValueError("every feature is null in the training set")
    stats = {r.feature: r for r in PP.scaling_for(train, {f: meds[f] for f in kept}, weight).collect()}
    medians = [float(meds[f]) for f in kept]
    means = [float(stats[f].mean) for f in kept]
    scales = [float(stats[f].scale) for f in kept]

    prep = SQLTransformer(statement=preprocessing_statement(kept, medians, means, scales))
    assembler = VectorAssembler(inputCols=[_z(f) for f in kept], outputCol="features")
    classes = sorted(sizes)
    indexer = StringIndexerModel.from_labels(classes, inputCol=label, outputCol="label_idx")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            regParam=1.0 / (c * n_train), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    prepared = indexer.transform(assembler.transform(prep.transform(train)))
    if weight:
        lr = lr.setWeightCol(weight)
    lr_model = lr.fit(prepared.select("features", "label_idx", *([weight] if weight else [])))
    decoder = IndexToString(inputCol="prediction", outputCol="pred_label", labels=classes)
    pipeline = PipelineModel(stages=[prep, assembler, lr_model, decoder])

    coef = lr_model.coefficientMatrix.toArray()
    model = OutcomeModel(
        name=name, features=tuple(kept), classes=tuple(classes), medians=tuple(medians),
        means=tuple(means), scales=tuple(scales),
        coefficients=tuple(tuple(float(v) for v in row) for row in coef),
        intercepts=tuple(float(v) for v in lr_model.interceptVector.toArray()))
    return model, pipeline, n_train


def pipeline_probabilities(pipeline: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score with a saved pipeline: ``pred_proba_<class>`` and ``pred_FTR``
    (first class on a tie), class order taken from the pipeline's decoder."""
    classes = list(pipeline.stages[-1].getLabels())
    out = pipeline.transform(df).select(*keep, vector_to_array("probability").alias("__p"))
    probs = {c: F.col("__p")[i] for i, c in enumerate(classes)}
    cols = {f"pred_proba_{c}": probs.get(c, F.lit(0.0)) for c in C.RESULT_CLASSES}
    out = out.withColumns(cols).drop("__p")
    label = C.top_label({c: F.col(f"pred_proba_{c}") for c in classes}, tuple(classes))
    return out.withColumn("pred_FTR", label)
