"""Scoring with saved multinomial outcome models.

A saved model is a handful of numbers per feature and class (medians, means,
scales, coefficients, intercepts). Scoring turns them into literal column
expressions: fill nulls with the median, standardize, take the linear score
per class and a numerically stable softmax. Everything stays inside Spark's
generated code; the parameters travel with the plan, not as a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import columns as C

# Columns that carry the answer and must never reach a model as input.
LABEL_COLUMNS = ("FTR", "true_FTR", "result", "label")


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted preprocessing-and-classifier pair in plain numbers."""

    name: str
    features: tuple[str, ...]
    classes: tuple[str, ...]
    medians: tuple[float, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]
    split: str | None = None
    model_id: int | None = None

    @classmethod
    def from_row(cls, row) -> "OutcomeModel":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            name=d["name"], features=tuple(d["features"]), classes=tuple(d["classes"]),
            medians=tuple(d["medians"]), means=tuple(d["means"]), scales=tuple(d["scales"]),
            coefficients=tuple(tuple(r) for r in d["coefficients"]),
            intercepts=tuple(d["intercepts"]), split=d.get("split"), model_id=d.get("model_id"),
        )

    def as_row(self) -> dict:
        return {"model_id": self.model_id, "name": self.name, "features": list(self.features),
                "classes": list(self.classes), "medians": list(self.medians),
                "means": list(self.means), "scales": list(self.scales),
                "coefficients": [list(r) for r in self.coefficients],
                "intercepts": list(self.intercepts), "split": self.split}


def load_model(models: DataFrame, model_id: int) -> OutcomeModel:
    """Fetch one saved model by id. Only that row (a few dozen numbers)
    reaches the driver."""
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model_id {model_id}: expected one saved model, found {len(rows)}")
    return OutcomeModel.from_row(rows[0])


def model_groups(models: DataFrame, size: int = 20) -> Iterator[list[OutcomeModel]]:
    """All saved models in groups small enough to score in one pass."""
    group = []
    for row in models.orderBy("model_id").toLocalIterator():
        group.append(OutcomeModel.from_row(row))
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def require_features(df: DataFrame, model: OutcomeModel) -> None:
    missing = [f for f in model.features if f not in df.columns]
    if missing:
        raise ValueError(f"model {model.name}: input lacks features {missing}")


def drop_labels(df: DataFrame) -> DataFrame:
    """Remove every label-like column before scoring."""
    return df.drop(*[c for c in LABEL_COLUMNS if c in df.columns])


def standardized(model: OutcomeModel) -> list[Column]:
    """z_j = (x_j, or the median when null, - mean_j) / scale_j."""
    return [
        (F.coalesce(F.col(f).cast("double"), F.lit(float(m))) - F.lit(float(mu))) / F.lit(float(s))
        for f, m, mu, s in zip(model.features, model.medians, model.means, model.scales)
    ]


def _staged_probabilities(df: DataFrame, model: OutcomeModel, tag: str) -> tuple[DataFrame, dict]:
    """Add the model's class probabilities as columns ``__<tag>_p<k>``.

    Computed in stages (standardized features, linear scores, shifted
    exponentials, probabilities), each stage reading the previous columns, so
    no expression is repeated inside another and generated code stays small.
    """
    z = {f"__{tag}_z{j}": e for j, e in enumerate(standardized(model))}
    df = df.withColumns(z)
    zc = [F.col(n) for n in z]
    scores = {}
    for k, (coefs, b) in enumerate(zip(model.coefficients, model.intercepts)):
        s = F.lit(float(b))
        for cj, zj in zip(coefs, zc):
            s = s + F.lit(float(cj)) * zj
        scores[f"__{tag}_s{k}"] = s
    df = df.withColumns(scores)
    sc = [F.col(n) for n in scores]
    top = F.greatest(*sc) if len(sc) > 1 else sc[0]
    df = df.withColumn(f"__{tag}_m", top)
    exps = {f"__{tag}_e{k}": F.exp(c - F.col(f"__{tag}_m")) for k, c in enumerate(sc)}
    df = df.withColumns(exps)
    total = None
    for n in exps:
        total = F.col(n) if total is None else total + F.col(n)
    df = df.withColumn(f"__{tag}_t", total)
    probs = {f"__{tag}_p{k}": F.col(n) / F.col(f"__{tag}_t") for k, n in enumerate(exps)}
    df = df.withColumns(probs)
    scratch = [*z, *scores, f"__{tag}_m", *exps, f"__{tag}_t"]
    return df.drop(*scratch), {c: f"__{tag}_p{k}" for k, c in enumerate(model.classes)}


def score(df: DataFrame, model: OutcomeModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``pred_proba_<class>`` for A, D, H and ``pred_FTR`` (most probable,
    earliest class on a tie). A class the model lacks gets probability 0."""
    require_features(df, model)
    base = df if keep is None else df.select(*keep, *[f for f in model.features if f not in keep])
    staged, names = _staged_probabilities(base, model, "m")
    cols = {f"pred_proba_{c}": F.col(names[c]) if c in names else F.lit(0.0)
            for c in C.RESULT_CLASSES}
    with_p = staged.withColumns(cols).drop(*names.values())
    label = C.top_label({c: F.col(f"pred_proba_{c}") for c in model.classes}, model.classes)
    out = with_p.withColumn("pred_FTR", label)
    return out if keep is None else out.select(*keep, "pred_FTR", *cols)


def score_many(df: DataFrame, models: Sequence[OutcomeModel], keep: Sequence[str]) -> DataFrame:
    """Score every row with every model in one pass: one output row per (row,
    model) with ``model_id``. The fan-out is the number of saved models, a
    small fixed catalog, and the input is scanned once."""
    staged = df
    structs = []
    for i, m in enumerate(models):
        require_features(df, m)
        staged, names = _staged_probabilities(staged, m, f"k{i}")
        structs.append(F.struct(
            F.lit(m.model_id).cast("long").alias("model_id"),
            *[(F.col(names[c]) if c in names else F.lit(0.0)).alias(f"pred_proba_{c}")
              for c in C.RESULT_CLASSES]))
    exploded = staged.select(*keep, F.inline(F.array(*structs)))
    label = C.top_label({c: F.col(f"pred_proba_{c}") for c in C.RESULT_CLASSES})
    return exploded.withColumn("pred_FTR", label)


def with_confidence(df: DataFrame) -> DataFrame:
    """Add ``pred_confidence`` (largest probability) and ``pred_margin`` (lead
    over the runner-up, 0 on a tie)."""
    probs = [F.col(f"pred_proba_{c}") for c in C.RESULT_CLASSES]
    return df.withColumns({"pred_confidence": C.confidence(probs), "pred_margin": C.margin(probs)})


def feature_vector(df: DataFrame, model: OutcomeModel, keep: Sequence[str]) -> DataFrame:
    """The standardized feature array ``z`` a model sees, in its feature order."""
    require_features(df, model)
    return df.select(*keep, F.array(*standardized(model)).alias("z"))
