"""Text classifiers trained on human labels, as Spark ML pipelines.

Features are hashed token counts (words of the page text, plus URL path
tokens where the page address carries the signal) weighted by IDF; the model
is a multinomial logistic regression.  Training and prediction are
distributed Spark ML jobs; the fitted model is small (classes x features) and
is shipped to the tasks that score every page.

Models are trained on a seeded four fifths of the labelled rows, so the
remaining fifth is genuinely held out: :func:`holdout_accuracy` and
:func:`macro_f1` measure on it, and results repeat exactly for a given seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import urls

WORD_PATTERN = r"[\p{L}\p{M}]+"
HOLDOUT_FRACTION = 0.2
SEED = 42


def word_tokens(text: Column, prefix: str = "") -> Column:
    """Lower-cased letter runs of a text, optionally prefixed."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda t: F.concat(F.lit(prefix), t)) if prefix else found


def url_tokens(url: Column) -> Column:
    """Tokens of a URL's decoded, lower-cased path, with markers for the root
    page and the path depth."""
    p = urls.decoded_lower_path(url)
    path_only = F.regexp_replace(p, r"[?#].*$", "")
    depth = F.size(F.filter(F.split(path_only, "/"), lambda s: s != ""))
    return F.concat(
        word_tokens(path_only, "u:"),
        F.array(F.concat(F.lit("depth:"), depth.cast("string"))),
    )


def split_labelled(labelled: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(train, holdout): a seeded split of labelled rows by a hash of their id.

    Hashing the id (not a random draw per row) makes the split independent of
    partitioning and repeatable across runs.
    """
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1000)) / 1000.0
    marked = labelled.withColumn("_holdout", bucket < HOLDOUT_FRACTION)
    return marked.where(~F.col("_holdout")).drop("_holdout"), marked.where(F.col("_holdout")).drop("_holdout")


def fit_classifier(train: DataFrame, features: int = 1 << 16, reg: float = 0.01, iterations: int = 60,
                   method: str = "logistic") -> PipelineModel:
    """Fit label <- tokens.  ``train`` has ``tokens`` (array<string>) and ``label``.

    ``method`` is ``logistic`` (IDF-weighted features, multinomial logistic
    regression) or ``bayes`` (raw counts, multinomial naive Bayes, which
    needs fewer labelled rows per class).
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc", handleInvalid="keep")
    hashing = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features)
    if method == "bayes":
        stages = [indexer, hashing, NaiveBayes(featuresCol="tf", labelCol="label_index", smoothing=0.1)]
    else:
        stages = [
            indexer, hashing, IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_index", regParam=reg, maxIter=iterations,
                               family="multinomial"),
        ]
    pipeline = Pipeline(stages=stages)
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    ])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``tokens`` gains ``predicted`` and ``probability`` (of it).

    A missing token array scores as an empty one: the optimizer may evaluate
    the feature stage on rows that a later join or filter removes.
    """
    from pyspark.ml.functions import vector_to_array

    safe = rows.withColumn("tokens", F.coalesce(F.col("tokens"), F.array().cast("array<string>")))
    scored = model.transform(safe)
    return scored.withColumn("probability", F.array_max(vector_to_array(F.col("probability")))).drop(
        "tf", "features", "rawPrediction", "prediction", "label_index"
    )


def holdout_accuracy(model: PipelineModel, holdout: DataFrame) -> float:
    """Share of held-out rows whose prediction equals the label."""
    row = predict(model, holdout).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()
    return float(row[0] or 0.0)


def macro_f1(model: PipelineModel, holdout: DataFrame) -> float:
    """Macro-averaged F1 over the labels that occur in the held-out rows."""
    pred = predict(model, holdout).select("label", "predicted")
    hit = F.col("label") == F.col("predicted")
    by_label = pred.groupBy(F.col("label").alias("c")).agg(
        F.count_if(hit).alias("tp"), F.count_if(~hit).alias("fn")
    )
    by_prediction = pred.where(~hit).groupBy(F.col("predicted").alias("c")).agg(F.count(F.lit(1)).alias("fp"))
    stats = by_label.join(by_prediction, "c", "left").fillna(0, ["fp"])
    f1 = F.when(F.col("tp") > 0, 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
    return float(stats.agg(F.avg(f1)).first()[0] or 0.0)
