"""Learned and statistical reports: capacity group classifier and unit anomaly scores.

The classifier is a Spark ML pipeline (tokenizer, hashed term counts,
multinomial naive Bayes): training is one distributed aggregation of token
counts per label, and scoring is a map over rows, so both scale with the
cluster.  Anomaly scores use per-group medians and median absolute
deviations from mergeable quantile sketches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, functions as F

from capwarden import specs
from capwarden.functions import cleaning as C
from capwarden.operators.joins import broadcast_if_small, null_safe_join
from capwarden.plans.model import CapacityModel
from capwarden.sources.tables import read_capacity

HOLDOUT_SEED = 20260105
ANOMALY_THRESHOLD = 3.5


def _text(c: str):
    return F.lower(F.coalesce(C.strip_outer(c), F.lit("")))


def labelled_split(capacity: DataFrame, seed: int = HOLDOUT_SEED):
    """Distinct labelled records split into training and a held-out tenth by a seeded hash of
    ingest_ord; and the distinct records whose group is missing."""
    rows = capacity.dropDuplicates(["ingest_ord"]).select(
        "ingest_ord", "nom_descripcion_capacidad", C.normalize_text("nom_grupo_capacidad").alias("label"),
        _text("nom_descripcion_capacidad").alias("text"))
    labelled = rows.filter(F.col("label").isNotNull())
    held = F.pmod(F.xxhash64(F.lit(seed), "ingest_ord"), F.lit(10)) == 0
    return labelled.filter(~held), labelled.filter(held), rows.filter(F.col("label").isNull())


def group_classifier() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=1.0),
    ])


def train_group_classifier(capacity: DataFrame, seed: int = HOLDOUT_SEED):
    """Fits the classifier on nine tenths and returns ``(model, held-out accuracy, missing rows)``."""
    train, held, missing = labelled_split(capacity, seed)
    model = group_classifier().fit(train)
    labels = model.stages[0].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=labels)
    scored = decode.transform(model.transform(held))
    acc = scored.agg(F.avg((F.col("predicted_group") == F.col("label")).cast("double")).alias("a")).first().a
    return model, decode, acc, missing


def fill_missing_groups(capacity: DataFrame, seed: int = HOLDOUT_SEED):
    """Predicted groups for records without one, and the held-out accuracy of the model."""
    model, decode, acc, missing = train_group_classifier(capacity, seed)
    predicted = decode.transform(model.transform(missing))
    return predicted.select("ingest_ord", "nom_descripcion_capacidad", "predicted_group"), acc


def anomaly_scores(lines: DataFrame, threshold: float = ANOMALY_THRESHOLD, accuracy: int = 10000) -> DataFrame:
    """Modified z-score of each line's units within its (group, provider class, care level).

    score = 0.6745 * (units - median) / MAD; when the MAD is 0 the mean
    absolute deviation scaled by 1.2533 stands in, and a group whose lines are
    all equal scores 0.  Lines whose |score| exceeds ``threshold`` are flagged.
    The groups' statistics are stored first, so that they are broadcast only if they are few.
    """
    keys = ["service_group", "provider_class", "care_level"]
    med = lines.groupBy(*keys).agg(F.percentile_approx("quantity", 0.5, accuracy).alias("group_median"),
                                   F.count(F.lit(1)).alias("group_lines"))
    dev = null_safe_join(lines, broadcast_if_small(med.checkpoint()), keys, "inner").withColumn(
        "_ad", F.abs(F.col("quantity") - F.col("group_median")))
    spread = dev.groupBy(*keys).agg(F.percentile_approx("_ad", 0.5, accuracy).alias("group_mad"),
                                    F.avg("_ad").alias("_mean_ad"))
    scored = null_safe_join(dev, broadcast_if_small(spread.checkpoint()), keys, "inner")
    diff = (F.col("quantity") - F.col("group_median")).cast("double")
    score = (F.when(F.col("group_mad") > 0, F.lit(0.6745) * diff / F.col("group_mad"))
             .when(F.col("_mean_ad") > 0, diff / (F.lit(1.253314) * F.col("_mean_ad")))
             .otherwise(F.lit(0.0)))
    return scored.select("ingest_ord", "provider_id", *keys, "quantity", "group_median", "group_mad", "group_lines",
                         score.alias("score"), (F.abs(score) > threshold).alias("is_anomaly"))


def scored_lines(model: CapacityModel) -> DataFrame:
    fact = model.matched.dropDuplicates(["ingest_ord"])
    return (fact.join(model.dim_provider.select("provider_id", "provider_class"), "provider_id")
            .select("ingest_ord", "provider_id", C.normalize_text("service_code").alias("service_group"),
                    "provider_class", C.strip_outer("num_nivel_atencion").alias("care_level"), "quantity"))


def run_service_group_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fills missing capacity groups of the extract under ``root`` and logs the held-out accuracy."""
    from capwarden.warehouse.refresh import RunLogger
    from capwarden.warehouse.store import Warehouse

    predicted, acc = fill_missing_groups(read_capacity(spark, root))
    RunLogger(Warehouse.fresh(spark, "classifier")).log(
        "service_group_classifier", 0, 0, 0, 0, specs.STATUS_OK if acc >= 0.95 else specs.STATUS_WARN,
        f"held-out accuracy {acc:.4f}")
    return predicted


def run_capacity_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unit anomaly scores of the capacity fact built from the extracts under ``root``."""
    return anomaly_scores(scored_lines(CapacityModel.from_root(spark, root, extra=("num_nivel_atencion",))))
