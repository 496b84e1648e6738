"""Renewal-offer response propensity: a logistic regression learned from the Yes/No response
column of the policy file, scoring every record.

Features are the category columns (one-hot, unseen or NULL labels get their own slot) and the
numeric text columns parsed as numbers (missing values imputed with the training median and
flagged). Training is Spark ML's distributed logistic regression: each iteration aggregates
gradients across partitions, so the data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.functions.numbers import parse_decimal

CATEGORY_FEATURES = [
    "state",
    "coverage",
    "education",
    "employment_status",
    "gender",
    "location_code",
    "marital_status",
    "policy_type",
    "policy",
    "renew_offer_type",
    "sales_channel",
    "vehicle_class",
    "vehicle_size",
]
NUMERIC_FEATURES = [
    "customer_lifetime_value",
    "income",
    "monthly_premium_auto",
    "months_since_last_claim",
    "months_since_policy_inception",
    "number_of_open_complaints",
    "number_of_policies",
    "total_claim_amount",
]
LABEL = "_label"


def features(policies: DataFrame, categories: Sequence[str] = CATEGORY_FEATURES, numbers: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Policy rows with the label (1 for 'Yes', 0 for 'No', NULL otherwise), category columns
    with NULL as its own label, and parsed numbers with missing-value flags."""
    cols = {f"_c_{c}": F.coalesce(F.col(c), F.lit("<missing>")) for c in categories}
    for c in numbers:
        cols[f"_n_{c}"] = parse_decimal(c)
        cols[f"_m_{c}"] = parse_decimal(c).isNull().cast("double")
    label = F.when(F.col("response") == "Yes", 1.0).when(F.col("response") == "No", 0.0)
    return policies.withColumns({**cols, LABEL: label})


def pipeline(categories: Sequence[str] = CATEGORY_FEATURES, numbers: Sequence[str] = NUMERIC_FEATURES, reg: float = 0.01) -> Pipeline:
    idx = [f"_i_{c}" for c in categories]
    hot = [f"_h_{c}" for c in categories]
    num = [f"_n_{c}" for c in numbers]
    imp = [f"_p_{c}" for c in numbers]
    flags = [f"_m_{c}" for c in numbers]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=[f"_c_{c}" for c in categories], outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"),
            Imputer(inputCols=num, outputCols=imp, strategy="median"),
            VectorAssembler(inputCols=imp, outputCol="_num"),
            StandardScaler(inputCol="_num", outputCol="_num_scaled"),
            VectorAssembler(inputCols=[*hot, "_num_scaled", *flags], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=LABEL, regParam=reg, maxIter=100),
        ]
    )


def fit(policies: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on the rows whose response is 'Yes' or 'No'."""
    return pipeline(reg=reg).fit(features(policies).where(F.col(LABEL).isNotNull()))


def score(model: PipelineModel, policies: DataFrame) -> DataFrame:
    """Every policy record with ``propensity``, the modelled probability of a 'Yes'."""
    scored = model.transform(features(policies))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*policies.columns, prob.alias("propensity"))


def held_out_auc(policies: DataFrame, seed: int = 7, train_share: float = 0.8) -> tuple[float, float]:
    """(area under ROC on held-out labelled rows, the same for a constant score)."""
    labelled = features(policies).where(F.col(LABEL).isNotNull())
    train, test = labelled.randomSplit([train_share, 1 - train_share], seed=seed)
    model = pipeline().fit(train)
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=LABEL)
    auc = ev.evaluate(model.transform(test))
    const = ev.evaluate(test.withColumn("rawPrediction", F.lit(0.0)))
    return auc, const
