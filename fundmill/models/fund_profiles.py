"""Classify and cluster funds using only features derived from their prices."""

from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.finance import annualized_volatility_pct, correlation
from fundmill.models.learning import (
    repartition_deterministically,
    null_if_jump,
    with_features,
)
from fundmill.operators.returns import price_returns
from fundmill.scratch import materialize
from fundmill.session import cached, run_concurrently

MIN_CLASSIFIED_PRICES = 60
MIN_STYLE_DAYS = 120
N_STYLES = 6
# K-means can converge to a poor local optimum, so keep the best of this many initializations.
N_STARTS = 4

STYLE_FEATURES = ["log_volatility", "index_corr", "up_share"]


def _compute_fund_features(
    prices: DataFrame, rate_returns: DataFrame, index_returns: DataFrame
) -> DataFrame:
    """Compute ``n_prices`` and the risk, consistency and benchmark exposure features for each fund."""
    returns = price_returns(prices).withColumn(
        "log_return", null_if_jump(F.col("log_return"))
    )
    for name, benchmark in (("rate", rate_returns), ("index", index_returns)):
        returns = returns.join(
            F.broadcast(benchmark.select("ref_date", F.col("log_return").alias(name))),
            "ref_date",
            "left",
        )
    fund_return = F.col("log_return")
    index_return = F.col("index")
    excess_return = fund_return - F.col("rate")
    return returns.groupBy("cnpj").agg(
        F.count("*").alias("n_prices"),
        F.avg(F.datediff("ref_date", "base_date")).alias("days_between_prices"),
        F.log(F.stddev_samp(excess_return)).alias("log_volatility"),
        F.avg(F.log(F.abs(excess_return))).alias("log_typical_move"),
        F.avg(F.signum(fund_return)).alias("direction"),
        F.try_divide(F.avg(excess_return), F.stddev_samp(excess_return)).alias(
            "information_ratio"
        ),
        correlation(fund_return, index_return).alias("index_corr"),
        F.avg(F.signum(excess_return * index_return)).alias("index_agreement"),
        F.try_divide(
            F.regr_sxy(fund_return, index_return), F.regr_sxx(fund_return, index_return)
        ).alias("index_beta"),
        correlation(fund_return, F.col("rate")).alias("rate_corr"),
    )


def predict_classes(
    prices: DataFrame,
    register: DataFrame,
    rate_returns: DataFrame,
    index_returns: DataFrame,
) -> DataFrame:
    """Predict each fund's class with a random forest trained only on features of its valid prices.

    Funds whose id ends in 0 or 5 are ``held_out`` of training, so that accuracy can be measured.
    """
    features = _compute_fund_features(prices, rate_returns, index_returns)
    funds = materialize(
        features.filter(F.col("n_prices") >= MIN_CLASSIFIED_PRICES)
        .join(register.select("cnpj", "classe"), "cnpj", "left")
        .withColumn("held_out", F.right("cnpj", F.lit(1)).isin("0", "5"))
    )
    funds = with_features(
        funds,
        [F.col(name) for name in features.columns if name not in ("cnpj", "n_prices")],
    )
    base_cols = ["cnpj", "classe", "held_out"]
    train_df = funds.filter(F.isnotnull("classe") & ~F.col("held_out"))
    n_train, min_class, max_class = train_df.agg(
        F.count("*"), F.min("classe"), F.max("classe")
    ).first()
    if min_class == max_class:
        # With fewer than two classes in the training set, fall back to a constant prediction.
        only_class = F.lit(min_class).cast("string")
        default_confidence = F.when(only_class.isNotNull(), 1.0)
        return funds.select(
            *base_cols,
            only_class.alias("predicted_classe"),
            default_confidence.alias("confidence")
        )

    label_indexer = StringIndexer(
        inputCol="classe", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=7, minInstancesPerNode=2, seed=0
    )
    model = classifier.fit(
        repartition_deterministically(
            label_indexer.transform(train_df), n_train, "cnpj"
        )
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_classe", labels=label_indexer.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return label_decoder.transform(model.transform(funds)).select(
        *base_cols, "predicted_classe", confidence
    )


def cluster_by_style(aligned_returns: DataFrame) -> DataFrame:
    """Cluster funds by standardized volatility, index correlation and share of positive-return days."""
    fund_return = F.col("log_return")
    features = aligned_returns.groupBy("cnpj").agg(
        F.count("*").alias("n_obs"),
        F.log(annualized_volatility_pct(F.stddev_samp(fund_return))).alias(
            "log_volatility"
        ),
        correlation(fund_return, F.col("bench_return")).alias("index_corr"),
        F.avg((fund_return > 0).cast("double")).alias("up_share"),
    )
    funds = materialize(
        features.filter(
            (F.col("n_obs") >= MIN_STYLE_DAYS) & F.isnotnull("index_corr")
        ).drop("n_obs")
    )
    n_funds = funds.count()
    if n_funds < 2:
        return funds.withColumn("cluster_id", F.lit(0))

    points = with_features(funds, [F.col(name) for name in STYLE_FEATURES])
    points = (
        StandardScaler(inputCol="features", outputCol="standardized", withMean=True)
        .fit(points)
        .transform(points)
    )
    with cached(
        repartition_deterministically(points, n_funds, "cnpj").select("standardized")
    ) as train_df:
        estimators = [
            KMeans(
                k=N_STYLES,
                seed=seed,
                maxIter=50,
                tol=0.01,
                featuresCol="standardized",
                predictionCol="cluster_id",
            )
            for seed in range(N_STARTS)
        ]
        models = run_concurrently(
            funds.sparkSession,
            *(partial(estimator.fit, train_df) for estimator in estimators)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select("cnpj", *STYLE_FEATURES, "cluster_id")
