"""Match search queries to funds, learning from users' past selections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.models.learning import with_features, with_probability
from fundmill.operators.search import folded_funds, folded_searches
from fundmill.operators.skew import salted_lookup
from fundmill.operators.trigram_join import best_names
from fundmill.scratch import materialize
from fundmill.session import run_concurrently

# Every search whose id is divisible by this is held out of training.
HOLDOUT_MODULUS = 5
MIN_MATCH_PCT = 30


def _get_top_fund_per_name(searches: DataFrame, register: DataFrame) -> DataFrame:
    """Return the most selected fund for each normalized name, with its selection count ``n_picks``."""
    counts = searches.groupBy(F.col("chosen_cnpj").alias("cnpj")).agg(
        F.count_distinct("search_id").alias("n_picks")
    )
    funds = folded_funds(register).join(counts, "cnpj", "left").fillna(0, "n_picks")
    top_fund = F.min_by("cnpj", F.struct(-F.col("n_picks"), "cnpj"))
    return funds.groupBy("name").agg(
        top_fund.alias("cnpj"), F.max("n_picks").alias("n_picks")
    )


def _with_ranking_features(answers: DataFrame, own_pick: Column) -> DataFrame:
    """Add features describing the top match and how it compares with the runner-up.

    A training row's own selection, ``own_pick``, is excluded from both popularity counts to avoid label leakage.
    """

    def log_popularity(prefix: str) -> Column:
        is_own_pick = F.col(f"{prefix}cnpj").eqNullSafe(own_pick).cast("int")
        return F.log1p(F.zeroifnull(F.col(f"{prefix}n_picks") - is_own_pick))

    overlap = F.col("shared")
    margin = overlap - F.zeroifnull("rival_shared")
    coverage = [overlap / F.col("text_size"), overlap / F.col("name_size")]
    return with_features(
        answers,
        [
            *coverage,
            F.log1p(margin),
            margin == 0,
            log_popularity("") - log_popularity("rival_"),
        ],
    )


def predict_choices(searches: DataFrame, register: DataFrame) -> DataFrame:
    """Predict the most likely fund for each search, with a confidence score.

    Names are ranked by trigram overlap with the query, with ties broken by past selection counts.
    A logistic regression then estimates the probability that the top match is the selected fund,
    based on its match quality and its margin over the runner-up.
    """
    is_held_out = F.col("search_id") % HOLDOUT_MODULUS == 0
    train_selection = F.when(~is_held_out, F.col("chosen_cnpj")).alias("chosen_cnpj")
    searches = searches.select(
        "search_id", "query_text", is_held_out.alias("held_out"), train_selection
    )
    queries, names = run_concurrently(
        register.sparkSession,
        lambda: materialize(folded_searches(searches)),
        lambda: materialize(_get_top_fund_per_name(searches, register)),
    )
    rank_window = Window.partitionBy("text").orderBy("rank")
    top_matches = (
        best_names(
            queries, names, k=2, min_pct=MIN_MATCH_PCT, precedence=-F.col("n_picks")
        )
        .join(names, "name")
        .withColumns(
            {
                f"rival_{name}": F.lead(name).over(rank_window)
                for name in ("cnpj", "shared", "n_picks")
            }
        )
        .filter("rank = 1")
    )
    results = materialize(salted_lookup(queries, top_matches, "text", "search_id"))

    registered_ids = register.select(F.col("cnpj").alias("chosen_cnpj"))
    train_df = (
        results.filter(F.isnotnull("cnpj"))
        .transform(
            salted_lookup, registered_ids, "chosen_cnpj", "search_id", how="left_semi"
        )
        .withColumn("was_right", F.col("cnpj") == F.col("chosen_cnpj"))
        .transform(_with_ranking_features, F.col("chosen_cnpj"))
    )
    scored = with_probability(
        _with_ranking_features(results, F.lit(None)),
        train_df,
        "was_right",
        "confidence",
        ["search_id"],
    )
    return scored.select(
        "search_id",
        "held_out",
        F.col("cnpj").alias("predicted_cnpj"),
        F.when(F.isnotnull("cnpj"), F.col("confidence")).alias("confidence"),
    )
